"""Quality scores of documents from a kernel model over statistics of their texts.

Random Fourier features stand in for a Gaussian kernel over about twenty
statistics (character classes, word and line lengths, repetition). Ridge
regression on them is fitted from normal equations: each partition adds up its
own share, and the shares are summed. Scores of folds that a model was not fitted
on then calibrate its output by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.llm.tables import read, whole_text
from fulgur.session import materialize

#: Fourier features, kernel width in standard deviations per statistic, ridge penalty per row, and folds for calibration.
FEATURES, WIDTH, PENALTY, FOLDS = 300, 6.0, 1e-4, 3
#: Labelled rows used for fitting, about; a larger table is sampled by a hash of doc_id.
FIT_ROWS = 100_000
BINS = 400

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r", b".,;:'\"()-",
            b"!?", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256))]
_CLASS_OF = np.zeros((256, len(_CLASSES)))
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members), _k] = 1


def statistics(text: str) -> list[float]:
    """Statistics of one whole text; an empty one has zeros."""
    data, words, lines = text.encode("utf-8", "replace"), text.split(), text.split("\n")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_OF / max(len(data), 1)
    n, distinct = max(len(words), 1), len(set(words))
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    return [*np.sqrt(shares), np.log1p(len(text)), np.log1p(len(words)), distinct / n, np.log1p(n / max(distinct, 1)),
            lengths.mean(), lengths.std(), float(np.log1p(lengths.max())), len(set(lines)) / len(lines),
            np.log1p(len(words) / len(lines)), len({x.casefold() for x in words[:-1:2]}) / n]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(x.as_py()) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.float32()))], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        measure, "doc_id bigint, stats array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


class KernelModel:
    """Scores statistics; fitted by ``fit``."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.waves = draw.normal(size=(len(mean), FEATURES)) / WIDTH
        self.shifts = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros((FOLDS + 1, FEATURES + 1))
        self.raw, self.calibrated = np.array([0.0, 1.0]), np.array([0.5, 0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.waves + self.shifts) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights[FOLDS], self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest rising sequence to ``values`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            blocks[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.concatenate([np.full(int(n), v) for v, _, n in blocks])


def fit(rows: DataFrame) -> KernelModel:
    """Fits a model to ``rows`` (doc_id, stats, label 0 or 1); without any, all scores are 0.5."""
    sums = rows.agg(F.count("*"), *(F.array(*(f(F.col("stats")[k]) for k in range(len(statistics("")))))
                                    for f in (F.avg, F.stddev_pop))).first()
    if not sums[0]:
        return KernelModel(np.zeros(len(statistics(""))), np.ones(len(statistics(""))))
    model = KernelModel(np.array(sums[1]), np.maximum(np.array(sums[2]), 1e-6))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold")
    rows = rows.select(fold, "stats", F.col("label").cast("double"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x, y, folds = model.features(_matrix(batch["stats"])), batch["label"].to_numpy(), batch["fold"].to_numpy()
            for k in range(FOLDS):
                own = folds == k
                total[k] += x[own].T @ np.column_stack([x[own], y[own]])
        lines = total.reshape(-1, FEATURES + 2)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(lines)), pa.int32()), pa.array(lines.tolist())], ["line", "sums"])

    # Sums of each line of the equations: their size doesn't depend on the number of rows.
    every = F.array(*(F.sum(F.col("sums")[k]) for k in range(FEATURES + 2)))
    lines = rows.coalesce(16).mapInArrow(add_up, "line int, sums array<double>").groupBy("line").agg(every.alias("sums"))
    equations = np.array([x.sums for x in lines.orderBy("line").collect()]).reshape(FOLDS, FEATURES + 1, FEATURES + 2)
    for k in range(FOLDS + 1):
        total = equations.sum(axis=0) - (equations[k] if k < FOLDS else 0)
        left = total[:, :-1] + np.eye(FEATURES + 1) * (PENALTY * sums[0] + 1e-9)
        model.weights[k] = np.linalg.solve(left, total[:, -1])

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, folds = model.features(_matrix(batch["stats"])), batch["fold"].to_numpy()
            raw = np.einsum("ij,ij->i", x, model.weights[folds])
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch["label"]], ["raw", "label"])

    bins = (rows.mapInArrow(unseen, "raw double, label double")
            .groupBy(F.round(F.greatest(F.lit(-0.5), F.least("raw", F.lit(1.5))) * BINS / 2).alias("bin"))
            .agg(F.avg("raw").alias("raw"), F.avg("label").alias("label"), F.count("*").alias("n"))
            .orderBy("bin").toPandas())  # BINS + 1 rows at most
    model.raw = bins["raw"].to_numpy()
    model.calibrated = isotonic(bins["label"].to_numpy(), bins["n"].to_numpy())
    # A slight slope keeps the order of scores inside the steps.
    model.calibrated = 0.998 * model.calibrated + 0.002 * np.clip((model.raw + 0.5) / 2, 0, 1)
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from fitting: a third of them, by a checksum of the id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    ``labels`` holds doc_id and quality, 0 or 1; null labels and held-out rows are
    not used. Null texts count as empty and get the score of an empty text. A null
    doc_id is not held out. Repeated rows are scored each time, an empty table gives
    no rows, and only doc_id, text and quality are read.
    """
    stats = materialize(text_statistics(docs))
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("label"))
    share = min(1.0, FIT_ROWS / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    model = fit(materialize(stats.join(known, "doc_id")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(_matrix(batch["stats"])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id bigint, score double").select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those predicted to be of low quality; rows without a doc_id stay."""
    poor = score_documents(docs, read(spark, folder, "labels")).filter("predicted = 0").select("doc_id").distinct()
    return docs.join(poor, "doc_id", "left_anti").select(*docs.columns)
