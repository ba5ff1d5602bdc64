"""Near copies of texts by DartMinHash signatures of their five-word shingles.

Every element of a weighted set owns a region as wide as its weight. Hashed darts
fall on it at rising heights, each aimed at one coordinate of the signature, and a
coordinate keeps the dart that lies lowest. Darts above a height that depends on
the set's total weight are never thrown, so a signature costs little more than one
hash per element. Two sets agree in a coordinate with a probability equal to their
weighted Jaccard similarity.

Texts that agree in a band of coordinates are candidates. They are compared by
their whole shingle sets: each with leaders of its bands, then only those of different
classes that neither a leader nor their whole signatures rule out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.llm.classes import connected
from fulgur.llm.tables import read, whole_text
from fulgur.llm.words import mix, pieces, utf8, words_of
from fulgur.session import materialize

SHINGLE = 5
#: Similar texts differ by this much at most; the little more takes up rounding.
NEAR = 0.2 + 1e-9
#: Texts with a similarity of 0.8 share one of 20 bands of 6 coordinates in 998 of 1,000 cases, those of 0.85 nearly always.
BANDS, ROWS = 20, 6
#: Leaders of each band that rule out pairs.
LEADERS = 2
#: Of 120 coordinates, similar texts agree in fewer than these once in 50,000 times.
SIGNS = 78


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers above 0, up to 1."""
    return ((mix(seeds) >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures of ``sets`` weighted sets, one row of ``size`` numbers each.

    Element i (a 64-bit hash) lies in set ``owner[i]`` with the weight ``weights[i]``
    above 0. A set without elements has a row of zeros.
    """
    out = np.zeros((sets, size), np.uint64)
    totals = np.bincount(owner, weights, sets)
    height = size * (np.log(size) + 2) / np.maximum(totals, 1e-300)
    todo = totals > 0
    while todo.any():
        slots, ranks, darts = [], [], []
        low, high, level = 0.0, 1.0, 0
        while len(at := np.flatnonzero(todo[owner] & (weights > low))):
            seeds, rank = mix(elements[at] + np.uint64(level)), np.zeros(len(at))
            for turn in range(1, 1 << 40):
                with np.errstate(over="ignore"):
                    dart = mix(seeds + np.uint64(turn))
                rank = rank - np.log(_uniform(dart)) / (high - low)
                thrown = rank < height[owner[at]]
                if not thrown.any():
                    break
                at, seeds, rank, dart = at[thrown], seeds[thrown], rank[thrown], dart[thrown]
                hit = low + (high - low) * _uniform(dart ^ np.uint64(0x5555555555555555)) <= weights[at]
                slots.append(owner[at[hit]] * size + (dart[hit] >> np.uint64(32)).astype(np.int64) % size)
                ranks.append(rank[hit])
                darts.append(dart[hit])
            low, high, level = high, high * 2, level + 1
        slots, darts = np.concatenate(slots), np.concatenate(darts)
        order = np.lexsort((np.concatenate(ranks), slots))
        slots, darts = slots[order], darts[order]
        lowest = np.flatnonzero(np.diff(slots, prepend=-1))
        out.reshape(-1)[slots[lowest]] = darts[lowest] | np.uint64(1)
        todo &= (out == 0).any(axis=1)
        height[todo] *= 2
    return out


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingles of each text.

    A text of fewer than five words is one shingle, and so is one without words,
    made of its characters.
    """
    words = words_of(texts)
    runs, first = words.runs(SHINGLE)
    out = []
    for k, text in enumerate(texts):
        if first[k] < first[k + 1]:
            out.append(np.unique(runs[first[k]:first[k + 1]]))
        else:
            own = words.hashes[words.first[k]:words.first[k + 1]].tobytes() or b"-" + text.strip()
            out.append(np.frombuffer(hashlib.blake2b(own, digest_size=8).digest(), np.uint64))
    return out


def sketch(docs: DataFrame) -> DataFrame:
    """For each text: doc_id, a digest of its shingle set (``same``), its ``bands``, its ``shingles`` (32 bits each)
    and its signature, of which one byte is kept for each coordinate (``signs``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingle_sets(utf8(batch["text"]))
            owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            every = np.concatenate(sets)
            darts = dart_signatures(every, np.ones(len(every)), owner, len(sets), BANDS * ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            with np.errstate(over="ignore"):
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(31) + darts[:, k::ROWS])
            signs = (darts >> np.uint64(8)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]),
                pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                pa.array([x.tobytes() for x in signs]),
                pa.array([np.unique(x.astype("<u4")).tobytes() for x in sets])], ["doc_id", "same", "bands", "signs", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        run, "doc_id bigint, same binary, bands array<bigint>, signs binary, shingles binary")


def _with_sets(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Adds ``x`` and ``y``: a column of ``sets`` for both texts of each pair (a, b)."""
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col(column).alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col(column).alias("y")), "b").select("a", "b", "x", "y"))


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds to ``pairs`` (a, b) by how much their shingle sets differ (``far``): one minus their Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = []
            for x, y in zip(batch["x"], batch["y"]):
                both = np.sort(np.concatenate([np.frombuffer(v.as_py(), "<u4") for v in (x, y)]))
                shared = int((both[1:] == both[:-1]).sum())
                far.append(1 - shared / (len(both) - shared))
            yield batch.select(["a", "b"]).append_column("far", pa.array(far, pa.float64()))

    return _with_sets(pairs, sets, "shingles").mapInArrow(run, "a bigint, b bigint, far double")


def likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose signatures agree in at least SIGNS coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= SIGNS))

    return _with_sets(pairs, sets, "signs").mapInArrow(run, "a bigint, b bigint")


def _common(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """For each text in ``rows``: how many shingles it has (``size``), and how many of them another of these texts holds too (``common``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, held in zip(batch["doc_id"].to_pylist(), batch["shingles"]):
                shingles = np.frombuffer(held.as_buffer(), "<i4")
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), doc_id)), pa.array(shingles)], ["doc_id", "shingle"])

    texts = sets.join(rows.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "shingles")
    held = texts.mapInArrow(run, "doc_id bigint, shingle int").groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    own = held.filter("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    size = (F.octet_length("shingles") / 4).cast("long")
    return texts.join(own, "doc_id", "left").select("doc_id", size.alias("size"), (size - F.coalesce("own", F.lit(0))).alias("common"))


def _mixed(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` of the bands that hold texts of several classes, with their ``class``."""
    labels = connected(links).withColumnRenamed("node", "doc_id")
    known = members.drop("class").join(labels, "doc_id", "left").withColumn("class", F.coalesce("class", "doc_id"))
    several = known.groupBy("band").agg(F.min("class").alias("p"), F.max("class").alias("q")).filter("p < q").select("band")
    return materialize(known.join(several, "band", "left_semi"))


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between similar texts of the same band, enough to join each class.

    Texts meet one leader of their band, then all leaders of bands that hold several
    classes. How much two sets differ is a metric: texts that differ from a leader by
    amounts more than NEAR apart differ from each other by more than NEAR. The pairs that
    no leader rules out are held against each other by their signatures, and by their
    whole sets where these agree.

    Two texts share at most the shingles that each has in common with any other text. In a group
    of copies that were each changed at random, this rules out nearly all pairs of changed texts,
    and the text they came from has no shingle of its own, so that it is the first leader.
    """
    first = members.filter("doc_id > least").groupBy(F.col("doc_id").alias("b")).agg(F.min("least").alias("a"))
    links = materialize(compared(first, sets).filter(F.col("far") <= NEAR).drop("far"))
    rows = _mixed(members, links)
    rows = materialize(rows.join(_common(rows, sets), "doc_id").filter(F.col("common") >= (1 - NEAR) * F.col("size")))
    for k in range(LEADERS):  # the text with the smallest share of own shingles, then always the text farthest from the leader before
        best = F.max_by("doc_id", F.struct(f"far{k - 1}", "doc_id")) if k else F.max_by("doc_id", F.struct(F.col("common") / F.col("size"), -F.col("doc_id")))
        rows = rows.join(rows.groupBy("band").agg(best.alias("leader")), "band")
        far = materialize(compared(rows.select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct(), sets))
        links = links.unionByName(far.filter((F.col("far") <= NEAR) & (F.col("a") != F.col("b"))).drop("far"))
        far = far.select(F.col("a").alias("leader"), F.col("b").alias("doc_id"), F.col("far").alias(f"far{k}"))
        rows = _mixed(rows.join(far, ["leader", "doc_id"]).drop("leader"), links)
    # Cells as wide as NEAR: texts that may be similar lie in the same cell or in neighbouring ones.
    cell, steps = F.floor(F.col("far0") / NEAR), range(LEADERS)
    every = rows.groupBy("doc_id").agg(F.collect_set("band").alias("bands"))
    rows = materialize(rows.withColumn("cell", cell).join(every, "doc_id"))
    other = rows.select("band", F.explode(F.array(*(F.col("cell") + k for k in (-1, 0, 1)))).alias("cell"), F.col("doc_id").alias("b"),
                        F.col("class").alias("other"), F.col("size").alias("size_b"), F.col("common").alias("common_b"),
                        F.col("bands").alias("bands_b"), *(F.col(f"far{k}").alias(f"off{k}") for k in steps))
    near = reduce(and_, (F.abs(F.col(f"far{k}") - F.col(f"off{k}")) <= NEAR for k in steps))
    shared = F.least("common", "common_b")
    near &= shared >= (1 - NEAR) * (F.col("size") + F.col("size_b") - shared)
    once = F.array_min(F.array_intersect("bands", "bands_b")) == F.col("band")  # of the bands that two texts share, one compares them
    left = rows.join(other, ["band", "cell"]).filter((F.col("class") < F.col("other")) & near & once)
    left = likely(left.select(F.col("doc_id").alias("a"), "b"), sets)
    return links.unionByName(compared(left, sets).filter(F.col("far") <= NEAR).drop("far"))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, class_id and class_size.

    Texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more
    are linked, and linked texts share a class; class_id is its smallest doc_id.
    Null and empty texts are equal. Rows that repeat a doc_id are in one class. A row
    without a doc_id gets no class. An empty table gives an empty result, and only
    doc_id and text are read.
    """
    sketches = materialize(sketch(docs.filter("doc_id is not null")))
    same = sketches.groupBy("same").agg(F.min("doc_id").alias("node"))
    texts = materialize(same)
    alone = texts.select(F.col("node").alias("doc_id"))
    bands = sketches.select("doc_id", "bands").join(alone, "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
    members = materialize(bands.join(shared, "band").select("band", "doc_id", "least"))
    sets = materialize(sketches.select("doc_id", "signs", "shingles").join(members.select("doc_id").distinct(), "doc_id", "left_semi"))

    labels = connected(_links(members, sets))
    named = texts.join(labels, "node", "left").select("same", F.coalesce("class", "node").alias("class_id"))
    rows = sketches.select("doc_id", "same").join(named, "same").select("doc_id", "class_id")
    # Rows that share a doc_id but not a text would else keep a class each.
    own = rows.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count("*").alias("rows"))
    sizes = own.groupBy("class_id").agg(F.sum("rows").alias("class_size"))
    out = own.join(sizes, "class_id").select("doc_id", "class_id", "class_size", F.explode(F.expr("sequence(1, rows)")).alias("r")).drop("r")
    missing = docs.filter("doc_id is null").select(*(F.lit(None).cast("long").alias(c) for c in out.columns))
    return out.unionByName(missing)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copy_classes(read(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest doc_id; rows without a doc_id stay."""
    dropped = near_copy_classes(docs).filter("doc_id > class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
