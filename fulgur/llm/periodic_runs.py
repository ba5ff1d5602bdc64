"""Stretches of a text that say the same words over and over.

A run is a stretch of words with a smallest period q, at least two periods long, that
goes on in neither direction. Periods are searched by octaves, from P to 2P - 1. For each
octave a text is laid out in overlapping tiles, each around a boundary at a multiple of
P. A run of such a period crosses a boundary with the same words q places on. The
boundary Z-functions tell, for every q at once, how far the words after the boundary
and those before it agree with the words q places on. Both together give the fragment of
the run that lies in the tile. Tiles know nothing of each other; fragments are shuffled by
document and period, and those that overlap by a whole period are stitched.

The texts of a batch are searched in one go, with a unique mark after each. A very long
text is cut into spans of tiles that other tasks search.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulgur.llm.tables import whole_text
from fulgur.llm.words import mix, pieces, utf8
from fulgur.session import materialize

#: Fewest words of a run.
LEAST = 12
#: The first octave that is searched by tiles; smaller periods are compared one by one.
TILED = 16
#: Longer texts, in characters, are searched by several tasks, in spans of at least so many words.
LONG_TEXT, SPAN = 8_000_000, 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _doubled(names: np.ndarray, size: int) -> np.ndarray:
    """Names of all stretches of twice ``size`` words, from those of ``size`` words; one that passes the end equals no other."""
    inner = max(len(names) - size, 0)
    out = np.empty_like(names)
    with np.errstate(over="ignore"):
        out[:inner] = mix(names[:inner] * _STEP + names[size:])
        out[inner:] = mix(np.arange(inner, len(names), dtype=np.uint64) + np.uint64(size << 40))
    return out


@lru_cache(2)
def _least_factors(limit: int) -> np.ndarray:
    """The smallest prime factor of every number below ``limit``."""
    out = np.arange(limit)
    for k in range(2, int(limit ** 0.5) + 1):
        if out[k] == k:
            part = out[k * k::k]
            part[part == np.arange(k * k, limit, k)] = k
    return out


def _repeats_itself(names: np.ndarray, size: int, at: np.ndarray, period: np.ndarray, octave: int) -> np.ndarray:
    """Whether the ``period`` words from ``at`` are a shorter stretch said several times; ``names`` are of ``size`` words."""
    out, rest, factors = np.zeros(len(at), bool), period.copy(), _least_factors(2 * octave)
    while (rest > 1).any():
        factor = np.where(rest > 1, factors[rest], 1)
        shift = period // factor
        same = factor > 1
        for k in range(4):  # the compared words are fewer than four names long
            place = at + np.clip(period - shift - size, 0, k * size)
            same &= names[place] == names[place + np.where(same, shift, 0)]
        out |= same
        rest //= factor
    return out


def _agreeing(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, octave: int, ahead: bool) -> np.ndarray:
    """Z-values: how many words from ``a`` on (or before it) equal those at ``b``, up to the tile's edge at 2P - 1."""
    out = np.zeros(len(a), np.int64)
    for k in range(octave.bit_length() - 1, -1, -1):
        p, q = (a + out, b + out) if ahead else (a - out - (1 << k), b - out - (1 << k))
        out += ((p >= 0) & (levels[k][np.maximum(p, 0)] == levels[k][np.maximum(q, 0)])).astype(np.int64) << k
    return out


def fragments(words: np.ndarray, longest: int, low: int = 1) -> np.ndarray:
    """Fragments of runs as rows of begin, end and period, for periods from ``low`` up to half of ``longest``.

    ``words`` are numbers, equal for equal words; the last one equals no other.
    """
    levels, out = [mix(words.view(np.uint64))], [np.zeros((0, 3), np.int64)]
    for k in range(2):
        levels.append(_doubled(levels[-1], 1 << k))
    if low < TILED:
        for q in range(1, min(TILED, len(words))):
            at = np.flatnonzero(levels[2][:-q] == levels[2][q:])
            new = np.diff(at, prepend=-2) > 1
            begin, end = at[new], at[np.append(new[1:], True)[:len(at)]] + 4 + q
            long = end - begin >= max(LEAST, 2 * q)
            out.append(np.stack([begin[long], end[long], np.full(long.sum(), q)], axis=1))
        found = np.concatenate(out)
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        out = [found[(np.diff(found[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]]  # the smallest period of each stretch
    octave = TILED
    while 2 * octave <= longest:
        while len(levels) <= octave.bit_length() - 1:
            levels.append(_doubled(levels[-1], 1 << len(levels) - 1))
        if octave >= low:
            half = octave // 2
            names = levels[half.bit_length() - 1]
            after = np.flatnonzero(names[octave:] == np.repeat(names[::octave], octave)[:max(len(names) - octave, 0)]) + octave
            rest = names[2 * octave - half:]
            before = np.flatnonzero(rest == np.repeat(names[half::octave], octave)[:len(rest)]) + 2 * octave
            on = np.union1d(after, before)
            boundary = (on // octave - 1) * octave
            whole = ~_repeats_itself(names, half, boundary, on - boundary, octave)
            on, boundary = on[whole], boundary[whole]
            begin = boundary - _agreeing(levels, boundary, on, octave, False)
            end = on + _agreeing(levels, boundary, on, octave, True)
            twice = end - begin >= 2 * (on - boundary)
            out.append(np.stack([begin, end, on - boundary], axis=1)[twice])
        octave *= 2
    return np.unique(np.concatenate(out), axis=0)


def spans(n: int) -> Iterator[tuple[int, int, int, int]]:
    """Cuts a text of ``n`` words: begin, end, and the octaves (first, and twice the last) to search there."""
    low, high = 1, max(SPAN // 8, TILED)
    while low < TILED or 2 * low <= n:
        width = 8 * high
        for begin in range(0, max(n - 3 * high, 1), width - 3 * high):  # a stretch of two periods and a boundary fits the overlap
            yield begin, min(begin + width, n), low, high
        low, high = high, 2 * high


_KEYS = "doc bigint, mark bigint"
_FOUND = f"{_KEYS}, begin bigint, end bigint, period bigint"


def _rows(keys: list[pa.Array], owner: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    columns = [k.take(pa.array(owner)) for k in keys] + [pa.array(c) for c in found.T]
    return pa.RecordBatch.from_arrays(columns, ["doc", "mark", "begin", "end", "period"])


def _numbered(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers, a unique one after each text, and where the texts begin."""
    number, out, mark = defaultdict(count().__next__), [], count(-1, -1)
    for text in texts:
        words = text.split()
        out.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        out.append(np.array([next(mark)]))
    sizes = [len(x) + 1 for x in out[::2]]
    return np.concatenate(out), np.cumsum([0, *sizes])


def _found_at_once(docs: DataFrame) -> DataFrame:
    """Fragments of texts that one task searches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, first = _numbered(utf8(batch["text"]))
            found = fragments(words, int(np.diff(first).max()) - 1)
            owner = np.searchsorted(first, found[:, 0], "right") - 1
            found[:, :2] -= first[owner][:, None]
            yield _rows([batch["doc"], batch["mark"]], owner, found)

    return docs.mapInArrow(run, _FOUND)


def _found_by_spans(docs: DataFrame) -> DataFrame:
    """Fragments of very long texts, whose spans are dealt over the tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            for k, text in enumerate(utf8(batch["text"])):
                words, _ = _numbered([text])
                for begin, end, low, high in spans(len(words) - 1):
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc"][k:k + 1], batch["mark"][k:k + 1], *(pa.array([x], pa.int64()) for x in (begin, low, high)),
                         pa.array([words[begin:end].tobytes()], pa.binary())], ["doc", "mark", "at", "low", "high", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                at, low, high = (batch[c][k].as_py() for c in ("at", "low", "high"))
                words = np.append(np.frombuffer(batch["words"][k].as_buffer(), np.int64), -1)
                found = fragments(words, min(len(words) - 1, 2 * high - 1), low)
                found[:, :2] += at
                yield _rows([batch["doc"], batch["mark"]], np.full(len(found), k), found)

    return docs.mapInArrow(cut, f"{_KEYS}, at bigint, low bigint, high bigint, words binary").repartition(
        "doc", "low", "at").mapInArrow(run, _FOUND)


def _stitched(found: DataFrame) -> DataFrame:
    """Joins the fragments of one document and period that overlap by a period or more."""
    before = Window.partitionBy("doc", "mark", "period").orderBy("begin", "end")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("begin") > reach - F.col("period"), F.lit(True))
    rows = found.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(before))
    return rows.groupBy("doc", "mark", "period", "run").agg(F.min("begin").alias("start"), F.max("end").alias("end")).select(
        "doc", "mark", "start", (F.col("end") - F.col("start")).alias("length"), "period")


def collapse(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, its ``runs`` and its ``collapsed`` text.

    ``runs`` has the start (a word's number from 0), length and period, in words, of every
    run of 12 words or more, by start and period. Words are what ASCII white space parts, and equal
    ones are identical. ``collapsed`` keeps the first period of each run and all words outside,
    with one space between them. Null, empty and blank texts have no runs and collapse to
    an empty text. Repeated rows and rows without a doc_id are searched like others. An
    empty table gives an empty result, and only doc_id and text are read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).withColumn(
        "doc", F.coalesce("doc_id", F.lit(0))).withColumn("mark", F.xxhash64("text"))
    short, texts = F.length("text") <= LONG_TEXT, rows.select("doc", "mark", "text")
    found = _found_at_once(texts.filter(short)).unionByName(_found_by_spans(texts.filter(~short)))
    run = F.struct("start", "length", "period")
    runs = materialize(_stitched(found).groupBy("doc", "mark").agg(F.array_sort(F.collect_set(run)).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out = []
            for text, own in zip(utf8(batch["text"]), batch["runs"].to_pylist()):
                words = text.split()
                keep = np.ones(len(words), bool)
                for r in own:
                    keep[r["start"] + r["period"]:r["start"] + r["length"]] = False
                out.append(b" ".join(words if keep.all() else [words[k] for k in np.flatnonzero(keep)]).decode())
            yield batch.select(["doc_id", "runs"]).append_column("collapsed", pa.array(out, pa.string()))

    kind = "array<struct<start: bigint, length: bigint, period: bigint>>"
    joined = rows.join(runs, ["doc", "mark"], "left").select("doc_id", "text", F.coalesce("runs", F.array().cast(kind)).alias("runs"))
    return joined.mapInArrow(cut, f"doc_id bigint, runs {kind}, collapsed string")
