"""Packing token ids into training sequences whose mixture of sources is controlled.

The documents of a source, one after another, form its queue. Sequences are
windows filled by deficit round-robin: each window owes every queue its target
share of the ids, serves the whole ids among them, and carries the fraction that
is left over into the next window. What a queue has been served before any window
follows from the window's number alone, so every task can take up the deficits
where the one before leaves them, without waiting for it.

When a queue runs dry, the others share its part by their targets. With the
default targets, the sources' own shares, all run dry together and every window
has the mixture of the corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulgur.llm.tables import read, running_base, whole_text
from fulgur.llm.tokens import encoder, tokenizer_file
from fulgur.session import materialize

#: Sources under this share of the ids wait in one common queue, in which their documents alternate.
LEAST_SHARE = 1 / 64
#: Ids of the common queue that one task puts in order, about.
ORDERED_IDS = 4_000_000
#: Most rows of queue positions that are broadcast; beyond, they are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Phase:
    """A stretch of the packed ids in which the same queues are served."""

    begin: int
    end: int
    served: tuple[int, ...]  # ids that each queue gave before
    takes: tuple[int, ...]  # ids that each queue gives in it


class Mixture:
    """Which id of which queue goes to which place of which window."""

    def __init__(self, totals: list[int], targets: list[float], window: int):
        self.window, self.total, self.totals = window, sum(totals), totals
        self.phases, left, at = [], list(totals), 0
        weights = [Fraction(x) for x in targets]
        while any(left):
            lasts = min(Fraction(n) / w for n, w in zip(left, weights) if n)
            takes = tuple(int(min(n, w * lasts)) for n, w in zip(left, weights))
            served = tuple(n - rest for n, rest in zip(totals, left))
            self.phases.append(Phase(at, at + sum(takes), served, takes))
            left, at = [n - x for n, x in zip(left, takes)], at + sum(takes)
        self.windows = -(-self.total // window)
        self.served = lru_cache(1 << 14)(self._served)

    def _served(self, number: int) -> list[int]:
        """Ids that each queue has given before window ``number``."""
        at = min(number * self.window, self.total)
        phase = self.phases[bisect_right(self.phases, at, key=lambda x: x.begin) - 1]
        done, length, out, owed, given = at - phase.begin, phase.end - phase.begin, [], 0, 0
        for before, takes in zip(phase.served, phase.takes):
            owed += takes
            out.append(before + done * owed // length - given)
            given = done * owed // length
        return out

    def pieces(self, queue: int, begin: int, length: int) -> Iterator[tuple[int, int, int]]:
        """Cuts ``length`` ids of a queue from position ``begin``: length, window and offset of each piece."""
        number = bisect_right(range(self.windows), begin, key=lambda n: self.served(n)[queue]) - 1
        while length:
            first, after = self.served(number), self.served(number + 1)
            if (size := min(length, after[queue] - begin)) > 0:
                offset = sum(after[:queue]) - sum(first[:queue]) + begin - first[queue]
                yield size, number, offset
                begin, length = begin + size, length - size
            number += 1


def tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Packed ids of every whole text, with the task that made them and the place among its source's ids there."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, part, so_far = encoder(tokenizer), TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                piece = batch.slice(at, 500)
                ids, starts = tool.encode(piece["text"].to_pylist(), end_id), []
                lengths = [len(x) // tool.dtype.itemsize for x in ids]
                for source, n in zip(piece["source"].to_pylist(), lengths):
                    starts.append(so_far.get(source, 0))
                    so_far[source] = starts[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], piece["source"], pa.array([part] * len(ids), pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "source", "part", "part_start", "doc_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                       whole_text().alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, source string, part int, part_start bigint, doc_tokens bigint, ids binary")


def alternating(rows: DataFrame, total: int) -> DataFrame:
    """Adds ``begin``, the place in a queue of ``total`` ids in which every source is spread evenly from end to end.

    ``rows`` has the place of each document among its source's ids (``begin``) and their number (``source_ids``).
    """
    # A draw for each source keeps those with few documents from meeting at the same places.
    draw = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    shares = total // ORDERED_IDS + 1
    rows = rows.withColumn("spread", (F.col("begin") + F.col("doc_tokens") * draw) / F.col("source_ids"))
    rows = rows.withColumn("share", F.floor(F.col("spread") * shares)).drop("source_ids")
    bases = running_base(rows.groupBy("share").agg(F.sum("doc_tokens").alias("n")), "n", ["share"]).drop("n")
    before = Window.partitionBy("share").orderBy("spread", "source", "begin").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("doc_tokens").over(before), F.lit(0)))
    return rows.join(F.broadcast(bases), "share").withColumn("begin", F.col("base") + F.col("before")).drop(
        "share", "spread", "before", "base")


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096,
         targets: dict[str, float] | None = None) -> DataFrame:
    """Packs all documents into sequences of ``window`` ids; only the last one is shorter.

    Returns the pieces into which documents are cut: doc_id, start (in the document),
    length, doc_tokens, sequence_id, offset (in the sequence), source and ids
    (little-endian, unsigned, 32 bits). ``targets`` gives the wanted share of each
    source, at least 1/1024 of their sum; sources that it leaves out share one queue
    with the weight of the smallest. By default a source has its own share of all ids,
    and those under 1/64 share one queue. Sources that share a queue alternate in it by
    whole documents, in proportion to their sizes. Null texts count as empty and give the end
    id alone; a null source is a source. Repeated rows are packed each time. An empty
    table gives no pieces. Only doc_id, text and source are read.
    """
    if targets and min(targets.values()) * 1024 < sum(targets.values()):
        raise ValueError("a target is under 1/1024 of their sum")
    rows = materialize(tokenised(docs, tokenizer, end_id))
    parts = materialize(rows.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n")))
    total = parts.agg(F.sum("n")).first()[0] or 0
    by_source = parts.groupBy("source").agg(F.sum("n").alias("n"))
    named = by_source.filter(F.col("source").isin(list(targets)) if targets else F.col("n") >= total * LEAST_SHARE)
    own = dict(sorted(map(tuple, named.collect()), key=lambda x: (-x[1], x[0])))  # 64 at most, or as many as targets
    rest = total - sum(own.values())
    if own and not targets and 0 < rest < total * LEAST_SHARE:
        rest += own.popitem()[1]
    queue_of = {source: k for k, source in enumerate(own)}
    weights = [targets[x] for x in own] + [min(targets.values())] if targets else [*own.values(), max(rest, 1)]
    mixture = (list(own.values()) + [rest], weights, window)

    queue = F.lit(len(own))
    for source, k in queue_of.items():
        queue = F.when(F.col("source") == source, k).otherwise(queue)
    parts = running_base(parts.withColumn("queue", queue), "n", ["part"], ["source"]).withColumn(
        "source_ids", F.sum("n").over(Window.partitionBy("source"))).drop("n")
    if parts.count() <= BROADCAST_ROWS:
        parts = F.broadcast(parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, width = Mixture(*mixture), encoder(tokenizer).dtype
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = []
                for row in batch.slice(at, 500).to_pylist():
                    ids, start = np.frombuffer(row["ids"], width), 0
                    for length, number, offset in plan.pieces(row["queue"], row["begin"], row["doc_tokens"]):
                        out.append((row["doc_id"], start, length, row["doc_tokens"], number, offset, row["source"],
                                    ids[start:start + length].astype("<u4").tobytes()))
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "source", "ids"]
    kinds = [pa.int64()] * 6 + [pa.string(), pa.binary()]
    placed = rows.join(parts, ["source", "part"]).select(
        "doc_id", "source", "doc_tokens", "ids", "queue", (F.col("base") + F.col("part_start")).alias("begin"), "source_ids")
    common = F.col("queue") == len(own)
    if rest:
        placed = placed.filter(~common).drop("source_ids").unionByName(alternating(placed.filter(common), rest))
    return placed.mapInArrow(cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
                                  "offset bigint, source string, ids binary")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences as arrays of ids, from what ``pack`` returns."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id", F.expr("aggregate(pieces, x'', (a, x) -> concat(a, x.ids))").alias("ids"))


def _described(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document, with its place among the packed sequences and a checksum of its ids."""
    return _described(pack(read(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"), 2))


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the documents that a corpus pipeline kept."""
    return _described(pack(docs, tokenizer_file("word_bpe_49k.json"), 2))
