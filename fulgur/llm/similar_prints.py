"""Texts with similar SimHash fingerprints, found by BK-trees.

A fingerprint holds 64 majority votes over the hashes of a text's three-word shingles,
so a small change of the text turns few of its bits. Fingerprints are linked when
they differ in two bits or fewer, and links join texts to components.

Two such fingerprints agree in at least one of three blocks of bits. So each is dealt to
three shards, one for the value of each of its blocks, and every shard has a BK-tree of
its own: the children of a node are keyed by their Hamming distance to it, and a search
follows only the edges within its radius of its own distance. The trees of many shards
are built and searched level by level, all together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.llm.classes import connected
from fulgur.llm.tables import read, whole_text
from fulgur.llm.words import pieces, utf8
from fulgur.session import materialize

SHINGLE, SEED = 3, 42
#: Most bits in which linked fingerprints differ.
RADIUS = 2
#: First bit and width of the blocks, one more than RADIUS, that shards are dealt by.
BLOCKS = ((0, 22), (22, 21), (43, 21))
#: Most fingerprints in one tree. Those of a larger shard meet at their common neighbours instead.
TREE = 1 << 14
#: Trees that are built and searched together.
TOGETHER = 256
#: Pairs of a search and a node that are looked at together.
STEPS = 1 << 21
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes) -> int:
    """Majority vote of the hashes of all three-word shingles; zero for a text without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    n, whole = max(len(words) - SHINGLE + 1, 1), b" ".join(words)
    begins = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = begins[min(SHINGLE, len(words)):]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(whole[a:b - 1], SEED) for a, b in zip(begins, ends)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and ``print`` (64 bits, signed) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            prints = np.array([fingerprint(x) for x in utf8(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(run, "doc_id bigint, print bigint")


class Trees:
    """BK-trees of several groups of distinct fingerprints; every fingerprint is a node."""

    def __init__(self, prints: np.ndarray, first: np.ndarray):
        """Group g holds ``prints[first[g]:first[g + 1]]``, of which the first one is the root."""
        self.prints = prints
        self.root = np.repeat(first[:-1], np.diff(first))
        edges, nodes = [], []
        waiting = np.flatnonzero(self.root != np.arange(len(prints)))
        above = self.root[waiting]
        while len(waiting):
            edge = self._edge(above, np.bitwise_count(prints[waiting] ^ prints[above]))
            new, at, place = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            nodes.append(waiting[at])
            above = waiting[at][place]
            left = above != waiting
            waiting, above = waiting[left], above[left]
        edges, nodes = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (edges, nodes))
        order = np.argsort(edges)
        self.edges, self.nodes = edges[order], nodes[order]

    @staticmethod
    def _edge(node: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return node * 128 + distance

    def near(self, wanted: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of the nodes ``wanted`` with those of the same tree within the radius, in several parts."""
        todo = [(wanted, self.root[wanted])]
        while todo:
            asked, node = todo.pop()
            if len(asked) > STEPS:
                half = len(asked) // 2
                todo += [(asked[:half], node[:half]), (asked[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.prints[asked] ^ self.prints[node]).astype(np.int64)
            hit = distance <= radius
            yield asked[hit], node[hit]
            low = np.searchsorted(self.edges, self._edge(node, np.maximum(distance - radius, 0)))
            high = np.searchsorted(self.edges, self._edge(node, distance + radius), "right")
            sizes = high - low
            if sizes.any():
                begins = np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                todo.append((np.repeat(asked, sizes), self.nodes[begins + np.arange(len(begins))]))


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels``, the smallest member of each node's class, after the pairs (a, b) have joined classes."""
    while True:
        p, q = labels[a], labels[b]
        if not (apart := p != q).any():
            return labels
        a, b, p, q = a[apart], b[apart], p[apart], q[apart]
        np.minimum.at(labels, np.maximum(p, q), np.minimum(p, q))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _linked(shards: DataFrame) -> DataFrame:
    """Links (a, b) that join the similar fingerprints of each shard, one for each fingerprint at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TOGETHER) for b in batches for at in range(0, b.num_rows, TOGETHER)):
            prints = batch["prints"].flatten().to_numpy().view(np.uint64)
            first = np.concatenate([[0], np.cumsum(batch["prints"].value_lengths().to_numpy())]).astype(np.int64)
            trees, labels = Trees(prints, first), np.arange(len(prints))
            for at in range(0, len(prints), TREE):
                for a, b in trees.near(np.arange(at, min(at + TREE, len(prints))), RADIUS):
                    labels = joined(labels, a, b)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (labels[moved], moved)], ["a", "b"])

    return shards.mapInArrow(run, "a bigint, b bigint")


def _meeting(rows: DataFrame) -> DataFrame:
    """Links (a, b) between the similar fingerprints of shards of any size, without comparing them.

    Fingerprints that differ in two bits have a common neighbour, one bit from both. Each is
    linked with the smallest one at every neighbour, which is at most two bits away.
    """
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << k if k < 63 else -(1 << 63)).cast("long") for k in range(64)))
    meet = rows.select("print").distinct().select("print", F.explode(F.transform(flips, lambda x: x.bitwiseXOR(F.col("print")))).alias("at"))
    least = meet.groupBy("at").agg(F.min("print").alias("a"), F.max("print").alias("b")).filter("a < b").select("at", "a")
    return meet.join(least, "at").filter("a < print").select("a", F.col("print").alias("b")).distinct()


def _shard() -> Column:
    """The three shards of a fingerprint, as numbers."""
    return F.array(*(F.shiftrightunsigned("print", begin).bitwiseAND((1 << width) - 1) + (k << 32)
                     for k, (begin, width) in enumerate(BLOCKS)))


def similar_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (``print``) within RADIUS bits of each other."""
    rows = prints.select("print", F.explode(_shard()).alias("shard"))
    sizes = materialize(rows.groupBy("shard").agg(F.count("*").alias("n")).filter("n > 1"))
    rows = rows.join(sizes, "shard")
    shards = rows.filter(F.col("n") <= TREE).groupBy("shard").agg(F.collect_list("print").alias("prints")).select("prints")
    links = _linked(shards)
    if not sizes.filter(F.col("n") > TREE).isEmpty():
        links = links.unionByName(_meeting(rows.filter(F.col("n") > TREE)))
    return materialize(links.distinct())


def components(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, ``fingerprint`` (16 hexadecimal digits) and component_id.

    component_id is the smallest doc_id that can be reached over links between
    fingerprints. A-Z count as a-z. A text of fewer than three words is one shingle; null,
    empty and blank texts have the fingerprint zero and are linked like any others. Rows that
    repeat a doc_id each have a fingerprint of their own. A row without a doc_id is
    linked too, but never names a component; one whose component has no doc_id at all gets
    none. An empty table gives an empty result, and only doc_id and text are read.
    """
    prints = materialize(fingerprints(docs))
    texts = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("least")))
    labels = connected(similar_links(texts)).withColumnRenamed("node", "print")
    smallest = labels.join(texts, "print").groupBy("class").agg(F.min("least").alias("reached"))
    reached = labels.join(smallest, "class").select("print", "reached")
    named = texts.join(reached, "print", "left").select("print", F.coalesce("reached", "least").alias("component_id"))
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return components(read(spark, folder, "documents"))
