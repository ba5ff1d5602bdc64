"""The best documents for each of many queries, by the Best Position Algorithm.

Documents are dealt to shards. A shard holds, for each term that a query asks for, an
impact list: its documents from the highest share of a score to the lowest. A search
reads the lists of a query side by side from the top. Every document that it meets is
looked up directly in all lists, which gives its whole score and its positions there. The
best position of a list is the last one up to which every position has been seen, by
reading or by look-up, so it often lies far beyond the last one read. No unseen document
scores more than the impacts at the best positions together. Once these are strictly
below the lowest score that still counts, the search is over.

A first, short reading of all shards finds good documents for each query. The lowest of
their scores is a floor for the whole corpus, and lets most shards stop early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulgur.llm.tables import read, whole_text
from fulgur.llm.words import pieces, utf8, words_of
from fulgur.session import materialize

#: Entries of a shard's lists, about, and queries that are answered in one pass over the documents.
ENTRIES, QUERIES = 1 << 21, 5_000
#: Positions read from each list before a search first looks whether it may stop.
FIRST_READ = 16


def _asked(items: DataFrame) -> dict[int, np.ndarray]:
    """Distinct terms of each query, as hashes; at most QUERIES of them, about."""
    asked: dict[int, list[np.ndarray]] = {}
    for batch in items.toArrow().to_batches():
        words = words_of(utf8(batch["text"]))
        for k, item in enumerate(batch["item_id"].to_pylist()):
            asked.setdefault(item, []).append(words.hashes[words.first[k]:words.first[k + 1]])
    return {item: np.unique(np.concatenate(parts)) for item, parts in asked.items()}


def shards_of(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """The places of ``terms`` (sorted hashes) in all documents, in shards.

    A shard has the doc_ids of the documents that hold a term, the sizes of these in
    terms, and its entries by term and document: ``term``, ``place`` (of the document in the
    shard) and ``times``. ``n_docs`` and ``n_terms`` count all of its documents with a term of any kind.
    """

    def packed(ids: list, sizes: list, entries: list, n_docs: int, n_terms: int) -> pa.RecordBatch:
        term, place, times = (np.concatenate([e[k] for e in entries]).astype("<u4") for k in range(3))
        order = np.argsort(term, kind="stable")
        arrays = [np.concatenate(ids), np.concatenate(sizes), term[order], place[order], times[order]]
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in arrays] + [pa.array([n_docs]), pa.array([n_terms])],
                                          ["ids", "sizes", "term", "place", "times", "n_docs", "n_terms"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, entries, held, docs_so_far, n_docs, n_terms = [], [], [], 0, 0, 0, 0
        for batch in pieces(batches):
            words = words_of(utf8(batch["text"]))
            count = np.diff(words.first)
            n_docs, n_terms = n_docs + int((count > 0).sum()), n_terms + int(count.sum())
            at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
            known = terms[at] == words.hashes
            owner = np.repeat(np.arange(len(count)), count)[known]
            pair, times = np.unique(owner << 32 | at[known], return_counts=True)
            own, place = np.unique(pair >> 32, return_inverse=True)
            ids.append(batch["doc_id"].to_numpy()[own])
            sizes.append(count[own].astype(np.int64))
            entries.append((pair & 0xFFFFFFFF, place + docs_so_far, times))
            held, docs_so_far = held + len(pair), docs_so_far + len(own)
            if held >= ENTRIES:
                yield packed(ids, sizes, entries, n_docs, n_terms)
                ids, sizes, entries, held, docs_so_far, n_docs, n_terms = [], [], [], 0, 0, 0, 0
        if ids:
            yield packed(ids, sizes, entries, n_docs, n_terms)

    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(run, "ids binary, sizes binary, term binary, place binary, times binary, n_docs bigint, n_terms bigint")


def _holders(shards: DataFrame, n: int) -> np.ndarray:
    """How many documents hold each of the ``n`` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for term in batch["term"]:
                held = np.bincount(np.frombuffer(term.as_buffer(), "<u4"), minlength=n)
                at = np.flatnonzero(held)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["term", "n"])

    rows = shards.select("term").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n, np.int64)
    out[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return out


class ImpactLists:
    """The impact lists of a shard."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, term: np.ndarray, place: np.ndarray, times: np.ndarray,
                 weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids, self.place = ids, place.astype(np.int64)
        length = 100 - 90 + 90 * sizes * n_docs // n_terms
        term, times = term.astype(np.int64), times.astype(np.int64)
        share = 1_000_000_000 * times // (1000 * times + 8 * length[self.place])
        self.impact = weights[term] * share
        self.first = np.searchsorted(term, np.arange(len(weights) + 1))
        #: Entries of each list from the highest impact down, and the position of each entry in its list.
        self.order = np.lexsort((-share, term))
        self.position = np.empty_like(self.order)
        self.position[self.order] = np.arange(len(term)) - self.first[term]
        self.keys = term << 32 | self.place

    def best(self, terms: np.ndarray, k: int, floor: int, once: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """doc_ids and scores of the ``k`` best documents that score ``floor`` at least and more than zero.

        With ``once`` only the first positions are read, and better documents may be missed.
        """
        begins, sizes = self.first[terms], self.first[terms + 1] - self.first[terms]
        terms, begins, sizes = terms[sizes > 0], begins[sizes > 0], sizes[sizes > 0]
        marks = np.zeros(int(sizes.sum()) + len(sizes), bool)  # positions seen; one after each list never is
        starts = np.cumsum(sizes + 1) - sizes - 1
        reached, step = np.zeros(len(terms), np.int64), FIRST_READ
        seen, docs, scores = np.zeros(len(self.ids), bool), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        least = max(floor, 1)
        while True:
            left = reached < sizes
            limit = self.impact[self.order[(begins + reached)[left]]].sum()
            if limit < least or not left.any():
                break
            read = [self.order[b + r:b + min(r + step, n)] for b, r, n in zip(begins.tolist(), reached.tolist(), sizes.tolist())]
            new = np.unique(self.place[np.concatenate(read)])
            new = new[~seen[new]]
            seen[new] = True
            wanted = terms[:, None] << 32 | new
            entry = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            held = self.keys[entry] == wanted
            docs.append(new)
            scores.append(np.where(held, self.impact[entry], 0).sum(axis=0))
            marks[(starts[:, None] + self.position[entry])[held]] = True
            for i, (at, r) in enumerate(zip(starts.tolist(), reached.tolist())):
                reached[i] = r + int(np.argmin(marks[at + r:at + sizes[i] + 1]))
            every = np.concatenate(scores)
            if len(every) >= k:
                least = max(least, int(np.partition(every, len(every) - k)[len(every) - k]))
            step *= 2
            if once:
                break
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        good = scores >= least
        ids, scores = self.ids[docs[good]], scores[good]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _answered(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    asked = _asked(items)
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *asked.values()]))
    schema = "item_id bigint, doc_id bigint, score bigint"
    if not len(terms):
        return _best(docs.sparkSession.createDataFrame([], schema), k)
    shards = materialize(shards_of(docs, terms))
    n_docs, n_terms = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * held + 1))) for held in _holders(shards, len(terms)).tolist()])
    wanted = {item: np.searchsorted(terms, own) for item, own in asked.items()}

    def search(floors: dict[int, int], once: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    arrays = [np.frombuffer(batch[c][row].as_buffer(), kind) for c, kind in (
                        ("ids", "<i8"), ("sizes", "<i8"), ("term", "<u4"), ("place", "<u4"), ("times", "<u4"))]
                    if not len(arrays[2]):
                        continue
                    lists, out = ImpactLists(*arrays, weights, n_docs, n_terms), []
                    for item, own in wanted.items():
                        ids, scores = lists.best(own, k, floors.get(item, 1), once)
                        out.append((np.full(len(ids), item), ids, scores))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)], ["item_id", "doc_id", "score"])

        return shards.mapInArrow(run, schema)

    near = _best(search({}, True), k).groupBy("item_id").agg(F.min("score"), F.count("*"))
    floors = {item: score for item, score, n in near.collect() if n == k}  # one row for each query of this pass
    return _best(search(floors, False), k)


def ranked(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each of ``items`` (item_id, text): item_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    A term counts more the fewer documents hold it, and the more often it comes in a
    document, short ones first. Only scores above 0 are ranked; of equal scores the
    smaller doc_id is better. Null texts have no terms. Rows without an id are left out; items
    that repeat an item_id ask for the terms of all their texts, and each row that repeats a doc_id
    is a document. An empty table gives no result. Other columns are not read.
    """
    items = items.filter("item_id is not null").select(F.col("item_id").cast("long"), whole_text().alias("text"))
    passes = max(-(-items.count() // QUERIES), 1)
    found = None
    for turn in range(passes):
        part = _answered(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn), k)
        found = part if found is None else found.unionByName(part)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that come nearest to each benchmark item."""
    return ranked(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
