"""Ranked search against scores of all documents."""

import math
import re
from collections import Counter

from corpora import documents, odd_texts, prose

from fulgur.llm import ranked_search


def terms_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(texts, items, k):
    docs = [(doc, Counter(terms_of(t))) for doc, t in texts if doc is not None]
    docs = [(doc, c, sum(c.values())) for doc, c in docs if c]
    n, total, out = len(docs), sum(size for _, _, size in docs), []
    held = Counter(t for _, c, _ in docs for t in c)
    for item, text in items:
        scores = []
        for doc, c, size in docs:
            m = 100 - 90 + (90 * size * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
                        for t in set(terms_of(text)) if t in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranking_matches_all_scores(spark, monkeypatch):
    texts = odd_texts() + [(100 + k, f"{prose(k % 60, 40)} {prose(k, 20 + k % 50)}") for k in range(300)]
    items = [(k, prose(k, 30)) for k in range(20)] + [(50, None), (51, "Amber!"), (52, "nothing known"), (53, " ".join(prose(k, 40) for k in range(9)))]
    want = plain_ranking(texts, items, 10)
    for entries, queries in ((1 << 21, 5_000), (500, 7)):
        monkeypatch.setattr(ranked_search, "ENTRIES", entries)
        monkeypatch.setattr(ranked_search, "QUERIES", queries)
        monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
        got = ranked_search.ranked(documents(spark, texts), documents(spark, items, extra=False).withColumnRenamed("doc_id", "item_id"))
        assert sorted(map(tuple, got.collect())) == want


def test_a_search_stops_early():
    """A document far above the others is found without reading the lists to their ends."""
    import numpy as np

    draw, n = np.random.default_rng(1), 5000
    sizes = draw.integers(50, 90, n)
    term = np.repeat(np.arange(4), n)
    place, times = np.tile(np.arange(n), 4), np.ones(4 * n, np.int64)
    times[term * n + place == 4000 + term * n] = 30
    lists = ranked_search.ImpactLists(np.arange(n), sizes, term, place, times, np.array([900, 800, 700, 600]), n, int(sizes.sum()))
    reads = []
    find = np.searchsorted
    try:
        ranked_search.np.searchsorted = lambda a, v, *rest: (reads.append(np.size(v)), find(a, v, *rest))[1]
        ids, _ = lists.best(np.arange(4), 1, 1)
    finally:
        ranked_search.np.searchsorted = find
    assert ids.tolist() == [4000] and sum(reads) < n


def test_nothing_to_search(spark):
    none = documents(spark, [(1, "a")]).filter("doc_id > 1")
    items = documents(spark, [(1, "a b")], extra=False).withColumnRenamed("doc_id", "item_id")
    assert ranked_search.ranked(none, items).count() == 0
    assert ranked_search.ranked(documents(spark, [(1, "a")]), items.filter("item_id > 1")).count() == 0
