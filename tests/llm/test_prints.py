"""Fingerprints, BK-trees and components against plain versions."""

import numpy as np
import xxhash
from corpora import documents, odd_texts, prose

from fulgur.llm import similar_prints


def plain_print(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest doc_id that each of some (doc_id, fingerprint) pairs reaches."""
    label = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (k, _), x in zip(prints, label):
        if k is not None:
            least[x] = min(k, least.get(x, k))
    return [least.get(x) for x in label]


def test_components_match_all_pairs(spark):
    texts = odd_texts()
    for k in range(40):  # long texts with a few words changed, so that few bits turn
        words = prose(k % 8, 600).split()
        words[k * 7] = "other"
        texts.append((100 + k, " ".join(words)))
    got = similar_prints.components(documents(spark, texts)).toPandas()
    prints = [(k, plain_print(t)) for k, t in texts]
    want = sorted((-1 if k is None else k, f"{p:016x}", c) for (k, p), c in zip(prints, plain_components(prints)))
    assert sorted((int(k), p, int(c)) for k, p, c in got.fillna(-1).itertuples(index=False)) == want
    assert len({c for k, _, c in want if k >= 100}) < 40


def test_trees_find_all_within_the_radius():
    draw = np.random.default_rng(2)
    centre, noise = draw.integers(0, 1 << 63, 3).astype(np.uint64), draw.integers(0, 64, (300, 3)).astype(np.uint64)
    prints = [np.unique(c ^ np.bitwise_or.reduce(np.uint64(1) << noise, axis=1)) for c in centre]
    first = np.cumsum([0, *map(len, prints)])
    every, group = np.concatenate(prints), np.repeat([0, 1, 2], [len(p) for p in prints])
    for radius in (0, 2, 5):
        found = {(int(a), int(b)) for x in similar_prints.Trees(every, first).near(np.arange(len(every)), radius) for a, b in zip(*x)}
        near = np.bitwise_count(every[:, None] ^ every) <= radius
        assert found == set(zip(*(x.tolist() for x in np.nonzero(near & (group[:, None] == group)))))


def test_large_shards_are_linked_without_trees(spark, monkeypatch):
    draw = np.random.default_rng(4)
    prints = [int(x) for x in np.unique(draw.integers(0, 1 << 12, 400) * 3 + (5 << 50))]
    table = spark.createDataFrame([(p,) for p in prints], "print bigint")
    want = plain_components([(p, p) for p in prints])
    for most in (1 << 14, 8):
        monkeypatch.setattr(similar_prints, "TREE", most)
        found = {r.node: r["class"] for r in similar_prints.connected(similar_prints.similar_links(table)).collect()}
        assert [found.get(p, p) for p in prints] == want


def test_no_documents(spark):
    assert similar_prints.components(documents(spark, [(1, "a")]).filter("doc_id > 1")).count() == 0
