"""Exact copies, near copies and shared passages against plain comparisons of all texts."""

import hashlib

import numpy as np
import pytest
from corpora import documents, odd_texts, prose

from fulgur.llm import classes, exact_copies, near_copies


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies_match_a_plain_grouping(spark):
    texts = [t for t in odd_texts() if t[0] is not None] + [(30, "Same É"), (31, "sAME É"), (32, "same é")]
    rows = exact_copies.find_copies(documents(spark, texts)).toPandas()
    assert len(rows) == len(texts)
    groups = {}
    for k, text in texts:
        groups.setdefault(hashlib.sha256(lowered(text).encode()).hexdigest(), []).append(k)
    for row in rows.itertuples():
        own = groups[row.text_sha256]
        assert row.doc_id in own and row.keep_id == max(own) and row.group_size == len(own)
        assert row.kept == (row.doc_id == max(own))


def test_new_texts_are_looked_up_among_known_ones(spark):
    index = exact_copies.build_index(exact_copies.digests(documents(spark, [(k, prose(k, 30)) for k in range(200)])))
    slots = index.select("shard", "slot", "slots").toPandas()
    assert len(slots) == 200 and not slots.duplicated(["shard", "slot"]).any() and (slots.slot < slots.slots).all()
    new = documents(spark, [(500, prose(7, 30)), (501, "fresh"), (502, "fresh")])
    found = {r.doc_id: (r.keep_id, r.kept) for r in exact_copies.find_copies(new, index).collect()}
    assert found == {500: (7, False), 501: (502, False), 502: (502, True)}


def test_digests_with_the_same_hash_are_told_apart(spark):
    draw = np.random.default_rng(9)
    digests = [draw.bytes(32) for _ in range(2_000)]
    shard = exact_copies._placed(spark.createDataFrame([(bytearray(d),) for d in digests], "digest binary"), 1).toPandas()
    shard.loc[1, "hash"] = shard.loc[0, "hash"]  # as two of ten billion texts may have it
    built = exact_copies.build_shard(shard)
    assert sorted(built.slot) == list(range(2_000))


def shingles(text):
    words = near_copies.words_of([(text or "").encode()]).hashes.tolist()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or {tuple(words) or (text or "").strip()}


def changed(text, places):
    words = text.split(" ")
    for k in places:
        words[k % len(words)] = f"new{k}"
    return " ".join(words)


def all_pair_classes(texts):
    """The smallest doc_id that each text is linked to, from a comparison of all pairs."""
    sets = {k: shingles(t) for k, t in texts}
    parent = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = sorted((parent[a], parent[b]), reverse=True)
                parent = {k: new if v == old else v for k, v in parent.items()}
    return parent


def test_near_copies_match_all_pairs(spark):
    """Fifty texts changed a little or a lot, a chain of small changes and odd texts."""
    base, texts = prose(50, 200), [t for t in odd_texts() if t[0] not in (None, 4, 5, 9, 10)]
    texts += [(100 + k, changed(base, range(0, k * 13, 13))) for k in range(12)]
    texts += [(200 + k, changed(prose(60 + k % 10, 150), range(k % 4))) for k in range(40)]
    rows = near_copies.near_copy_classes(documents(spark, texts)).toPandas()
    assert dict(zip(rows.doc_id, rows.class_id)) == all_pair_classes(texts)
    assert (rows.groupby("class_id").class_size.first() == rows.groupby("class_id").size()).all()


def test_a_large_group_with_many_changes(spark):
    """Copies of one text with changes at random places: many are linked, many differ a little too much."""
    draw, base = np.random.default_rng(8), prose(51, 150)
    texts = [(k, changed(base, draw.integers(0, 150, k % 9))) for k in range(250)]
    want = all_pair_classes(texts)
    assert 20 < len(set(want.values())) < 200
    rows = near_copies.near_copy_classes(documents(spark, texts)).toPandas()
    same = rows.class_id.to_numpy() == rows.doc_id.map(want).to_numpy()
    assert same.mean() >= 0.99  # one in 500 pairs with a similarity of just 0.8 shares no band


def test_near_copies_of_odd_rows(spark):
    rows = near_copies.near_copy_classes(documents(spark, odd_texts())).toPandas()
    assert len(rows) == len(odd_texts()) and rows.class_id.isna().sum() == 2
    assert rows[rows.doc_id == 5].class_id.item() == 4 and rows[rows.doc_id == 10].class_id.nunique() == 1
    kept = near_copies.keep_one_of_each(spark, documents(spark, odd_texts()), "")
    assert kept.columns == documents(spark, []).columns and 5 not in [r.doc_id for r in kept.collect()]


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    elements, a = draw.integers(0, 1 << 63, 200).astype(np.uint64), draw.uniform(0.1, 6, 200)
    b = a * draw.uniform(0.3, 1.2, 200)
    signs = near_copies.dart_signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 200), 3, 4_000)
    assert abs((signs[0] == signs[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03
    assert not signs[2].any()


def test_classes_of_links(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (130, 129)]
    found = {r.node: r["class"] for r in classes.connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 131)}
