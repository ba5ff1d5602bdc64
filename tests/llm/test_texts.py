"""Segmentations, fingerprints, quality, licences and address filters."""

import hashlib

import numpy as np
from corpora import documents, odd_texts, prose
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from fulgur.llm import fingerprints, quality, segmentations, url_filter
from fulgur.llm.tokens import tokenizer_file


def vocabulary(path):
    """Ids of all ordinary pieces in a vocabulary file."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return {p.piece: k for k, p in enumerate(model.pieces) if p.type == 1}


def every_segmentation(lattice, known, text):
    word, found = segmentations.SPACE + text.replace(" ", segmentations.SPACE), []

    def walk(at, score):
        if at == len(word):
            found.append(score)
        ends = [e for e in range(at + 1, len(word) + 1) if word[at:e] in known]
        for end in ends:
            walk(end, score + lattice.scores[known[word[at:end]]])
        if at < len(word) and at + 1 not in ends:
            walk(at + 1, score + lattice.odd)

    walk(0, 0.0)
    return sorted(found, reverse=True)


def test_best_segmentations_match_all_segmentations(spark):
    path, draw = tokenizer_file("piece_bpe_32k.model"), np.random.default_rng(4)
    texts = ["", " ", "a", "the nation", "é中☃ x", "a    the", "     if x:\n        y  ", " " * 12] + ["".join(draw.choice(list("thean  ion☃\n"), 9)) for _ in range(40)]
    lattice, known = segmentations.Lattice(path), vocabulary(path)
    rows = segmentations.decoded(segmentations.best_segmentations(documents(spark, texts), path, 4), path).toPandas()
    for k, text in enumerate(texts):
        own = rows[rows.doc_id == k].sort_values("rank")
        assert np.allclose(own.score, every_segmentation(lattice, known, text)[:4])
        assert set(own.text) == {text} and own.ids.nunique() == len(own)


def test_runs_of_spaces_take_few_pieces(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, ["x" + " " * 15 + "\n", "a" + " " * 100 + "b"])
    rows = segmentations.decoded(segmentations.best_segmentations(docs, path), path).toPandas()
    # ▁x, 14 + 1 spaces or the like, and the line break; ▁a, six times 16 and 3 spaces, and ▁b.
    assert (rows[rows["rank"] == 0].set_index("doc_id").ids.str.len() // 2).to_dict() == {0: 4, 1: 9}
    assert (rows.groupby("doc_id").ids.nunique() == 3).all() and set(rows.text) == {"x" + " " * 15 + "\n", "a" + " " * 100 + "b"}


def test_segmentations_of_odd_texts_decode_to_them(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, odd_texts())
    rows = segmentations.decoded(segmentations.best_segmentations(docs, path), path).filter("rank = 0").collect()
    assert sorted(r.text for r in rows) == sorted((t or "").replace("▁", " ") for _, t in odd_texts())


def test_fingerprints_follow_edits(spark):
    texts = [(k, t) for k, t in odd_texts() if k not in (None, 9, 10)]
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for place, (k, text) in enumerate(texts):
        text, after = text or "", texts[(place + 1) % len(texts)][1] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert rows[k].n_chars == len(text) and rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[k].fingerprint == rows[k].edited_fingerprint) == (text == edited)
        assert (rows[k].near_edited == 1.0 and not rows[k].edited_at) if text == edited else rows[k].near_edited < 1
    assert rows[4].fingerprint == rows[5].fingerprint and 0.6 < rows[5].near_edited < 0.9
    assert len({rows[k].fingerprint for k, _ in texts}) == len({t or "" for _, t in texts})


def test_fingerprints_locate_an_edit(spark):
    lines = [f"line {k} holds some words" for k in range(40)]
    other = [*lines[:21], "something else", *lines[22:]]
    row = spark.createDataFrame([("\n".join(lines), "\n".join(other))], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    assert row.select(fingerprints.edited_paragraphs(F.col("a"), F.col("b"))).first()[0] == [21]


def test_an_inserted_line_is_one_edit(spark):
    lines = [f"line {k} holds some words" for k in range(200)]
    pairs = [(at, "\n".join([*lines[:at], "a line that is new", *lines[at:], ""]), "\n".join([*lines, ""])) for at in (0, 1, 77, 200)]
    rows = spark.createDataFrame(pairs, "at int, a string, b string").select(
        "at", fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    rows = rows.select("*", fingerprints.edited_paragraphs(F.col("a"), F.col("b")).alias("new"),
                       fingerprints.edited_paragraphs(F.col("b"), F.col("a")).alias("lost")).collect()
    for row in rows:
        assert row.new == [row.at] and row.lost == []
        ours, theirs = ({x[k:k + 16] for k in range(0, len(x), 16)} for x in (r.split(":")[1] for r in (row.a, row.b)))
        assert len(ours - theirs) <= 2 and len(theirs) > 5


def test_a_tree_matches_plain_hashing(spark):
    texts = [[f"text {n} line {k}\n" for k in range(n)] for n in (1, 2, 15, 40, 99)]
    rows = spark.createDataFrame([(n, "".join(lines)) for n, lines in enumerate(texts)], "n int, t string")
    for n, found in rows.select("n", fingerprints.fingerprint(F.col("t"))).collect():
        digests, sections, own = [hashlib.md5(x.encode()).hexdigest() for x in texts[n]], [], ""
        for k, digest in enumerate(digests, 1):
            own += digest
            if digest[0] == "0" or k == len(digests):
                sections.append(hashlib.md5(own.encode()).hexdigest())
                own = ""
        assert found == ":".join([hashlib.sha256("".join(sections).encode()).hexdigest(), "".join(x[:16] for x in sections),
                                  "".join(x[:8] for x in digests)])


def test_next_rows_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 10)
    ids = [k * k for k in range(100)]
    rows = fingerprints.with_next(spark.createDataFrame([(k,) for k in ids], "doc_id long"), ["doc_id"]).collect()
    assert {r.doc_id: r.next.doc_id for r in rows} == dict(zip(ids, [*ids[1:], 0]))


def test_quality_is_learnt_from_other_documents(spark):
    """Ordinary prose against shouted and repeated words, made up for the test."""
    texts = [(k, prose(k, 80) if k % 2 else " ".join([f"{w.upper()}!!" for w in prose(k, 40).split()])) for k in range(600)]
    docs, labels = documents(spark, texts), spark.createDataFrame([(k, k % 2) for k in range(600)], "doc_id long, quality int")
    rows = quality.score_documents(docs, labels).toPandas()
    held = rows[rows.held_out]
    assert len(held) > 150 and (held.predicted == held.doc_id % 2).mean() > 0.97 and rows.score.between(0, 1).all()
    odd = quality.score_documents(documents(spark, odd_texts()), labels).toPandas()
    assert len(odd) == len(odd_texts()) and odd.score.notna().all()


def test_addresses_are_judged_by_rule_or_model(spark):
    fixed = [(None, "", "", None), ("no scheme", "", "", None), ("http://Example.COM/en/1?x#y", "example.com", "/en/1", "example.com/en/"),
             ("https://a.www.example.com/en/2", "a.www.example.com", "/en/2", "www.example.com/en/"), ("http://x.com", "x.com", "", None),
             ("ftp://b.net/es/", "b.net", "/es/", "net/es/"), ("http://notcom/a", "notcom", "/a", None), ("http://x.com/en/", "x.com", "/en/", "com/")]
    more = [(f"http://h{k}.{'com/ok' if k % 2 else 'net/fr'}/{k}",) for k in range(300)]
    pages = spark.createDataFrame([(k, r[0]) for k, r in enumerate([*fixed, *more])], "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert len(rows) == 308 and {r.verdict for r in rows.values()} == {"allow", "block"}
    for k, (_, host, path, rule) in enumerate(fixed):
        assert (rows[k].host, rows[k].path, rows[k].rule) == (host, path, rule)
    assert rows[2].verdict == "block" and rows[3].verdict == "allow"


def test_blocked_shares_count_all_labelled_addresses(spark, monkeypatch):
    """A path part with 200 blocked addresses among 4,000, of which only 1,000 are sampled for the trees."""
    monkeypatch.setattr(url_filter, "FIT_ROWS", 1000)
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "com", "/spam/")]
    urls = [f"http://h.com/{'spam' if k % 20 == 0 else 'fine'}/{k:04}" for k in range(4000)]
    urls += [f"http://h.org/{first}/{k:04}" for first in ("spam", "fine") for k in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge(pages, rules).filter("rule is null").collect()
    assert len(rows) == 40 and all((r.verdict == "block") == r.path.startswith("/spam/") for r in rows)
