"""Packing and the token store: every id is found again where the result says."""

import os
import zlib

import numpy as np
import pytest
from corpora import documents, odd_texts, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fulgur.llm import packing, token_store
from fulgur.llm.tokens import WordEncoder, tokenizer_file


def plain_ids(name, text):
    tool = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tool.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_tokenizers_own_ids(name):
    texts = [t or "" for _, t in odd_texts() if len(t or "") < 10_000] + [
        "Don't stop. It's 12,5% of <|endoftext|> and <|startoftext|>!", "A.B. c.!, (d) e's f g", "İstanbul ÉCOLE ß.", "1.2. x_y. é."]
    tool = WordEncoder(tokenizer_file(name))
    for text, ids in zip(texts, tool.encode(texts, 2)):
        assert np.frombuffer(ids, tool.dtype).tolist() == [*plain_ids(name, text), 2], text


@pytest.mark.parametrize("targets", [None, {"src0": 0.7, "src1": 0.3}])
def test_packed_pieces_cover_each_id_once(spark, targets):
    texts = [t for t in odd_texts() if t[0] is not None and t[0] not in (9, 10)] + [(20 + k, prose(k, 300)) for k in range(30)]
    pieces = packing.pack(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), 2, 512, targets).toPandas()
    for doc_id, text in texts:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*plain_ids("word_bpe_49k.json", text), 2]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    filled = []
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]]
        filled.append(rows.length.sum())
    assert set(filled[:-1]) == {512} and 0 < filled[-1] <= 512


def test_windows_keep_the_target_mixture(spark):
    docs = documents(spark, [(k, prose(k, 400)) for k in range(60) if k != 1])  # document 1 has no source
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 2, 1024, {"src0": 0.5, "src1": 0.25, "src2": 0.25}).toPandas()
    share = pieces[pieces.source == "src0"].groupby("sequence_id").length.sum()
    assert abs(share.iloc[:10] - 1024 * 0.5).max() <= 1


def test_small_sources_alternate(spark):
    docs = documents(spark, [(k, prose(k, 40)) for k in range(1000)]).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 100))
    pieces = packing.pack(docs.coalesce(1), tokenizer_file("word_bpe_49k.json"), 2).toPandas()
    ends = pieces.groupby("sequence_id").agg(ids=("length", "sum"), sources=("source", "nunique"))
    whole = ends[ends.ids == 4096]
    assert len(whole) >= 5 and whole.sources.min() >= 25 and ends.ids.sum() == pieces[pieces.start == 0].doc_tokens.sum()


def test_stored_ids_come_back(spark, tmp_path):
    texts = [t for t in odd_texts() if t[0] not in (None, 9, 10)]
    path = str(tmp_path / "ids")
    token_store.write_ids(documents(spark, texts), path, tokenizer_file("byte_bpe_50k.json"), 2)
    rows, start = token_store.read_ids(spark, path).orderBy("start").toPandas(), 0
    assert rows.doc_id.tolist() == sorted(k for k, _ in texts)
    for row, (_, text) in zip(rows.itertuples(), sorted(texts)):
        want = np.array([*plain_ids("byte_bpe_50k.json", text), 2], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_any_single_id_can_be_read():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 65_535, 65_536, 2**31], 3_000).astype(np.uint32)
    stored = token_store.AddressableIds(*token_store.AddressableIds.pack(ids))
    assert [stored[k] for k in range(len(ids))] == ids.tolist() and stored.all().tolist() == ids.tolist()


def test_no_documents(spark, tmp_path):
    none = documents(spark, [(1, "a")]).filter("doc_id > 1")
    assert packing.pack(none, tokenizer_file("word_bpe_49k.json"), 2).count() == 0
    token_store.write_ids(none, str(tmp_path / "ids"), tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_store.read_ids(spark, str(tmp_path / "ids")).count() == 0
