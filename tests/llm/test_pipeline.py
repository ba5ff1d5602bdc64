"""The stages of the corpus pipeline over a small folder of tables."""

import os

import pytest
from corpora import documents, odd_texts, prose

from fulgur.llm import packing, quality

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_documents_go_through_all_stages(spark, tmp_path):
    """Junk, copies, near copies and shared passages go; every word that is left is packed."""
    good = [(k, f"{prose(k, 150)}") for k in range(60)]
    near = good[5][1].replace(good[5][1].split()[40], "other")
    texts = good + [(100, good[3][1]), (101, good[4][1].upper()), (102, near), (103, f"{prose(103, 80)} {prose(7, 150)[:500]}")]
    junk = [(200 + k, "!!! $$$ 0 0 0 " * (30 + k)) for k in range(60)]
    docs = documents(spark, texts + junk, extra=False).selectExpr("doc_id", "text", "'en' lang", "concat('s', doc_id % 3) source", "length(text) n_chars")
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k < 200), 0) for k, _ in texts + junk], "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(pieces.doc_id)
    assert not kept & {k for k, _ in junk}
    # The larger doc_id of exact copies stays, and the smaller one of near copies.
    assert {3, 4, 102} & kept == set() and {100, 101, 5} <= kept and len(kept & {k for k, _ in good}) == 58
    own = pieces[pieces.doc_id == 103]
    assert own.doc_tokens.max() < pieces[pieces.doc_id == 100].doc_tokens.max()
    assert pieces.length.sum() == pieces[pieces.start == 0].doc_tokens.sum()


def test_single_stages_keep_odd_rows_defined(spark, tmp_path):
    odd = documents(spark, odd_texts())
    spark.createDataFrame([(4, 1, 0), (2, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = quality.drop_poor(spark, odd, str(tmp_path))
    assert kept.columns == odd.columns and kept.count() <= len(odd_texts())
    packed = packing.pack_stage(spark, odd, str(tmp_path)).toPandas()
    assert packed[packed.start == 0].doc_id.isna().sum() == 2 and (packed[packed.start == 0].shape[0]) == len(odd_texts())
    none = odd.filter("doc_id > 1000")
    assert packing.pack_stage(spark, none, "").count() == 0 and quality.drop_poor(spark, none, str(tmp_path)).count() == 0
