"""Turns raw documents into packed training sequences.

Poor documents go first, then exact copies, near copies and passages that repeat
across documents; what is left is packed. Every stage is written as Parquet and read
again by the next, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fulgur.llm import exact_copies, near_copies, packing, passages, quality
from fulgur.llm.tables import read
from fulgur.session import work_path

#: Each function takes (spark, docs, folder) and returns a table; all but the last keep the columns of documents.
STAGES = [
    ("quality", quality.drop_poor),
    ("exact copies", exact_copies.drop_copies),
    ("near copies", near_copies.keep_one_of_each),
    ("repeated passages", passages.cut_repeats),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder: the packed pieces of those that stay."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
