"""Reading the corpus tables and running totals over their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def running_base(parts: DataFrame, amount: str, order: list[str], within: list[str] | None = None) -> DataFrame:
    """Adds ``base``: the sum of ``amount`` over the rows before, in ``order``.

    Meant for short tables with one row for each written part, not for documents.
    """
    before = Window.partitionBy(*(within or [F.lit(0)])).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum(amount).over(before), F.lit(0)).cast("long"))
