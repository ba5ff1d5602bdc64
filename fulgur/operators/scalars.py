"""Attaching the values of a one-row table to every row of another.

Global totals and bounds are one-row aggregates. Spark evaluates such a
table as a scalar subquery once and inlines the result as a constant, so the
large side is neither shuffled nor joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_one_row(df: DataFrame, one: DataFrame) -> DataFrame:
    """``df`` plus the columns of ``one``, which must hold exactly one row
    (a global aggregate); Spark raises an error if it holds more."""
    value = one.select(F.struct(*one.columns).alias("_one")).scalar()
    # one subquery: the struct is selected once, then unpacked
    x = df.select("*", value.alias("_one"))
    return x.select(*[F.col(c) for c in df.columns],
                    *[F.col("_one").getField(c).alias(c) for c in one.columns])
