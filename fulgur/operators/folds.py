"""Global chronological order: row numbers and equal-size folds without one task.

A global ``row_number`` over the whole table runs in one task. Here rows are
cut into time buckets; each bucket counts its rows, a scan over the bucket
counts (one row per non-empty bucket, bounded by the time span) gives each
bucket its offset, and rows are numbered inside their bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.operators.scalars import with_one_row
from fulgur.operators.sequence import BUCKET, HALO, KEY, TS, Sequence, bucket_carry, expand, join_carry


def global_row_number(df: DataFrame, time_col: str = "date", tie_cols=("airport", "lightning_id"),
                      bucket_seconds: int = 3600) -> DataFrame:
    """Add ``_rn``: 0-based position in the order (time, *tie_cols)."""
    seq = Sequence(group=(), bucket_seconds=bucket_seconds, time_col=time_col,
                   tie_col=tie_cols[0], extra_order=tuple(tie_cols[1:]))
    x = expand(df, seq)
    carry = bucket_carry(x, seq, prev_sum={"_offset": F.lit(1)})
    x = join_carry(x, carry, seq)
    local = F.row_number().over(seq.window()) - 1
    return x.withColumn("_rn", local + F.col("_offset")).drop(BUCKET, HALO, KEY, TS, "_offset")


def time_folds(df: DataFrame, k: int = 5, **kw) -> DataFrame:
    """Cut rows in global time order into ``k`` consecutive folds: folds 1..k-1
    hold ``n div k`` rows each and fold k the rest. Adds ``fold`` (int)."""
    x = global_row_number(df, **kw)
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    x = with_one_row(x, total)
    size = F.floor(F.col("_n") / F.lit(k))
    fold = F.when(size == 0, F.lit(k)).otherwise(
        F.least(F.floor(F.col("_rn") / size) + 1, F.lit(k)))
    return x.withColumn("fold", fold.cast("int")).drop("_rn", "_n")
