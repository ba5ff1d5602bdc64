"""The fixed-hold alert rule: every ground strike within 20 km holds the alert.

Each cloud-to-ground strike within the outer radius (CG20) opens or prolongs
an alert lasting ``hold`` seconds. A strike of any kind is flagged when the
latest CG20 in an earlier row of its site lies at most ``hold`` seconds
before it. Emitted segments are ``[date, date + hold]``; a CG20 at the same
instant as the previous one emits nothing. Because all segments have the same
length and are emitted in time order, the merged alerts are the islands of
CG20 rows whose gaps do not exceed ``hold``: an island starts at a CG20 more
than ``hold`` after the previous one, and ends ``hold`` after its last CG20.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.operators.sequence import (
    BUCKET, HALO, KEY, MICROS, TS, Sequence, bucket_carry, expand, join_carry, own_rows,
    prev_time_of,
)

HOLD_SECONDS = 1800
OUTER_KM = 20.0
INNER_KM = 3.0


def cg_within(radius_km: float = OUTER_KM) -> Column:
    """Cloud-to-ground strike within ``radius_km`` (inclusive)."""
    return (~F.col("icloud")) & (F.col("dist") <= F.lit(radius_km))


def fixed_hold_rows(strikes: DataFrame, hold: int = HOLD_SECONDS,
                    seq: Sequence = Sequence()) -> DataFrame:
    """Strike rows with the rule's per-row state.

    Adds ``cg20`` (bool), ``prev_cg20`` (timestamp of the latest CG20 in an
    earlier row), ``alerte_base`` (0/1 flag), ``emits`` (the row emits a
    segment) and ``alert_start`` / ``alert_end`` of the merged alert holding a
    CG20 row (null on other rows).
    """
    hold_us = hold * MICROS
    x = expand(strikes.withColumn("cg20", cg_within()), seq)
    carry = bucket_carry(own_rows(x), seq,
                         prev_max={"_c_prev": F.when(F.col("cg20"), F.col(TS))})
    x = join_carry(x, carry, seq)
    x = x.withColumn("_prev", prev_time_of(seq, F.col("cg20"), "_prev", "_c_prev"))
    starts = F.col("cg20") & (F.col("_prev").isNull()
                              | ((F.col(TS) - F.col("_prev")) > F.lit(hold_us)))
    x = x.withColumn("_island_start", starts)
    island_carry = bucket_carry(own_rows(x), seq, prev_max={
        "_c_island": F.when(F.col("_island_start"), F.col(TS))})
    x = join_carry(x, island_carry, seq)
    island = F.coalesce(F.max(F.when(F.col("_island_start"), F.col(TS))).over(seq.upto()),
                        F.col("_c_island"))
    x = x.withColumn("_island", F.when(F.col("cg20"), island))
    flagged = F.col("_prev").isNotNull() & ((F.col(TS) - F.col("_prev")) <= F.lit(hold_us))
    out = own_rows(x).select(
        *[c for c in strikes.columns],
        F.col("cg20"),
        F.timestamp_micros(F.col("_prev")).alias("prev_cg20"),
        flagged.cast("int").alias("alerte_base"),
        (F.col("cg20") & (F.col("_prev").isNull() | (F.col("_prev") != F.col(TS)))).alias("emits"),
        F.timestamp_micros(F.col("_island")).alias("alert_start"),
    )
    return out


def fixed_hold_intervals(rows: DataFrame, hold: int = HOLD_SECONDS) -> DataFrame:
    """Merged alerts from ``fixed_hold_rows``: one row per (airport, alert_start).

    ``n_segments`` counts the emitted segments merged into the alert and
    ``n_cg20`` the CG20 rows it holds.
    """
    return (rows.filter(F.col("cg20"))
            .groupBy("airport", "alert_start")
            .agg(F.max("date").alias("_last"),
                 F.count_if(F.col("emits")).alias("n_segments"),
                 F.count(F.lit(1)).alias("n_cg20"))
            .select("airport", "alert_start",
                    (F.col("_last") + F.expr(f"INTERVAL {hold} SECONDS")).alias("alert_end"),
                    "n_segments", "n_cg20"))


def fixed_hold_segments(rows: DataFrame, hold: int = HOLD_SECONDS) -> DataFrame:
    """Typed, unmerged segments: ``CG20`` when the emitting row was not under
    alert, ``prolongation`` when it was."""
    return (rows.filter(F.col("emits"))
            .select("airport", F.col("date").alias("alert_start"),
                    (F.col("date") + F.expr(f"INTERVAL {hold} SECONDS")).alias("alert_end"),
                    F.when(F.col("alerte_base") == 1, F.lit("prolongation"))
                    .otherwise(F.lit("CG20")).alias("type")))


def attach_cg20_islands(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Give every row the fixed-hold alert holding it (null when none).

    Rows lie in an alert when ``alert_start <= date <= alert_end``. The islands
    of one site are disjoint, so each row has at most one.
    """
    from fulgur.operators.intervals import attach_intervals
    return attach_intervals(rows.drop("alert_start"),
                            intervals.select("airport", "alert_start", "alert_end"))


__all__ = ["HOLD_SECONDS", "OUTER_KM", "INNER_KM", "cg_within", "fixed_hold_rows",
           "fixed_hold_intervals", "fixed_hold_segments", "attach_cg20_islands",
           "BUCKET", "HALO", "KEY"]
