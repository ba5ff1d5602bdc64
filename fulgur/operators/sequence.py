"""Ordered per-site sequences without one task per site.

Most strike features look along each site's strikes in time order: trailing
windows of up to an hour, the previous row, the latest earlier row of a kind,
the next later row of a kind. A plain ``Window.partitionBy('airport')`` would
put every strike of a site in one task, and one site may hold a large share of
all rows. Instead rows are cut into (site, time bucket) partitions:

* Bounded look-back (trailing frames, the previous row within an hour) is
  served by a *halo*: each row is also copied into the following buckets whose
  start lies less than ``halo_seconds`` after it. Halo copies are only read by
  windows and are dropped afterwards.
* Unbounded look-back or look-ahead (the latest earlier row of a kind, the next
  later one, running counts) is served by *carries*: a per-bucket summary, one
  row per (site, bucket) and therefore bounded by the time span rather than
  the data volume, is scanned in bucket order and joined back.

Order within a site is ``(date, lightning_id)``. Trailing frames follow the
rule of a time-based rolling window that stops at the current row: of several
strikes with one timestamp, earlier ones do not see later ones. This is
expressed with one long sort key, ``micros * slots + tie``, where ``micros``
counts from the start of the partition and ``tie`` is the position of the row
among rows sharing its timestamp. A partition of six hours has room for over a
hundred million rows at one instant.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000

TS = "_ts"          # event time in microseconds
BUCKET = "_bucket"  # time bucket index
HALO = "_halo"      # true on copies that only serve as look-back context
KEY = "_key"        # total-order sort key


@dataclass(frozen=True)
class Sequence:
    """How to cut an ordered per-group sequence into parallel partitions."""

    group: tuple = ("airport",)
    bucket_seconds: int = 6 * 3600
    halo_seconds: int = 0
    time_col: str = "date"
    tie_col: str = "lightning_id"
    extra_order: tuple = field(default_factory=tuple)

    @property
    def slots(self) -> int:
        """Sort-key slots per microsecond, as many as a long has room for. Half of them may hold
        tied rows; the other half keeps a frame bound strictly between two timestamps."""
        span = (self.bucket_seconds + self.halo_seconds + 1) * MICROS
        return 1 << (62 - int(span).bit_length())

    @property
    def parts(self) -> list:
        return list(self.group) + [BUCKET]

    def window(self):
        """Rows of the same partition in total order."""
        return Window.partitionBy(*self.parts).orderBy(KEY)

    def window_desc(self):
        return Window.partitionBy(*self.parts).orderBy(F.col(KEY).desc())

    def before(self):
        """All earlier rows of the partition (halo included), current excluded."""
        return self.window().rowsBetween(Window.unboundedPreceding, -1)

    def upto(self):
        return self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def after(self, include_current: bool = False):
        """All later rows, scanned backwards so the frame stays incremental."""
        end = Window.currentRow if include_current else -1
        return self.window_desc().rowsBetween(Window.unboundedPreceding, end)

    def trailing(self, seconds: float):
        """Rows with time in (t - seconds, t] that are not after this row."""
        span = int(seconds * MICROS) * self.slots - self.slots // 2
        return self.window().rangeBetween(-span, 0)


def in_buckets(df: DataFrame, seq: Sequence) -> DataFrame:
    """Add time micros, bucket and halo copies.

    A row at time t belongs to bucket ``t div B`` and is copied as halo into
    every later bucket b with ``b * B - halo <= t``.
    """
    bucket_us = seq.bucket_seconds * MICROS
    halo_us = seq.halo_seconds * MICROS
    out = df.withColumn(TS, F.unix_micros(F.col(seq.time_col)))
    own = F.floor(F.col(TS) / F.lit(bucket_us)).cast("long")
    if halo_us > 0:
        last = F.floor((F.col(TS) + F.lit(halo_us)) / F.lit(bucket_us)).cast("long")
        out = out.withColumn(BUCKET, F.explode(F.sequence(own, last)))
        return out.withColumn(HALO, F.col(BUCKET) != own)
    return out.withColumn(BUCKET, own).withColumn(HALO, F.lit(False))


def expand(df: DataFrame, seq: Sequence) -> DataFrame:
    """The rows ``in_buckets``, with their total-order key."""
    out = in_buckets(df, seq)
    w_full = Window.partitionBy(*seq.parts).orderBy(TS, seq.tie_col, *seq.extra_order)
    w_time = Window.partitionBy(*seq.parts).orderBy(TS)
    tie = F.row_number().over(w_full) - F.rank().over(w_time)
    since = F.col(TS) - (F.col(BUCKET) * seq.bucket_seconds - int(seq.halo_seconds)) * MICROS
    return out.withColumn(KEY, since * F.lit(seq.slots) + tie)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop halo copies."""
    return df.filter(~F.col(HALO))


def bucket_carry(base: DataFrame, seq: Sequence, prev_max: dict | None = None,
                 next_min: dict | None = None, prev_sum: dict | None = None) -> DataFrame:
    """Per (group, bucket): values carried in from other buckets.

    ``prev_max[name]`` is a per-row expression; the result column ``name`` is
    its maximum over all rows of earlier buckets. ``next_min`` gives the
    minimum over later buckets and ``prev_sum`` the sum over earlier buckets.
    ``base`` must hold each row once (no halo copies). The summary holds one
    row per non-empty (group, bucket), so the group-wide scan below is bounded
    by the time span, not by the number of strikes.
    """
    prev_max = prev_max or {}
    next_min = next_min or {}
    prev_sum = prev_sum or {}
    aggs = ([F.max(e).alias(f"_pm_{n}") for n, e in prev_max.items()]
            + [F.min(e).alias(f"_nm_{n}") for n, e in next_min.items()]
            + [F.sum(e).alias(f"_ps_{n}") for n, e in prev_sum.items()])
    summary = base.groupBy(*seq.parts).agg(*aggs)
    w_prev = (Window.partitionBy(*seq.group).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    w_next = (Window.partitionBy(*seq.group).orderBy(F.col(BUCKET).desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    cols = ([F.max(f"_pm_{n}").over(w_prev).alias(n) for n in prev_max]
            + [F.min(f"_nm_{n}").over(w_next).alias(n) for n in next_min]
            + [F.coalesce(F.sum(f"_ps_{n}").over(w_prev), F.lit(0)).alias(n)
               for n in prev_sum])
    return summary.select(*seq.parts, *cols)


def join_carry(rows: DataFrame, carry: DataFrame, seq: Sequence) -> DataFrame:
    return rows.join(carry, on=seq.parts, how="left")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds between two microsecond instants, as double."""
    return (later - earlier) / F.lit(float(MICROS))


def prev_time_of(seq: Sequence, cond: Column, name: str, carried: str) -> Column:
    """Time (micros) of the latest earlier row matching ``cond``.

    Looks in the partition first (halo included) and falls back to the value
    carried from earlier buckets in column ``carried``.
    """
    local = F.max(F.when(cond, F.col(TS))).over(seq.before())
    return F.coalesce(local, F.col(carried)).alias(name)
