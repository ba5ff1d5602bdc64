"""The score-driven (adaptive) alert rule.

The rule walks each site's scored strikes in time order, one storm episode at
a time (episodes are separated by more than ``gap`` seconds without strikes).
Per episode it keeps ``end`` (end of the open alert, or none), ``n`` (rows in
the current segment), the latest such row and ``next_check`` (the earliest
time a new decision may be taken; first row + ``recheck`` at the start).
For each row at time t:

1. Expire: while an alert is open and t > end, extend it retroactively to
   ``last + hold`` as a ``prolongation`` when it holds at least two rows and
   the latest of them has ``p10 <= θ10`` (then ``n`` restarts at 0);
   otherwise close it and set ``next_check = t``.
2. Flag: a row arriving while an alert is open is flagged; it joins the
   segment (``n + 1``) and becomes its latest row.
3. Decide, first match wins: a CG20 with no open alert opens a ``CG20``
   segment; before ``next_check`` nothing happens; if p10, p15 and p30 are all
   above their thresholds, ``next_check = t + recheck``; else ``p3km <= θ3km``
   opens ``danger_3km`` and ``p10 <= θ10`` opens ``p10``; else
   ``next_check = t + recheck``.

Opening emits ``[t, t + hold]`` and sets ``end = next_check = t + hold`` and
``n = 1``. Nothing is emitted after an episode's last row, so an extension
needs a later row of the same episode. Because ``hold <= gap``, segments never
cross episodes, which makes episodes independent units of work.

The rule is inherently sequential inside an episode. On Spark the rows are
hash-partitioned by (site, episode), sorted inside each partition, and
streamed through ``mapInPandas``: each task holds only the state of the
episode it is walking, never a whole group in memory.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulgur.operators.fixed_hold import cg_within
from fulgur.operators.sequence import MICROS, TS, Sequence, bucket_carry, expand, join_carry, own_rows

from fulgur.session import ship_by_value

ship_by_value(sys.modules[__name__])

SEGMENT_TYPES = ["CG20", "prolongation", "danger_3km", "p10"]
CG20, PROLONGATION, DANGER_3KM, P10 = range(4)


@dataclass(frozen=True)
class AdaptiveParams:
    """Thresholds per score (p10, p15, p30, p3km) and the rule's durations."""

    theta10: float = 0.62
    theta15: float = 0.62
    theta30: float = 0.62
    theta3km: float = 0.62
    hold: int = 600
    recheck: int = 10
    gap: int = 3600

    def __post_init__(self):
        if self.hold > self.gap:
            raise ValueError("hold must not exceed the episode gap")

    @staticmethod
    def uniform(theta: float, **kw) -> "AdaptiveParams":
        return AdaptiveParams(theta, theta, theta, theta, **kw)


class RuleState:
    """State of one episode; the walk over its rows is ``step``."""

    __slots__ = ("end", "n", "last_t", "last_p10", "next_check", "started")

    def __init__(self):
        self.end = None
        self.n = 0
        self.last_t = 0
        self.last_p10 = 1.0
        self.next_check = 0
        self.started = False

    def step(self, t, cg20, p10, p15, p30, p3k, th10, th15, th30, th3, hold, recheck, emit):
        """Advance over one row; returns the 0/1 flag and calls ``emit(start, end, type)``."""
        if not self.started:
            self.started = True
            self.next_check = t + recheck
        while self.end is not None and t > self.end:
            if self.n >= 2 and self.last_p10 <= th10:
                new_end = self.last_t + hold
                emit(self.end, new_end, PROLONGATION)
                self.end = new_end
                self.next_check = new_end
                self.n = 0
            else:
                self.end = None
                self.next_check = t
        flag = 0
        if self.end is not None:
            flag = 1
            self.n += 1
            self.last_t = t
            self.last_p10 = p10
        kind = -1
        if cg20 and self.end is None:
            kind = CG20
        elif t < self.next_check:
            pass
        elif p10 > th10 and p15 > th15 and p30 > th30:
            self.next_check = t + recheck
        elif p3k <= th3:
            kind = DANGER_3KM
        elif p10 <= th10:
            kind = P10
        else:
            self.next_check = t + recheck
        if kind >= 0:
            emit(t, t + hold, kind)
            self.end = t + hold
            self.next_check = t + hold
            self.n = 1
            self.last_t = t
            self.last_p10 = p10
        return flag


RULE_INPUT = ["airport", "_episode", "lightning_id", TS, "cg20",
              "probas_10", "probas_15", "probas_30", "probas_15_3km"]

RULE_OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("airport", T.StringType()),
    T.StructField("_episode", T.LongType()),
    T.StructField("lightning_id", T.LongType()),
    T.StructField("alerte", T.IntegerType()),
    T.StructField("seg_start", T.LongType()),
    T.StructField("seg_end", T.LongType()),
    T.StructField("seg_type", T.StringType()),
])


def _walker(params: AdaptiveParams):
    th = (params.theta10, params.theta15, params.theta30, params.theta3km)
    hold = params.hold * MICROS
    recheck = params.recheck * MICROS

    def walk(batches):
        key = None
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            air = pdf["airport"].to_numpy(object)
            epi = pdf["_episode"].to_numpy(np.int64)
            lid = pdf["lightning_id"].to_numpy(np.int64)
            ts = pdf[TS].to_numpy(np.int64)
            cg = pdf["cg20"].to_numpy(bool)
            p10 = pdf["probas_10"].to_numpy(float)
            p15 = pdf["probas_15"].to_numpy(float)
            p30 = pdf["probas_30"].to_numpy(float)
            p3 = pdf["probas_15_3km"].to_numpy(float)
            flags = np.zeros(len(pdf), dtype=np.int32)
            seg_air, seg_epi, seg_s, seg_e, seg_k = [], [], [], [], []
            for i in range(len(pdf)):
                k = (air[i], int(epi[i]))
                if k != key:
                    key = k
                    state = RuleState()

                def emit(s, e, kind, _a=air[i], _e=int(epi[i])):
                    seg_air.append(_a)
                    seg_epi.append(_e)
                    seg_s.append(s)
                    seg_e.append(e)
                    seg_k.append(SEGMENT_TYPES[kind])

                flags[i] = state.step(int(ts[i]), bool(cg[i]), float(p10[i]), float(p15[i]),
                                      float(p30[i]), float(p3[i]), th[0], th[1], th[2], th[3],
                                      hold, recheck, emit)
            yield pd.DataFrame({
                "kind": "row", "airport": air, "_episode": epi, "lightning_id": lid,
                "alerte": flags, "seg_start": None, "seg_end": None, "seg_type": None})
            if seg_s:
                yield pd.DataFrame({
                    "kind": "seg", "airport": seg_air, "_episode": np.array(seg_epi, np.int64),
                    "lightning_id": None, "alerte": None,
                    "seg_start": np.array(seg_s, np.int64), "seg_end": np.array(seg_e, np.int64),
                    "seg_type": seg_k})

    return walk


def storm_episodes(df: DataFrame, gap: int = 3600, group=("airport",),
                   bucket_seconds: int = 6 * 3600) -> DataFrame:
    """Number storm episodes per group: a row more than ``gap`` seconds after
    the previous row starts a new one. Adds ``_episode`` (start time in
    micros, a stable id) and ``episode`` (1, 2, ... per group in time order).
    """
    seq = Sequence(group=tuple(group), bucket_seconds=bucket_seconds)
    x = expand(df, seq)
    carry = bucket_carry(own_rows(x), seq, prev_max={"_c_last": F.col(TS)})
    x = join_carry(x, carry, seq)
    prev = F.coalesce(F.max(TS).over(seq.before()), F.col("_c_last"))
    x = x.withColumn("_start", prev.isNull() | ((F.col(TS) - prev) > F.lit(gap * MICROS)))
    carry2 = bucket_carry(own_rows(x), seq,
                          prev_max={"_c_epi": F.when(F.col("_start"), F.col(TS))},
                          prev_sum={"_c_cnt": F.col("_start").cast("long")})
    x = join_carry(x, carry2, seq)
    epi = F.coalesce(F.max(F.when(F.col("_start"), F.col(TS))).over(seq.upto()), F.col("_c_epi"))
    num = F.sum(F.col("_start").cast("long")).over(seq.upto()) + F.col("_c_cnt")
    x = x.withColumn("_episode", epi).withColumn("episode", num.cast("int"))
    return own_rows(x).drop("_bucket", "_halo", "_key", "_c_last", "_start", "_c_epi", "_c_cnt")


def run_adaptive(scored: DataFrame, params: AdaptiveParams = AdaptiveParams(),
                 group=("airport",)) -> tuple[DataFrame, DataFrame]:
    """Apply the rule to scored strikes.

    ``scored`` holds clean strikes with four non-null probabilities. Returns
    ``(rows, segments)``: every input row with ``alerte`` (0/1) and
    ``_episode``, and one row per emitted segment (``airport``,
    ``alert_start``, ``alert_end``, ``type``, ``_episode``). The walk output is
    checkpointed once and both results are read from it.
    """
    from fulgur.session import materialize
    x = materialize(storm_episodes(scored.withColumn("cg20", cg_within()), params.gap, group))
    inp = x.select(*RULE_INPUT)
    walked = materialize(inp.repartition("airport", "_episode")
                         .sortWithinPartitions("airport", "_episode", TS, "lightning_id")
                         .mapInPandas(_walker(params), RULE_OUTPUT))
    flags = walked.filter(F.col("kind") == "row").select("airport", "lightning_id", "alerte")
    rows = x.join(flags, on=["airport", "lightning_id"], how="inner")
    segs = walked.filter(F.col("kind") == "seg").select(
        "airport", F.timestamp_micros("seg_start").alias("alert_start"),
        F.timestamp_micros("seg_end").alias("alert_end"),
        F.col("seg_type").alias("type"), "_episode")
    return rows, segs


def run_rule_local(rows, params: AdaptiveParams = AdaptiveParams()):
    """Walk one episode given as ``(t_seconds, cg20, p10, p15, p30, p3km)``
    tuples; returns flags and ``(start, end, type)`` segments in seconds.
    For small hand-checked cases and tests."""
    state = RuleState()
    segs = []
    flags = []
    for t, cg, a, b, c, d in rows:
        flags.append(state.step(t, cg, a, b, c, d, params.theta10, params.theta15, params.theta30,
                                params.theta3km, params.hold, params.recheck,
                                lambda s, e, k: segs.append((s, e, SEGMENT_TYPES[k]))))
    return flags, segs


SWEEP_OUTPUT = T.StructType([
    T.StructField("_fold", T.IntegerType()),
    T.StructField("seuil", T.DoubleType()),
    T.StructField("seg_us", T.LongType()),
    T.StructField("cg20", T.LongType()),
    T.StructField("unflagged_cg20", T.LongType()),
])


def _sweep_walker(grid: list, hold_s: int, recheck_s: int):
    hold = hold_s * MICROS
    recheck = recheck_s * MICROS

    def walk(batches):
        key = None
        states = None
        for pdf in batches:
            if pdf.empty:
                continue
            air = pdf["airport"].to_numpy(object)
            fold = pdf["_fold"].to_numpy(np.int64)
            epi = pdf["_episode"].to_numpy(np.int64)
            ts = pdf[TS].to_numpy(np.int64)
            cg = pdf["cg20"].to_numpy(bool)
            p10 = pdf["probas_10"].to_numpy(float)
            p15 = pdf["probas_15"].to_numpy(float)
            p30 = pdf["probas_30"].to_numpy(float)
            p3 = pdf["probas_15_3km"].to_numpy(float)
            # per (fold, θ) sums over this batch
            sums = {}
            seg_total = [0] * len(grid)

            def make_emit(j):
                def emit(s, e, kind):
                    seg_total[j] += e - s
                return emit

            emits = [make_emit(j) for j in range(len(grid))]
            for i in range(len(pdf)):
                k = (fold[i], air[i], epi[i])
                if k != key:
                    if key is not None:
                        _flush(sums, key[0], grid, seg_total)
                    key = k
                    states = [RuleState() for _ in grid]
                t, c = int(ts[i]), bool(cg[i])
                a, b, d, e = float(p10[i]), float(p15[i]), float(p30[i]), float(p3[i])
                f = int(fold[i])
                for j, th in enumerate(grid):
                    flag = states[j].step(t, c, a, b, d, e, th, th, th, th, hold, recheck, emits[j])
                    if c:
                        acc = sums.setdefault((f, j), [0, 0, 0])
                        acc[1] += 1
                        acc[2] += 1 - flag
            _flush(sums, key[0], grid, seg_total)
            rows = [(int(f), float(grid[j]), int(v[0]), int(v[1]), int(v[2]))
                    for (f, j), v in sums.items()]
            yield pd.DataFrame(rows, columns=["_fold", "seuil", "seg_us", "cg20", "unflagged_cg20"])

    return walk


def _flush(sums, fold, grid, seg_total):
    """Move the segment time emitted so far into the fold's sums."""
    for j in range(len(grid)):
        if seg_total[j]:
            acc = sums.setdefault((int(fold), j), [0, 0, 0])
            acc[0] += seg_total[j]
            seg_total[j] = 0


def sweep_thresholds(scored_folds: DataFrame, grid: list, hold: int = 600, recheck: int = 30,
                     gap: int = 3600) -> DataFrame:
    """Run the rule for every θ of ``grid`` (one θ for all four scores) on each
    fold separately. ``scored_folds`` carries ``_fold``; episodes are cut
    within (fold, site). Returns per (fold, θ): summed segment length (micros),
    CG20 rows and unflagged CG20 rows. Each row is read once and walked for
    every θ in the same task, so the grid never multiplies the shuffled data.
    """
    AdaptiveParams(hold=hold, gap=gap)
    x = storm_episodes(scored_folds.withColumn("cg20", cg_within()), gap, ("_fold", "airport"))
    inp = x.select("_fold", "airport", "_episode", TS, "cg20", "lightning_id",
                   "probas_10", "probas_15", "probas_30", "probas_15_3km")
    walked = (inp.repartition("_fold", "airport", "_episode")
              .sortWithinPartitions("_fold", "airport", "_episode", TS, "lightning_id")
              .mapInPandas(_sweep_walker(list(grid), hold, recheck), SWEEP_OUTPUT))
    return (walked.groupBy("_fold", "seuil")
            .agg(F.sum("seg_us").alias("seg_us"), F.sum("cg20").alias("cg20"),
                 F.sum("unflagged_cg20").alias("unflagged_cg20")))
