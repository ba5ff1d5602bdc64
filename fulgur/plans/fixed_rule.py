"""Jobs of the fixed 30-minute ground-strike rule over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.operators.fixed_hold import fixed_hold_intervals as merge_fixed
from fulgur.operators.fixed_hold import fixed_hold_rows
from fulgur.operators.intervals import interval_minutes
from fulgur.operators.scorecard import alert_seconds, scorecard_counts, with_ratios
from fulgur.sources.strikes import load_clean_strikes


def fixed_hold_scorecard_of(strikes: DataFrame) -> DataFrame:
    """Per site with any CG20: totals, covered, missed, alerts, false alerts,
    POD / FAR / CSI and seconds under alert for the fixed rule."""
    rows = fixed_hold_rows(strikes)
    intervals = merge_fixed(rows)
    counts = with_ratios(scorecard_counts(rows, intervals, "alerte_base", ["airport"]))
    return (counts.filter(F.col("cg20_total") > 0)
            .select("airport", "cg20_total", "covered", "missed", "alerts", "false_alerts",
                    "pod", "far", "csi", alert_seconds().alias("alert_seconds")))


def fixed_hold_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the fixed rule kept each site under alert, and what it caught."""
    return fixed_hold_scorecard_of(load_clean_strikes(spark, data_dir))


def fixed_hold_intervals_of(strikes: DataFrame) -> DataFrame:
    iv = merge_fixed(fixed_hold_rows(strikes))
    return iv.select("airport", "alert_start", "alert_end", "n_segments", "n_cg20",
                     interval_minutes().alias("minutes"))


def fixed_hold_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged alert intervals of the fixed rule, per site."""
    return fixed_hold_intervals_of(load_clean_strikes(spark, data_dir))


def fixed_hold_false_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-rule alerts that caught nothing: merged intervals raised by one
    ground strike within 20 km that no other followed within the hold. These
    are the false alerts the scorecard counts, listed for review."""
    iv = fixed_hold_intervals_of(load_clean_strikes(spark, data_dir))
    return iv.filter(F.col("n_cg20") == 1).select("airport", "alert_start", "alert_end",
                                                  "minutes")


# Fixed-rule alerts stated as islands of CG20 rows (DuckDB SQL over a
# ``strikes`` view): an island starts at a CG20 more than 1800 s after the
# previous CG20 of its site and ends 1800 s after its last one.
FIXED_HOLD_ISLANDS_SQL = """
WITH clean AS ({clean}),
cg AS (SELECT airport, lightning_id, date, epoch_us(date) AS ts FROM clean
       WHERE NOT icloud AND dist <= 20),
prev AS (SELECT *, lag(ts) OVER (PARTITION BY airport ORDER BY ts, lightning_id) AS p FROM cg),
isl AS (SELECT *, sum(CASE WHEN p IS NULL OR ts - p > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY airport ORDER BY ts, lightning_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM prev)
SELECT airport, min(ts) AS s, max(ts) + 1800000000 AS e, count(*) AS n,
       sum(CASE WHEN p IS NULL OR p <> ts THEN 1 ELSE 0 END) AS nseg
FROM isl GROUP BY airport, g
"""

FIXED_HOLD_SCORECARD_SQL = """
WITH iv AS ({islands})
SELECT airport, CAST(sum(n) AS BIGINT) AS cg20_total, CAST(sum(n) - count(*) AS BIGINT) AS covered,
       CAST(count(*) AS BIGINT) AS missed, CAST(count(*) AS BIGINT) AS alerts,
       CAST(sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS BIGINT) AS false_alerts,
       round_even((sum(n) - count(*)) / sum(n), 4) AS pod,
       round_even(sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) / count(*), 4) AS far,
       round_even((sum(n) - count(*)) / (sum(n) + sum(CASE WHEN n = 1 THEN 1 ELSE 0 END)), 4) AS csi,
       CAST(sum(e - s) // 1000000 AS BIGINT) AS alert_seconds
FROM iv GROUP BY airport
"""

FIXED_HOLD_INTERVALS_SQL = """
WITH iv AS ({islands})
SELECT airport, make_timestamp(s) AS alert_start, make_timestamp(e) AS alert_end,
       CAST(nseg AS BIGINT) AS n_segments, CAST(n AS BIGINT) AS n_cg20,
       round_even((e - s) / 60000000.0, 1) AS minutes
FROM iv
"""

FIXED_HOLD_FALSE_ALERTS_SQL = """
WITH iv AS ({islands})
SELECT airport, make_timestamp(s) AS alert_start, make_timestamp(e) AS alert_end,
       round_even((e - s) / 60000000.0, 1) AS minutes
FROM iv WHERE n = 1
"""


def fixed_rule_sql() -> dict:
    from fulgur.sources.strikes import CLEAN_STRIKES_SQL
    islands = FIXED_HOLD_ISLANDS_SQL.format(clean=CLEAN_STRIKES_SQL)
    return {
        "fixed_hold_scorecard": FIXED_HOLD_SCORECARD_SQL.format(islands=islands),
        "fixed_hold_intervals": FIXED_HOLD_INTERVALS_SQL.format(islands=islands),
        "fixed_hold_false_alerts": FIXED_HOLD_FALSE_ALERTS_SQL.format(islands=islands),
    }
