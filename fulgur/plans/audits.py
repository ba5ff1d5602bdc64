"""Checks of what the library is fed: recorded alerts, published scores and activity by site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulgur.operators.counting import count_until
from fulgur.operators.fixed_hold import cg_within
from fulgur.operators.quantiles import exact_quantiles
from fulgur.operators.sequence import MICROS
from fulgur.schema import SCORE_COLUMNS
from fulgur.session import materialize
from fulgur.sources.strikes import CLEAN_STRIKES_SQL, load_clean_strikes
from fulgur.sources.tables import read_table

#: A sound alert has no longer wait between two of its strikes, in seconds.
LONGEST_GAP = 1800


def site_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground and in-cloud strikes per site and month of the year, for all twelve months of every site."""
    month, ic = F.month("date"), F.col("icloud")
    cells = [F.struct(F.lit(m).alias("month"), F.count_if((month == m) & ~ic).alias("cg"), F.count_if((month == m) & ic).alias("ic"))
             for m in range(1, 13)]
    rows = load_clean_strikes(spark, data_dir).groupBy("airport").agg(F.array(*cells).alias("cells"))
    return rows.select("airport", F.inline("cells")).withColumn("strikes", F.col("cg") + F.col("ic"))


def audit_recorded_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded alert with what is wrong about it, and whether it is sound.

    Counted are rows that aren't ground strikes within 20 km, such strikes without an alert id
    during the alert, marks of the last strike that are missing, repeated or misplaced, the
    longest wait between strikes, and other alerts of the site at the same time.
    """
    strikes = load_clean_strikes(spark, data_dir).select(
        "airport", "airport_alert_id", "date", cg_within().alias("cg20"), F.coalesce("is_last_lightning_cloud_ground", F.lit(False)).alias("mark"))
    strikes = materialize(strikes.filter("cg20 or airport_alert_id is not null"))
    alert = ["airport", "airport_alert_id"]
    instants = strikes.filter("airport_alert_id is not null").groupBy(*alert, "date").agg(
        F.count("*").alias("n"), F.count_if(~F.col("cg20")).alias("other"), F.count_if("mark").alias("marks"))
    wait = F.unix_micros("date") - F.unix_micros(F.lag("date").over(Window.partitionBy(*alert).orderBy("date")))
    alerts = materialize(instants.withColumn("wait", wait).groupBy(*alert).agg(
        F.sum("n").alias("strikes"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("other").alias("not_cg20"),
        F.sum("marks").alias("last_marks"), (F.sum("marks") - F.max_by("marks", "date")).alias("misplaced_marks"),
        (F.coalesce(F.max("wait"), F.lit(0)) / F.lit(float(MICROS))).alias("longest_gap")))

    mark = lambda rows, at, kind: rows.select("airport", F.col(at).alias("at"), F.lit(kind).alias("kind"))
    marks = mark(alerts, "first_date", "starts").unionByName(mark(alerts, "last_date", "ends")).unionByName(
        mark(strikes.filter("airport_alert_id is null"), "date", "loose"))
    asked = alerts.select(*alert, F.inline(F.array(*(
        F.struct(F.col(c).alias("at"), F.lit(c == "last_date").alias("included")) for c in ("first_date", "last_date")))))
    at = {c: F.sum(F.when(F.col("included"), F.col(c)).otherwise(0)) for c in ("starts", "loose")}
    before = {c: F.sum(F.when(~F.col("included"), F.col(c)).otherwise(0)) for c in ("ends", "loose")}
    # Alerts that began by this one's end, without those that ended before its begin and itself.
    counts = count_until(asked, marks, ["starts", "ends", "loose"]).groupBy(*alert).agg(
        (at["loose"] - before["loose"]).alias("without_id"), (at["starts"] - before["ends"] - 1).alias("overlaps"))
    sound = ((F.col("not_cg20") == 0) & (F.col("without_id") == 0) & (F.col("misplaced_marks") == 0) & (F.col("overlaps") == 0)
             & (F.col("last_marks") == 1) & (F.col("longest_gap") <= LONGEST_GAP))
    return alerts.join(counts, alert).select(*alert, "strikes", "first_date", "last_date", "not_cg20", "without_id", "last_marks",
                                             "misplaced_marks", "longest_gap", "overlaps", sound.alias("sound"))


def reconcile_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, how the published scores and the strikes fit together.

    Counts strikes without a score, with one that the score-driven rule can use, and scored again;
    and score rows without a strike, dated before it, with unusable values, or with a longer time
    that is likelier to stay free of strikes than a shorter one.
    """
    key = ["airport", "lightning_id"]
    p10, p15, p30, _ = (F.col(c) for c in SCORE_COLUMNS)
    usable, valid = F.lit(True), F.lit(True)
    for c in SCORE_COLUMNS:
        usable &= F.col(c).isNotNull() & ~F.isnan(c)
        valid &= F.coalesce(F.col(c).between(0, 1), F.lit(False))
    scores = read_table(spark, data_dir, "strike_scores").select(*key, "scored_at", "model_version", *SCORE_COLUMNS).distinct()
    scores = scores.select(*key, "scored_at", "model_version", *SCORE_COLUMNS, usable.alias("usable"), (~valid).alias("invalid"),
                           (valid & ((p10 < p15) | (p15 < p30))).alias("contradictory"))
    both = load_clean_strikes(spark, data_dir).select(*key, "date").join(scores, key, "full")
    newest = F.max(F.struct("scored_at", "model_version", *SCORE_COLUMNS, "usable"))
    per_key = both.groupBy(*key).agg(
        (F.count("date") > 0).alias("struck"), F.count("scored_at").alias("n"), newest.alias("newest"),
        F.count_if(F.col("scored_at") < F.col("date")).alias("early"), F.count_if("invalid").alias("invalid"),
        F.count_if("contradictory").alias("contradictory"))
    struck, n = F.col("struck"), F.col("n")
    return per_key.groupBy("airport").agg(
        F.count_if(struck).alias("strikes"), F.count_if(struck & (n == 0)).alias("unscored"),
        F.count_if(struck & F.coalesce("newest.usable", F.lit(False))).alias("usable"), F.count_if(struck & (n > 1)).alias("rescored"),
        F.sum("n").alias("score_rows"), F.sum(F.when(struck, 0).otherwise(n)).alias("orphans"), F.sum("early").alias("early"),
        F.sum("invalid").alias("invalid"), F.sum("contradictory").alias("contradictory"))


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of every published score per site, month and horizon, and how far the median moved.

    Every scoring counts. A jump of the median, new model versions or many strikes scored again
    point to a change of the model that publishes the scores.
    """
    scores = read_table(spark, data_dir, "strike_scores").select(
        "airport", "lightning_id", "scored_at", "model_version", *SCORE_COLUMNS).distinct()
    first = F.min("scored_at").over(Window.partitionBy("airport", "lightning_id"))
    scores = materialize(scores.withColumn("again", F.col("scored_at") > first).withColumn("month", F.date_format("scored_at", "yyyy-MM")))
    months = scores.groupBy("airport", "month").agg(F.countDistinct("model_version").alias("versions"), F.count_if("again").alias("rescored"))
    cell = ["airport", "month", "horizon"]
    long = scores.select("airport", "month", F.inline(F.array(*(F.struct(
        F.lit(c.removeprefix("probas_")).alias("horizon"), F.nanvl(c, F.lit(None).cast("double")).alias("score")) for c in SCORE_COLUMNS))))
    counts = long.groupBy(*cell).agg(F.count("score").alias("scored"), F.count_if(F.col("score").isNull()).alias("missing"))
    found = exact_quantiles(long.withColumn("cell", F.struct(*cell)), "cell", "score", [0.05, 0.25, 0.5, 0.75, 0.95])
    wide = found.groupBy("cell").agg(*(F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(f"q{round(100 * p):02d}")
                                       for p in (0.05, 0.25, 0.5, 0.75, 0.95))).select("cell.*", "q05", "q25", "q50", "q75", "q95")
    before = Window.partitionBy("airport", "horizon").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.col("q50") - F.last("q50", ignorenulls=True).over(before)
    return counts.join(wide, cell, "left").withColumn("median_shift", shift).join(months, ["airport", "month"]).select(
        *cell, "scored", "missing", "q05", "q25", "q50", "q75", "q95", "median_shift", "versions", "rescored")


SCORE_DRIFT_BY_MONTH_SQL = """
WITH s AS (SELECT *, strftime(scored_at, '%Y-%m') AS month, scored_at > min(scored_at) OVER (PARTITION BY airport, lightning_id) AS again
           FROM (SELECT DISTINCT * FROM strike_scores)),
m AS (SELECT airport, month, count(DISTINCT model_version) AS versions, count(*) FILTER (WHERE again) AS rescored FROM s GROUP BY ALL),
l AS (SELECT airport, month, h.horizon, CASE h.horizon WHEN '10' THEN probas_10 WHEN '15' THEN probas_15 WHEN '30' THEN probas_30
             ELSE probas_15_3km END AS v FROM s, (VALUES ('10'), ('15'), ('30'), ('15_3km')) h(horizon)),
q AS (SELECT airport, month, horizon, count(x) AS scored, count(*) - count(x) AS missing, quantile_cont(x, 0.05) AS q05,
             quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, quantile_cont(x, 0.95) AS q95
      FROM (SELECT *, CASE WHEN isnan(v) THEN NULL ELSE v END AS x FROM l) GROUP BY ALL)
SELECT q.*, q50 - last_value(q50 IGNORE NULLS) OVER (PARTITION BY airport, horizon ORDER BY month
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS median_shift, versions, rescored
FROM q JOIN m USING (airport, month)"""

SITE_MONTH_ACTIVITY_SQL = f"""
WITH c AS ({CLEAN_STRIKES_SQL}), g AS (SELECT * FROM (SELECT DISTINCT airport FROM c), range(1, 13) AS m(month))
SELECT g.airport, CAST(g.month AS INTEGER) AS month, count(*) FILTER (WHERE NOT icloud) AS cg,
       count(*) FILTER (WHERE icloud) AS ic, count(icloud) AS strikes
FROM g LEFT JOIN c ON c.airport = g.airport AND month(c.date) = g.month GROUP BY ALL"""

# Overlaps and strikes without an id are counted by pairing alerts, which small data allows.
AUDIT_RECORDED_ALERTS_SQL = f"""
WITH c AS (SELECT *, NOT icloud AND dist <= 20 AS cg20 FROM ({CLEAN_STRIKES_SQL})),
r AS (SELECT *, date_diff('microsecond', lag(date) OVER (PARTITION BY airport, airport_alert_id ORDER BY date), date) / 1e6 AS wait,
             max(date) OVER (PARTITION BY airport, airport_alert_id) AS last FROM c WHERE airport_alert_id IS NOT NULL),
a AS (SELECT airport, airport_alert_id, count(*) AS strikes, min(date) AS first_date, max(date) AS last_date,
             count(*) FILTER (WHERE NOT cg20) AS not_cg20, count(*) FILTER (WHERE is_last_lightning_cloud_ground) AS last_marks,
             count(*) FILTER (WHERE is_last_lightning_cloud_ground AND date < last) AS misplaced_marks,
             coalesce(max(wait), 0) AS longest_gap FROM r GROUP BY ALL),
o AS (SELECT a.airport, a.airport_alert_id, count(*) - 1 AS "overlaps" FROM a JOIN a b
      ON a.airport = b.airport AND b.first_date <= a.last_date AND b.last_date >= a.first_date GROUP BY ALL),
w AS (SELECT a.airport, a.airport_alert_id, count(c.date) AS without_id FROM a LEFT JOIN c
      ON a.airport = c.airport AND c.airport_alert_id IS NULL AND cg20 AND c.date BETWEEN a.first_date AND a.last_date GROUP BY ALL)
SELECT a.airport, a.airport_alert_id, strikes, first_date, last_date, not_cg20, without_id, last_marks, misplaced_marks, longest_gap,
       "overlaps", not_cg20 = 0 AND without_id = 0 AND misplaced_marks = 0 AND "overlaps" = 0 AND last_marks = 1 AND longest_gap <= 1800 AS sound
FROM a JOIN o USING (airport, airport_alert_id) JOIN w USING (airport, airport_alert_id)"""

RECONCILE_SCORE_FEED_SQL = f"""
WITH c AS ({CLEAN_STRIKES_SQL}),
s AS (SELECT DISTINCT * FROM strike_scores),
w AS (SELECT *, coalesce(NOT isnan(probas_10 + probas_15 + probas_30 + probas_15_3km), false) AS whole FROM s),
v AS (SELECT *, whole AND least(probas_10, probas_15, probas_30, probas_15_3km) >= 0
                AND greatest(probas_10, probas_15, probas_30, probas_15_3km) <= 1 AS valid,
             row_number() OVER (PARTITION BY airport, lightning_id ORDER BY scored_at DESC, model_version DESC) AS turn FROM w),
k AS (SELECT c.airport, count(*) AS strikes, count(*) FILTER (WHERE n IS NULL) AS unscored, count(*) FILTER (WHERE good) AS usable,
             count(*) FILTER (WHERE n > 1) AS rescored
      FROM c LEFT JOIN (SELECT airport, lightning_id, count(*) AS n, bool_or(turn = 1 AND whole) AS good FROM v GROUP BY ALL) USING (airport, lightning_id)
      GROUP BY ALL),
r AS (SELECT v.airport, count(*) AS score_rows, count(*) FILTER (WHERE c.date IS NULL) AS orphans,
             count(*) FILTER (WHERE make_timestamp(epoch_us(scored_at)) < c.date) AS early, count(*) FILTER (WHERE NOT valid) AS invalid,
             count(*) FILTER (WHERE valid AND (probas_10 < probas_15 OR probas_15 < probas_30)) AS contradictory
      FROM v LEFT JOIN c USING (airport, lightning_id) GROUP BY ALL)
SELECT airport, coalesce(strikes, 0) AS strikes, coalesce(unscored, 0) AS unscored, coalesce(usable, 0) AS usable,
       coalesce(rescored, 0) AS rescored, coalesce(score_rows, 0) AS score_rows, coalesce(orphans, 0) AS orphans,
       coalesce(early, 0) AS early, coalesce(invalid, 0) AS invalid, coalesce(contradictory, 0) AS contradictory
FROM k FULL JOIN r USING (airport)"""
