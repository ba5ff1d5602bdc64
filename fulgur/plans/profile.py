"""Profiling jobs: sizes, missing values, distributions and recorded-alert statistics.

All are keyed aggregations with map-side combining; the few per-group scans
(position inside a recorded alert, latest strikes of a site) run over groups
that are bounded (one recorded alert) or cut to a fixed size before the shuffle
(the ten latest strikes of a site).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulgur.operators.fixed_hold import cg_within
from fulgur.operators.quantiles import exact_quantiles
from fulgur.operators.scalars import with_one_row
from fulgur.operators.scorecard import safe_ratio
from fulgur.schema import STRIKE_COLUMNS
from fulgur.session import materialize, stored
from fulgur.sources.strikes import load_clean_strikes
from fulgur.sources.tables import read_table

NUMERIC_MEASURES = ["dist", "azimuth", "amplitude", "maxis", "lon", "lat"]
NEXT_STRIKE_PROBS = [0.5, 0.84, 0.85, 0.86, 0.87, 0.88, 0.89, 0.90, 0.95, 0.99]


def _long(df: DataFrame, id_cols: list, value_cols: list, name: str, value: str) -> DataFrame:
    """Wide to long: one row per (ids, column) — a fixed fan-out of the columns."""
    structs = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
               for c in value_cols]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def zone_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of all strikes, within 20 km, ground strikes and CG20, with shares."""
    s = load_clean_strikes(spark, data_dir)
    within = F.col("dist") <= 20
    cg = ~F.col("icloud")
    c = s.agg(F.count(F.lit(1)).alias("all"), F.count_if(within).alias("within_20km"),
              F.count_if(cg).alias("cg"), F.count_if(within & cg).alias("cg20"))
    out = c.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("subset"), F.col(n).alias("rows"), F.col("all").alias("_all"))
        for n in ("all", "within_20km", "cg", "cg20")])))
    return out.select("subset", "rows", safe_ratio(F.col("rows"), F.col("_all")).alias("share"))


def flag_suspect_site_year(spark: SparkSession, data_dir: str, airport: str | None = None,
                           year: int | None = None) -> DataFrame:
    """In-cloud strikes of a suspect (site, year) flagged and counted; no row removed.

    Without parameters the suspect is the busiest site (ties to the smallest
    name) in its busiest year (ties to the earliest).
    """
    s = load_clean_strikes(spark, data_dir).withColumn("year", F.year("date"))
    per = s.groupBy("airport", "year").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_if("icloud").alias("ic_rows"))
    if airport is None:
        site = per.groupBy("airport").agg(F.sum("rows").alias("_n"))
        # one row per site: the ranking runs on the site table
        site = site.withColumn("_r", F.row_number().over(
            Window.orderBy(F.col("_n").desc(), "airport"))).filter("_r = 1").select("airport")
    else:
        site = spark.createDataFrame([(airport,)], "airport string")
    cand = per.join(site, on="airport", how="inner")
    if year is None:
        cand = cand.withColumn("_r", F.row_number().over(
            Window.orderBy(F.col("rows").desc(), "year"))).filter("_r = 1")
    else:
        cand = cand.filter(F.col("year") == year)
    pick = cand.select(F.col("airport").alias("_a"), F.col("year").alias("_y"),
                       F.lit(True).alias("_suspect"))
    out = per.join(pick, on=(per["airport"] == pick["_a"]) & (per["year"] == pick["_y"]),
                   how="left")
    return out.select("airport", F.col("year").cast("int").alias("year"), "rows", "ic_rows",
                      F.when(F.col("_suspect"), F.col("ic_rows")).otherwise(F.lit(0))
                      .cast("long").alias("suspect_ic_rows"))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, distinct sites and date range of the raw and clean strikes,
    per UTC year and overall (year null)."""
    raw = read_table(spark, data_dir, "strikes").select("airport", "date")
    clean = load_clean_strikes(spark, data_dir).select("airport", "date")
    both = (raw.withColumn("source", F.lit("raw"))
            .unionByName(clean.withColumn("source", F.lit("clean")))
            .withColumn("year", F.year("date")))
    out = both.rollup("source", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("airport").alias("airports"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.grouping_id().alias("_g"))
    return out.filter(F.col("source").isNotNull()).select(
        "source", F.col("year").cast("int").alias("year"), "rows",
        F.lit(len(STRIKE_COLUMNS)).alias("columns"), "airports", "first_date", "last_date")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (null or NaN) count and percentage per column of the delivered strikes."""
    raw = read_table(spark, data_dir, "strikes")
    dtypes = dict(raw.dtypes)

    def missing(c):
        cond = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        return F.count_if(cond)

    counts = raw.agg(F.count(F.lit(1)).alias("_rows"),
                     *[missing(c).alias(c) for c in STRIKE_COLUMNS])
    out = counts.select(F.col("_rows"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing"))
        for c in STRIKE_COLUMNS])))
    out = out.filter(F.col("missing") > 0)
    return out.select("column_name", "missing",
                      F.bround(F.lit(100.0) * F.col("missing") / F.col("_rows"), 2).alias("pct"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per measure."""
    # Quantiles read the measures several times, so the feed is cleaned once for all of them.
    s = stored(load_clean_strikes(spark, data_dir).select(*NUMERIC_MEASURES), "measures")
    long = _long(s, [], NUMERIC_MEASURES, "column_name", "v").filter(F.col("v").isNotNull())
    out = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    quartiles = exact_quantiles(long, "column_name", "v", [0.25, 0.5, 0.75]).groupBy("column_name").agg(*(
        F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name) for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))))
    return out.join(quartiles, "column_name").select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def time_to_next_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper quantiles of the time to the next ground strike within 20 km."""
    from fulgur.plans.features import next_strike_targets
    t = materialize(next_strike_targets(spark, data_dir).select(F.lit(1).alias("one"), "time_to_next_cg20"))
    return exact_quantiles(t, "one", "time_to_next_cg20", NEXT_STRIKE_PROBS).select("p", F.col("quantile").alias("seconds"))


def strike_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strikes and CG20 per site and UTC hour, every hour of every site present."""
    s = load_clean_strikes(spark, data_dir).withColumn("hour", F.hour("date"))
    counts = s.groupBy("airport", "hour").agg(F.count(F.lit(1)).alias("strikes"),
                                              F.count_if(cg_within()).alias("cg20"))
    domain = (s.select("airport").distinct()
              .select("airport", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    out = domain.join(counts, on=["airport", "hour"], how="left")
    return out.select("airport", F.col("hour").cast("int").alias("hour"),
                      F.coalesce("strikes", F.lit(0)).cast("long").alias("strikes"),
                      F.coalesce("cg20", F.lit(0)).cast("long").alias("cg20"))


def month_hour_cg20_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """CG20 strikes by UTC month and hour, all 288 cells."""
    s = load_clean_strikes(spark, data_dir).filter(cg_within())
    counts = s.groupBy(F.month("date").alias("month"), F.hour("date").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("cg20"))
    domain = spark.range(288).select((F.col("id") / 24 + 1).cast("int").alias("month"),
                                     (F.col("id") % 24).cast("int").alias("hour"))
    out = domain.join(counts, on=["month", "hour"], how="left")
    return out.select("month", "hour", F.coalesce("cg20", F.lit(0)).cast("long").alias("cg20"))


def _alert_cg20(spark, data_dir) -> DataFrame:
    s = load_clean_strikes(spark, data_dir)
    return s.filter(F.col("airport_alert_id").isNotNull() & cg_within())


def recorded_alert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recorded alert, statistics of its ground strikes within 20 km."""
    a = _alert_cg20(spark, data_dir)
    out = a.groupBy("airport", "airport_alert_id").agg(
        F.count(F.lit(1)).alias("n_cg20"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.min("dist").alias("min_dist"),
        F.avg("dist").alias("mean_dist"), F.avg("amplitude").alias("mean_amplitude"),
        F.avg(F.abs("amplitude")).alias("mean_abs_amplitude"))
    secs = F.unix_micros("last_date") - F.unix_micros("first_date")
    return out.select("*", (secs / F.lit(60e6)).alias("minutes"),
                      F.month("first_date").alias("start_month"),
                      F.hour("first_date").alias("start_hour"))


def alert_duration_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median recorded-alert duration in minutes per site and overall (airport null)."""
    s = load_clean_strikes(spark, data_dir).filter(F.col("airport_alert_id").isNotNull())
    per = s.groupBy("airport", "airport_alert_id").agg(
        ((F.unix_micros(F.max("date")) - F.unix_micros(F.min("date"))) / F.lit(60e6))
        .alias("m"))
    out = per.rollup("airport").agg(F.count(F.lit(1)).alias("alerts"),
                                    F.median("m").alias("median_minutes"))
    return out


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of the last-ground-strike label among recorded-alert rows."""
    s = load_clean_strikes(spark, data_dir).filter(F.col("airport_alert_id").isNotNull())
    lab = F.coalesce(F.col("is_last_lightning_cloud_ground"), F.lit(False))
    per = s.groupBy(lab.alias("is_last")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    # at most two rows (the two classes)
    total = F.sum("rows").over(w)
    pos = F.sum(F.when(F.col("is_last"), F.col("rows")).otherwise(0)).over(w)
    neg = F.sum(F.when(~F.col("is_last"), F.col("rows")).otherwise(0)).over(w)
    return per.select("is_last", "rows", F.bround(F.col("rows") / total, 4).alias("share"),
                      F.floor(neg / F.greatest(pos, F.lit(1))).cast("long").alias("imbalance"))


def last_strike_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of CG20 rows of recorded alerts that are the alert's last ground strike."""
    a = _alert_cg20(spark, data_dir)
    out = a.groupBy("airport").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_last_lightning_cloud_ground")).alias("last_rows"))
    return out.select("*", (F.col("last_rows") / F.col("rows")).alias("rate"))


def alert_sequence_of(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _alert_cg20(spark, data_dir)
    # a recorded alert is one storm's ground strikes near one site: a bounded group
    w = Window.partitionBy("airport", "airport_alert_id").orderBy("date", "lightning_id")
    wall = Window.partitionBy("airport", "airport_alert_id")
    rank = F.row_number().over(w)
    prev = F.lag("date").over(w)
    angle = F.lit(2.0 * math.pi) * F.hour("date") / F.lit(24.0)
    return a.select(
        "airport", "lightning_id", "airport_alert_id", rank.cast("int").alias("rank_in_alert"),
        F.count(F.lit(1)).over(wall).alias("total_in_alert"),
        ((F.unix_micros("date") - F.unix_micros(prev)) / F.lit(1e6)).alias("delta_prev_cg_sec"),
        "dist", "amplitude", F.abs("amplitude").alias("abs_amplitude"), "maxis",
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
        F.coalesce(F.col("is_last_lightning_cloud_ground"), F.lit(False)).alias("is_last")
    ).withColumn("rank_pct", F.col("rank_in_alert") / F.col("total_in_alert")) \
     .withColumn("n_cg_running", F.col("rank_in_alert").cast("long"))


def alert_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, inter-arrival time and running count of each CG20 in its recorded alert."""
    x = alert_sequence_of(spark, data_dir)
    return x.select("airport", "lightning_id", "airport_alert_id", "rank_in_alert",
                    "total_in_alert", "rank_pct", "delta_prev_cg_sec", "n_cg_running", "dist",
                    "amplitude", "abs_amplitude", "maxis", "hour_sin", "hour_cos", "is_last")


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance, inter-arrival and amplitude for last versus other CG20 of alerts."""
    x = alert_sequence_of(spark, data_dir)
    long = _long(x, ["is_last"], ["dist", "delta_prev_cg_sec", "amplitude"], "variable", "v")
    return long.groupBy("variable").agg(
        F.avg(F.when(F.col("is_last"), F.col("v"))).alias("mean_last"),
        F.avg(F.when(~F.col("is_last"), F.col("v"))).alias("mean_other"))


CORRELATION_FEATURES = ["dist", "amplitude", "abs_amplitude", "maxis", "delta_prev_cg_sec",
                        "rank_in_alert", "total_in_alert", "rank_pct", "n_cg_running",
                        "hour_sin", "hour_cos"]


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of alert-sequence features with the label."""
    x = alert_sequence_of(spark, data_dir).withColumn(
        "delta_prev_cg_sec", F.coalesce(F.col("delta_prev_cg_sec"), F.lit(0.0)))
    x = x.withColumn("_y", F.col("is_last").cast("double"))
    long = _long(x, ["_y"], CORRELATION_FEATURES, "feature", "v").filter(F.col("v").isNotNull())
    agg = long.groupBy("feature").agg(F.covar_samp("v", "_y").alias("_c"),
                                      F.stddev_samp("v").alias("_sx"),
                                      F.stddev_samp("_y").alias("_sy"))
    corr = F.when((F.col("_sx") > 0) & (F.col("_sy") > 0),
                  F.col("_c") / (F.col("_sx") * F.col("_sy")))
    out = agg.select("feature", corr.alias("corr"))
    # eleven rows, ranked together
    w = Window.orderBy(F.abs("corr").desc_nulls_last(), "feature")
    return out.select("feature", "corr", F.row_number().over(w).cast("int").alias("rank"))


def distance_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of distance from min to max, per ground / in-cloud kind."""
    s = load_clean_strikes(spark, data_dir)
    bounds = s.agg(F.min("dist").alias("_lo"), F.max("dist").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    x = with_one_row(s.select("dist", "icloud"), bounds)
    b = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("dist") - F.col("_lo")) / width) + 1, F.lit(bins)))
    x = x.select(F.when(F.col("icloud"), F.lit("IC")).otherwise(F.lit("CG")).alias("kind"),
                 b.cast("int").alias("bin"))
    counts = x.groupBy("kind", "bin").agg(F.count(F.lit(1)).alias("strikes"))
    domain = bounds.select(F.explode(F.array(F.lit("CG"), F.lit("IC"))).alias("kind"),
                           "_lo", "_hi") \
        .select("kind", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = domain.join(counts, on=["kind", "bin"], how="left")
    return out.select("kind", "bin",
                      (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
                      (F.col("_lo") + F.col("bin") * width).alias("hi"),
                      F.coalesce("strikes", F.lit(0)).cast("long").alias("strikes"))


def azimuth_rose(spark: SparkSession, data_dir: str, sectors: int = 36) -> DataFrame:
    """CG20 strikes per site in 10-degree sectors, with each sector's share."""
    s = load_clean_strikes(spark, data_dir).filter(cg_within())
    width = 360.0 / sectors
    sec = F.least(F.floor(F.col("azimuth") / F.lit(width)), F.lit(sectors - 1)).cast("int")
    counts = s.groupBy("airport", sec.alias("sector")).agg(F.count(F.lit(1)).alias("strikes"))
    # at most 36 rows per site
    w = Window.partitionBy("airport")
    return counts.select("airport", "sector", "strikes",
                         (F.col("strikes") / F.sum("strikes").over(w)).alias("share"))


def polarity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of positive and other strikes per site."""
    s = load_clean_strikes(spark, data_dir)
    out = s.groupBy("airport").agg(F.count(F.lit(1)).alias("strikes"),
                                   F.count_if(F.col("amplitude") > 0).alias("_pos"))
    return out.select("airport", "strikes",
                      F.bround(F.lit(100.0) * F.col("_pos") / F.col("strikes"), 2)
                      .alias("positive_pct"),
                      F.bround(F.lit(100.0) * (F.col("strikes") - F.col("_pos")) / F.col("strikes"),
                               2).alias("negative_pct"))


def latest_strikes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n latest strikes of each site (pos 1 is the latest).

    The rank filter lets Spark keep only n rows per site in each task before
    the shuffle, so a busy site never sends all its rows to one task.
    """
    s = load_clean_strikes(spark, data_dir)
    w = Window.partitionBy("airport").orderBy(F.col("date").desc(), F.col("lightning_id").desc())
    out = s.select("airport", "lightning_id", "date", "dist", "icloud",
                   F.row_number().over(w).alias("pos")).filter(F.col("pos") <= n)
    return out.select("airport", F.col("pos").cast("int").alias("pos"), "lightning_id", "date",
                      "dist", "icloud")


def sample_strikes(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A reproducible sample of n clean strikes: the n smallest seeded hashes of the
    row key, the same on every run and partitioning (a sampling operator)."""
    s = load_clean_strikes(spark, data_dir)
    h = F.xxhash64(F.lit(seed), F.col("airport"), F.col("lightning_id"))
    out = s.orderBy(h, "airport", "lightning_id").limit(n)
    return out.select("lightning_id", "airport", "date", "dist", "azimuth", "amplitude", "icloud")


def year_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (to 2020), validation (2021) and test (from 2022) rows per site."""
    s = load_clean_strikes(spark, data_dir)
    y = F.year("date")
    split = F.when(y <= 2020, "train").when(y == 2021, "validation").otherwise("test")
    return s.groupBy(split.alias("split"), "airport").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))



# Statements of the profiling results in DuckDB SQL over the stored tables,
# for tests. ``{clean}`` is the clean strike set.
PROFILE_SQL = {
    "zone_subsets": """
WITH c AS ({clean}), n AS (SELECT count(*) AS a FROM c)
SELECT s.subset, s.rows, round_even(s.rows / n.a, 4) AS share FROM (
  SELECT 'all' AS subset, count(*) AS rows FROM c UNION ALL
  SELECT 'within_20km', count(*) FILTER (WHERE dist <= 20) FROM c UNION ALL
  SELECT 'cg', count(*) FILTER (WHERE NOT icloud) FROM c UNION ALL
  SELECT 'cg20', count(*) FILTER (WHERE NOT icloud AND dist <= 20) FROM c) s, n""",
    "missing_profile": """
WITH m AS (
  SELECT 'airport_alert_id' AS column_name,
         count(*) FILTER (WHERE airport_alert_id IS NULL OR isnan(airport_alert_id)) AS missing,
         count(*) AS n FROM strikes
  UNION ALL SELECT 'amplitude', count(*) FILTER (WHERE amplitude IS NULL OR isnan(amplitude)),
         count(*) FROM strikes
  UNION ALL SELECT 'maxis', count(*) FILTER (WHERE maxis IS NULL OR isnan(maxis)), count(*)
         FROM strikes
  UNION ALL SELECT 'is_last_lightning_cloud_ground',
         count(*) FILTER (WHERE is_last_lightning_cloud_ground IS NULL), count(*) FROM strikes
  UNION ALL SELECT 'lightning_airport_id', count(*) FILTER (WHERE lightning_airport_id IS NULL),
         count(*) FROM strikes)
SELECT column_name, missing, round_even(100.0 * missing / n, 2) AS pct FROM m WHERE missing > 0""",
    "strike_counts_by_hour": """
WITH c AS ({clean}),
d AS (SELECT DISTINCT airport FROM c), h AS (SELECT range AS hour FROM range(24)),
k AS (SELECT airport, hour(date) AS hour, count(*) AS strikes,
             count(*) FILTER (WHERE NOT icloud AND dist <= 20) AS cg20 FROM c GROUP BY ALL)
SELECT d.airport, CAST(h.hour AS INTEGER) AS hour, coalesce(k.strikes, 0) AS strikes,
       coalesce(k.cg20, 0) AS cg20
FROM d CROSS JOIN h LEFT JOIN k ON k.airport = d.airport AND k.hour = h.hour""",
    "month_hour_cg20_counts": """
WITH c AS ({clean}),
g AS (SELECT m.range + 1 AS month, h.range AS hour FROM range(12) m, range(24) h),
k AS (SELECT month(date) AS month, hour(date) AS hour, count(*) AS cg20 FROM c
      WHERE NOT icloud AND dist <= 20 GROUP BY ALL)
SELECT CAST(g.month AS INTEGER) AS month, CAST(g.hour AS INTEGER) AS hour,
       coalesce(k.cg20, 0) AS cg20
FROM g LEFT JOIN k USING (month, hour)""",
    "recorded_alert_stats": """
WITH c AS ({clean})
SELECT airport, airport_alert_id, count(*) AS n_cg20, min(date) AS first_date,
       max(date) AS last_date, min(dist) AS min_dist, avg(dist) AS mean_dist,
       avg(amplitude) AS mean_amplitude, avg(abs(amplitude)) AS mean_abs_amplitude,
       (epoch_us(max(date)) - epoch_us(min(date))) / 60e6 AS minutes,
       CAST(month(min(date)) AS INTEGER) AS start_month,
       CAST(hour(min(date)) AS INTEGER) AS start_hour
FROM c WHERE airport_alert_id IS NOT NULL AND NOT icloud AND dist <= 20 GROUP BY ALL""",
    "alert_duration_medians": """
WITH c AS ({clean}),
a AS (SELECT airport, airport_alert_id, (epoch_us(max(date)) - epoch_us(min(date))) / 60e6 AS m
      FROM c WHERE airport_alert_id IS NOT NULL GROUP BY ALL)
SELECT airport, count(*) AS alerts, quantile_cont(m, 0.5) AS median_minutes FROM a GROUP BY airport
UNION ALL
SELECT NULL, count(*), quantile_cont(m, 0.5) FROM a""",
    "class_balance": """
WITH c AS ({clean}),
k AS (SELECT coalesce(is_last_lightning_cloud_ground, FALSE) AS is_last, count(*) AS rows
      FROM c WHERE airport_alert_id IS NOT NULL GROUP BY ALL),
t AS (SELECT sum(rows) AS n, sum(rows) FILTER (WHERE is_last) AS pos,
             sum(rows) FILTER (WHERE NOT is_last) AS neg FROM k)
SELECT is_last, rows, round_even(rows / n, 4) AS share,
       CAST(coalesce(neg, 0) // greatest(coalesce(pos, 0), 1) AS BIGINT) AS imbalance
FROM k, t""",
    "last_strike_rate": """
WITH c AS ({clean})
SELECT airport, count(*) AS rows,
       count(*) FILTER (WHERE is_last_lightning_cloud_ground) AS last_rows,
       count(*) FILTER (WHERE is_last_lightning_cloud_ground) / count(*) AS rate
FROM c WHERE airport_alert_id IS NOT NULL AND NOT icloud AND dist <= 20 GROUP BY airport""",
    "polarity_share": """
WITH c AS ({clean})
SELECT airport, count(*) AS strikes,
       round_even(100.0 * count(*) FILTER (WHERE amplitude > 0) / count(*), 2) AS positive_pct,
       round_even(100.0 * count(*) FILTER (WHERE NOT coalesce(amplitude > 0, FALSE)) / count(*), 2)
           AS negative_pct
FROM c GROUP BY airport""",
    "azimuth_rose": """
WITH c AS ({clean}),
k AS (SELECT airport, CAST(least(floor(azimuth / 10), 35) AS INTEGER) AS sector,
             count(*) AS strikes FROM c WHERE NOT icloud AND dist <= 20 GROUP BY ALL)
SELECT airport, sector, strikes, strikes / sum(strikes) OVER (PARTITION BY airport) AS share
FROM k""",
    "year_split": """
WITH c AS ({clean})
SELECT CASE WHEN year(date) <= 2020 THEN 'train' WHEN year(date) = 2021 THEN 'validation'
            ELSE 'test' END AS split, airport, count(*) AS rows, min(date) AS first_date,
       max(date) AS last_date
FROM c GROUP BY ALL""",
    "numeric_summary": """
WITH c AS ({clean}),
l AS (UNPIVOT (SELECT dist, azimuth, amplitude, maxis, lon, lat FROM c)
      ON dist, azimuth, amplitude, maxis, lon, lat INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY column_name""",
    "distance_histogram": """
WITH c AS ({clean}), b AS (SELECT min(dist) AS lo, max(dist) AS hi FROM c),
k AS (SELECT CASE WHEN icloud THEN 'IC' ELSE 'CG' END AS kind,
             CASE WHEN b.hi = b.lo THEN 1
                  ELSE least(floor((dist - b.lo) / ((b.hi - b.lo) / 30.0)) + 1, 30) END AS bin,
             count(*) AS strikes FROM c, b GROUP BY ALL),
g AS (SELECT kind, r.range + 1 AS bin FROM (VALUES ('CG'), ('IC')) t(kind), range(30) r)
SELECT g.kind, CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 30.0) AS lo,
       b.lo + g.bin * ((b.hi - b.lo) / 30.0) AS hi, coalesce(k.strikes, 0) AS strikes
FROM g CROSS JOIN b LEFT JOIN k ON k.kind = g.kind AND k.bin = g.bin""",
}


def profile_sql() -> dict:
    from fulgur.sources.strikes import CLEAN_STRIKES_SQL
    return {k: v.format(clean=CLEAN_STRIKES_SQL) for k, v in PROFILE_SQL.items()}
