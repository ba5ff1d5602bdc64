"""Feature jobs over a data folder: each returns one feature family per strike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.operators.features import FAMILIES, FeatureOptions, strike_features
from fulgur.sources.strikes import CLEAN_STRIKES_SQL, load_clean_strikes, stored_clean_strikes
from fulgur.sources.tables import read_table

KEY = ["airport", "lightning_id"]


def features_of(spark: SparkSession, data_dir: str, with_sites: bool = False,
                options: FeatureOptions = FeatureOptions()) -> DataFrame:
    sites = read_table(spark, data_dir, "sites") if with_sites else None
    return strike_features(stored_clean_strikes(spark, data_dir), sites, options)


def _family(spark, data_dir, family, with_sites=False, targets=False):
    f = features_of(spark, data_dir, with_sites, FeatureOptions(targets=targets, families=(family,)))
    return f.select(*KEY, *FAMILIES[family])


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the previous strike of each kind at the site, raw and log-capped."""
    return _family(spark, data_dir, "recency")


def next_strike_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds to the next ground strike within 20 km / 3 km, transforms and labels."""
    return _family(spark, data_dir, "targets", targets=True)


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing strike counts and rates by kind over 1 to 30 minutes."""
    return _family(spark, data_dir, "activity")


def rolling_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean and minimum distance to the site, and their trend."""
    return _family(spark, data_dir, "distance")


def rolling_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute spatial spread of strikes."""
    return _family(spark, data_dir, "spread")


def rolling_azimuth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean and spread of strike bearing."""
    return _family(spark, data_dir, "azimuth")


def rolling_amplitude_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing signed peak-current statistics."""
    return _family(spark, data_dir, "amplitude")


def alert_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start of each strike's recorded alert and the capped time since it."""
    return _family(spark, data_dir, "alert")


def strike_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-to-row time step, radial change, velocity and bearing change."""
    return _family(spark, data_dir, "motion")


def storm_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute storm centre, its distance to the site and its movement."""
    return _family(spark, data_dir, "centroid", with_sites=True)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, season and cyclic encodings of each strike's UTC time."""
    from fulgur.functions.calendar import calendar_columns
    return load_clean_strikes(spark, data_dir).select(*KEY, *calendar_columns(F.col("date")))


def regime_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-strike share, burst and silence flags, strike-kind flags."""
    return _family(spark, data_dir, "regime")


# Brute-force statement of the per-strike features in DuckDB SQL over
# ``strikes`` and ``sites`` views: trailing windows as a self-join on the site
# and a 30-minute span, recency and targets as window scans.
FEATURES_SQL = """
WITH c AS (SELECT *, epoch_us(date) AS ts FROM ({clean}) AS k),
o AS (SELECT *, row_number() OVER (PARTITION BY airport ORDER BY ts, lightning_id) AS rn FROM c),
j AS (
  SELECT a.airport, a.lightning_id, a.ts - b.ts AS lag_us, b.icloud AS bic, b.dist AS bdist,
         b.lat AS blat, b.lon AS blon, b.azimuth AS baz, b.amplitude AS bamp
  FROM o a JOIN o b ON a.airport = b.airport AND b.ts > a.ts - 1800000000 AND b.rn <= a.rn),
r AS (
  SELECT airport, lightning_id,
    count(*) FILTER (WHERE lag_us < 60000000) AS count_1min,
    count(*) FILTER (WHERE lag_us < 300000000) AS count_5min,
    count(*) FILTER (WHERE lag_us < 600000000) AS count_10min,
    count(*) FILTER (WHERE lag_us < 1200000000) AS count_20min,
    count(*) AS count_30min,
    count(*) FILTER (WHERE lag_us < 300000000 AND bic) AS ic_count_5min,
    count(*) FILTER (WHERE lag_us < 600000000 AND bic) AS ic_count_10min,
    count(*) FILTER (WHERE lag_us < 1200000000 AND bic) AS ic_count_20min,
    count(*) FILTER (WHERE lag_us < 300000000 AND NOT bic) AS cg_count_5min,
    count(*) FILTER (WHERE lag_us < 600000000 AND NOT bic) AS cg_count_10min,
    count(*) FILTER (WHERE lag_us < 1200000000 AND NOT bic) AS cg_count_20min,
    avg(bdist) FILTER (WHERE lag_us < 60000000) AS mean_dist_1min,
    avg(bdist) FILTER (WHERE lag_us < 300000000) AS mean_dist_5min,
    avg(bdist) FILTER (WHERE lag_us < 600000000) AS mean_dist_10min,
    min(bdist) FILTER (WHERE lag_us < 60000000) AS min_dist_1min,
    min(bdist) FILTER (WHERE lag_us < 300000000) AS min_dist_5min,
    min(bdist) FILTER (WHERE lag_us < 600000000) AS min_dist_10min,
    coalesce(stddev_samp(blat) FILTER (WHERE lag_us < 600000000), 0) AS std_lat_10min,
    coalesce(stddev_samp(blon) FILTER (WHERE lag_us < 600000000), 0) AS std_lon_10min,
    avg(blat) FILTER (WHERE lag_us < 600000000) AS storm_lat_center,
    avg(blon) FILTER (WHERE lag_us < 600000000) AS storm_lon_center,
    avg(baz) FILTER (WHERE lag_us < 60000000) AS mean_azimuth_1min,
    avg(baz) FILTER (WHERE lag_us < 600000000) AS mean_azimuth_10min,
    coalesce(stddev_samp(baz) FILTER (WHERE lag_us < 60000000), 0) AS std_azimuth_1min,
    coalesce(stddev_samp(baz) FILTER (WHERE lag_us < 600000000), 0) AS std_azimuth_10min,
    avg(bamp) FILTER (WHERE lag_us < 60000000) AS mean_amplitude_1min,
    avg(bamp) FILTER (WHERE lag_us < 600000000) AS mean_amplitude_10min,
    max(bamp) FILTER (WHERE lag_us < 60000000) AS max_amplitude_1min,
    max(bamp) FILTER (WHERE lag_us < 600000000) AS max_amplitude_10min,
    stddev_samp(bamp) FILTER (WHERE lag_us < 600000000) AS std_amplitude_10min
  FROM j GROUP BY airport, lightning_id),
s AS (
  SELECT o.*, r.* EXCLUDE (airport, lightning_id),
    max(CASE WHEN TRUE THEN ts END) OVER wb AS p_any,
    max(CASE WHEN airport_alert_id IS NOT NULL THEN ts END) OVER wb AS p_alert,
    max(CASE WHEN NOT icloud THEN ts END) OVER wb AS p_cg,
    max(CASE WHEN icloud THEN ts END) OVER wb AS p_ic,
    min(CASE WHEN airport_alert_id IS NOT NULL THEN ts END) OVER wa AS x_alert,
    min(CASE WHEN NOT icloud AND dist <= 3 THEN ts END) OVER wc AS x_cg3,
    lag(dist) OVER w AS lag_dist, lag(azimuth) OVER w AS lag_az,
    min(ts) OVER (PARTITION BY airport, airport_alert_id) AS a_start,
    st.lat AS airport_lat, st.lon AS airport_lon
  FROM o JOIN r USING (airport, lightning_id) LEFT JOIN sites st USING (airport)
  WINDOW w AS (PARTITION BY airport ORDER BY ts, lightning_id),
         wb AS (PARTITION BY airport ORDER BY ts, lightning_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wa AS (PARTITION BY airport ORDER BY ts, lightning_id
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
         wc AS (PARTITION BY airport ORDER BY ts, lightning_id
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
t AS (
  SELECT *, (ts - p_any) / 1e6 AS dt,
    sqrt((storm_lat_center - airport_lat) ^ 2 + (storm_lon_center - airport_lon) ^ 2)
        AS storm_center_distance
  FROM s),
u AS (SELECT *, lag(storm_center_distance) OVER (PARTITION BY airport ORDER BY ts, lightning_id)
               AS lag_centre FROM t)
SELECT airport, lightning_id,
  dt AS time_since_last_lightning, (ts - p_alert) / 1e6 AS time_since_last_CG20,
  (ts - p_cg) / 1e6 AS time_since_last_cloud_ground, (ts - p_ic) / 1e6 AS time_since_last_intra_cloud,
  CASE WHEN dt IS NOT NULL THEN ln(least(greatest(dt, 0), 3600) + 1) END
      AS time_since_last_lightning2,
  CASE WHEN p_cg IS NOT NULL THEN ln(least(greatest((ts - p_cg) / 1e6, 0), 3600) + 1) END
      AS time_since_last_cloud_ground2,
  CASE WHEN p_ic IS NOT NULL THEN ln(least(greatest((ts - p_ic) / 1e6, 0), 3600) + 1) END
      AS time_since_last_intra_cloud2,
  CASE WHEN p_alert IS NOT NULL THEN ln(least(greatest((ts - p_alert) / 1e6, 0), 3600) + 1) END
      AS time_since_last_CG20_2,
  (x_alert - ts) / 1e6 AS time_to_next_cg20,
  CASE WHEN x_cg3 IS NOT NULL THEN least((x_cg3 - ts) / 1e6, 3600) END AS time_to_next_cg3,
  ln((x_alert - ts) / 1e6 + 1) AS target_log_time,
  CAST(CASE WHEN x_alert IS NULL THEN NULL WHEN (x_alert - ts) <= 300e6 THEN 0
       WHEN (x_alert - ts) <= 600e6 THEN 1 WHEN (x_alert - ts) <= 1200e6 THEN 2
       WHEN (x_alert - ts) <= 1800e6 THEN 3 ELSE 4 END AS INTEGER) AS target_bins,
  CAST((x_alert - ts) > 600e6 AS INTEGER) AS y_10, CAST((x_alert - ts) > 900e6 AS INTEGER) AS y_15,
  CAST((x_alert - ts) > 1800e6 AS INTEGER) AS y_30,
  CAST(CASE WHEN x_cg3 IS NOT NULL THEN least((x_cg3 - ts) / 1e6, 3600) END > 900 AS INTEGER)
      AS y_15_3k,
  count_1min, count_5min, count_10min, count_20min, count_30min,
  ln(count_1min + 1) AS log_count_1min, ln(count_5min + 1) AS log_count_5min,
  ln(count_10min + 1) AS log_count_10min, ln(count_20min + 1) AS log_count_20min,
  ln(count_30min + 1) AS log_count_30min,
  ic_count_5min, ic_count_10min, ic_count_20min, cg_count_5min, cg_count_10min, cg_count_20min,
  ln(ic_count_5min + 1) AS log_ic_count_5min, ln(ic_count_10min + 1) AS log_ic_count_10min,
  ln(ic_count_20min + 1) AS log_ic_count_20min, ln(cg_count_5min + 1) AS log_cg_count_5min,
  ln(cg_count_10min + 1) AS log_cg_count_10min, ln(cg_count_20min + 1) AS log_cg_count_20min,
  count_1min / 1.0 AS rate_1min, count_5min / 5.0 AS rate_5min, count_10min / 10.0 AS rate_10min,
  ln(count_10min - count_5min + 1) AS rate_trend,
  (count_5min / 5.0) / (count_10min / 10.0 + 1e-6) AS activity_decay,
  count_1min / 1.0 - count_5min / 5.0 AS activity_acceleration,
  mean_dist_1min, mean_dist_5min, mean_dist_10min, min_dist_1min, min_dist_5min, min_dist_10min,
  mean_dist_1min - mean_dist_10min AS distance_trend,
  std_lat_10min, std_lon_10min, std_lat_10min + std_lon_10min AS storm_spread,
  mean_azimuth_1min, mean_azimuth_10min, std_azimuth_1min, std_azimuth_10min,
  mean_azimuth_1min - mean_azimuth_10min AS azimuth_change,
  mean_amplitude_1min, mean_amplitude_10min, max_amplitude_1min, max_amplitude_10min,
  std_amplitude_10min, ln(coalesce(std_amplitude_10min, 0) + 1) AS log_std_amplitude_10min,
  mean_amplitude_1min - mean_amplitude_10min AS amplitude_change,
  CASE WHEN airport_alert_id IS NOT NULL THEN make_timestamp(a_start) END AS alert_start,
  CASE WHEN airport_alert_id IS NOT NULL THEN least((ts - a_start) / 1e6, 3600) END AS alert_duration,
  dt AS delta_t,
  CASE WHEN dt IS NULL OR dt >= 3600 THEN 0 ELSE dist - lag_dist END AS delta_dist,
  CASE WHEN dt IS NULL OR dt >= 3600 THEN 0 ELSE (dist - lag_dist) / (dt + 1e-6) END
      AS storm_velocity,
  CASE WHEN dt IS NULL OR dt >= 3600 THEN 0 ELSE azimuth - lag_az END AS azimuth_diff,
  ln(abs(CASE WHEN dt IS NULL OR dt >= 3600 THEN 0 ELSE azimuth - lag_az END) + 1)
      AS storm_direction_change,
  storm_lat_center, storm_lon_center, airport_lat, airport_lon, storm_center_distance,
  CASE WHEN dt IS NULL THEN NULL WHEN dt >= 3600 THEN storm_center_distance * 0
       ELSE storm_center_distance - lag_centre END AS storm_center_move,
  (CASE WHEN dt IS NULL THEN NULL WHEN dt >= 3600 THEN storm_center_distance * 0
        ELSE storm_center_distance - lag_centre END) / (dt + 1) AS storm_center_velocity,
  cg_count_10min / (count_10min + 1e-6) AS cg_ratio,
  CAST(count_1min > 5 AS INTEGER) AS burst_indicator,
  CAST(coalesce(dt > 1800, FALSE) AS INTEGER) AS silence_30min,
  CAST(NOT icloud AS INTEGER) AS cg, CAST(icloud AS INTEGER) AS ic,
  (NOT icloud AND dist <= 20) AS cg_20km, (NOT icloud AND dist <= 3) AS cg_3km,
  CAST(year(make_timestamp(ts)) AS INTEGER) AS year,
  CAST(month(make_timestamp(ts)) AS INTEGER) AS month,
  CAST(hour(make_timestamp(ts)) AS INTEGER) AS hour,
  strftime(make_timestamp(ts), '%Y-%m') AS mois_annee,
  CASE WHEN month(make_timestamp(ts)) IN (12, 1, 2) THEN 'Hiver'
       WHEN month(make_timestamp(ts)) IN (3, 4, 5) THEN 'Printemps'
       WHEN month(make_timestamp(ts)) IN (6, 7, 8) THEN 'Été' ELSE 'Automne' END AS season,
  sin(2 * pi() * hour(make_timestamp(ts)) / 24.0) AS hour_sin,
  cos(2 * pi() * hour(make_timestamp(ts)) / 24.0) AS hour_cos,
  sin(2 * pi() * month(make_timestamp(ts)) / 12.0) AS month_sin,
  cos(2 * pi() * month(make_timestamp(ts)) / 12.0) AS month_cos
FROM u
"""


def features_sql() -> str:
    return FEATURES_SQL.format(clean=CLEAN_STRIKES_SQL)


def family_sql(family: str) -> str:
    cols = ", ".join(KEY + FAMILIES[family])
    return f"SELECT {cols} FROM ({features_sql()}) AS f"


def feature_family_sql() -> dict:
    names = {"recency": "recency_features", "targets": "next_strike_targets",
             "activity": "rolling_activity", "distance": "rolling_distance_stats",
             "spread": "rolling_spread", "azimuth": "rolling_azimuth_stats",
             "amplitude": "rolling_amplitude_stats", "alert": "alert_elapsed",
             "motion": "strike_motion", "centroid": "storm_centroid",
             "calendar": "calendar_features", "regime": "regime_indicators"}
    return {q: family_sql(f) for f, q in names.items()}
