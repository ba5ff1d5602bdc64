"""Per-strike features: recency, trailing activity, motion, storm centre, targets.

Everything is computed in one pass over (site, time bucket) partitions with a
70-minute halo (see ``sequence``): trailing frames reach 30 minutes back, and
the storm-centre move needs the previous row (up to an hour back) together with
that row's own 10-minute frame. Look-ups without a bound (latest earlier row of
a kind, next later ground strike) use per-bucket carries. Each partition is put in
order once and its frames are computed on whole columns (see ``trailing``).

Conventions. Order within a site is ``(date, lightning_id)``. ``R(w)`` is the
set of rows with time in ``(t - w, t]`` that are not after the row, the row
itself included. Durations are seconds as doubles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from fulgur.functions.calendar import calendar_columns
from fulgur.operators.fixed_hold import INNER_KM, OUTER_KM
from fulgur.operators.sequence import (
    BUCKET, HALO, MICROS, TS, Sequence, bucket_carry, in_buckets, join_carry, seconds_between,
)
from fulgur.operators.trailing import COUNTS, MEASURES, TIMES, surroundings
from fulgur.session import dealt, stored

EPS = 1e-6
RECENCY_CAP = 3600.0
MOTION_GAP = 3600.0
ALERT_CAP = 3600.0
CG3_CAP = 3600.0

# The 56 model features of the training table, in the order the trained
# models list them.
MODEL_FEATURES = [
    "min_dist_5min", "time_since_last_CG20_2", "log_count_30min", "amplitude_change",
    "activity_decay", "time_since_last_intra_cloud2", "log_cg_count_10min", "min_dist_1min",
    "cg_20km", "log_std_amplitude_10min", "is_cloud_ground", "log_cg_count_20min",
    "burst_indicator", "hour", "storm_direction_change", "time_since_last_cloud_ground2",
    "std_lat_10min", "mean_dist_1min", "dist", "log_count_5min", "alert_duration",
    "delta_dist", "log_ic_count_10min", "storm_center_distance", "silence_30min",
    "azimuth_diff", "max_amplitude_10min", "std_azimuth_10min", "storm_spread", "month",
    "mean_azimuth_1min", "log_count_20min", "std_azimuth_1min", "azimuth",
    "storm_center_velocity", "log_ic_count_5min", "max_amplitude_1min", "storm_velocity",
    "mean_dist_10min", "storm_center_move", "mean_azimuth_10min", "mean_amplitude_1min",
    "cg_ratio", "rate_trend", "log_ic_count_20min", "min_dist_10min", "azimuth_change",
    "distance_trend", "mean_dist_5min", "mean_amplitude_10min", "std_lon_10min",
    "time_since_last_lightning2", "log_count_10min", "log_cg_count_5min",
    "activity_acceleration", "log_count_1min",
]

TARGET_COLUMNS = ["time_to_next_cg20", "time_to_next_cg3", "target_log_time", "target_bins"]
ID_COLUMNS = ["airport", "lightning_id", "lightning_airport_id", "airport_alert_id", "date"]

# Output columns of each feature family, keyed by family name.
FAMILIES = {
    "recency": ["time_since_last_lightning", "time_since_last_CG20",
                "time_since_last_cloud_ground", "time_since_last_intra_cloud",
                "time_since_last_lightning2", "time_since_last_cloud_ground2",
                "time_since_last_intra_cloud2", "time_since_last_CG20_2"],
    "targets": ["time_to_next_cg20", "time_to_next_cg3", "target_log_time", "target_bins",
                "y_10", "y_15", "y_30", "y_15_3k"],
    "activity": (["count_1min", "count_5min", "count_10min", "count_20min", "count_30min",
                  "log_count_1min", "log_count_5min", "log_count_10min", "log_count_20min",
                  "log_count_30min", "ic_count_5min", "ic_count_10min", "ic_count_20min",
                  "cg_count_5min", "cg_count_10min", "cg_count_20min",
                  "log_ic_count_5min", "log_ic_count_10min", "log_ic_count_20min",
                  "log_cg_count_5min", "log_cg_count_10min", "log_cg_count_20min",
                  "rate_1min", "rate_5min", "rate_10min", "rate_trend", "activity_decay",
                  "activity_acceleration"]),
    "distance": ["mean_dist_1min", "mean_dist_5min", "mean_dist_10min", "min_dist_1min",
                 "min_dist_5min", "min_dist_10min", "distance_trend"],
    "spread": ["std_lat_10min", "std_lon_10min", "storm_spread"],
    "azimuth": ["mean_azimuth_1min", "mean_azimuth_10min", "std_azimuth_1min",
                "std_azimuth_10min", "azimuth_change"],
    "amplitude": ["mean_amplitude_1min", "mean_amplitude_10min", "max_amplitude_1min",
                  "max_amplitude_10min", "std_amplitude_10min", "log_std_amplitude_10min",
                  "amplitude_change"],
    "alert": ["alert_start", "alert_duration"],
    "motion": ["delta_t", "delta_dist", "storm_velocity", "azimuth_diff",
               "storm_direction_change"],
    "centroid": ["storm_lat_center", "storm_lon_center", "airport_lat", "airport_lon",
                 "storm_center_distance", "storm_center_move", "storm_center_velocity"],
    "calendar": ["year", "month", "hour", "mois_annee", "season", "hour_sin", "hour_cos",
                 "month_sin", "month_cos"],
    "regime": ["cg_ratio", "burst_indicator", "silence_30min", "cg", "ic", "cg_20km",
               "cg_3km"],
}

# What each family reads of the figures over trailing frames.
FIGURES = {
    "activity": COUNTS, "regime": COUNTS,
    "distance": [c for c in MEASURES if "_dist_" in c],
    "spread": ["std_lat_10min", "std_lon_10min"],
    "azimuth": [c for c in MEASURES if "_azimuth_" in c],
    "amplitude": [c for c in MEASURES if "_amplitude_" in c],
    "motion": ["_lag_dist", "_lag_az"],
    "centroid": [c for c in MEASURES if c.endswith("_center")],
}


@dataclass(frozen=True)
class FeatureOptions:
    """Switches between the training and the serving form of the features.

    ``serving`` fills missing recency and the first centroid move with 0, and
    treats an absent alert id as alert duration 0. ``targets`` adds the
    look-ahead targets and labels (never available when serving).
    ``cg3_include_current`` keeps the current row as a candidate for the next
    ground strike within 3 km, as the original target definition does.
    ``group`` names the columns of one ordered sequence (one site by default;
    one site of one uploaded file when scoring uploads).
    ``families`` limits the work and the result to some feature families.
    """

    serving: bool = False
    targets: bool = True
    cg3_include_current: bool = True
    bucket_seconds: int = 7 * 24 * 3600
    group: tuple = ("airport",)
    families: tuple = tuple(FAMILIES)


def _log_cap(x: Column, cap: float = RECENCY_CAP) -> Column:
    """ln(min(max(x, 0), cap) + 1), keeping null as null."""
    return F.when(x.isNotNull(), F.log1p(F.least(F.greatest(x, F.lit(0.0)), F.lit(cap))))


def _sd0(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def site_lookup(sites: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Site coordinates for the strike join, broadcast when provably small.

    The site dimension has one row per protected site; its size is checked
    before it is broadcast, and a larger table falls back to a shuffle join.
    """
    lookup = sites.select("airport", F.col("lat").alias("airport_lat"),
                          F.col("lon").alias("airport_lon"))
    n = lookup.count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def strike_features(strikes: DataFrame, sites: DataFrame | None = None,
                    options: FeatureOptions = FeatureOptions()) -> DataFrame:
    """All per-strike features of a clean strike set.

    Returns the input columns plus every column of ``FAMILIES`` (the target
    family only with ``options.targets``).
    """
    seq = Sequence(group=tuple(options.group), bucket_seconds=options.bucket_seconds,
                   halo_seconds=70 * 60)
    has_alert_id = F.col("airport_alert_id").isNotNull()
    cg = ~F.col("icloud")
    cg3 = cg & (F.col("dist") <= F.lit(INNER_KM))

    # Recorded-alert start: one keyed aggregation joined back on the alert key, while rows are still short.
    akey = list(dict.fromkeys([*options.group, "airport", "airport_alert_id"]))
    base_cols = [*akey, *(c for c in strikes.columns if c not in akey)]
    alerts = (strikes.filter(has_alert_id).groupBy(*akey)
              .agg(F.min("date").alias("alert_start")).withColumn("_spread", F.lit(0)))
    # most strikes have no alert id; spreading them keeps a site's share of them out of one task
    spread = F.when(has_alert_id, 0).otherwise(F.pmod(F.unix_micros("date"), F.lit(997))).cast("int")
    # Alerts and buckets are few; written first, Spark sees that and joins them without moving the strikes.
    x = strikes.withColumn("_spread", spread).join(stored(alerts, "alerts"), on=[*akey, "_spread"], how="left").drop("_spread")

    carry = bucket_carry(
        in_buckets(strikes, replace(seq, halo_seconds=0)), seq,
        prev_max={"_c_any": F.col(TS), "_c_alert": F.when(has_alert_id, F.col(TS)),
                  "_c_cg": F.when(cg, F.col(TS)), "_c_ic": F.when(F.col("icloud"), F.col(TS))},
        next_min={"_n_alert": F.when(has_alert_id, F.col(TS)), "_n_cg3": F.when(cg3, F.col(TS))})
    x = dealt(join_carry(in_buckets(x, seq), stored(carry, "carry"), seq), strikes.count(), *seq.parts)
    kept = [x.schema[c] for c in x.columns if c not in (BUCKET, HALO, *carry.columns) or c in seq.group]
    added = [StructField(c, kind()) for names, kind in ((TIMES, LongType), (COUNTS, LongType), (MEASURES, DoubleType)) for c in names]
    itself, wanted = options.cg3_include_current, {c for f in options.families for c in FIGURES.get(f, [])}
    x = x.groupBy(*seq.parts).applyInArrow(lambda rows: surroundings(rows, wanted, INNER_KM, itself), StructType(kept + added))

    if sites is not None:
        x = x.join(site_lookup(sites), on="airport", how="left")
    else:
        x = x.withColumn("airport_lat", F.lit(None).cast("double")) \
             .withColumn("airport_lon", F.lit(None).cast("double"))

    def centre(lat: str, lon: str) -> Column:
        return F.sqrt((F.col(lat) - F.col("airport_lat")) ** 2 + (F.col(lon) - F.col("airport_lon")) ** 2)

    x = x.withColumn("storm_center_distance", centre("storm_lat_center", "storm_lon_center"))
    x = x.withColumn("_lag_centre", centre("_lag_lat_center", "_lag_lon_center"))

    delta_t = seconds_between(F.col(TS), F.col("_p_any"))
    near_prev = F.col("_lag_ts").isNotNull() & (delta_t < F.lit(MOTION_GAP))
    out = {}
    # recency
    out["time_since_last_lightning"] = delta_t
    out["time_since_last_CG20"] = seconds_between(F.col(TS), F.col("_p_alert"))
    out["time_since_last_cloud_ground"] = seconds_between(F.col(TS), F.col("_p_cg"))
    out["time_since_last_intra_cloud"] = seconds_between(F.col(TS), F.col("_p_ic"))
    for raw, logname in (("time_since_last_lightning", "time_since_last_lightning2"),
                         ("time_since_last_cloud_ground", "time_since_last_cloud_ground2"),
                         ("time_since_last_intra_cloud", "time_since_last_intra_cloud2"),
                         ("time_since_last_CG20", "time_since_last_CG20_2")):
        v = _log_cap(out[raw])
        out[logname] = F.coalesce(v, F.lit(0.0)) if options.serving else v
    # activity
    for m in (1, 5, 10, 20, 30):
        out[f"count_{m}min"] = F.col(f"count_{m}min")
        out[f"log_count_{m}min"] = F.log1p(F.col(f"count_{m}min"))
    for m in (5, 10, 20):
        for k in ("ic", "cg"):
            out[f"{k}_count_{m}min"] = F.col(f"{k}_count_{m}min")
            out[f"log_{k}_count_{m}min"] = F.log1p(F.col(f"{k}_count_{m}min"))
    for m in (1, 5, 10):
        out[f"rate_{m}min"] = F.col(f"count_{m}min") / F.lit(float(m))
    out["rate_trend"] = F.log1p(F.col("count_10min") - F.col("count_5min"))
    out["activity_decay"] = out["rate_5min"] / (out["rate_10min"] + F.lit(EPS))
    out["activity_acceleration"] = out["rate_1min"] - out["rate_5min"]
    # distance, spread, azimuth, amplitude
    for m in (1, 5, 10):
        out[f"mean_dist_{m}min"] = F.col(f"mean_dist_{m}min")
        out[f"min_dist_{m}min"] = F.col(f"min_dist_{m}min")
    out["distance_trend"] = F.col("mean_dist_1min") - F.col("mean_dist_10min")
    out["std_lat_10min"] = F.col("std_lat_10min")
    out["std_lon_10min"] = F.col("std_lon_10min")
    out["storm_spread"] = F.col("std_lat_10min") + F.col("std_lon_10min")
    for m in (1, 10):
        out[f"mean_azimuth_{m}min"] = F.col(f"mean_azimuth_{m}min")
    for m in (1, 10):
        out[f"std_azimuth_{m}min"] = F.col(f"std_azimuth_{m}min")
    out["azimuth_change"] = F.col("mean_azimuth_1min") - F.col("mean_azimuth_10min")
    for m in (1, 10):
        out[f"mean_amplitude_{m}min"] = F.col(f"mean_amplitude_{m}min")
    for m in (1, 10):
        out[f"max_amplitude_{m}min"] = F.col(f"max_amplitude_{m}min")
    out["std_amplitude_10min"] = F.col("std_amplitude_10min")
    out["log_std_amplitude_10min"] = F.log1p(F.coalesce(F.col("std_amplitude_10min"), F.lit(0.0)))
    out["amplitude_change"] = F.col("mean_amplitude_1min") - F.col("mean_amplitude_10min")
    # motion
    out["delta_t"] = delta_t
    dd = F.when(near_prev, F.col("dist") - F.col("_lag_dist")).otherwise(F.lit(0.0))
    out["delta_dist"] = dd
    out["storm_velocity"] = F.when(near_prev, dd / (delta_t + F.lit(EPS))).otherwise(F.lit(0.0))
    az = F.when(near_prev, F.col("azimuth") - F.col("_lag_az")).otherwise(F.lit(0.0))
    out["azimuth_diff"] = az
    out["storm_direction_change"] = F.log1p(F.abs(az))
    # centroid
    out["storm_lat_center"] = F.col("storm_lat_center")
    out["storm_lon_center"] = F.col("storm_lon_center")
    out["airport_lat"] = F.col("airport_lat")
    out["airport_lon"] = F.col("airport_lon")
    out["storm_center_distance"] = F.col("storm_center_distance")
    move = (F.when(F.col("_p_any").isNull(), F.lit(None).cast("double"))
            .when(~near_prev, F.when(F.col("storm_center_distance").isNotNull(), F.lit(0.0)))
            .otherwise(F.col("storm_center_distance") - F.col("_lag_centre")))
    if options.serving:
        move = F.coalesce(move, F.when(F.col("_p_any").isNull(), F.lit(0.0)))
    out["storm_center_move"] = move
    out["storm_center_velocity"] = move / (delta_t + F.lit(1.0))
    # regime
    out["cg_ratio"] = F.col("cg_count_10min") / (F.col("count_10min") + F.lit(EPS))
    out["burst_indicator"] = (F.col("count_1min") > 5).cast("int")
    out["silence_30min"] = F.coalesce((delta_t > F.lit(1800.0)).cast("int"), F.lit(0))
    out["cg"] = cg.cast("int")
    out["ic"] = F.col("icloud").cast("int")
    out["is_cloud_ground"] = cg.cast("int")
    out["cg_20km"] = cg & (F.col("dist") <= F.lit(OUTER_KM))
    out["cg_3km"] = cg3
    # targets
    if options.targets:
        t20 = seconds_between(F.col("_x_alert"), F.col(TS))
        t3 = F.least(seconds_between(F.col("_x_cg3"), F.col(TS)), F.lit(CG3_CAP))
        t3 = F.when(F.col("_x_cg3").isNotNull(), t3)
        out["time_to_next_cg20"] = t20
        out["time_to_next_cg3"] = t3
        out["target_log_time"] = F.log1p(t20)
        out["target_bins"] = (F.when(t20.isNull(), F.lit(None))
                              .when(t20 <= 300, 0).when(t20 <= 600, 1).when(t20 <= 1200, 2)
                              .when(t20 <= 1800, 3).otherwise(4)).cast("int")
        for name, secs in (("y_10", 600), ("y_15", 900), ("y_30", 1800)):
            out[name] = (t20 > F.lit(float(secs))).cast("int")
        out["y_15_3k"] = (t3 > F.lit(900.0)).cast("int")

    x = x.select(*base_cols, TS, *[v.alias(k) for k, v in out.items()], "alert_start")
    dur = F.least(seconds_between(F.col(TS), F.unix_micros("alert_start")), F.lit(ALERT_CAP))
    dur = F.when(F.col("airport_alert_id").isNotNull(), dur)
    if options.serving:
        dur = F.coalesce(dur, F.lit(0.0))
    x = x.withColumn("alert_duration", dur)
    x = x.select("*", *calendar_columns(F.col("date")))
    other = {c for f in FAMILIES if f not in options.families for c in FAMILIES[f]}
    return x.drop(TS, *(other - {c for f in options.families for c in FAMILIES[f]} - set(base_cols)))


def feature_columns(family: str) -> list:
    return list(FAMILIES[family])


__all__ = ["MODEL_FEATURES", "TARGET_COLUMNS", "ID_COLUMNS", "FAMILIES", "FeatureOptions",
           "strike_features", "feature_columns", "site_lookup", "math", "MICROS"]
