"""Per-strike features against a brute-force SQL statement, plus hand traces."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duck_views
from fulgur.operators.features import FeatureOptions, strike_features
from fulgur.plans import features as jobs
from fulgur.schema import STRIKE_SCHEMA
from fulgur.sources.strikes import load_clean_strikes

FAMILY_JOBS = {
    "recency_features": jobs.recency_features,
    "next_strike_targets": jobs.next_strike_targets,
    "rolling_activity": jobs.rolling_activity,
    "rolling_distance_stats": jobs.rolling_distance_stats,
    "rolling_spread": jobs.rolling_spread,
    "rolling_azimuth_stats": jobs.rolling_azimuth_stats,
    "rolling_amplitude_stats": jobs.rolling_amplitude_stats,
    "alert_elapsed": jobs.alert_elapsed,
    "strike_motion": jobs.strike_motion,
    "storm_centroid": jobs.storm_centroid,
    "calendar_features": jobs.calendar_features,
    "regime_indicators": jobs.regime_indicators,
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_views(sf001)


@pytest.mark.parametrize("name", sorted(FAMILY_JOBS))
def test_family_matches_sql(spark, sf001, duck, name):
    got = FAMILY_JOBS[name](spark, sf001).toPandas()
    want = duck.execute(jobs.feature_family_sql()[name]).df()
    assert_same_rows(got, want, list(want.columns), ["airport", "lightning_id"],
                     rel=1e-7, abs_tol=1e-7)


def _strikes(spark, rows):
    """rows: (lightning_id, seconds, icloud, dist, alert id)."""
    base = dt.datetime(2020, 7, 1, 12, 0, 0)
    data = [(i, i, a, base + dt.timedelta(seconds=s), 0.0, 0.0, "A", float(d), 0.0, 1.0, 1.0,
             ic, None) for i, s, ic, d, a in rows]
    return spark.createDataFrame(data, STRIKE_SCHEMA)


def test_hand_traced_rows(spark):
    df = _strikes(spark, [(1, 0, False, 2, 1), (2, 30, True, 10, None), (3, 30, False, 20, 1),
                          (4, 60, True, 25, None), (5, 3660, False, 3, 2)])
    f = strike_features(df, None, FeatureOptions()).orderBy("lightning_id").toPandas()
    assert f["count_1min"].tolist() == [1, 2, 3, 3, 1]
    assert f["time_since_last_lightning"].fillna(-1).tolist() == [-1, 30, 0, 30, 3600]
    assert f["time_to_next_cg20"].fillna(-1).tolist() == [30, 0, 3630, 3600, -1]
    assert f["time_to_next_cg3"].tolist() == [0, 3600, 3600, 3600, 0]
    assert f["delta_dist"].tolist() == [0, 8, 10, 5, 0]
    assert f["alert_duration"].fillna(-1).tolist() == [0, -1, 30, -1, 0]
    assert f["silence_30min"].tolist() == [0, 0, 0, 0, 1]
    assert f["target_bins"].fillna(-1).tolist() == [0, 0, 4, 4, -1]


def test_bucket_width_does_not_change_features(spark, sf001):
    from fulgur.sources.strikes import load_clean_strikes
    cols = ["airport", "lightning_id", "count_30min", "time_since_last_CG20", "storm_center_move",
            "time_to_next_cg3", "std_lat_10min"]
    a = strike_features(load_clean_strikes(spark, sf001), None,
                        FeatureOptions(bucket_seconds=3600)).select(*cols).toPandas()
    b = strike_features(load_clean_strikes(spark, sf001), None,
                        FeatureOptions(bucket_seconds=7 * 86400)).select(*cols).toPandas()
    assert_same_rows(a, b, cols, ["airport", "lightning_id"], rel=1e-9, abs_tol=1e-9)


def test_many_strikes_in_one_hour(spark):
    """Trailing figures of 100,000 strikes within an hour, against pandas; strikes are made up for the test."""
    import numpy as np
    import pandas as pd
    rng = np.random.default_rng(5)
    n = 100_000
    at = np.sort(rng.integers(0, 3_600_000, n))  # milliseconds, many of them shared
    raw = pd.DataFrame({"lightning_id": np.arange(n), "date": pd.Timestamp("2020-07-01 11:30") + pd.to_timedelta(at, "ms"),
                        "lat": 50 + rng.normal(0, 0.1, n), "dist": rng.uniform(0, 30, n).round(3),
                        "amplitude": np.where(rng.random(n) < 0.1, np.nan, rng.normal(0, 30, n))})
    rows = raw.assign(lightning_airport_id=raw.lightning_id, airport_alert_id=None, lon=1.0, airport="A", azimuth=7.0, maxis=1.0,
                      icloud=False, is_last_lightning_cloud_ground=None)
    rows = rows.astype(object).where(rows.notna(), None)[[f.name for f in STRIKE_SCHEMA]]
    cols = ["min_dist_1min", "mean_dist_10min", "std_lat_10min", "std_lon_10min", "std_azimuth_1min", "max_amplitude_10min",
            "std_amplitude_10min", "mean_amplitude_1min"]
    got = strike_features(spark.createDataFrame(rows, STRIKE_SCHEMA), None, FeatureOptions()).select("lightning_id", *cols)
    got = got.toPandas().sort_values("lightning_id").reset_index(drop=True)
    by_time = raw.set_index("date")
    one, ten = by_time.rolling("1min", min_periods=1), by_time.rolling("10min", min_periods=1)
    want = {"min_dist_1min": one.dist.min(), "mean_dist_10min": ten.dist.mean(), "std_lat_10min": ten.lat.std().fillna(0),
            "max_amplitude_10min": ten.amplitude.max(), "std_amplitude_10min": ten.amplitude.std(), "mean_amplitude_1min": one.amplitude.mean()}
    for c, v in want.items():
        np.testing.assert_allclose(got[c].astype(float), v.to_numpy(), rtol=1e-6, atol=1e-6, err_msg=c)
    assert (got[["std_lon_10min", "std_azimuth_1min"]] == 0).all(axis=None)


def test_strikes_are_moved_once(spark, sf001):
    """Alert starts and what earlier buckets hold are looked up without a shuffle of the strikes."""
    strikes = load_clean_strikes(spark, sf001).localCheckpoint()
    plan = strike_features(strikes, None, FeatureOptions(families=("amplitude",), targets=False))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
