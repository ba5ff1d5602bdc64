"""Profiling jobs against SQL statements of their results, plus small laws."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_views
from fulgur.plans import profile

KEYS = {
    "zone_subsets": ["subset"], "missing_profile": ["column_name"],
    "strike_counts_by_hour": ["airport", "hour"], "month_hour_cg20_counts": ["month", "hour"],
    "recorded_alert_stats": ["airport", "airport_alert_id"],
    "alert_duration_medians": ["airport"], "class_balance": ["is_last"],
    "last_strike_rate": ["airport"], "polarity_share": ["airport"],
    "azimuth_rose": ["airport", "sector"], "year_split": ["split", "airport"],
    "numeric_summary": ["column_name"], "distance_histogram": ["kind", "bin"],
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_views(sf001)


@pytest.mark.parametrize("name", sorted(KEYS))
def test_matches_sql(spark, sf001, duck, name):
    got = getattr(profile, name)(spark, sf001).toPandas()
    want = duck.execute(profile.profile_sql()[name]).df()
    assert_same_rows(got, want, list(want.columns), KEYS[name], rel=1e-9, abs_tol=1e-9)


def test_sample_is_distinct_and_sized(spark, sf001):
    s = profile.sample_strikes(spark, sf001).toPandas()
    assert len(s) == 5000
    assert not s.duplicated(["airport", "lightning_id"]).any()
    again = profile.sample_strikes(spark, sf001).toPandas()
    assert set(zip(s.airport, s.lightning_id)) == set(zip(again.airport, again.lightning_id))


def test_latest_strikes_are_latest(spark, sf001):
    got = profile.latest_strikes(spark, sf001).toPandas()
    assert got.groupby("airport").pos.max().max() <= 10
    first = got[got.pos == 1].set_index("airport").date
    assert (got.groupby("airport").date.max() == first.reindex(got.groupby("airport").date.max().index)).all()


def test_jobs_read_a_written_clean_table(spark, sf001, duck):
    import tempfile

    from fulgur.plans.preparation import clean_strikes
    from fulgur.sources.strikes import CLEAN_TABLE_SETTING

    path = tempfile.mkdtemp(prefix="fulgur-clean-") + "/strikes"
    clean_strikes(spark, sf001, out_path=path)
    spark.conf.set(CLEAN_TABLE_SETTING, path)
    try:
        job = profile.strike_counts_by_hour(spark, sf001)
        plan = job._jdf.queryExecution().executedPlan().toString()
        got = job.toPandas()
    finally:
        spark.conf.unset(CLEAN_TABLE_SETTING)
    want = duck.execute(profile.profile_sql()["strike_counts_by_hour"]).df()
    assert_same_rows(got, want, list(want.columns), KEYS["strike_counts_by_hour"])
    # the scan of the written table keeps only the columns the job uses
    assert "amplitude" not in plan.split("ReadSchema:")[1].split("\n")[0]
