"""Checks of recorded alerts and scores, against SQL that pairs rows."""

import pytest

from conftest import assert_same_rows, data_dir, duck_views
from fulgur.plans import audits

JOBS = {
    "site_month_activity": (audits.SITE_MONTH_ACTIVITY_SQL, ["airport", "month"]),
    "audit_recorded_alerts": (audits.AUDIT_RECORDED_ALERTS_SQL, ["airport", "airport_alert_id"]),
    "score_drift_by_month": (audits.SCORE_DRIFT_BY_MONTH_SQL, ["airport", "month", "horizon"]),
    "reconcile_score_feed": (audits.RECONCILE_SCORE_FEED_SQL, ["airport"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql(spark, name):
    folder, (sql, key) = data_dir("sf0.01"), JOBS[name]
    want = duck_views(folder).execute(sql).df()
    got = getattr(audits, name)(spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want, list(want.columns), key)
