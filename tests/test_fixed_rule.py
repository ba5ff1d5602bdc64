"""Fixed 30-minute rule: SQL statement of the islands, hand-traced case, laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_views
from fulgur.operators.fixed_hold import fixed_hold_intervals, fixed_hold_rows
from fulgur.plans import fixed_rule
from fulgur.schema import STRIKE_SCHEMA


def _strikes(spark, rows):
    """rows: (lightning_id, seconds, icloud, dist)."""
    base = dt.datetime(2020, 7, 1, 12, 0, 0)
    data = [(i, i, None, base + dt.timedelta(seconds=s), 0.0, 0.0, "A", float(d), 0.0, 1.0, 1.0, ic, None)
            for i, s, ic, d in rows]
    return spark.createDataFrame(data, STRIKE_SCHEMA)


def test_hand_traced_case(spark):
    df = _strikes(spark, [(1, 0, False, 5), (2, 0, False, 5), (3, 900, True, 5),
                          (4, 1800, False, 5), (5, 3600, True, 5), (6, 3601, False, 5)])
    rows = fixed_hold_rows(df).orderBy("lightning_id").toPandas()
    assert rows["alerte_base"].tolist() == [0, 1, 1, 1, 1, 0]
    iv = fixed_hold_intervals(fixed_hold_rows(df)).orderBy("alert_start").toPandas()
    assert len(iv) == 2
    assert iv["n_cg20"].tolist() == [3, 1]
    sc = fixed_rule.fixed_hold_scorecard_of(df).toPandas().iloc[0]
    assert (sc.cg20_total, sc.covered, sc.alerts, sc.false_alerts) == (4, 2, 2, 1)
    assert (sc.pod, sc.far, sc.csi) == (0.5, 0.5, 0.4)
    assert sc.alert_seconds == 5400


def test_scorecard_matches_sql(spark, sf001):
    got = fixed_rule.fixed_hold_scorecard(spark, sf001).toPandas()
    want = duck_views(sf001).execute(fixed_rule.fixed_rule_sql()["fixed_hold_scorecard"]).df()
    cols = list(want.columns)
    assert_same_rows(got, want, cols, ["airport"])
    assert (got.covered + got.missed == got.cg20_total).all()


def test_intervals_match_sql_and_are_disjoint(spark, sf001):
    got = fixed_rule.fixed_hold_intervals(spark, sf001).toPandas()
    want = duck_views(sf001).execute(fixed_rule.fixed_rule_sql()["fixed_hold_intervals"]).df()
    assert_same_rows(got, want, list(want.columns), ["airport", "alert_start"])
    for _, g in got.sort_values(["airport", "alert_start"]).groupby("airport"):
        assert (g.alert_start.iloc[1:].values > g.alert_end.iloc[:-1].values).all()


def test_partition_count_does_not_change_result(spark, sf001):
    from fulgur.sources.strikes import load_clean_strikes
    a = fixed_rule.fixed_hold_scorecard_of(load_clean_strikes(spark, sf001)).toPandas()
    b = fixed_rule.fixed_hold_scorecard_of(
        load_clean_strikes(spark, sf001).repartition(13, F.rand(7))).toPandas()
    assert_same_rows(a, b, list(a.columns), ["airport"])


def test_false_alerts_match_sql_and_scorecard(spark, sf001):
    got = fixed_rule.fixed_hold_false_alerts(spark, sf001).toPandas()
    want = duck_views(sf001).execute(fixed_rule.fixed_rule_sql()["fixed_hold_false_alerts"]).df()
    cols = ["airport", "alert_start", "alert_end", "minutes"]
    assert_same_rows(got, want[cols], cols, ["airport", "alert_start"])
    card = fixed_rule.fixed_hold_scorecard(spark, sf001).toPandas().set_index("airport")
    per_site = got.groupby("airport").size()
    for airport, row in card.iterrows():
        assert per_site.get(airport, 0) == row["false_alerts"]
