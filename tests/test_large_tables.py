"""Large tables are dealt to so many tasks that none of them sorts too many rows."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fulgur import session
from fulgur.operators.features import FeatureOptions, strike_features
from fulgur.schema import STRIKE_COLUMNS
from fulgur.sources.scores import latest_scores
from fulgur.sources.strikes import clean_strikes


@pytest.fixture
def strikes(spark, monkeypatch):
    """Strikes made up for the test, two a day, and shares of 100 rows for each task."""
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    start = datetime(2020, 1, 1)
    rows = [(f"S{k % 2}", k, k, start + timedelta(hours=12 * k)) for k in range(3_000)]
    x = spark.createDataFrame(rows, "airport string, lightning_id long, lightning_airport_id long, date timestamp")
    known = {"airport_alert_id": F.lit(None).cast("long"), "icloud": F.lit(False), "is_last_lightning_cloud_ground": F.lit(None).cast("boolean")}
    return x.select("*", *(known.get(c, F.lit(1.0)).alias(c) for c in STRIKE_COLUMNS if c not in x.columns)).localCheckpoint()


def most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_cleaning_and_features(strikes):
    clean = clean_strikes(strikes, strikes.count())
    assert clean.count() == 3_000 and most_in_a_task(clean) < 250
    features = strike_features(strikes, None, FeatureOptions(families=("amplitude",)))
    assert features.count() == 3_000 and most_in_a_task(features) < 400


def test_latest_scores(spark, strikes):
    scores = strikes.select("airport", "lightning_id", F.col("date").alias("scored_at"), F.lit("v1").alias("model_version"),
                            *(F.lit(0.5).alias(c) for c in ("probas_10", "probas_15", "probas_30", "probas_15_3km")))
    latest = latest_scores(scores, scores.count())
    assert latest.count() == 3_000 and most_in_a_task(latest) < 250
