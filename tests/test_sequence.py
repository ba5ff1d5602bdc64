"""Many strikes at one instant: sort keys, trailing counts and folds stay right."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fulgur.operators.folds import time_folds
from fulgur.operators.sequence import Sequence, expand, own_rows


def test_thousands_of_strikes_at_one_instant(spark):
    start = datetime(2020, 7, 1, 5, 59, 50)
    rows = [("A", k, start) for k in range(5_000)] + [("A", 5_000 + k, start + timedelta(seconds=30 * k)) for k in range(1, 4)]
    strikes = spark.createDataFrame(rows, "airport string, lightning_id long, date timestamp")
    seq = Sequence(halo_seconds=3600)
    seen = own_rows(expand(strikes, seq).withColumn("n", F.count("*").over(seq.trailing(60))))
    got = {r.lightning_id: r.n for r in seen.select("lightning_id", "n").collect()}
    # A strike sees those with its timestamp and a smaller id, and none that are 60 seconds old.
    assert got == {k: k + 1 for k in range(5_000)} | {5_001: 5_001, 5_002: 2, 5_003: 2}

    folds = {r.lightning_id: r.fold for r in time_folds(strikes).collect()}
    assert folds == {k: min(i // 1_000 + 1, 5) for i, k in enumerate(sorted(folds))}
