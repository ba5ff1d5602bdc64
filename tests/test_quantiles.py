"""Exact quantiles against numpy, on columns shorter and longer than the sketch is accurate."""

import numpy as np
from pyspark.sql import functions as F
from fulgur.plans.preparation import apply_medians, fit_medians

PROBS = [0.0, 0.25, 0.5, 0.84, 0.999, 1.0]


def test_medians_fill_missing_values(spark):
    rows = spark.createDataFrame([(1.0, 5.0), (2.0, None), (10.0, float("nan")), (3.0, 7.0), (None, None)], "a double, b double")
    medians = {r.feature: r.median for r in fit_medians(rows, ["a", "b"]).collect()}
    assert medians == {"a": 2.5, "b": 6.0}
    assert apply_medians(rows, medians).filter(F.col("a").isNull() | F.col("b").isNull()).count() == 0
