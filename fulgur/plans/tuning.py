"""Threshold tuning of the score-driven rule over chronological folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulgur.operators.adaptive import sweep_thresholds
from fulgur.operators.folds import time_folds as assign_folds
from fulgur.operators.sequence import MICROS
from fulgur.sources.scores import load_scored_strikes
from fulgur.sources.strikes import load_clean_strikes

# Threshold grid of the sweep: 0.30 to 0.94 in steps of 0.02 (33 values).
SWEEP_GRID = [round(0.30 + 0.02 * i, 2) for i in range(33)]


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five chronological folds of near-equal size over the clean strikes."""
    return assign_folds(load_clean_strikes(spark, data_dir)).select("airport", "lightning_id",
                                                                    "fold")


def threshold_sweep_of(scored: DataFrame, grid=SWEEP_GRID, k: int = 5, hold: int = 600,
                       recheck: int = 30) -> DataFrame:
    """Hours under alert and missed CG20 rate per (threshold, fold)."""
    folds = assign_folds(scored, k=k).withColumn("_fold", F.col("fold"))
    sums = sweep_thresholds(folds, grid, hold=hold, recheck=recheck)
    # every (θ, fold) appears, also a fold without CG20 or without segments
    grid_df = scored.sparkSession.createDataFrame(
        [(float(s), f) for s in grid for f in range(1, k + 1)], "seuil double, fold int")
    out = grid_df.join(sums.withColumnRenamed("_fold", "fold"), on=["seuil", "fold"], how="left")
    cg = F.coalesce(F.col("cg20"), F.lit(0))
    return out.select(
        "seuil", "fold",
        (F.coalesce(F.col("seg_us"), F.lit(0)) / F.lit(3600.0 * MICROS)).alias("duree_h"),
        F.when(cg == 0, F.lit(0.0))
        .otherwise(F.col("unflagged_cg20") / cg).alias("missed_rate"))


def threshold_cv_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule for 33 thresholds on five chronological folds of the scored strikes."""
    return threshold_sweep_of(load_scored_strikes(spark, data_dir))


def select_threshold_of(sweep: DataFrame) -> DataFrame:
    """Per threshold: fold means and deviations, a min-max balanced score and the pick."""
    per = sweep.groupBy("seuil").agg(
        F.avg("duree_h").alias("mean_hours"), F.stddev_samp("duree_h").alias("std_hours"),
        F.avg("missed_rate").alias("mean_missed"),
        F.stddev_samp("missed_rate").alias("std_missed"))
    # the grid has 33 rows, so these whole-table windows run on 33 rows
    w = Window.partitionBy()

    def scaled(c):
        lo, hi = F.min(c).over(w), F.max(c).over(w)
        return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))

    per = per.withColumn("coverage", (F.lit(1.0) - F.col("mean_missed")) * F.lit(100.0))
    per = per.withColumn("score", scaled("mean_hours") + scaled("mean_missed"))
    pick = F.row_number().over(Window.orderBy(F.col("score"), F.col("seuil")))
    return per.withColumn("chosen", pick == 1).select(
        "seuil", "mean_hours", "std_hours", "mean_missed", "std_missed", "coverage", "score",
        "chosen")


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold that best balances alert hours against missed ground strikes."""
    return select_threshold_of(threshold_cv_sweep(spark, data_dir))
