"""Jobs that assess the published horizon scores against realised outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulgur.operators.features import FeatureOptions, strike_features
from fulgur.operators.metrics import (
    classification_counts, evaluate_pairs, model_pairs, ranking_metrics, ratio0, risk_band,
    score_band,
)
from fulgur.sources.scores import latest_scores
from fulgur.sources.strikes import load_clean_strikes, stored_clean_strikes
from fulgur.sources.tables import read_table

# Score column and realised label of each published horizon model.
MODELS = {"10": ("probas_10", "y_10"), "15": ("probas_15", "y_15"),
          "30": ("probas_30", "y_30"), "15_3km": ("probas_15_3km", "y_15_3k")}


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean strikes with their chosen score and their realised horizon labels."""
    feats = strike_features(stored_clean_strikes(spark, data_dir), None,
                            FeatureOptions(targets=True, families=("targets", "calendar", "regime")))
    labels = feats.select("airport", "lightning_id", "dist", "icloud", "season", "cg_20km",
                          "y_10", "y_15", "y_30", "y_15_3k")
    scores = read_table(spark, data_dir, "strike_scores")
    scores = latest_scores(scores, scores.count())
    return labels.join(scores, on=["airport", "lightning_id"], how="inner")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon model: counts, rates at 0.5, AUC, AP, lift and Brier score."""
    pairs = model_pairs(labelled_scores(spark, data_dir), MODELS)
    out = evaluate_pairs(pairs, ["model"])
    return out.select("model", "n", "prevalence", "accuracy", "precision", "recall", "f1", "auc",
                      "ap", "lift", "brier")


def sliced_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality of the 15-minute score per site, season, CG20 flag and in-cloud flag."""
    ls = labelled_scores(spark, data_dir)
    pairs = model_pairs(ls, {"15": MODELS["15"]}, keep=["airport", "season", "cg_20km", "icloud"])
    dims = F.array(
        F.struct(F.lit("airport").alias("dimension"), F.col("airport").alias("value")),
        F.struct(F.lit("season").alias("dimension"), F.col("season").alias("value")),
        F.struct(F.lit("cg_20km").alias("dimension"),
                 F.lower(F.col("cg_20km").cast("string")).alias("value")),
        F.struct(F.lit("icloud").alias("dimension"),
                 F.lower(F.col("icloud").cast("string")).alias("value")))
    # each pair is counted once per dimension: a fixed four-fold fan-out
    sliced = pairs.select("y", "p", F.inline(dims))
    m = ranking_metrics(sliced, ["dimension", "value"])
    m = m.filter((F.col("positives") > 0) & (F.col("positives") < F.col("n")))
    prev = F.col("positives") / F.col("n")
    return m.select("dimension", "value", "n", prev.alias("prevalence"), "auc",
                    (F.lit(2.0) * F.col("auc") - F.lit(1.0)).alias("gini"),
                    F.col("ap").alias("auc_pr"), (F.col("ap") / prev).alias("rp"))


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts and shares per 50-point band of the 10-minute score."""
    pairs = model_pairs(labelled_scores(spark, data_dir), {"10": MODELS["10"]})
    banded = pairs.withColumn("band", score_band(F.col("p") * F.lit(1000.0)))
    out = banded.groupBy("band").agg(F.count(F.lit(1)).alias("total"),
                                     F.count_if(F.col("y") == 1).alias("n_pos"))
    return out.select("band", "total", "n_pos", (F.col("total") - F.col("n_pos")).alias("n_neg"),
                      (F.col("n_pos") / F.col("total")).alias("share_pos"),
                      ((F.col("total") - F.col("n_pos")) / F.col("total")).alias("share_neg"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the 30-minute score at 0.5."""
    pairs = model_pairs(labelled_scores(spark, data_dir), {"30": MODELS["30"]})
    c = classification_counts(pairs, [])
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = ratio0(tp, tp + fp), ratio0(tp, tp + fn)
    p0, r0 = ratio0(tn, tn + fn), ratio0(tn, tn + fp)
    f1_1 = ratio0(F.lit(2) * tp, F.lit(2) * tp + fp + fn)
    f1_0 = ratio0(F.lit(2) * tn, F.lit(2) * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = ratio0(tp + tn, n)

    def wavg(a, b):
        return ratio0(a * s0 + b * s1, n)

    rows = [
        ("0", p0, r0, f1_0, s0), ("1", p1, r1, f1_1, s1),
        ("accuracy", acc, acc, acc, n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        ("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    ]
    # five rows read off one row of confusion counts
    parts = [c.select(F.lit(lab).alias("label"), a.alias("precision"), b.alias("recall"),
                      d.alias("f1"), e.cast("long").alias("support")) for lab, a, b, d, e in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def risk_bands_of(spark: SparkSession, data_dir: str) -> DataFrame:
    strikes = load_clean_strikes(spark, data_dir)
    scores = read_table(spark, data_dir, "strike_scores")
    scores = latest_scores(scores, scores.count())
    x = strikes.join(scores, on=["airport", "lightning_id"], how="inner") \
        .filter(F.col("probas_15").isNotNull())
    danger = F.lit(1.0) - F.col("probas_15")
    return x.select("airport", "lightning_id", "date", "dist", danger.alias("danger")) \
        .withColumn("points", F.col("danger") * F.lit(1000.0)) \
        .withColumn("prediction", F.col("danger") >= F.lit(0.5)) \
        .withColumn("band", risk_band(F.col("danger")))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored strike with its danger (1 - P(no strike in 15 min)) and risk band."""
    return risk_bands_of(spark, data_dir).select("airport", "lightning_id", "danger", "points",
                                                 "prediction", "band")


def top_risk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k strikes with the highest danger (a top-k report)."""
    rb = risk_bands_of(spark, data_dir)
    top = rb.orderBy(F.col("danger").desc(), "lightning_id", "airport").limit(k)
    w = Window.orderBy(F.col("danger").desc(), "lightning_id", "airport")
    # ranks k rows already cut by the top-k sort
    return top.select(F.row_number().over(w).alias("rank"), "airport", "lightning_id", "date",
                      "dist", "danger", "band")


def score_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and max danger and predicted positives, per site and overall."""
    rb = risk_bands_of(spark, data_dir)
    out = rb.rollup("airport").agg(F.count(F.lit(1)).alias("rows"),
                                   F.avg("danger").alias("mean_danger"),
                                   F.max("danger").alias("max_danger"),
                                   F.count_if("prediction").alias("positives"))
    return out
