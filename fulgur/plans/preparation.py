"""Preparing strikes for learning: clean table, splits, imputation, encodings,
the feature dictionary and the full training and serving feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.calendar import SUMMER
from fulgur.operators.features import (
    FAMILIES, ID_COLUMNS, MODEL_FEATURES, TARGET_COLUMNS, FeatureOptions, strike_features,
)
from fulgur.operators.quantiles import column_medians
from fulgur.operators.ranking import seeded_rank
from fulgur.operators.scalars import with_one_row
from fulgur.schema import STRIKE_COLUMNS
from fulgur.session import stored, work_path
from fulgur.sources.strikes import load_clean_strikes, read_strike_table, stored_clean_strikes, write_strike_table
from fulgur.sources.tables import read_table

TRAIN_LAST_YEAR = 2021
OOT_FIRST_YEAR = 2022
TEST_SHARE = 0.2


def clean_strikes(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The clean strike set, written as a Parquet table partitioned by year and read back.

    Other jobs can start from the written table instead of re-cleaning the
    feed. Without ``out_path`` a fresh folder under the checkpoint folder is used.
    """
    path = out_path or work_path(spark, "clean-strikes")
    write_strike_table(load_clean_strikes(spark, data_dir), path)
    return read_strike_table(spark, path)


def stratified_split_of(df: DataFrame, label: str = "y_15", seed: int = 42) -> DataFrame:
    """Tag rows 'train', 'test' or 'oot'.

    Years from 2022 are out-of-time. Other rows are split inside (label,
    airport, month) strata: exactly round-half-even(0.2·n) rows with the
    smallest seeded hash of (airport, lightning_id) are 'test'.
    """
    x = df.withColumn("_year", F.year("date")).withColumn("_month", F.month("date"))
    inside = x.filter(F.col("_year") < OOT_FIRST_YEAR)
    ranked = seeded_rank(inside, [label, "airport", "_month"], ["airport", "lightning_id"], seed)
    n_test = F.bround(F.col("_group_n") * F.lit(TEST_SHARE), 0)
    ranked = ranked.withColumn("split", F.when(F.col("_rank") <= n_test, "test")
                               .otherwise("train")).drop("_rank", "_group_n")
    oot = x.filter(F.col("_year") >= OOT_FIRST_YEAR).withColumn("split", F.lit("oot"))
    return ranked.unionByName(oot).drop("_year", "_month")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the reproducible 80/20 split per (split, y_15, airport, month)."""
    from fulgur.plans.features import features_of
    f = features_of(spark, data_dir, options=FeatureOptions(targets=True, families=("targets",)))
    f = f.filter(F.col("y_15").isNotNull()).select("airport", "lightning_id", "date", "y_15")
    s = stratified_split_of(f)
    return s.groupBy("split", "y_15", "airport", F.month("date").alias("month")) \
        .agg(F.count(F.lit(1)).alias("rows"))


IMPUTED_FAMILIES = ("recency", "amplitude", "motion")


def fit_medians(train: DataFrame, cols: list) -> DataFrame:
    """Exact median of each column's non-null values over the training rows
    (the mean of the two middle values for an even count). One row per column.
    The rows are read several times, so they should come from a written table."""
    return train.sparkSession.createDataFrame(sorted(column_medians(train, cols).items()), "feature string, median double")


def apply_medians(df: DataFrame, medians: dict) -> DataFrame:
    """Fill nulls (and NaN) of each column with its fitted median."""
    out = []
    for c in df.columns:
        if c in medians:
            v = F.col(c).cast("double")
            out.append(F.when(v.isNull() | F.isnan(v), F.lit(medians[c])).otherwise(v).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: median on training years (to 2021) and rows whose value it fills."""
    from fulgur.plans.features import features_of
    cols = [c for fam in IMPUTED_FAMILIES for c in FAMILIES[fam]]
    f = features_of(spark, data_dir, options=FeatureOptions(families=IMPUTED_FAMILIES))
    f = stored(f.select("date", *cols), "features")
    med = fit_medians(f.filter(F.year("date") <= TRAIN_LAST_YEAR), cols)
    filled = f.agg(*(F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in cols)).select(
        F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("filled")) for c in cols))))
    return filled.join(med, on="feature", how="left").select("feature", "median", "filled")


def one_hot_vocabulary(df: DataFrame) -> DataFrame:
    """(column, value) pairs seen in training years, baselines removed:
    summer for season and the alphabetically first site for airport."""
    train = df.filter(F.year("date") <= TRAIN_LAST_YEAR)
    seasons = train.select(F.lit("season").alias("column"), F.trim("season").alias("value"))
    sites = train.select(F.lit("airport").alias("column"), F.trim("airport").alias("value"))
    vocab = seasons.unionByName(sites).distinct()
    first_site = sites.agg(F.min("value").alias("_first"))
    vocab = with_one_row(vocab, first_site)
    return vocab.filter(~(((F.col("column") == "season") & (F.col("value") == SUMMER))
                          | ((F.col("column") == "airport") & (F.col("value") == F.col("_first")))))\
        .drop("_first")


def one_hot_long(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """(airport, lightning_id, indicator) for every indicator equal to 1."""
    cand = df.select("airport", "lightning_id", F.inline(F.array(
        F.struct(F.lit("season").alias("column"), F.trim("season").alias("value")),
        F.struct(F.lit("airport").alias("column"), F.trim("airport").alias("value")))))
    hit = cand.join(vocab, on=["column", "value"], how="inner")
    return hit.select("airport", "lightning_id",
                      F.concat_ws("_", "column", "value").alias("indicator"))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season and site indicators with a training vocabulary and dropped baselines."""
    from fulgur.functions.calendar import season_of
    s = load_clean_strikes(spark, data_dir).withColumn("season", season_of(F.month("date")))
    return one_hot_long(s, one_hot_vocabulary(s))


def feature_columns_in_order() -> list:
    """The strike columns and every feature family's columns, each once."""
    out = []
    for c in STRIKE_COLUMNS + [c for fam in ("recency", "targets", "activity", "distance",
                                             "spread", "azimuth", "amplitude", "alert",
                                             "motion", "centroid", "calendar", "regime")
                               for c in FAMILIES[fam]]:
        if c not in out:
            out.append(c)
    return out


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary descriptions of the feature table's columns, undocumented ones flagged."""
    d = read_table(spark, data_dir, "variable_dictionary")
    per = d.groupBy(F.trim("variable").alias("column_name")).agg(
        F.min(F.struct("type", "description", "category")).alias("_d"))
    cols = spark.createDataFrame([(c, i) for i, c in enumerate(feature_columns_in_order())],
                                 "column_name string, _pos int")
    out = cols.join(per, on="column_name", how="left")
    return out.select("column_name", F.col("_d").isNotNull().alias("documented"),
                      F.col("_d.type").alias("type"), F.col("_d.description").alias("description"),
                      F.col("_d.category").alias("category"))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training feature table: ids, the 56 model features, helper columns,
    targets and labels, with the role of every column in its metadata."""
    sites = read_table(spark, data_dir, "sites")
    f = strike_features(stored_clean_strikes(spark, data_dir), sites, FeatureOptions(targets=True))
    roles = {c: "feature" for c in MODEL_FEATURES}
    roles.update({c: "target" for c in TARGET_COLUMNS + ["y_10", "y_15", "y_30", "y_15_3k"]})
    roles.update({c: "id" for c in ID_COLUMNS})
    return f.select(*[F.col(c).alias(c, metadata={"role": roles.get(c, "helper")})
                      for c in f.columns])


def build_training_features(spark: SparkSession, data_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """Build the full training table once, write it partitioned by year (roles kept
    in the column metadata) and return the written table."""
    path = out_path or work_path(spark, "training-features")
    t = training_table(spark, data_dir)
    (t.sortWithinPartitions("year", "airport", "date")
      .write.mode("overwrite").option("compression", "zstd").partitionBy("year").parquet(path))
    return spark.read.parquet(path)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-looking features for scoring: zero-filled recency and first move,
    alert duration 0 without an alert id, no targets."""
    sites = read_table(spark, data_dir, "sites")
    f = strike_features(stored_clean_strikes(spark, data_dir), sites,
                        FeatureOptions(serving=True, targets=False))
    return f.select(*ID_COLUMNS, *[c for c in MODEL_FEATURES if c not in ID_COLUMNS],
                    "season", "airport_lat", "airport_lon")
