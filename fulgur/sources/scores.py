"""Published scores: choosing one score row per strike and joining it on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.schema import SCORE_COLUMNS
from fulgur.session import dealt
from fulgur.sources.strikes import load_clean_strikes
from fulgur.sources.tables import read_table


def latest_scores(scores: DataFrame, rows: int = 0) -> DataFrame:
    """One score row per (airport, lightning_id): the latest ``scored_at``,
    ties to the greatest ``model_version``. NaN probabilities become null.

    A keyed aggregation (map-side combined), so rescoring rows collapse before
    the shuffle. It sorts its rows; where ``rows`` tells how many a large table
    has, it is dealt to tasks first, so that none of them sorts too many.
    """
    best = F.max(F.struct("scored_at", "model_version", *SCORE_COLUMNS)).alias("_b")
    out = dealt(scores, rows, "airport", "lightning_id").groupBy("airport", "lightning_id").agg(best)
    return out.select("airport", "lightning_id",
                      *[F.nanvl(F.col(f"_b.{c}"), F.lit(None).cast("double")).alias(c)
                        for c in SCORE_COLUMNS])


def with_scores(strikes: DataFrame, scores: DataFrame, require_all: bool = True) -> DataFrame:
    """Join clean strikes to their chosen score.

    With ``require_all`` only strikes whose four probabilities are present
    (not null, not NaN) are kept, as the score-driven alert rule needs.
    """
    out = strikes.join(latest_scores(scores, scores.count()), on=["airport", "lightning_id"], how="inner")
    if require_all:
        cond = None
        for c in SCORE_COLUMNS:
            part = F.col(c).isNotNull()
            cond = part if cond is None else cond & part
        out = out.filter(cond)
    return out


def load_scored_strikes(spark: SparkSession, data_dir: str, require_all: bool = True) -> DataFrame:
    """Clean strikes of a data folder joined to their chosen published score."""
    return with_scores(load_clean_strikes(spark, data_dir),
                       read_table(spark, data_dir, "strike_scores"), require_all)


# The chosen score per strike in DuckDB SQL over a ``strike_scores`` view.
LATEST_SCORES_SQL = """
SELECT airport, lightning_id,
       CASE WHEN isnan(probas_10) THEN NULL ELSE probas_10 END AS probas_10,
       CASE WHEN isnan(probas_15) THEN NULL ELSE probas_15 END AS probas_15,
       CASE WHEN isnan(probas_30) THEN NULL ELSE probas_30 END AS probas_30,
       CASE WHEN isnan(probas_15_3km) THEN NULL ELSE probas_15_3km END AS probas_15_3km
FROM (SELECT *, row_number() OVER (PARTITION BY airport, lightning_id
                                   ORDER BY scored_at DESC, model_version DESC) AS rn
      FROM strike_scores) AS s
WHERE rn = 1
"""
