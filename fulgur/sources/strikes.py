"""The strike feed: typing, cleaning, and the clean strike table.

The delivered feed repeats some rows, delivers some late and may carry two
versions of one (site, strike) row. ``clean_strikes`` turns it into the clean
strike set every other job starts from: one row per ``(airport, lightning_id)``
with the declared types. The result depends neither on row order nor on
arrival time, so re-running it over a grown feed is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.schema import OPTIONAL_COLUMNS, REQUIRED_COLUMNS, STRIKE_COLUMNS, STRIKE_SCHEMA
from fulgur.session import dealt, stored
from fulgur.sources.tables import read_table


def _nan_to_null(c: Column) -> Column:
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def normalize_strikes(df: DataFrame) -> DataFrame:
    """Select the strike columns by name and cast them to the declared schema.

    Column order in the input does not matter. Missing required columns raise
    a ``ValueError`` naming them; missing optional columns become nulls. NaN in
    the float columns becomes null, and the recorded alert id, delivered as a
    float, becomes a long.
    """
    present = set(df.columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"strike table lacks required columns: {missing}")
    out = []
    for field in STRIKE_SCHEMA.fields:
        name = field.name
        if name not in present:
            assert name in OPTIONAL_COLUMNS
            out.append(F.lit(None).cast(field.dataType).alias(name))
            continue
        c = F.col(name)
        if name == "airport_alert_id":
            c = _nan_to_null(c).cast("long")
        elif field.dataType.typeName() == "double":
            c = _nan_to_null(c)
        else:
            c = c.cast(field.dataType)
        out.append(c.alias(name))
    return df.select(*out)


def clean_strikes(raw: DataFrame, rows: int = 0) -> DataFrame:
    """One row per (airport, lightning_id) from the delivered feed.

    Identical repeats collapse; among distinct rows sharing the key the one
    with the largest ``lightning_airport_id`` wins (remaining ties are broken
    by the full row, so the choice never depends on input order). This is a
    single keyed aggregation with map-side combining, so repeats are removed
    before the shuffle. Whole rows are put in order for it; where ``rows`` tells how many
    a large feed has, it is dealt to tasks first, so that none of them sorts too many.
    """
    typed = dealt(normalize_strikes(raw), rows, "airport", "lightning_id")
    rest = [c for c in STRIKE_COLUMNS if c not in ("airport", "lightning_id")]
    best = F.max(F.struct(*[F.col(c) for c in ["lightning_airport_id"] + [
        r for r in rest if r != "lightning_airport_id"]])).alias("_best")
    return (typed.groupBy("airport", "lightning_id").agg(best)
            .select(*[F.col(c) if c in ("airport", "lightning_id") else F.col(f"_best.{c}").alias(c)
                      for c in STRIKE_COLUMNS]))


# Session setting naming a clean strike table written by ``write_strike_table``
# (for example by the clean-strikes job) that jobs read instead of cleaning
# the feed again.
CLEAN_TABLE_SETTING = "fulgur.strikes.cleanTable"


def load_clean_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean strike set of a data folder.

    When the session names a written clean table (``CLEAN_TABLE_SETTING``),
    that table is read: its scan keeps only the columns and year folders a
    job needs, and no job shuffles the feed again. The table must have been
    written from the same feed. Otherwise the delivered ``strikes`` table is
    read and cleaned.
    """
    table = spark.conf.get(CLEAN_TABLE_SETTING, None)
    if table:
        return read_strike_table(spark, table)
    feed = read_table(spark, data_dir, "strikes")
    return clean_strikes(feed, feed.count())


def stored_clean_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean strike set for jobs that read it several times: the feed is cleaned once and written."""
    strikes = load_clean_strikes(spark, data_dir)
    return strikes if spark.conf.get(CLEAN_TABLE_SETTING, None) else stored(strikes, "strikes")


def write_strike_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write strikes as Parquet partitioned by UTC year.

    Year partitions let date-bounded reads (year splits, hold-out years) skip
    whole folders. Rows are only sorted within their tasks, not shuffled by
    year, so a busy year never lands in one task; each task writes one file per
    year it holds, clustered by site and time for min/max pruning.
    """
    (df.withColumn("year", F.year("date"))
       .sortWithinPartitions("year", "airport", "date")
       .write.mode(mode).partitionBy("year").parquet(path))


def read_strike_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_strike_table`` back with the declared schema."""
    return spark.read.parquet(path).select(*STRIKE_COLUMNS)


def write_scored_csv(df: DataFrame, path: str) -> None:
    """Export a scored table as UTF-8 CSV files with a header."""
    df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


# The clean strike set written in DuckDB SQL over a ``strikes`` view, as an
# independent statement of the cleaning rules for tests. NaN becomes null
# first; among distinct rows sharing a key the largest lightning_airport_id
# wins, and remaining ties go to the largest row in column order (nulls
# lowest), as ``clean_strikes`` decides them.
CLEAN_STRIKES_SQL = """
SELECT lightning_id, lightning_airport_id, airport_alert_id, date, lon, lat, airport, dist,
       azimuth, amplitude, maxis, icloud, is_last_lightning_cloud_ground
FROM (SELECT *, row_number() OVER (
             PARTITION BY airport, lightning_id
             ORDER BY lightning_airport_id DESC NULLS LAST, airport_alert_id DESC NULLS LAST,
                      date DESC NULLS LAST, lon DESC NULLS LAST, lat DESC NULLS LAST,
                      dist DESC NULLS LAST, azimuth DESC NULLS LAST, amplitude DESC NULLS LAST,
                      maxis DESC NULLS LAST, icloud DESC NULLS LAST,
                      is_last_lightning_cloud_ground DESC NULLS LAST) AS rn
      FROM (SELECT lightning_id, lightning_airport_id,
                   CAST(CASE WHEN isnan(airport_alert_id) THEN NULL ELSE airport_alert_id END
                        AS BIGINT) AS airport_alert_id,
                   make_timestamp(epoch_us(date)) AS date,
                   CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
                   CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
                   airport,
                   CASE WHEN isnan(dist) THEN NULL ELSE dist END AS dist,
                   CASE WHEN isnan(azimuth) THEN NULL ELSE azimuth END AS azimuth,
                   CASE WHEN isnan(amplitude) THEN NULL ELSE amplitude END AS amplitude,
                   CASE WHEN isnan(maxis) THEN NULL ELSE maxis END AS maxis,
                   icloud, is_last_lightning_cloud_ground
            FROM strikes) AS t) AS s
WHERE rn = 1
"""
