"""Keeping the clean strike table up to date with deliveries of new, late, repeated and corrected rows.

The table is stored by UTC year. A merge looks delivered keys up in the key columns alone,
and rewrites only the years whose rows change. It first writes these years beside the table,
so a merge that is stopped can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulgur.schema import STRIKE_COLUMNS, STRIKE_SCHEMA
from fulgur.session import materialize, work_path
from fulgur.sources.strikes import clean_strikes

KEY = ["airport", "lightning_id"]
TABLE_SCHEMA = T.StructType([*STRIKE_SCHEMA.fields, T.StructField("year", T.IntegerType())])


def stored_strikes(spark: SparkSession, table: str) -> DataFrame:
    """The strikes of the table, with their ``year``."""
    # A year that lost its last row keeps an empty one, since folders are never removed.
    return spark.read.schema(TABLE_SCHEMA).parquet(table).filter("lightning_id is not null")


def start_table(spark: SparkSession, table: str) -> None:
    """Makes an empty table; an existing one stays as it is."""
    spark.createDataFrame([], TABLE_SCHEMA).write.mode("ignore").partitionBy("year").parquet(table)


def merge_delivery(spark: SparkSession, table: str, delivery: DataFrame) -> dict[str, int]:
    """Merges one delivery into the table and tells what it changed: rows, added, replaced and years_touched.

    A new (airport, lightning_id) is added. A stored row gives way only to one with a larger
    lightning_airport_id, and a missing one is the smallest. Of the rows of a key within a delivery,
    the one with the largest counts. Merging a delivery again changes nothing.
    """
    new = clean_strikes(delivery).withColumn("year", F.year("date"))
    known = stored_strikes(spark, table).select(*KEY, F.col("lightning_airport_id").alias("old_id"), F.col("year").alias("old_year"))
    both = new.join(known, KEY, "left")
    rank = lambda c: F.coalesce(F.col(c), F.lit(-(1 << 63)))
    changes = materialize(both.filter(F.col("old_year").isNull() | (rank("lightning_airport_id") > rank("old_id"))))
    counts = changes.agg(F.count_if(F.col("old_year").isNull()), F.count("old_year"),
                         F.array_union(F.collect_set("year"), F.collect_set("old_year"))).first()
    years = sorted(counts[2])
    if years:
        kept = stored_strikes(spark, table).filter(F.col("year").isin(years)).join(changes.select(*KEY), KEY, "left_anti")
        fresh = kept.select(*STRIKE_COLUMNS, "year").unionByName(changes.select(*STRIKE_COLUMNS, "year"))
        path = work_path(spark, "merged-years")
        fresh.write.partitionBy("year").parquet(path)
        fresh = spark.read.schema(TABLE_SCHEMA).parquet(path)
        left = {r.year for r in fresh.select("year").distinct().collect()}
        empty = spark.createDataFrame([(y,) for y in years if y not in left], "year int").select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in STRIKE_SCHEMA.fields), "year")
        fresh.unionByName(empty).sortWithinPartitions("year", "airport", "date").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("year").parquet(table)
    return {"rows": delivery.count(), "added": counts[0], "replaced": counts[1], "years_touched": len(years)}
