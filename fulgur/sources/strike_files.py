"""Headed CSV files of strikes: reading a folder of them by column name, and writing one.

Files may order their columns differently, lack optional ones or have more. Their
headers are read first, and the files of each layout are then one scan of their own.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulgur.schema import REQUIRED_COLUMNS, STRIKE_COLUMNS
from fulgur.sources.strikes import clean_strikes, normalize_strikes, read_strike_table, write_strike_table

#: Fields are quoted where they need it, with doubled quotes inside, and may hold line breaks. An empty field is null, "" an empty text.
CSV_FORM = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8", "nullValue": "", "emptyValue": '""',
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What the reader gives for "", which it would else take for null.
EMPTY = "\x00"


def write_strike_files(strikes: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Adds strikes to a folder of headed CSV files, with ISO-8601 times that name their offset."""
    columns = columns or STRIKE_COLUMNS
    date = F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    strikes.select(*(date.alias(c) if c == "date" else F.col(c).cast("string").alias(c) for c in columns)).write.mode(
        "append").options(**CSV_FORM).csv(path)


def file_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the column names in their headers.

    A file that lacks a required column raises a ``ValueError`` with its name and the column's.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).filter("_metadata.file_block_start = 0")
    # The first block of a file is read by one task in order, so its first line is its header.
    heads = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.first("value").alias("head"))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file, head in sorted(map(tuple, heads.collect())):  # one row for each file
        names = tuple(next(csv.reader([head.removeprefix("﻿").rstrip("\r")]), ()))
        missing = [c for c in REQUIRED_COLUMNS if c not in names]
        if missing:
            raise ValueError(f"strike file {file} lacks required columns: {missing}")
        layouts.setdefault(names, []).append(file)
    return layouts


def read_strike_files(spark: SparkSession, path: str) -> DataFrame:
    """All strikes of the headed CSV files below ``path``, each column found by its name; absent optional ones are null.

    Files are read whole by one task each, since their texts may hold line breaks. An
    empty folder gives no rows.
    """
    found = normalize_strikes(spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in STRIKE_COLUMNS])))
    for names, files in file_layouts(spark, path).items():
        schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(names))])
        rows = spark.read.schema(schema).options(**{**CSV_FORM, "emptyValue": EMPTY, "multiLine": True, "enforceSchema": True}).csv(files)
        columns = {c: F.col(f"c{names.index(c)}") for c in STRIKE_COLUMNS if c in names}
        found = found.unionByName(normalize_strikes(rows.select(*(
            F.when(x != EMPTY, x).when(x == EMPTY, "" if c == "airport" else None).alias(c) for c, x in columns.items()))))
    return found


def load_strike_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Cleans the strikes of all files below ``path`` and writes them to ``table``, by year; returns that table."""
    write_strike_table(clean_strikes(read_strike_files(spark, path)), table)
    return read_strike_table(spark, table)
