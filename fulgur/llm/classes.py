"""Connected classes of a large table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.session import materialize


def _nearer(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hangs the neighbours of every node on the smallest of them (its larger ones, or its smaller ones and itself)."""
    if both_ways:
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = ways.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b")
    else:
        least = links.groupBy("b").agg(F.min("a").alias("m"))
        moved = links.join(least, "b").select(F.col("m"), F.explode(F.array("a", "b")).alias("b")).withColumnRenamed("m", "a")
    return moved.filter("a < b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``class`` of every node in ``links`` (a, b); the class is the smallest node that it is linked to.

    Large-star and small-star steps: the number of turns grows with the logarithm of
    the longest path, and a node with very many links is an ordinary skewed join.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    check, before = F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")), None
    while True:
        links = materialize(_nearer(_nearer(links, True), False))
        now = links.agg(check).first()[0]
        if now == before:
            break
        before = now
    own = links.select(F.col("a").alias("node"), F.col("a").alias("class")).distinct()
    return materialize(links.select(F.col("b").alias("node"), F.col("a").alias("class")).unionByName(own))
