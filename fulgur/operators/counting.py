"""Counting marks on each site's time line up to given instants, without pairing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.operators.sequence import Sequence, bucket_carry, expand, join_carry, own_rows


def count_until(asked: DataFrame, marks: DataFrame, kinds: list[str], group: tuple = ("airport",)) -> DataFrame:
    """Adds to ``asked`` how many marks of each kind come before its instants.

    ``asked`` has the columns of ``group``, a time ``at`` and ``included``, whether marks at that
    very time count. ``marks`` has the group, a time ``at`` and its ``kind``. Marks and questions
    are put in one order and counted by running sums over (site, time bucket) partitions.
    """
    seq = Sequence(group=group, time_col="at", tie_col="_turn")
    turn = F.when(F.col("included"), 2).otherwise(0)
    every = asked.withColumn("_turn", turn).unionByName(marks.select(*group, "at", "kind", F.lit(1).alias("_turn")), allowMissingColumns=True)
    x = expand(every, seq)
    hit = {k: F.when((F.col("_turn") == 1) & (F.col("kind") == k), 1).otherwise(0) for k in kinds}
    x = join_carry(x, bucket_carry(own_rows(x), seq, prev_sum={f"_before_{k}": c for k, c in hit.items()}), seq)
    counts = [(F.sum(c).over(seq.upto()) + F.col(f"_before_{k}")).alias(k) for k, c in hit.items()]
    return x.select("*", *counts).filter("_turn != 1").select(*asked.columns, *kinds)
