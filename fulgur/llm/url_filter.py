"""Which web addresses to allow: by rule where one fits, else by a model of how addresses look.

Gradient-boosted trees learn from the addresses that rules decide. Their inputs are
lexical: length, depth, digits, entropy, parameters, and how often the suffix of the
host and the first part of the path were blocked. Those shares are counted on one half
of the labelled addresses and the trees are fitted on the other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.llm.tables import read
from fulgur.session import materialize


@dataclass(frozen=True)
class Rule:
    """Holds for a host and all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
#: Labelled addresses of which one half fits the trees, about; more are sampled by a hash of the page id and address.
FIT_ROWS = 100_000
#: Labelled addresses that a host suffix or first path part needs for a share of its own.
LEAST = 50
TREES, DEPTH = 20, 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
INPUTS = ["length", "host_length", "path_length", "host_parts", "depth", "digits", "marks", "entropy", "parameters",
          "suffix_share", "first_share"]


def decided(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null where none does."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Lexical measures of an address."""
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    signs = F.array_sort(F.regexp_extract_all(url, F.lit("(?s)."), F.lit(0)))
    # Equal characters stand together once sorted, so each run gives one share.
    runs = F.regexp_extract_all(F.array_join(signs, ""), F.lit(r"(?s)(.)\1*+"), F.lit(0))
    entropy = F.aggregate(runs, F.lit(0.0), lambda sum_, run: sum_ - F.length(run) / size * F.log2(F.length(run) / size))
    return {"length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"),
            "path_length": F.length(path).cast("double"), "host_parts": count(host, r"\."), "depth": count(path, "/[^/]"),
            "digits": count(url, "[0-9]") / size, "marks": count(url, "[-_%~+]") / size, "entropy": entropy,
            "parameters": count(url, "[?&][^&#]")}


def judge(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row for each row of ``pages``: page_id, host, path, rule, verdict and blocked.

    ``rule`` is null where no rule fits; the model then gives the verdict, and
    ``blocked`` is its probability, else 0 or 1. A null url, or one without ``://``, has
    an empty host and path. Repeated rows get the same answer. If all labelled addresses
    have one verdict, the others get it too; without any, they are allowed. An empty table
    gives no rows, and only page_id and url are read.
    """
    url = F.coalesce("url", F.lit(""))
    parts = pages.select("page_id", url.alias("url"), *(F.regexp_extract(url, _PARTS, k).alias(c) for k, c in ((1, "host"), (2, "path"))))
    parts = parts.withColumn("host", F.translate("host", _UPPER, _LOWER))
    host, path = F.col("host"), F.col("path")
    rows = parts.select(
        "page_id", "host", "path", decided(host, path, rules).alias("by"), F.xxhash64("page_id", "url").alias("draw"),
        F.substring_index(host, ".", -1).alias("suffix"), F.regexp_extract("path", "^/([^/]*)", 1).alias("first"),
        *(x.alias(name) for name, x in lexical(F.col("url"), host, path).items()))
    rows = materialize(rows)
    label = F.when(F.col("by.verdict") == "block", 1.0).otherwise(0.0)
    known = rows.filter("by is not null").withColumn("label", label)
    count, blocked = known.agg(F.count("*"), F.sum("label")).first()
    decided_rows = rows.select("page_id", "host", "path", "by.rule", "by.verdict", label.alias("blocked"))
    if not count or blocked in (0, count):
        other = "block" if blocked else "allow"
        return decided_rows.withColumn("blocked", F.when(F.col("verdict").isNull(), float(other == "block")).otherwise(
            F.col("blocked"))).withColumn("verdict", F.coalesce("verdict", F.lit(other)))

    share = min(1.0, FIT_ROWS / count)
    sampled = F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000
    half, mean = F.pmod(F.shiftright("draw", 32), F.lit(2)), blocked / count

    # All addresses of the half are counted, so that a share does not depend on the size of the table.
    counted = {key: materialize(known.filter(half == 0).groupBy(key).agg(F.avg("label").alias(f"{key}_share"), F.count(
        "*").alias("n")).filter(F.col("n") >= LEAST).drop("n")) for key in ("suffix", "first")}

    def with_shares(df: DataFrame) -> DataFrame:
        for key, seen in counted.items():
            df = df.join(seen, key, "left").fillna(mean, [f"{key}_share"])
        return df

    inputs = VectorAssembler(inputCols=INPUTS, outputCol="features", handleInvalid="keep")
    fit = materialize(inputs.transform(with_shares(known.filter((half == 1) & sampled))).select("label", "features"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(fit)
    scored = trees.transform(inputs.transform(with_shares(rows.filter("by is null"))))
    chance = vector_to_array("probability")[1]
    return decided_rows.filter("verdict is not null").unionByName(scored.select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
        F.when(chance >= 0.5, "block").otherwise("allow").alias("verdict"), chance.alias("blocked")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge(read(spark, folder, "pages"))
