"""Exact copies of texts, found through a minimal perfect hash of known digests.

The index covers every distinct digest of a corpus with exactly one slot each.
A slot holds the full digest and the document that stays for it, so a lookup
compares all bytes and an unknown text can never pass for a known one. The hash
is built shard by shard (hash, displace): a bucket of digests takes the first
pilot number that sends all of them to free slots, largest buckets first, and a
digest alone in its bucket simply gets a free slot. A lookup is two equi-joins,
one for the pilot and one for the slot, so a text copied a million times is an
ordinary skewed join that Spark splits.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.llm.tables import read, whole_text
from fulgur.session import materialize

#: Mean number of digests in a shard, which one task turns into a hash, and buckets in each shard.
SHARD_DIGESTS = 50_000
SHARD_BUCKETS = 25_000

_MIX = [np.uint64(x) for x in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def chained_hash(seeds: np.ndarray, number: np.ndarray) -> np.ndarray:
    """XXH64 of 4-byte integers with 64-bit seeds, which is how ``xxhash64(a, b)`` goes on from a to b."""
    p1, p2, p3, p5 = _MIX
    with np.errstate(over="ignore"):
        h = seeds.astype(np.uint64) + p5 + np.uint64(4)
        h = h ^ ((number.astype(np.int64) & 0xFFFFFFFF).astype(np.uint64) * p1)
        h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * p2 + p3
        h = (h ^ (h >> np.uint64(33))) * p2
        h = (h ^ (h >> np.uint64(29))) * p3
        return (h ^ (h >> np.uint64(32))).view(np.int64)


def build_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Adds ``pilot``, ``slot`` and ``slots`` to the distinct digests of one shard."""
    shard = shard.sort_values("bucket", kind="stable").reset_index(drop=True)
    n, seeds = len(shard), shard["hash"].to_numpy()
    _, first, sizes = np.unique(shard["bucket"].to_numpy(), return_index=True, return_counts=True)
    taken, slot, pilot = np.zeros(n, bool), np.zeros(n, np.int64), np.zeros(n, np.int32)
    for at, size in sorted(zip(first, sizes), key=lambda x: -x[1]):
        if size == 1:
            break
        rows, tries = slice(at, at + size), 64
        for begin in range(0, 1 << 24, tries):
            numbers = np.arange(begin, begin + tries)
            places = chained_hash(seeds[rows][:, None], numbers[None, :]) % n
            ordered = np.sort(places, axis=0)
            good = ~taken[places].any(axis=0) & (ordered[1:] != ordered[:-1]).all(axis=0)
            if good.any():
                k = int(good.argmax())
                slot[rows], pilot[rows] = places[:, k], numbers[k]
                taken[places[:, k]] = True
                break
        else:
            raise ValueError("two digests share a 64-bit hash and a bucket; build with another number of buckets")
    alone = first[sizes == 1]
    slot[alone] = np.flatnonzero(~taken)
    pilot[alone] = -slot[alone] - 1
    return shard.assign(pilot=pilot, slot=slot, slots=n)


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each whole text, lower-cased in A-Z only; null text counts as empty."""
    normal = F.translate(whole_text(), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.unhex(F.sha2(normal, 256)).alias("digest"))


def build_index(rows: DataFrame) -> DataFrame:
    """The hash over the distinct digests of ``rows`` (doc_id, digest), one row for each slot.

    ``keep_id`` is the largest doc_id with that text and ``copies`` the number of rows with it.
    """
    known = materialize(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")))
    shards = known.count() // SHARD_DIGESTS + 1
    placed = _placed(known, shards)
    schema = (f"{placed.drop('bucket').schema.simpleString()[7:-1]},bucket:int,pilot:int,slot:bigint,slots:bigint")
    order = [x.split(":")[0] for x in schema.split(",")]
    built = placed.groupBy("shard").applyInPandas(lambda shard: build_shard(shard)[order], schema)
    return materialize(built.withColumn("shards", F.lit(shards)))


def _placed(rows: DataFrame, shards: int) -> DataFrame:
    return (rows.withColumn("hash", F.xxhash64("digest"))
            .withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int"))
            # From half of the digest's bytes, so that digests that share a hash lie in different buckets, with pilots of their own.
            .withColumn("bucket", F.pmod(F.xxhash64(F.substring("digest", 1, 16)), F.lit(SHARD_BUCKETS)).cast("int")))


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Adds ``keep_id`` and ``copies`` of the index to ``rows``; both null for texts that it doesn't hold."""
    first = index.select("shards").first()
    pilots = index.groupBy("shard", "bucket").agg(F.first("pilot").alias("pilot"), F.first("slots").alias("slots"))
    slots = index.select("shard", "slot", F.col("digest").alias("held"), "keep_id", "copies")
    slot = F.when(F.col("pilot") < 0, -F.col("pilot").cast("long") - 1).otherwise(
        F.pmod(F.xxhash64("digest", "pilot"), "slots"))
    found = (_placed(rows, first["shards"] if first else 1).join(pilots, ["shard", "bucket"], "left")
             .withColumn("slot", slot).join(slots, ["shard", "slot"], "left"))
    same = F.col("held") == F.col("digest")
    return found.select(*rows.columns, *(F.when(same, F.col(c)).alias(c) for c in ("keep_id", "copies")))


def find_copies(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row for each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts in the index ``known`` of an earlier corpus are repeats of what it keeps;
    the others are grouped among themselves, through an index of their own. Without
    ``known`` all of ``docs`` is one corpus. Null and empty texts are equal. Rows
    without a doc_id never stay if a row with one has the same text. Rows that repeat
    a doc_id and its text count as members and get the same answer. An empty table
    gives an empty result, and columns other than doc_id and text are not read.
    """
    rows = materialize(digests(docs))
    if known is None:
        found = look_up(rows, build_index(rows))
    else:
        looked = materialize(look_up(rows, known))
        new = looked.filter("copies is null").select("doc_id", "digest")
        found = looked.filter("copies is not null").unionByName(look_up(new, build_index(new)))
    return found.select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return find_copies(read(spark, folder, "documents"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents whose text another one with a larger doc_id has.

    Rows without a doc_id are passed on as they are.
    """
    dropped = find_copies(docs.filter("doc_id is not null")).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
