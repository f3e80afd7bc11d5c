"""Splitting a table into shards of nearly equal size, in key order.

Size-weighted sampled keys give splitters, so each range between two splitters holds about
as many bytes, whatever the key distribution.  The exact running size inside and before the
ranges then cuts the order into shards; a range or a group of equal texts larger than its
share is divided between shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.operators.common import materialize, running_sum


def shard_by_bytes(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id",
                   overhead: int = 16, ranges_per_shard: int = 4, sample_per_range: int = 50,
                   split_share: float = 0.01, seed: int = 7) -> DataFrame:
    """Deal every row to one of ``shards`` shards whose sizes are nearly equal.

    A row's size is the UTF-8 bytes of its text (NULL: none) plus ``overhead``.  Rows are
    ordered by a hash of their text, so equal texts are neighbours and stay in one shard
    unless they fill more than ``split_share`` of a shard.  Returns ``key``, ``size``,
    ``text_crc32``, ``shard`` and ``slot`` (the place in the shard, from 0 without gaps).
    Repeated keys are separate rows; an empty table gives an empty result.
    """
    rows = docs.select(
        F.col(key),
        (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text).cast("binary"), F.lit(b""))).alias("text_crc32"))
    # 32 bits of text and 31 of the row: a large group of equal texts spans many keys.
    rows = materialize(rows.withColumn("_key", F.shiftleft("text_crc32", 31).bitwiseOR(
        F.xxhash64(key).bitwiseAND(0x7FFFFFFF))))
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * ranges_per_shard
    rate = ranges * sample_per_range / total
    splitters = rows.filter(F.rand(seed) < F.col("size") * rate).agg(
        F.percentile_approx("_key", [i / ranges for i in range(1, ranges)], 10_000)).first()[0]
    borders = F.array(*[F.lit(s).cast("long") for s in splitters or []]).cast("array<bigint>")
    ranged = rows.withColumn("_range", F.size(F.filter(borders, lambda s: s <= F.col("_key"))))
    placed = materialize(running_sum(
        ranged, {"_before": F.col("size"), "_rank": F.lit(1).cast("long")}, [],
        ["_key", key], F.col("_range"), exclusive=True)
        .withColumn("shard", F.least(
            F.floor((F.col("_before") + F.col("size") / 2) * shards / total),
            F.lit(shards - 1)).cast("int")))
    # At most one group of equal texts lies across each border between two shards.
    whole = (placed.groupBy("text_crc32")
             .agg(F.min("shard").alias("_first"), F.max("shard").alias("_last"),
                  F.sum("size").alias("_bytes"))
             .filter((F.col("_first") < F.col("_last"))
                     & (F.col("_bytes") <= split_share * total / shards))
             .select("text_crc32", "_first"))
    kept = (placed.join(F.broadcast(whole), "text_crc32", "left")
            .withColumn("shard", F.coalesce("_first", "shard")))
    starts = kept.groupBy("shard").agg(F.min("_rank").alias("_start"))
    return (kept.join(F.broadcast(starts), "shard")
            .select(key, "size", "text_crc32", "shard",
                    (F.col("_rank") - F.col("_start")).alias("slot")))
