"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.operators.common import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every node of ``edges`` with the smallest node it can reach: (``node``, ``component``).

    Edges are rewired in passes.  First every node points its larger neighbours at its
    smallest neighbour, then its smaller ones; whole groups merge at once, so a chain of n
    nodes needs about log2(n) passes wherever its smallest node lies.  Passes end when the
    edges no longer change.  Only aggregates and equi-joins are used: the neighbours of a
    node that a large share of all edges meet in are never gathered in one task.  NULL ends
    and loops are ignored."""
    big, small = F.greatest(a, b), F.least(a, b)
    now = materialize(edges.filter(F.col(a) != F.col(b))
                      .select(big.alias("u"), small.alias("v")).distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        both = now.union(now.select("v", "u")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        larger = (both.filter("v > u").join(lowest, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        now = materialize(
            larger.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m"))
            .union(lowest).toDF("u", "v").distinct())
    centres = now.select("v").distinct()
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(centres.select("v", "v")))
