"""Nearest vectors by cosine, found by counting collisions on single projections.

Every block of vectors keeps one sorted array per random projection.  A query opens a
window around its own projection in each array and widens all windows step by step; a vector
that lies inside enough windows is a candidate, and candidates are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dukkan.operators.common import materialize

#: Vectors in one block, and queries that meet a block together.
BLOCK_ROWS = 10_000
QUERY_ROWS = 2_000


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy().reshape(len(values), -1)


class Projections:
    """Sorted single projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, count: int = 48, seed: int = 11):
        self.vectors = vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], count))
        self.axes = axes / np.sqrt((axes * axes).sum(axis=0))
        placed = (vectors / self.norms[:, None]) @ self.axes
        self.order = np.argsort(placed, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(placed, self.order.T, axis=0).T.copy()

    def candidates(self, query: np.ndarray, wanted: int, threshold: float, width: float
                   ) -> np.ndarray:
        """Rows inside at least ``threshold`` of the windows, once ``wanted`` are found."""
        count, n = self.sorted.shape
        at = (query / np.sqrt((query * query).sum())) @ self.axes
        hits = np.zeros(n, np.uint16)
        low = high = np.array([np.searchsorted(s, a) for s, a in zip(self.sorted, at)])
        need, radius = int(np.ceil(threshold * count)), width
        while True:
            new_low = np.array([np.searchsorted(s, a - radius) for s, a in zip(self.sorted, at)])
            new_high = np.array([np.searchsorted(s, a + radius, "right")
                                 for s, a in zip(self.sorted, at)])
            for order, a, b, c, d in zip(self.order, new_low, low, high, new_high):
                hits[order[a:b]] += 1
                hits[order[c:d]] += 1
            low, high = new_low, new_high
            found = np.flatnonzero(hits >= need)
            if len(found) >= wanted or radius > 2:
                return found
            radius *= 1.25

    def nearest(self, query: np.ndarray, ids: np.ndarray, own: int, k: int, wanted: int,
                threshold: float, width: float) -> tuple[np.ndarray, np.ndarray]:
        rows = self.candidates(query, wanted, threshold, width)
        rows = rows[ids[rows] != own]
        dots = (self.vectors[rows] * query).sum(axis=1)
        scores = dots / (self.norms[rows] * np.sqrt((query * query).sum()))
        best = np.lexsort((ids[rows], -scores))[:k]
        return ids[rows[best]], scores[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
                    vector: str = "embedding", candidate_share: float = 0.3,
                    threshold: float = 0.6, width: float = 0.05) -> DataFrame:
    """The ``k`` nearest vectors by cosine of every row of ``queries``, without itself.

    Windows start at ``width`` on each side and widen until ``candidate_share`` of a block's
    vectors (``k`` at least) lie in ``threshold`` of them; a larger share finds more of the
    true neighbours.  Both tables hold ``key`` (unique integers) and ``vector``.  Vectors that
    are NULL, of another length than most, zero, or hold a NULL or non-finite component take no
    part.  Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, nearest first, ties
    to the smaller key; fewer than ``k`` rows if there are no more candidates.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("vector")
        return (df.select(F.col(key).cast("long").alias("id"),
                          F.col(vector).cast("array<double>").alias("vector"))
                .filter(F.col("id").isNotNull() & v.isNotNull() & F.forall(
                    v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                    & F.exists(v, lambda x: x != 0)))

    rows = materialize(usable(vectors))
    asked = materialize(usable(queries))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    dims = size["n"] if size else 0
    rows, asked = (df.filter(F.size("vector") == dims) for df in (rows, asked))
    blocks = max(1, -(-(size["count"] if size else 0) // BLOCK_ROWS))
    query_blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(block) and len(queries):
            ids = block["id"].to_numpy()
            index = Projections(_matrix(block["vector"]))
            wanted = max(4 * k, int(candidate_share * len(ids)))
            for own, query in zip(queries["id"].to_numpy(), _matrix(queries["vector"])):
                found, scores = index.nearest(query, ids, own, k, wanted, threshold, width)
                out += zip([own] * len(found), found, scores)
        a, b, c = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(a, pa.int64()), "id": pa.array(b, pa.int64()),
                         "score": pa.array(c, pa.float64())})

    found = (dealt(rows, "block", blocks, "part", query_blocks).groupBy("block", "part")
             .cogroup(dealt(asked, "part", query_blocks, "block", blocks)
                      .groupBy("block", "part"))
             .applyInArrow(search, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
