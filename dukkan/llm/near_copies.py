"""Near copies by Jaccard similarity of word shingles: an exact join in a metric space.

The Jaccard distance is a metric, which prunes the search twice.

Rings and windows.  Two sets within the distance are of similar size and differ in few
members.  Sets are put into rings by size; every set also visits the next ring, so pairs
across a border meet.  Within a ring the members are dealt by hash to more parts than two
near sets can differ in, so at least one part is the same in both.  Sets that agree in a part,
directly or through others, form a region: near sets are always in one region.

Pivots.  Inside a region, sets are compared with a pivot.  Sets within the distance of it join its
group and need no comparison with each other.  By the triangle inequality a member of the group
also needs none with a set outside, unless that set lies at most the distance further from the
pivot than the member; only such members at the border stay.  What is left is joined again, with
another pivot, until nothing is left.  Regions too large for one task are first cut down by a few pivots, all
tasks taking part, and what remains is dealt to blocks of which every two are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukkan.llm.words import WordHashes, mixed, windows
from dukkan.operators.common import materialize
from dukkan.operators.graph import connected_components

#: Parts of sets that are compared at a time, about.
PARTS_PER_BUCKET = 400_000
#: Largest region, in set members, that one task joins.
REGION_MEMBERS = 1_500_000
#: Documents sampled for popular shingles, and the most shingles that count as popular.
SAMPLE = 8_000
POPULAR = 200_000
#: Pivots of a large region in one pass.
PIVOTS = 16
#: Length of the bitmap that keeps documents outside all regions from being shuffled (4 MB).
BITMAP = 2 ** 25
#: Bytes that parts and the names of their sets keep on their way to a bucket.
KEPT = 5


def shingles(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, with A-Z in lower case; a shorter
    text is one run, a text without words has none."""
    words = known.of((text or "").encode().lower().split())
    return np.unique(windows(words, min(size, len(words)))) if len(words) else words


@cache
def _rings(percent: int) -> list[int]:
    """Smallest set size of every ring; sizes ``percent`` apart lie in the same or the next."""
    starts = [1]
    while starts[-1] < 2 ** 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


@cache
def _empty_share(percent: int) -> float:
    """Share of empty parts in the smallest sets that visit a ring."""
    near = percent / 100
    members = near * near * (1 + near) / (2 * (1 - near)) if percent < 100 else 50
    return math.exp(-0.83 * members)


@cache
def _edges(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def part_hashes(members: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Hashes of the parts of a sorted set of ``size`` members, of which some may be left out, in
    its ring and the next one."""
    starts = _rings(percent)
    ring = int(np.searchsorted(starts, size, "right")) - 1
    sums = np.zeros(len(members) + 1, np.uint64)
    np.cumsum(mixed(members + np.uint64(1)), out=sums[1:])
    out = []
    for r in (ring, ring + 1):
        # Sets of sizes a and b within the distance differ in (a + b) (1 - s) / (1 + s) at most.
        differ = 2 * (starts[r + 1] - 1) * (100 - percent) // (100 + percent)
        if not differ:
            continue  # only equal sets are that near
        # With spare parts several must agree, so empty ones, which tell nothing, can be left out.
        # Hardly any set has more than five deviations above the usual share of empty parts.
        empty = differ * _empty_share(percent)
        spare = int(empty + 5 * empty ** 0.5)
        parts = differ + 1 + spare
        cuts = np.concatenate([[0], np.searchsorted(members, _edges(parts)), [len(members)]])
        filled = cuts[1:] > cuts[:-1]
        if parts - filled.sum() > spare:
            filled[:] = True
        number = np.arange(parts, dtype=np.uint64)[filled]
        part = (sums[cuts[1:]] - sums[cuts[:-1]])[filled]
        out.append(mixed(part * np.uint64(0x9E3779B97F4A7C15) + (number << np.uint64(20))
                         + np.uint64(r)))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _lists(rows: list[np.ndarray], kind: pa.DataType | None = None) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(
        pa.array(ends), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values,
                                 kind))


def _popular(rows: DataFrame, size: int, count: int) -> np.ndarray:
    """Sorted hashes of shingles found in several of about ``SAMPLE`` documents.

    Leaving them out of the parts changes no result, as sets can't differ more without them, but
    keeps documents apart that only share a common passage."""
    some = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / max(1, count))
    found = (_members(some, size).select(F.explode("hashes").alias("h")).groupBy("h").count()
             .filter("count >= 4").orderBy(F.desc("count"), "h").limit(POPULAR).select("h").toArrow())
    return np.sort(found["h"].to_numpy().view(np.uint64))


def _without(members: np.ndarray, popular: np.ndarray) -> np.ndarray:
    if not len(popular):
        return members
    at = np.minimum(np.searchsorted(popular, members), len(popular) - 1)
    return members[popular[at] != members]


def _packed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :KEPT]


def _unpacked(raw: np.ndarray) -> np.ndarray:
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :KEPT] = raw
    return out.reshape(-1).view(np.int64)


def _filed(rows: DataFrame, size: int, percent: int, buckets: int, popular: np.ndarray
           ) -> DataFrame:
    """Parts of all sets by bucket: ``parts`` holds the low bytes of each part's hash and of the
    fingerprint of the set it belongs to.

    Buckets below 0 hold every document once: ``ids`` has its key, ``a`` the size of its set, ``b`` and
    ``c`` the fingerprint of the set."""
    kind = rows.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                sets = [shingles(t, size, known) for t in part.column(1).to_pylist()]
                marks = np.array([xxhash.xxh3_128_intdigest(s.tobytes()) >> shift & (2 ** 64 - 1)
                                  for s in sets for shift in (64, 0)], np.uint64)
                hashes = [part_hashes(_without(s, popular), len(s), percent) if len(s) else s
                          for s in sets]
                owner = np.repeat(np.arange(len(sets)), [len(h) for h in hashes])
                hashes = np.concatenate(hashes)
                bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                packed = np.hstack([_packed(hashes[order]), _packed(marks[::2][owner[order]])])
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                groups = np.split(packed, cuts) if len(order) else []
                firsts = bucket[order][np.concatenate([[0], cuts])] if len(order) else []
                own = pa.ListArray.from_arrays(
                    pa.array([0] + [len(sets)] * (len(groups) + 1), pa.int32()), part.column(0))
                none = [np.empty(0, np.uint64)] * len(groups)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1 - int(marks[0]) % buckets, *map(int, firsts)], pa.int32()), own,
                     _lists([np.array([len(s) for s in sets], np.uint64), *none]),
                     _lists([marks[::2], *none]), _lists([marks[1::2], *none]),
                     pa.array([None, *[g.tobytes() for g in groups]], pa.binary())],
                    ["bucket", "ids", "a", "b", "c", "parts"])

    longs = T.ArrayType(T.LongType())
    return rows.mapInArrow(run, T.StructType([
        T.StructField("bucket", T.IntegerType()), T.StructField("ids", T.ArrayType(kind)),
        *[T.StructField(c, longs) for c in "abc"], T.StructField("parts", T.BinaryType())]))


def _agreeing(filed: DataFrame) -> DataFrame:
    """Every document (``id``, size ``n`` of its set, fingerprint ``mark`` and ``mark2``), and edges
    (``mark``, ``low``) from every set to the smallest that agrees with it in a part.

    Edges name sets by the low bytes of ``mark``, so equal ones need no edge.  Should two others ever
    share those, they only meet in one region.  Parts are many, so they go straight to the task that
    compares them and are stored nowhere else."""
    kind = filed.schema["ids"].dataType.elementType

    def run(bucket: pa.Table) -> pa.Table:
        ids, n, mark, mark2 = (bucket[c].combine_chunks().flatten() for c in ("ids", "a", "b", "c"))
        if len(ids):
            return pa.table({"id": ids, "n": n, "mark": mark, "mark2": mark2,
                             "low": pa.nulls(len(ids), pa.int64())})
        packed = np.frombuffer(b"".join(bucket["parts"].to_pylist()), np.uint8).reshape(-1, 2 * KEPT)
        parts, marks = _unpacked(packed[:, :KEPT]), _unpacked(packed[:, KEPT:])
        names, number = np.unique(marks, return_inverse=True)
        order = np.lexsort((number, parts))
        parts, number = parts[order], number[order]
        first = np.ones(len(parts), bool)
        first[1:] = parts[1:] != parts[:-1]
        low = number[np.flatnonzero(first)][np.cumsum(first) - 1]
        pairs = np.unique(number[number != low] << 32 | low[number != low])
        none = pa.nulls(len(pairs), pa.int64())
        return pa.table({"id": pa.nulls(len(pairs), ids.type), "n": none,
                         "mark": names[pairs >> 32], "mark2": none,
                         "low": names[pairs & (2 ** 32 - 1)]})

    return filed.groupBy("bucket").applyInArrow(run, T.StructType([
        T.StructField("id", kind),
        *[T.StructField(c, T.LongType()) for c in ("n", "mark", "mark2", "low")]]))


def near_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets within the distance, by pivots (see the module's text): one
    fewer than the sets of each group."""
    sizes = np.array([len(s) for s in sets])
    _, member = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(len(sets)), sizes)[np.argsort(member, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(member))])
    ends = np.cumsum(sizes)
    reach = 1 - percent / 100
    left, group, links = np.ones(len(sets), bool), np.arange(len(sets)), []
    for pivot in range(len(sets)):
        if not left[pivot]:
            continue
        left[pivot] = False
        others = left & (group != group[pivot])
        if not others.any():
            continue
        own = member[ends[pivot] - sizes[pivot]:ends[pivot]]
        counts = starts[own + 1] - starts[own]
        at = np.arange(counts.sum()) + np.repeat(starts[own] - (np.cumsum(counts) - counts), counts)
        common = np.bincount(holder[at], minlength=len(sets))
        together = sizes + sizes[pivot] - common
        near = np.flatnonzero(others & (common * 100 >= together * percent))
        # One link joins a whole group to the pivot's.
        joined, first = np.unique(group[near], return_index=True)
        links += [(int(i), pivot) for i in near[first]]
        group[np.isin(group, joined)] = group[pivot]
        apart = group != group[pivot]
        far = 1 - common / together
        outside = far[left & apart].min(initial=2)
        left &= apart | (far + reach + 1e-9 >= outside)
    return links


def _joined(regions: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``id``, ``pivot``) inside regions of (``region``, ``id``, ``text``), each joined in
    one task."""
    kind = regions.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, now, ids, sets = WordHashes(), None, [], []

        def links() -> pa.RecordBatch:
            pairs = near_pairs(sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_pylist(
                [{"id": ids[i], "pivot": ids[j]} for i, j in pairs],
                pa.schema([("id", id_type), ("pivot", id_type)]))

        for batch in batches:
            id_type = batch.schema.field(1).type
            for region, own, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if region != now:
                    if len(sets) > 1:
                        yield links()
                    now, ids, sets = region, [], []
                ids.append(own)
                sets.append(shingles(text, size, known))
        if len(sets) > 1:
            yield links()

    return (regions.repartition("region").sortWithinPartitions("region", "id")
            .select("region", "id", "text")
            .mapInArrow(run, T.StructType([T.StructField("id", kind),
                                           T.StructField("pivot", kind)])))


def _members(rows: DataFrame, size: int) -> DataFrame:
    """The set of every row of (``id``, ``text``) as a list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = [shingles(t, size, known) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(sets)],
                                                 ["id", "hashes"])

    return rows.select("id", "text").mapInArrow(run, T.StructType([
        rows.schema["id"], T.StructField("hashes", T.ArrayType(T.LongType()))]))


def _compared(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Sizes of intersection and union for every pair (``id``, ``pivot``)."""
    left = members.select("id", F.col("hashes").alias("x"))
    right = members.select(F.col("id").alias("pivot"), F.col("hashes").alias("y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                rows.append((common, len(both) - common))
            common, union = np.array(rows, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(common), pa.array(union)],
                ["id", "pivot", "common", "together"])

    kind = members.schema["id"].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("pivot", kind),
                           T.StructField("common", T.LongType()),
                           T.StructField("together", T.LongType())])
    return (pairs.join(left, "id").join(right, "pivot").select("id", "pivot", "x", "y")
            .mapInArrow(run, schema))


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_maybe``: false if ``key`` is surely not among ``ids``.

    Hashed ids set the bits of a bitmap of bounded size, which is broadcast, so that texts
    that a join would drop or pass on need no shuffle."""

    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(BITMAP))

    maps = (ids.select(F.bitmap_bucket_number(bit(ids.columns[0])).alias("_part"),
                       F.bitmap_bit_position(bit(ids.columns[0])).alias("_at"))
            .repartition("_part").groupBy("_part")
            .agg(F.bitmap_construct_agg("_at").alias("_map")))
    at = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring("_map", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return (rows.withColumn("_part", F.bitmap_bucket_number(bit(key)))
            .join(F.broadcast(maps), "_part", "left")
            .withColumn("_maybe", F.coalesce(
                F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1, F.lit(False)))
            .select(*rows.columns, "_maybe"))


def likely(rows: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose ``key`` is among ``ids``, and few others."""
    return _marked(rows, ids.select(key), key).filter("_maybe").drop("_maybe")


def without(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows whose ``key`` is not in the one column of ``ids``; only few of those that stay are
    shuffled."""
    marked = _marked(rows, ids, key)
    left = marked.filter("_maybe").join(ids.toDF(key), key, "left_anti").select(*rows.columns)
    return marked.filter("not _maybe").select(*rows.columns).union(left)


def _cut_down(large: DataFrame, members: DataFrame, percent: int
              ) -> tuple[DataFrame, DataFrame]:
    """Links to the first pivots of each large region, and the sets these leave to join."""
    reach = 1 - percent / 100
    first = Window.partitionBy("region").orderBy("id")
    pivots = materialize(large.withColumn("_n", F.row_number().over(first))
                         .filter(F.col("_n") <= PIVOTS)
                         .select("region", F.col("id").alias("pivot")))
    met = materialize(
        _compared(large.join(pivots, "region").filter("id != pivot"), members)
        .withColumn("linked", F.col("common") * 100 >= F.col("together") * percent)
        .withColumn("far", 1 - F.col("common") / F.col("together")))
    outside = met.filter("not linked").groupBy("pivot").agg(F.min("far").alias("_outside"))
    # Linked to a pivot, and too close to it for anything outside to be near.
    settled = met.filter("linked").join(outside, "pivot", "left").filter(
        F.col("_outside").isNull() | (F.col("far") + reach + 1e-9 < F.col("_outside")))
    return met.filter("linked").select("id", "pivot"), materialize(
        large.join(settled.select("id").distinct(), "id", "left_anti")
        .join(pivots.select(F.col("pivot").alias("id")), "id", "left_anti")
        .select("region", "id", "n"))


def _blocks(regions: DataFrame, largest: int) -> DataFrame:
    """Regions in pieces of about ``largest`` set members at most, any two sets of a region
    together in at least one of them: sets are dealt to blocks, and every two blocks meet."""
    sizes = regions.groupBy("region").agg(F.sum("n").alias("_n")).withColumn(
        "_b", F.when(F.col("_n") > largest, F.ceil(2 * F.col("_n") / largest)).otherwise(1))
    own = F.pmod(F.xxhash64("id"), F.col("_b"))
    return (regions.join(sizes.drop("_n"), "region").withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)))
            .withColumn("region", F.xxhash64("region", F.least("_own", "_other"),
                                             F.greatest("_own", "_other")))
            .select("region", "id").distinct())


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                key: str = "doc_id", region_members: int = REGION_MEMBERS) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, directly or through others.

    Returns one row per row of ``docs``: ``key``, ``n_shingles`` (size of the set) and
    ``component_id`` (the smallest key reachable by links, its own included).  NULL texts and
    texts without words have no shingles and stay alone, as do rows with a NULL key.  Keys are
    integers or texts and should be unique; rows that share a key count as linked.
    ``region_members`` bounds the set members that one task joins.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    count, letters = rows.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    # A word has about six characters with its space, and a set is cut into parts for two rings.
    parts = letters / 6 * 4 * (100 - percent) / (100 + percent)
    buckets = max(8, math.ceil(parts / PARTS_PER_BUCKET))
    found = materialize(_agreeing(_filed(rows, words, percent, buckets,
                                         _popular(rows, words, count))))
    light = found.filter("low is null").drop("low")
    # Equal sets are one node, named by their smallest key.
    equal = materialize(light.filter("n > 0 and id is not null").groupBy("n", "mark", "mark2")
                        .agg(F.min("id").alias("node")))
    agreeing = connected_components(found.filter("low is not null").select("mark", "low"),
                                    "mark", "low")
    nodes = (agreeing.select(F.col("node").alias("mark"), F.col("component").alias("region"))
             .join(equal.withColumn("mark", F.col("mark").bitwiseAND(256 ** KEPT - 1)), "mark")
             .select("region", F.col("node").alias("id"), "n"))
    crowd = nodes.groupBy("region").agg(F.count("*").alias("_n")).filter("_n > 1")
    regions = materialize(nodes.join(crowd, "region", "left_semi"))
    sizes = regions.groupBy("region").agg(F.sum("n").alias("_n"))
    large = regions.join(sizes.filter(F.col("_n") > region_members), "region", "left_semi")
    links = []
    if not large.isEmpty():
        members = materialize(_members(likely(rows, large)
                                       .join(large.select("id"), "id", "left_semi"), words)
                              .dropDuplicates(["id"]))
        near, rest = _cut_down(large, members, percent)
        links.append(near)
        regions = rest.union(regions.join(large.select("region").distinct(), "region",
                                          "left_anti"))
    blocks = materialize(_blocks(regions, region_members))
    links.append(_joined(likely(rows, blocks).join(blocks, "id"), words, percent))
    components = connected_components(reduce(DataFrame.union, links), "id", "pivot")
    return (light.join(equal, ["n", "mark", "mark2"], "left")
            .join(components.withColumnRenamed("node", "_member"),
                  F.col("node") == F.col("_member"), "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node", "id").alias("component_id")))
