"""Building blocks shared by several operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dukkan.session import new_work_dir


def is_true(col: str | Column) -> Column:
    """``col`` is true; NULL counts as false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))


def live_rows(df: DataFrame, flag: str = "deleted") -> DataFrame:
    """Rows whose soft-delete flag is not true (NULL means live)."""
    return df.filter(~is_true(flag))


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per id, for tables whose rows that share an id are identical copies (sale
    lines and stock movements, as uploaded by devices).

    Because copies are identical, a plain ``distinct`` gives one row per id; it runs as a
    hash aggregate with map-side pre-aggregation, where keeping the first row per id
    would need a sort-based aggregate.  Select the needed columns first so only they are
    shuffled."""
    return df.distinct()


def hour_chunk(ts: str | Column) -> Column:
    """Split key for ordered scans: the hour of a timestamp.  Monotone in time order."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", c)


def _null_default(data_type) -> Column:
    """A placeholder of ``data_type`` standing in for NULL next to an is-NULL flag."""
    name = data_type.typeName()
    if name == "string":
        return F.lit("")
    if name == "boolean":
        return F.lit(False)
    if name in ("date", "timestamp", "timestamp_ntz"):
        return F.lit(0).cast("timestamp").cast(data_type)
    return F.lit(0).cast(data_type)


def running_sum(df: DataFrame, values: dict[str, Column], partition: list[str],
                order: list[Column | str], chunk: Column, exclusive: bool = False) -> DataFrame:
    """Add one column per entry of ``values``: its running sum within ``partition`` in
    ``order``.

    A running sum over one window partition sorts the whole partition in one task, and a
    best-selling product or the single cash box would make that task hold a large share of
    all rows.  So the scan is split into chunks: ``chunk`` must be monotone in ``order``
    within a partition (the hour of the row's time, say).  Per-chunk totals are aggregated
    map-side, their prefix sums are taken over the small per-chunk table, and the running
    sum inside each (partition, chunk) adds that offset.  Each window then holds one chunk.

    NULL partition values form their own partition.  Partition and chunk values are
    carried as (value or placeholder, is-NULL) column pairs, so the rows' window and the
    join to the chunk offsets use the same plain keys and the rows are shuffled once.
    ``exclusive`` gives the sum over the rows strictly before each row.
    """
    names = list(values)
    base = df.withColumn("_c", chunk)
    keys = []
    for i, c in enumerate([*partition, "_c"]):
        data_type = base.schema[c].dataType
        base = (base.withColumn(f"_k{i}", F.coalesce(F.col(c), _null_default(data_type)))
                .withColumn(f"_n{i}", F.col(c).isNull()))
        keys += [f"_k{i}", f"_n{i}"]
    part_keys, chunk_keys = keys[:-2], keys[-2:]
    chunk_order = [F.col(chunk_keys[1]).desc(), F.col(chunk_keys[0]).asc()]
    for n in names:
        base = base.withColumn(f"_v_{n}", values[n])
    totals = base.groupBy(*keys).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    w_chunks = Window.partitionBy(*part_keys).orderBy(*chunk_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_o{k}") for k in keys],
        *[F.coalesce(F.sum(f"_t_{n}").over(w_chunks),
                     F.lit(0).cast(totals.schema[f"_t_{n}"].dataType)).alias(f"_off_{n}")
          for n in names])
    frame_end = -1 if exclusive else Window.currentRow
    w_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, frame_end)
    inner = base
    for n in names:
        inner = inner.withColumn(f"_in_{n}", F.sum(f"_v_{n}").over(w_rows))
    cond = reduce(lambda a, b: a & b, [inner[k] == offsets[f"_o{k}"] for k in keys])
    out = inner.join(offsets, cond, "inner")
    for n in names:
        zero = F.lit(0).cast(out.schema[f"_off_{n}"].dataType)
        out = out.withColumn(n, F.coalesce(F.col(f"_in_{n}"), zero) + F.col(f"_off_{n}"))
    drop = ["_c", *keys, *[f"_o{k}" for k in keys]]
    for n in names:
        drop += [f"_v_{n}", f"_in_{n}", f"_off_{n}"]
    return out.drop(*drop)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet into the shared work folder and continue from the files.

    Used where one intermediate result feeds several branches of a plan: the branches then
    read only the columns they need instead of recomputing (and re-planning) the subtree,
    and a lost executor recomputes from the files, not from the start."""
    path = new_work_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_ranges(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """``df`` stored in ranges of ``order``, each row with the number of its range, ``_range``.

    A split key for ordered scans that no hot hour or instant makes uneven: Spark samples the
    order to choose ranges of about equal size, ties included if ``order`` ends in an id."""
    return materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))


def first_per_key(df: DataFrame, key: list[str], order: list[Column | str]) -> DataFrame:
    """The first row of each ``key`` group in ``order`` (rank 1 pushed below the shuffle)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
