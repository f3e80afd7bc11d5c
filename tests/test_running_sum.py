"""The chunked running sum equals a plain cumulative sum per partition."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dukkan.operators.common import hour_chunk, in_ranges, running_sum

T0 = dt.datetime(2024, 1, 1)

rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.integers(min_value=0, max_value=400),   # minutes; ties happen
                          st.integers(min_value=-5, max_value=9)),
                min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, exclusive=st.booleans())
def test_chunked_equals_plain(spark, data, exclusive):
    recs = [(f"r{i:02d}", k, T0 + dt.timedelta(minutes=m), v) for i, (k, m, v) in enumerate(data)]
    df = spark.createDataFrame(recs, "id string, k string, at timestamp, v int")
    got = {r.id: r.s for r in running_sum(df, {"s": F.col("v")}, ["k"], ["at", "id"],
                                          hour_chunk("at"), exclusive=exclusive).collect()}
    want = {}
    for key in {r[1] for r in recs}:
        total = 0
        for rid, _, _, v in sorted((r for r in recs if r[1] == key), key=lambda r: (r[2], r[0])):
            if exclusive:
                want[rid] = total
                total += v
            else:
                total += v
                want[rid] = total
    assert got == want


def test_global_order_without_partition(spark):
    recs = [(f"r{i}", T0 + dt.timedelta(minutes=37 * i), i) for i in range(20)]
    df = spark.createDataFrame(recs, "id string, at timestamp, v int")
    got = {r.id: r.s for r in running_sum(df, {"s": F.col("v")}, [], ["at", "id"], hour_chunk("at")).collect()}
    assert got == {f"r{i}": sum(range(i + 1)) for i in range(20)}


def test_one_instant_is_split_into_ranges(spark):
    df = spark.range(5000).selectExpr("lpad(id, 5, '0') as id", "timestamp'2024-01-01' as at",
                                      "id % 7 as v")
    order = ["at", "id"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = in_ranges(df, order)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in placed.groupBy("_range").count().collect()) < 2500
    got = {r.id: r.s for r in running_sum(placed, {"s": F.col("v")}, [], order,
                                          F.col("_range")).collect()}
    total = 0
    for i in range(5000):
        total += i % 7
        assert got[f"{i:05d}"] == total
