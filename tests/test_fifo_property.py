"""FIFO allocation equals a plain queue simulation, on random small inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dukkan.operators import fifo

QUEUES = [("p1", None), ("p1", "v1"), ("p2", None)]
T0 = dt.datetime(2024, 1, 1)

rows = st.lists(
    st.tuples(st.sampled_from(range(len(QUEUES))),
              st.integers(min_value=0, max_value=5),            # hour offset; ties happen
              st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("20"), places=4)),
    min_size=0, max_size=12)


def simulate(lots, sales):
    """Plain FIFO queue per (product, variant): sales in (time, id) order take from lots
    in (time, id) order."""
    out = []
    for q in range(len(QUEUES)):
        queue = [[lid, qty] for (lid, qq, _, qty) in sorted(
            (l for l in lots if l[1] == q), key=lambda r: (r[2], r[0]))]
        for sid, qq, _, qty in sorted((s for s in sales if s[1] == q), key=lambda r: (r[2], r[0])):
            need = qty
            while need > 0 and queue:
                take = min(need, queue[0][1])
                out.append((sid, queue[0][0], take))
                need -= take
                queue[0][1] -= take
                if queue[0][1] == 0:
                    queue.pop(0)
            if need > 0:
                out.append((sid, None, need))
    return sorted(out, key=lambda r: (r[0], r[1] or ""))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lot_rows=rows, sale_rows=rows)
def test_fifo_matches_queue(spark, lot_rows, sale_rows):
    lots = [(f"L{i:02d}", q, T0 + dt.timedelta(hours=h), qty) for i, (q, h, qty) in enumerate(lot_rows)]
    sales = [(f"S{i:02d}", q, T0 + dt.timedelta(hours=h), qty) for i, (q, h, qty) in enumerate(sale_rows)]
    lot_df = spark.createDataFrame(
        [(i, "P", QUEUES[q][0], QUEUES[q][1], float(qty), 1.0, None, t) for i, q, t, qty in lots],
        "id string, purchase_id string, product_id string, variant_id string, qty double, "
        "unit_price_buy double, remaining_qty double, created_at timestamp")
    sale_df = spark.createDataFrame(
        [(i, "I", QUEUES[q][0], QUEUES[q][1], float(qty), 1.0, None, t, None) for i, q, t, qty in sales],
        "id string, invoice_id string, product_id string, variant_id string, qty double, "
        "unit_price double, subtotal double, created_at timestamp, product_name string")
    got = sorted(((r.line_id, r.lot_id, Decimal(str(r.qty)).quantize(Decimal("0.0001")))
                  for r in fifo.fifo_allocate(lot_df, sale_df).collect()),
                 key=lambda r: (r[0], r[1] or ""))
    assert got == simulate(lots, sales)


def test_long_queues_are_filled_like_short_ones(spark):
    rows = spark.range(300).selectExpr(
        "concat('r', id) as id", "if(id % 3 = 0, 'p1', concat('p', id % 7)) as product_id",
        "cast(null as string) as variant_id", "cast(1 + id * 7 % 5 as double) as qty",
        "timestamp_seconds(1700000000 + id * 977 % 90000) as created_at")
    lots, sales = rows.filter("qty < 4").withColumn("cost", F.lit(2.0)), rows.withColumn("note", F.col("id"))
    for latest_first in (False, True):
        short, long = [sorted(map(str, fifo.allocate_in_order(
            lots, sales, fifo.QUEUE, latest_first, queue_rows=n).collect())) for n in (1000, 60)]
        assert short == long and len(short) >= 300


def test_short_queues_are_shuffled_once(spark):
    rows = spark.range(300).selectExpr(
        "string(id) as id", "string(id % 7) as product_id", "string(null) as variant_id",
        "1.0D as qty", "timestamp_seconds(id) as created_at")
    plan = fifo.allocate_in_order(rows, rows, fifo.QUEUE)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
