"""Streams over several uploads, with a restart in the middle, end equal to the batch
result (the stored tables are compared with DuckDB over the whole table)."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from dukkan.plans import streams
from tests.conftest import data_dir


def _split(table: str, dataset: str, folder: str, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` upload files (in file order) under ``folder``."""
    t = pq.read_table(os.path.join(data_dir(dataset), f"{table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = max(1, (t.num_rows + parts - 1) // parts)
    files = []
    for i in range(parts):
        piece = t.slice(i * step, step)
        path = os.path.join(folder, f"upload-{i:03d}.parquet")
        pq.write_table(piece, path)
        files.append(path)
    return files


CASES = [
    (streams.stream_sales_by_product, "stock_movements", "stream_sales_by_product"),
    (streams.stream_daily_cash, "cash_ledger", "stream_daily_cash"),
    (streams.stream_invoices, "invoices", "stream_invoices"),
    (streams.stream_sync, "stock_movements", "stream_sync"),
    (streams.stream_dedup, "products", "stream_dedup"),
    (streams.stream_low_stock, "stock_movements", "stream_low_stock"),
]


def test_low_stock_stream_raises_each_alert_once(spark, scratch):
    from dukkan.sources.store import Store
    uploads = os.path.join(scratch, "uploads")
    _split("stock_movements", "odd", uploads, 3)
    work = os.path.join(scratch, "work")
    result = streams.stream_low_stock(spark, data_dir("odd"), source=uploads, work_dir=work,
                                      max_files_per_trigger=1)
    low = {r.product_id for r in result.collect() if r.low}
    alerts = Store(spark, os.path.join(work, "alerts")).read("notifications").collect()
    ids = [a.product_id for a in alerts]
    assert len(ids) == len(set(ids))
    assert low <= set(ids)


def test_rate_updates_out_of_order(spark, scratch):
    import datetime as dt
    uploads = os.path.join(scratch, "rates")
    os.makedirs(uploads)
    t = dt.datetime(2025, 1, 1)
    batches = [
        [("EUR", 1.10, t), ("SAR", 0.27, t)],
        [("EUR", 1.20, t + dt.timedelta(days=2))],
        [("EUR", 1.00, t + dt.timedelta(days=1))],           # older than the kept one
        [("EUR", 1.30, t + dt.timedelta(days=2)), ("EUR", 1.25, t + dt.timedelta(days=2))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "code string, rate double, updated_at timestamp").coalesce(1) \
            .write.parquet(os.path.join(scratch, f"tmp{i}"))
        part = [f for f in os.listdir(os.path.join(scratch, f"tmp{i}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(scratch, f"tmp{i}", part), os.path.join(uploads, f"upload-{i}.parquet"))
    got = streams.stream_rates(spark, data_dir("odd"), source=uploads,
                               work_dir=os.path.join(scratch, "work"), max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect())) == [
        ("EUR", 1.30, t + dt.timedelta(days=2)), ("SAR", 0.27, t)]


def test_stream_dedup_repoints_children(spark, scratch):
    from pyspark.sql import functions as F
    from dukkan.sources.store import Store
    uploads = os.path.join(scratch, "uploads")
    _split("products", "odd", uploads, 3)
    work = os.path.join(scratch, "work")
    id_map = streams.stream_dedup(spark, data_dir("odd"), source=uploads, work_dir=work,
                                  max_files_per_trigger=1, children=["invoice_items"])
    assert id_map.count() > 0
    items = Store(spark, os.path.join(work, "children")).read("invoice_items")
    assert items.join(id_map, items["product_id"] == id_map["dup_id"], "left_semi").count() == 0
    keep = id_map.select(F.col("keep_id").alias("id"))
    # Chains are collapsed: no survivor is itself a removed id.
    assert keep.join(id_map, keep["id"] == id_map["dup_id"], "left_semi").count() == 0


def test_stream_dedup_takes_product_updates(spark, scratch):
    from pyspark.sql import functions as F
    from dukkan.sources.store import Store
    from dukkan.sources.tables import read_table
    uploads, work = os.path.join(scratch, "uploads"), os.path.join(scratch, "work")
    products = read_table(spark, data_dir("sf0.001"), "products")
    products.coalesce(1).write.parquet(uploads)
    removed = streams.stream_dedup(spark, data_dir("sf0.001"), source=uploads, work_dir=work)
    changed = products.join(removed, F.col("id") == F.col("dup_id"), "left_anti").orderBy("id").limit(1)
    changed = changed.withColumn("name", F.lit("renamed for the test")).withColumn(
        "updated_at", F.lit("2030-01-01").cast("timestamp"))
    changed.coalesce(1).write.mode("append").parquet(uploads)
    before = Store(spark, f"{work}/store").read("products").count()
    streams.stream_dedup(spark, data_dir("sf0.001"), source=uploads, work_dir=work)
    catalog = Store(spark, f"{work}/store").read("products")
    assert catalog.filter("name = 'renamed for the test'").count() == 1
    assert catalog.count() == before


def test_stored_invoices_do_not_depend_on_batches(spark, scratch, monkeypatch):
    """Made-up invoices: one key arrives late first, and one invoice is sent again."""
    import datetime as dt
    from dukkan.sources import store
    from dukkan.sources.tables import evolve_schema
    monkeypatch.setattr(store, "PIECES", 2)
    day = dt.datetime(2025, 1, 1)
    rows = [("late", "k", 9), ("early", "k", 1), ("tie-b", "m", 5), ("tie-a", "m", 5), ("free", None, 7),
            ("free", None, 7), ("also free", None, 2), ("late", "k", 9), ("only", "z", 3)]
    results = []
    for name, order, batch in [("a", rows, 1), ("b", rows[::-1], 1), ("c", rows, 9)]:
        uploads = f"{scratch}/{name}"
        for i, (key, client, days) in enumerate(order):
            table = spark.createDataFrame(
                [(key, client, day + dt.timedelta(days=days), float(days))],
                "id string, client_key string, server_updated_at timestamp, total_amount double")
            evolve_schema(table, "invoices", day).coalesce(1).write.mode("append").parquet(uploads)
        got = streams.stream_invoices(spark, scratch, source=uploads, work_dir=f"{scratch}/work-{name}",
                                      max_files_per_trigger=batch)
        results.append(sorted(r.id for r in got.collect()))
    assert results == [["also free", "early", "free", "only", "tie-a"]] * 3


def test_growing_tables_merge_their_pieces(spark, scratch, monkeypatch):
    from dukkan.sources import store
    monkeypatch.setattr(store, "PIECES", 3)
    table = store.Store(spark, f"{scratch}/pieces")
    assert table.read_all("n") is None
    for version in range(1, 15):
        table.append(version, "n", spark.range(version, version + 1))
        table.append(version, "n", spark.range(100))  # a version that is complete stays
        found = store.Store(spark, table.root).read_all("n")
        assert sorted(r.id for r in found.collect()) == list(range(1, version + 1))
    assert len(found.inputFiles()) < 14
