"""Write jobs: what they publish, and that re-running them changes nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dukkan import schema
from dukkan.plans import catalog_dedup, integrity, jobs
from dukkan.sources.store import Store
from dukkan.sources.tables import evolve_schema, read_table
from dukkan.schema import PRODUCT_REFERENCES
from tests.conftest import data_dir

ROOT = "odd"


def test_dedup_publishes_and_rerun_removes_nothing(spark, scratch):
    store_root = os.path.join(scratch, "store")
    id_map = catalog_dedup.dedup_products(spark, data_dir(ROOT), store_root)
    removed = id_map.count()
    assert removed > 0
    store = Store(spark, store_root)
    products = store.read("products")
    assert products.count() == read_table(spark, data_dir(ROOT), "products").count() - removed
    # No child row points at a removed product.
    for name, column in PRODUCT_REFERENCES:
        if name not in catalog_dedup.CHILD_TABLES:
            continue
        child = store.read(name)
        assert child.join(id_map, child[column] == id_map["dup_id"], "left_semi").count() == 0
        assert child.count() == read_table(spark, data_dir(ROOT), name).count()
    tables = {n: store.read(n) for n in ["products", *catalog_dedup.CHILD_TABLES]}
    again = catalog_dedup.merge_duplicate_products(spark, tables, Store(spark, os.path.join(scratch, "again")))
    assert again.removed == 0


def test_ingest_replay_is_noop(spark, scratch):
    store_root = os.path.join(scratch, "store")
    first = jobs.ingest_invoices(spark, data_dir(ROOT), store_root)
    n = first.count()
    assert n > 0
    assert first.filter(F.col("server_updated_at") != F.lit("2026-01-01T00:00:00Z").cast("timestamp")).count() == 0
    second = jobs.ingest_invoices(spark, data_dir(ROOT), store_root)
    assert second.count() == 0
    store = Store(spark, store_root)
    assert store.read("invoices").count() == n
    items = store.read("invoice_items")
    assert items.count() == items.select("id").distinct().count()
    heads = store.read("invoices").select(F.col("id").alias("invoice_id"))
    assert items.join(heads, "invoice_id", "left_anti").count() == 0


def test_snapshot_restore_and_older_versions(spark, scratch):
    store_root = os.path.join(scratch, "backup")
    first = dict(map(tuple, jobs.write_snapshot(spark, data_dir(ROOT), store_root).collect()))
    jobs.write_snapshot(spark, data_dir("sf0.001"), store_root)
    store = Store(spark, store_root)
    assert store.versions() == [1, 2]
    restored = jobs.restore_snapshot(spark, store_root)
    for name in schema.STORE_TABLES:
        src = read_table(spark, data_dir("sf0.001"), name)
        assert restored[name].schema == src.schema
        assert restored[name].exceptAll(src).count() == 0 and src.exceptAll(restored[name]).count() == 0
        assert store.read(name, 1).count() == first[name]


def test_purchases_posted_once(spark, scratch):
    store_root = os.path.join(scratch, "store")
    first = jobs.post_purchases(spark, data_dir(ROOT), store_root).count()
    assert first > 0
    assert jobs.post_purchases(spark, data_dir(ROOT), store_root).count() == 0
    lots = Store(spark, store_root).read("purchase_items")
    assert lots.filter(~F.col("remaining_qty").eqNullSafe(F.col("qty"))).count() == 0


def test_alerts_not_repeated(spark, scratch):
    store_root = os.path.join(scratch, "store")
    first = jobs.notify_low_stock(spark, data_dir(ROOT), store_root).count()
    assert first > 0
    assert jobs.notify_low_stock(spark, data_dir(ROOT), store_root).count() == 0


def test_soft_delete_twice_same_rows(spark, scratch):
    store_root = os.path.join(scratch, "store")
    inv = read_table(spark, data_dir(ROOT), "invoices")
    ids = inv.filter(F.year("created_at") == 2025).select("id").limit(50)
    ids = spark.createDataFrame(ids.collect(), "id string")
    once = sorted(map(tuple, jobs.soft_delete_invoices(spark, data_dir(ROOT), ids, store_root).collect()))
    twice = sorted(map(tuple, jobs.soft_delete_invoices(spark, data_dir(ROOT), ids, store_root).collect()))
    assert once == twice and all(r[1] for r in once)
    stored = Store(spark, store_root).read("invoices")
    # Only the requested rows changed.
    src = read_table(spark, data_dir(ROOT), "invoices")
    untouched = stored.join(ids, "id", "left_anti")
    assert untouched.exceptAll(src).count() == 0


def test_publish_refused_while_violations_exist(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    clean = evolve_schema(spark.createDataFrame(
        [("p1", "piece", "tea", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), False)],
        "id string, type string, name string, created_at timestamp, updated_at timestamp, deleted boolean"),
        "products")
    assert integrity.publish_if_clean(store, {"products": clean}) == 1
    bad = clean.unionByName(clean.withColumn("type", F.lit("Piece")))
    with pytest.raises(integrity.IntegrityViolations):
        integrity.publish_if_clean(store, {"products": bad})
    assert store.versions() == [1]


def test_load_publishes_nothing_when_a_table_is_missing(spark, scratch):
    src = data_dir(ROOT)
    root = os.path.join(scratch, "export")
    os.makedirs(root)
    for name in schema.STORE_TABLES:
        if name != "debts":
            os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    store_root = os.path.join(scratch, "store")
    with pytest.raises(integrity.LoadRefused):
        integrity.validate_and_load(spark, root, store_root)
    assert Store(spark, store_root).versions() == []


def test_returns_reduce_lines_by_applied_pieces(spark, scratch):
    store_root = os.path.join(scratch, "store")
    applied = jobs.post_returns(spark, data_dir(ROOT), store_root)
    on_lines = applied.filter(F.col("line_id").isNotNull()).agg(F.sum("qty")).first()[0]
    store = Store(spark, store_root)
    before = read_table(spark, data_dir(ROOT), "invoice_items").distinct().agg(F.sum("qty")).first()[0]
    after = store.read("invoice_items").agg(F.sum("qty")).first()[0]
    assert on_lines > 0
    assert abs((before - after) - on_lines) < 1e-6
    # No line gives back more than it sold.
    assert store.read("invoice_items").join(
        read_table(spark, data_dir(ROOT), "invoice_items").filter("qty > 0").select("id").distinct(),
        "id").filter(F.col("qty") < -1e-9).count() == 0
