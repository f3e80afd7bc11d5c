"""The chain from sale to stock to cash: what the posting jobs publish over several batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dukkan.operators import inventory
from dukkan.plans import integrity, jobs
from dukkan.sources.store import Store
from dukkan.sources.tables import evolve_schema, read_table
from tests.conftest import assert_rows_equal, data_dir


def split_root(spark, folder, tables):
    """Folders with the same tables, each with one half of the rows of ``tables``."""
    source = data_dir("sf0.001")
    roots = []
    for half in (0, 1):
        root = os.path.join(folder, f"half{half}")
        os.makedirs(root)
        for name in os.listdir(source):
            table = name.removesuffix(".parquet")
            if table in tables:
                (read_table(spark, source, table)
                 .filter(F.pmod(F.xxhash64(tables[table]), F.lit(2)) == half)
                 .write.parquet(os.path.join(root, name)))
            else:
                os.symlink(os.path.join(source, name), os.path.join(root, name))
        roots.append(root)
    return source, roots


def rows(store, table, *columns):
    return [tuple(r) for r in store.read(table).select(*columns).collect()]


def test_purchases_posted_in_batches(spark, scratch):
    source, halves = split_root(spark, scratch, {"purchase_items": "purchase_id"})
    once, parts = Store(spark, f"{scratch}/once"), Store(spark, f"{scratch}/parts")
    jobs.post_purchases(spark, source, once.root)
    for root in [*halves, halves[0]]:  # the last one is a replay
        jobs.post_purchases(spark, root, parts.root)
    for table, columns in {"purchase_items": ["id", "remaining_qty"], "purchases": ["id"],
                           "cash_ledger": ["id", "amount"], "products": ["id", "stock_qty"],
                           "product_variants": ["id", "stock_qty"]}.items():
        assert_rows_equal(rows(parts, table, *columns), rows(once, table, *columns))


def test_sales_posted_in_batches(spark, scratch):
    key = "coalesce(client_key, id)"
    source = data_dir("sf0.001")
    keys = read_table(spark, source, "invoices").select(F.col("id").alias("invoice_id"),
                                                        F.expr(key).alias("k"))
    roots = []
    for half in (0, 1):
        root = os.path.join(scratch, f"half{half}")
        os.makedirs(root)
        mine = keys.filter(F.pmod(F.xxhash64("k"), F.lit(2)) == half)
        for name in os.listdir(source):
            if name == "invoices.parquet":
                read_table(spark, source, "invoices").join(
                    mine.select(F.col("invoice_id").alias("id")), "id", "left_semi").write.parquet(
                    os.path.join(root, name))
            elif name == "invoice_items.parquet":
                read_table(spark, source, "invoice_items").join(
                    mine, "invoice_id", "left_semi").write.parquet(os.path.join(root, name))
            else:
                os.symlink(os.path.join(source, name), os.path.join(root, name))
        roots.append(root)
    once, parts = Store(spark, f"{scratch}/once"), Store(spark, f"{scratch}/parts")
    jobs.post_sales(spark, source, once.root)
    for root in [*roots, roots[1]]:
        jobs.post_sales(spark, root, parts.root)
    # Cash totals depend on which batch an offer's last units went to, so only ids are compared.
    for table, columns in {"invoices": ["id"], "invoice_items": ["id", "qty"],
                           "stock_movements": ["id", "qty"], "cash_ledger": ["id"],
                           "purchase_items": ["id", "remaining_qty"],
                           "products": ["id", "stock_qty"],
                           "product_variants": ["id", "stock_qty"]}.items():
        assert_rows_equal(rows(parts, table, *columns), rows(once, table, *columns), abs_tol=1e-4)


def test_returns_are_recorded_once_and_restore_stock(spark, scratch):
    source, store = data_dir("sf0.001"), Store(spark, f"{scratch}/store")
    jobs.post_returns(spark, source, store.root)
    returned = read_table(spark, source, "stock_movements").filter("type = 'return'").distinct()
    stock = {t: store.read(t).agg(F.sum("stock_qty")).first()[0]
             for t in ("products", "product_variants")}
    before = sum(read_table(spark, source, t).agg(F.sum("stock_qty")).first()[0] for t in stock)
    known = store.read("products").select(F.col("id").alias("product_id"))
    back = returned.join(known, "product_id", "left_semi").agg(F.sum("qty")).first()[0]
    assert sum(stock.values()) == pytest.approx(before + back)
    assert store.read("stock_movements").count() == returned.count()
    jobs.post_returns(spark, source, store.root)
    assert store.read("stock_movements").count() == returned.count()
    assert store.read("products").agg(F.sum("stock_qty")).first()[0] == pytest.approx(
        stock["products"])


def test_absent_columns_load_with_their_defaults(spark, scratch):
    source, (root, _) = split_root(spark, scratch, {"debts": "id"})
    debts = read_table(spark, source, "debts").drop("currency")
    other = os.path.join(scratch, "older")
    os.makedirs(other)
    for name in os.listdir(source):
        if name != "debts.parquet":
            os.symlink(os.path.join(source, name), os.path.join(other, name))
    debts.write.parquet(os.path.join(other, "debts.parquet"))
    store = Store(spark, f"{scratch}/store")
    integrity.validate_and_load(spark, other, store.root)
    assert {r[0] for r in store.read("debts").select("currency").collect()} == {"USD"}


def test_forecast_leaves_out_an_unfinished_week(spark):
    rows = [(f"m{i}", f"i{i}", "p", 7.0, "sale", dt.datetime(2025, 6, 2) + dt.timedelta(weeks=i))
            for i in range(3)]  # three Mondays; the last week has only begun
    movements = spark.createDataFrame(
        rows, "id string, invoice_id string, product_id string, qty double, type string, "
              "created_at timestamp")
    products = spark.createDataFrame([("p", False)], "id string, deleted boolean")
    got = inventory.demand_forecast(movements, products, horizon_weeks=1).collect()
    assert [tuple(r) for r in got] == [("p", dt.date(2025, 6, 16), 7.0, 2)]


def test_a_later_lot_raises_the_cash_entry_of_its_purchase(spark, scratch):
    # Made-up lots; the third arrives a batch later than the first two.
    columns = "id string, purchase_id string, product_id string, qty double, unit_price_buy double"
    lots = [("a", "p", "tea", 5.0, 2.0), ("b", "q", "tea", 1.0, 1.0), ("c", "p", "tea", 5.0, 4.0)]
    for half, rows_ in (("first", lots[:2]), ("second", lots[1:])):
        root = f"{scratch}/{half}"
        os.makedirs(root)
        for name in ("products", "product_variants"):
            os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), f"{root}/{name}.parquet")
        evolve_schema(spark.createDataFrame(rows_, columns), "purchase_items", dt.datetime(2025, 1, 1)
                      ).write.parquet(f"{root}/purchase_items.parquet")
    store = Store(spark, f"{scratch}/store")
    for half in ("first", "second", "second"):
        jobs.post_purchases(spark, f"{scratch}/{half}", store.root)
        cash = sorted(rows(store, "cash_ledger", "source_id", "amount", "prev_amount"), key=str)
        assert cash == [("p", 10.0, None) if half == "first" and len(rows(store, "purchase_items", "id")) == 2
                        else ("p", 30.0, 10.0), ("q", 1.0, None)]


def test_edited_lots_keep_their_times(spark, scratch):
    lots = read_table(spark, data_dir("sf0.01"), "purchase_items")
    several = lots.groupBy("purchase_id").agg(F.count_distinct("created_at").alias("n")).filter("n > 1")
    edits = lots.join(several.orderBy("purchase_id").limit(3), "purchase_id", "left_semi")
    jobs.edit_purchases(spark, data_dir("sf0.01"), edits, f"{scratch}/s")
    after = Store(spark, f"{scratch}/s").read("purchase_items")
    assert edits.count() > 3
    assert after.join(edits.select("id", "created_at"), ["id", "created_at"]).count() == edits.count()


def test_books_are_rebuilt_once(spark, scratch):
    from dukkan.plans.books import new_records, rebuild_books
    whole = rebuild_books(spark, data_dir("sf0.001"), f"{scratch}/store").collect()
    store = Store(spark, f"{scratch}/store")
    versions = store.versions()
    again = rebuild_books(spark, data_dir("sf0.001"), store.root)
    assert store.versions() == versions
    assert_rows_equal(again.collect(), whole)
    # A device that synced half of the months gets exactly the others.
    early = new_records(store).filter(F.col("month") < F.lit("2025-01-01").cast("date")).count()
    assert 0 < early < new_records(store).count()
    assert new_records(store, after=300).count() == new_records(store).count() - early
    assert new_records(store, after=versions[-1]) is None
