"""Reports and jobs on small made-up rows that the regular tables lack."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import json
import random

import pytest
from dukkan.operators.inventory import stockout_periods
from dukkan.operators.invoices import edit_diff, reconcile_invoices, repeated_sales, sales_restatement
from dukkan.plans.catalog_dedup import upsert_products
from dukkan.sources.store import Store
from dukkan.sources.tables import evolve_schema

DAY = dt.datetime(2025, 1, 1)


def table(spark, name, columns, rows):
    """Rows of a declared table; columns that aren't given have their defaults."""
    return evolve_schema(spark.createDataFrame(rows, columns), name, DAY)


def test_edited_lines_and_broken_snapshots(spark):
    kept = {"good": json.dumps({"items": [{"id": "same", "qty": 1}, {"id": "gone", "qty": 2.5},
                                          {"id": "new price", "qty": 1, "unit_price": 3}]}),
            "emptied": '{"items": []}', "cut": '{"items": [{"id": "x"', "list": '[{"items": []}]',
            "no lines": "{}", "no id": '{"items": [{"qty": 1}]}', "word": '{"items": [{"id": "a", "qty": "many"}]}',
            "text": '{"items": "none"}', "not kept": None}
    invoices = table(spark, "invoices", "id string, edited boolean, prev_snapshot string",
                     [(i, True, s) for i, s in kept.items()])
    items = table(spark, "invoice_items", "id string, invoice_id string, qty double, unit_price double", [
        ("same", "good", 1.0, None), ("new price", "good", 1.0, 4.0), ("new price", "good", 1.0, 4.0),
        *[("line", i, 2.0, 1.0) for i in kept]])
    found = {(r.invoice_id, r.line_id): (r.change, r.prev_qty, r.qty, r.prev_unit_price, r.unit_price)
             for r in edit_diff(invoices, items).collect()}
    assert found == {("good", "gone"): ("removed", 2.5, None, None, None),
                     ("good", "new price"): ("changed", 1.0, 1.0, 3.0, 4.0),
                     ("good", "line"): ("added", None, 2.0, None, 1.0),
                     ("emptied", "line"): ("added", None, 2.0, None, 1.0)}


def test_missing_doubled_and_differing_entries(spark):
    invoices = table(spark, "invoices", "id string, total_amount double, deleted boolean", [
        ("fine", 5.0, False), ("missing", 5.0, False), ("doubled", 5.0, False), ("gone", 5.0, True)])
    items = table(spark, "invoice_items", "id string, invoice_id string, product_id string, qty double",
                  [(i, i, "tea", 2.0) for i in ("fine", "missing", "doubled", "gone")])
    moves = table(spark, "stock_movements", "id string, invoice_id string, product_id string, qty double, "
                                            "type string",
                  [("1", "fine", "tea", 2.0, "sale"), ("1", "fine", "tea", 2.0, "sale"),
                   ("2", "doubled", "tea", 2.0, "sale"), ("3", "doubled", "tea", 2.0, "sale"),
                   ("4", "fine", "tea", 2.0, "return"), ("5", "doubled", "mint", 1.0, "sale")])
    cash = table(spark, "cash_ledger", "id string, type string, source_type string, source_id string, "
                                       "amount double, deleted boolean",
                 [("1", "sale", "invoice", "fine", 5.004, None), ("2", "sale", "invoice", "doubled", 5.0, False),
                  ("3", "sale", "invoice", "doubled", 5.0, None), ("4", "sale", "invoice", "missing", 5.0, True)])
    found = reconcile_invoices(invoices, items, moves, cash).collect()
    assert {tuple(r) for r in found} == {
        ("missing", "stock", "tea", 2.0, 0.0), ("missing", "cash", None, 5.0, 0.0),
        ("doubled", "stock", "tea", 2.0, 4.0), ("doubled", "stock", "mint", 0.0, 1.0),
        ("doubled", "cash", None, 5.0, 10.0)}


def test_writing_products_again_leaves_the_same_catalog(spark, scratch):
    columns = "id string, name string, stock_qty double, description string, created_at timestamp"
    stored = table(spark, "products", columns, [
        ("a", "tea", 1.0, "old", DAY), ("b", "mint", 1.0, None, DAY), ("c", "sage", 0.0, None, DAY)])
    later = DAY + dt.timedelta(days=1)
    rows = table(spark, "products", columns, [
        ("a", "tea", 2.0, None, DAY), ("d", "tea", 2.0, "again", later), ("c", "sage", 0.0, None, DAY)])
    links = table(spark, "product_mix_links", "id string, mix_product_id string, linked_product_id string",
                  [("l", "d", "a"), ("m", "b", "d")])
    given = {"products": stored, "product_mix_links": links}
    first = upsert_products(spark, given, rows, scratch).collect()
    assert {tuple(r) for r in first} == {("a", "updated", 2.0, None), ("b", "unchanged", 1.0, None),
                                         ("c", "updated", 0.0, None), ("d", "inserted", 2.0, "a")}
    catalog = {tuple(r) for r in Store(spark, scratch).read("products").collect()}
    assert {(r[0], r[1]) for r in Store(spark, scratch).read("products").select("id", "description").collect()
            } == {("a", None), ("b", None), ("c", None)}
    upsert_products(spark, given, rows, scratch)
    store = Store(spark, scratch)
    assert {tuple(r) for r in store.read("products").collect()} == catalog
    assert {tuple(r)[1:3] for r in store.read("product_mix_links").collect()} == {("a", "a"), ("b", "a")}
    assert [tuple(r) for r in store.read("merged_products").collect()] == [("d", "a")]


def test_stockouts_of_made_up_history(spark):
    def at(hours):
        return DAY + dt.timedelta(hours=hours)

    lots = table(spark, "purchase_items", "id string, product_id string, qty double, created_at timestamp",
                 [("l1", "a", 5.0, at(2)), ("l2", "a", 1.0, at(5)), ("l3", "a", 4.0, at(9)), ("l4", "b", 1.0, at(1)),
                  ("l5", "even", 2.0, at(1)), ("l6", "even", 2.0, at(3))])
    movements = table(spark, "stock_movements", "id string, product_id string, qty double, type string, created_at timestamp", [
        ("m0", "a", 1.0, "sale", at(1)),  # before there was any stock
        ("m1", "a", 4.0, "sale", at(3)), ("m1", "a", 4.0, "sale", at(3)), ("m2", "a", 2.0, "sale", at(4)),
        ("m3", "a", 9.0, "Sale", at(4)), ("m4", "a", 1.0, "return", at(6)), ("m5", "b", 1.0, "sale", at(30)),
        ("m6", "even", 2.0, "sale", at(3))])  # sold and bought at one instant
    assert sorted(tuple(r) for r in stockout_periods(lots, movements).collect()) == [
        ("a", at(3), at(9), -2.0), ("b", at(30), None, 0.0)]


def test_repeated_sales_compare_all_lines(spark):
    names = ["first", "again", "other size", "fewer", "no lines", "no lines too", "other total"]
    invoices = table(spark, "invoices", "id string, client_key string, total_amount double, created_at timestamp, "
                     "server_updated_at timestamp", [
        (n, None if i % 2 else n, 9.0 if n == "other total" else 5.0, DAY, DAY + dt.timedelta(hours=i))
        for i, n in enumerate(names)])
    goods = {"first": [("p", None, 1.0), ("p", None, 1.0), ("q", "s", 2.0)],
             "again": [("q", "s", 2.0), ("p", None, 1.0), ("p", None, 1.0)],
             "other size": [("p", None, 1.0), ("p", None, 1.0), ("q", None, 2.0)],
             "fewer": [("p", None, 1.0), ("q", "s", 2.0), ("q", "s", 2.0)]}
    goods["other total"] = goods["first"]
    items = table(spark, "invoice_items", "id string, invoice_id string, product_id string, variant_id string, qty double",
                  [(f"{n}{i}", n, *g) for n, lines in goods.items() for i, g in enumerate(lines)] * 2)
    assert sorted(tuple(r) for r in repeated_sales(invoices, items).collect()) == [
        ("again", "first", 5.0), ("no lines too", "no lines", 5.0)]


def test_restated_months(spark):
    soon, later = DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=31)  # the month closes at ``later``
    invoices = table(spark, "invoices", "id string, total_amount double, created_at timestamp, server_updated_at timestamp, "
                     "deleted boolean, deleted_at timestamp, edited boolean, updated_at timestamp, prev_snapshot string, "
                     "currency_code string", [
        ("plain", 1.0, DAY, soon, False, None, False, None, None, None),
        ("late", 10.0, DAY, later, False, None, False, None, None, "USD"),
        ("deleted then", 100.0, DAY, soon, True, soon, False, None, None, None),
        ("deleted since", 200.0, DAY, soon, True, later, False, None, None, None),
        ("edited since", 1000.0, DAY, soon, False, None, True, later, '{"total_amount": 900.5}', None),
        ("edited then", 2000.0, DAY, soon, False, None, True, soon, '{"total_amount": 1}', None),
        ("cut off", 4000.0, DAY, soon, False, None, True, later, '{"total_amount": 1', None),
        ("no rate", 9999.0, DAY, soon, False, None, False, None, None, "EUR")])
    assert [tuple(r) for r in sales_restatement(invoices).collect()] == [
        (DAY.date(), 7101.5, 10.0, 99.5, -200.0, 7011.0)]
