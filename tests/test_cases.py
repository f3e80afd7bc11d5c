"""Hand-worked cases with small rows built here, including NULLs, ties and boundaries."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from dukkan.operators import cash, dedup, fifo, offers, sync
from dukkan.operators.postings import allocate_returns, ingest_invoices
from dukkan.sources.tables import evolve_schema
from tests.conftest import data_dir, duck


def d(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def frame(spark, table, rows):
    """Rows given as dicts, completed to the table's declared schema."""
    cols = sorted({k for r in rows for k in r})
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                               _schema_for(table, cols))
    return evolve_schema(df, table, now="2024-02-01T00:00:00Z")


def _schema_for(table, cols):
    from dukkan import schema
    full = schema.table_schema(table)
    from pyspark.sql import types as T
    return T.StructType([full[c] for c in cols])


def test_dedup_case(spark):
    rows = [
        dict(id="p1", type="piece", name="tea", stock_qty=5.0, price_sell=10.0, price_buy=7.0, created_at=d(1)),
        dict(id="p2", type="piece", name="tea", stock_qty=5.0, price_sell=10.0, price_buy=7.0, created_at=d(2)),
        dict(id="p3", type="piece", name="tea", stock_qty=5.0, price_sell=10.0, price_buy=7.0, created_at=d(1)),
        dict(id="p4", type="piece", name="Tea", stock_qty=5.0, price_sell=10.0, price_buy=7.0, created_at=d(1)),
        dict(id="p5", type="mix", name="blend", created_at=d(1), deleted=True),
        dict(id="p6", type="mix", name="blend", created_at=d(2), deleted=False),
        dict(id="p7", type="piece", name="tea", stock_qty=4.0, price_sell=10.0, price_buy=7.0, created_at=d(1)),
    ]
    products = frame(spark, "products", rows)
    id_map = dedup.survivor_map(products)
    got = sorted(map(tuple, id_map.collect()))
    assert got == [("p2", "p1"), ("p3", "p1"), ("p6", "p5")]
    assert dedup.duplicate_count(id_map) == 3
    kept = dedup.remove_duplicates(products, id_map)
    assert dedup.duplicate_count(dedup.survivor_map(kept)) == 0
    links = spark.createDataFrame([("l1", "p6", "p2")], "id string, mix_product_id string, linked_product_id string")
    links = dedup.remap_keys(dedup.remap_keys(links, "mix_product_id", id_map), "linked_product_id", id_map)
    assert links.collect()[0][1:] == ("p5", "p1")


def test_fifo_case(spark):
    lots = frame(spark, "purchase_items", [
        dict(id="a", purchase_id="P", product_id="x", qty=10.0, unit_price_buy=2.0, created_at=d(1)),
        dict(id="b", purchase_id="P", product_id="x", qty=5.0, unit_price_buy=3.0, created_at=d(2)),
    ])
    sales = frame(spark, "invoice_items", [
        dict(id="x", invoice_id="i", product_id="x", qty=4.0, unit_price=1.0, created_at=d(3)),
        dict(id="y", invoice_id="i", product_id="x", qty=8.0, unit_price=1.0, created_at=d(4)),
        dict(id="z", invoice_id="i", product_id="x", qty=6.0, unit_price=1.0, created_at=d(5)),
        dict(id="z", invoice_id="i", product_id="x", qty=6.0, unit_price=1.0, created_at=d(5)),
    ])
    got = sorted((r.line_id, r.lot_id or "", r.qty) for r in fifo.fifo_allocate(lots, sales).collect())
    assert got == [("x", "a", 4.0), ("y", "a", 6.0), ("y", "b", 2.0), ("z", "", 3.0), ("z", "b", 3.0)]
    rem = {r.lot_id: (r.remaining, r.value_usd) for r in
           fifo.lot_remaining(lots, fifo.fifo_pieces(lots, sales)).collect()}
    assert rem == {"a": (0.0, 0.0), "b": (0.0, 0.0)}


def test_returns_case(spark):
    items = frame(spark, "invoice_items", [
        dict(id="l1", invoice_id="i", product_id="x", qty=4.0, unit_price=1.0, created_at=d(1)),
        dict(id="l2", invoice_id="i", product_id="x", qty=2.0, unit_price=1.0, created_at=d(2)),
    ])
    moves = frame(spark, "stock_movements", [
        dict(id="r1", product_id="x", qty=3.0, type="return", invoice_id="i", created_at=d(3)),
        dict(id="r2", product_id="x", qty=5.0, type="return", invoice_id="i", created_at=d(4)),
        dict(id="r3", product_id="x", qty=1.0, type="return", invoice_id=None, created_at=d(4)),
    ])
    got = sorted((r.return_id, r.line_id or "", r.qty) for r in allocate_returns(moves, items).collect())
    assert got == [("r1", "l1", 1.0), ("r1", "l2", 2.0), ("r2", "", 2.0), ("r2", "l1", 3.0)]


def test_offer_case(spark):
    offer_rows = frame(spark, "offers", [
        dict(id="A", product_id="p", qty=5.0, discount_type="percent", discount_value=10.0,
             start_at=d(1), end_at=d(10)),
        dict(id="B", product_id="p", qty=1.0, discount_type="fixed", discount_value=150.0,
             start_at=d(8), end_at=d(20)),
    ])
    lines = frame(spark, "invoice_items", [
        dict(id="s1", invoice_id="i", product_id="p", qty=3.0, unit_price=100.0, created_at=d(2)),
        dict(id="s2", invoice_id="i", product_id="p", qty=4.0, unit_price=100.0, created_at=d(3)),
        dict(id="s3", invoice_id="i", product_id="p", qty=1.0, unit_price=100.0, created_at=d(9)),
        dict(id="s4", invoice_id="i", product_id="p", qty=1.0, unit_price=100.0, created_at=d(20)),
    ])
    got = sorted((r.line_id, r.offer_id, r.line_total) for r in offers.offer_usage(lines, offer_rows).collect())
    assert got == [("s1", "A", 270.0), ("s2", "A", 380.0), ("s3", "B", 0.0), ("s4", None, 100.0)]


def test_cash_case(spark):
    ledger = frame(spark, "cash_ledger", [
        dict(id="e1", type="sale", amount=100.0, created_at=d(1), deleted=False),
        dict(id="e2", type="income", amount=50.0, created_at=d(2), deleted=None),
        dict(id="e3", type="purchase", amount=30.0, created_at=d(3), deleted=False),
        dict(id="e4", type="withdrawal", amount=20.0, created_at=d(4), deleted=True),
        dict(id="e5", type="sale", amount=200.0, currency_code="EUR", rate_to_usd=1.25,
             created_at=d(5), deleted=False),
    ])
    got = [r.balance for r in cash.running_balance(ledger).orderBy("created_at").collect()]
    assert got == [100.0, 150.0, 120.0, 370.0]


def test_ledger_edit_keeps_one_previous_version(spark):
    ledger = frame(spark, "cash_ledger", [dict(id="e", type="income", amount=100.0, note="n", created_at=d(1))])
    once = cash.edit_ledger(ledger, spark.createDataFrame([("e", 80.0, "n")], "entry_id string, amount double, note string"), "2024-02-01T00:00:00Z")
    twice = cash.edit_ledger(once, spark.createDataFrame([("e", 60.0, "n")], "entry_id string, amount double, note string"), "2024-02-02T00:00:00Z")
    r = twice.collect()[0]
    assert (r.amount, r.prev_amount, r.edited) == (60.0, 80.0, True)


# Made-up product names for the test.
ARABIC = [
    ("قَهْوَة", "قهوه"), ("أرز", "ارز"), ("إبريق", "ابريق"), ("شـــاي", "شاي"),
    ("حلوى", "حلوي"), ("سكر ٥٠٠", "سكر 500"), ("  Tea  ۱۲ ", "tea 12"), (None, None),
]


def test_upsert_case(spark):
    target = spark.createDataFrame([("1", "a", "x")], "k string, b string, c string")
    rows = spark.createDataFrame([("1", "b", None), ("2", "c", "y")], "k string, b string, c string")
    got = sorted(map(tuple, sync.upsert(target, rows, ["k"], ["c"]).collect()))
    assert got == [("1", "a", None), ("2", "c", "y")]


def test_replay_case(spark):
    stored = frame(spark, "invoices", [dict(id="s", client_key="k1", total_amount=1.0, created_at=d(1))])
    batch = frame(spark, "invoices", [
        dict(id="a", client_key="k1", total_amount=1.0, created_at=d(1), server_updated_at=d(2)),
        dict(id="b", client_key="k2", total_amount=1.0, created_at=d(1), server_updated_at=d(2)),
        dict(id="c", client_key="k2", total_amount=1.0, created_at=d(1), server_updated_at=d(3)),
        dict(id="e", client_key=None, total_amount=1.0, created_at=d(1), server_updated_at=d(2)),
        dict(id="f", client_key=None, total_amount=1.0, created_at=d(1), server_updated_at=d(2)),
    ])
    empty_items = frame(spark, "invoice_items", [dict(id="x", invoice_id="zz", product_id="p", qty=1.0, unit_price=1.0)]).limit(0)
    new, _ = ingest_invoices(stored, empty_items, batch, empty_items, "2024-02-01T00:00:00Z")
    assert sorted(r.id for r in new.collect()) == ["b", "e", "f"]
    again, _ = ingest_invoices(stored.unionByName(new), empty_items, batch, empty_items, "2024-02-01T00:00:00Z")
    assert again.count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_within_two_percent(spark, dataset):
    from dukkan.plans import sales
    got = {r.month: (r.invoices, r.customers_est) for r in sales.approx_distinct_customers(spark, data_dir(dataset)).collect()}
    exact = duck(dataset).execute("""
        SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE), count(*), count(DISTINCT customer_id)
        FROM invoices WHERE customer_id IS NOT NULL AND NOT deleted GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for month, n, distinct in exact:
        assert got[month][0] == n
        assert abs(got[month][1] - distinct) <= 0.02 * distinct


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, dataset):
    from dukkan.plans import sales
    got = {r.month: r for r in sales.invoice_value_quantiles(spark, data_dir(dataset)).collect()}
    rows = duck(dataset).execute("""
        SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS m,
               total_amount * CASE WHEN rate_to_usd > 0 THEN rate_to_usd
                                   WHEN currency_code IS NULL OR currency_code = 'USD' THEN 1.0 END AS v
        FROM invoices WHERE NOT deleted""").fetchall()
    by_month = {}
    for m, v in rows:
        if v is not None:
            by_month.setdefault(m, []).append(v)
    assert set(got) == set(by_month)
    import math
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[m].invoices == n

        def exact(q):
            return values[max(0, math.ceil(q * n) - 1)] if q > 0 else values[0]
        for q, est in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            assert exact(max(q - 0.01, 0)) <= est <= exact(min(q + 0.01, 1.0))


def test_invoice_snapshot_json(spark):
    from dukkan.plans import sales
    root = data_dir("odd")
    got = {r.invoice_id: json.loads(r.snapshot) for r in sales.invoice_snapshot(spark, root).collect()}
    con = duck("odd")
    heads = con.execute("SELECT id, total_amount, note, title, customer_id, currency_code, rate_to_usd FROM invoices WHERE edited").fetchall()
    lines = con.execute("SELECT DISTINCT id, invoice_id, product_id, variant_id, qty, unit_price, subtotal FROM invoice_items").fetchall()
    per = {}
    for lid, inv, p, v, q, u, s in lines:
        per.setdefault(inv, []).append({"id": lid, "product_id": p, "variant_id": v, "qty": q, "unit_price": u, "subtotal": s})
    assert set(got) == {h[0] for h in heads}
    for h in heads:
        want = dict(zip(["total_amount", "note", "title", "customer_id", "currency_code", "rate_to_usd"], h[1:]))
        want["items"] = sorted(per.get(h[0], []), key=lambda x: x["id"])
        assert got[h[0]] == want


def test_rank_duplicates_numbers_each_group(spark):
    rows = frame(spark, "products", [
        dict(id="b", type="piece", name="tea", created_at=d(1)),
        dict(id="a", type="piece", name="tea", created_at=d(1)),
        dict(id="c", type="piece", name="tea", created_at=d(2)),
        dict(id="z", type="piece", name="salt", created_at=d(3)),
    ])
    got = {r.id: r.rn for r in dedup.rank_duplicates(rows).collect()}
    assert got == {"a": 1, "b": 2, "c": 3, "z": 1}


def test_apply_defaults_keeps_explicit_nulls(spark):
    from dukkan.sources.tables import apply_defaults
    rows = spark.createDataFrame([("d1", "t", 5.0, None)],
                                 "id string, title string, total_amount double, currency string")
    r = apply_defaults(rows, "debts", now="2024-02-01T00:00:00Z").collect()[0]
    assert r.currency is None                      # given as NULL: kept
    assert r.paid_amount == 0.0 and r.is_recurring is False
    assert r.created_at == dt.datetime(2024, 2, 1)


def test_merge_replicas_latest_wins_and_cloud_wins_ties(spark):
    local = spark.createDataFrame([("1", "L", d(3)), ("2", "L", d(2)), ("3", "L", d(1))],
                                  "id string, name string, updated_at timestamp").withColumn(
        "created_at", F.lit(d(1)))
    remote = spark.createDataFrame([("1", "R", d(2)), ("2", "R", d(2))],
                                   "id string, name string, updated_at timestamp").withColumn(
        "created_at", F.lit(d(1)))
    got = {r.id: r.origin for r in sync.merge_replicas(local, remote).collect()}
    assert got == {"1": "local", "2": "remote", "3": "local"}


def test_delete_cascade_case(spark):
    from dukkan.operators.deletes import delete_cascade
    db = {
        "invoices": frame(spark, "invoices", [dict(id="i1", total_amount=5.0, customer_id="c1", created_at=d(1)),
                                              dict(id="i2", total_amount=5.0, customer_id="c2", created_at=d(1))]),
        "invoice_items": frame(spark, "invoice_items", [
            dict(id="l1", invoice_id="i1", product_id="p", qty=1.0, unit_price=1.0),
            dict(id="l2", invoice_id="i1", product_id="p", qty=1.0, unit_price=1.0),
            dict(id="l3", invoice_id="i2", product_id="p", qty=1.0, unit_price=1.0)]),
        "stock_movements": frame(spark, "stock_movements", [
            dict(id="m1", product_id="p", qty=1.0, type="sale", invoice_id="i1")]),
        "cash_ledger": frame(spark, "cash_ledger", [
            dict(id="e1", type="sale", amount=5.0, source_type="invoice", source_id="i1")]),
        "customers": frame(spark, "customers", [dict(id="c2", name="n")]),
    }
    keys = spark.createDataFrame([("i1",)], "key string")
    out = delete_cascade(db, "invoices", keys, now="2024-02-01T00:00:00Z")
    assert sorted(r.id for r in out["invoice_items"].collect()) == ["l3"]
    assert out["stock_movements"].collect()[0].invoice_id is None
    assert out["cash_ledger"].collect()[0].source_id == "i1"
    # Deleting a customer clears the reference on its invoices and restamps them.
    out2 = delete_cascade(out, "customers", spark.createDataFrame([("c2",)], "key string"),
                          now="2024-03-01T00:00:00Z")
    inv = out2["invoices"].collect()[0]
    assert inv.customer_id is None and inv.server_updated_at == dt.datetime(2024, 3, 1)


def test_integrity_checks_case(spark):
    from dukkan.operators import integrity
    products = spark.createDataFrame(
        [("p1", "piece", "tea", "A"), ("p2", "Piece", None, "A"), ("p3", "mix", "x", None),
         ("p4", "weight", "y", None)],
        "id string, type string, name string, qr string")
    uniq = [tuple(r) for r in integrity.check_unique(products, "products").collect()]
    assert uniq == [("products", "unique", "qr", "A")]
    nulls = {tuple(r) for r in integrity.check_not_null(products, "products").collect()}
    assert ("products", "not_null", "name", "p2") in nulls
    domains = [tuple(r) for r in integrity.check_domains(products, "products").collect()]
    assert domains == [("products", "domain", "type", "p2")]
    both = {tuple(r) for r in integrity.check_row_rules(products, "products").collect()}
    assert both == nulls | set(domains)


def test_merge_repoints_both_ends_of_mix_links(spark, scratch):
    from dukkan.plans.catalog_dedup import merge_duplicate_products
    from dukkan.sources.store import Store
    products = frame(spark, "products", [
        dict(id="p1", type="piece", name="tea", created_at=d(1)),
        dict(id="p2", type="piece", name="tea", created_at=d(2)),
        dict(id="p5", type="mix", name="blend", created_at=d(1)),
        dict(id="p6", type="mix", name="blend", created_at=d(2)),
    ])
    links = frame(spark, "product_mix_links", [dict(id="l1", mix_product_id="p6", linked_product_id="p2")])
    out = merge_duplicate_products(spark, {"products": products, "product_mix_links": links},
                                   Store(spark, scratch))
    assert out.removed == 2
    link = out.store.read("product_mix_links").collect()[0]
    assert (link.mix_product_id, link.linked_product_id) == ("p5", "p1")


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_read_table_from_exports(spark, scratch, fmt):
    from dukkan.sources.tables import read_table, write_export
    src = read_table(spark, data_dir("sf0.001"), "debts")
    write_export(src, scratch, "debts", fmt)
    back = read_table(spark, scratch, "debts", fmt, multiline=True)
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_evolve_schema_adds_missing_columns_and_is_idempotent(spark):
    old = spark.createDataFrame([("i1", 5.0, d(1))], "id string, total_amount double, created_at timestamp")
    once = evolve_schema(old, "invoices", now="2024-02-01T00:00:00Z")
    twice = evolve_schema(once, "invoices", now="2024-02-01T00:00:00Z")
    from dukkan import schema
    assert [(f.name, f.dataType) for f in once.schema] == [
        (f.name, f.dataType) for f in schema.table_schema("invoices")]
    assert once.collect() == twice.collect()
    r = once.collect()[0]
    assert r.deleted is False and r.client_key is None and r.created_at == d(1)


def test_low_stock_boundaries(spark):
    from dukkan.operators.inventory import low_stock
    products = frame(spark, "products", [
        dict(id="a", type="piece", name="a", stock_qty=5.0, min_qty=5.0, created_at=d(1)),
        dict(id="b", type="piece", name="b", stock_qty=6.0, min_qty=5.0, created_at=d(1)),
        dict(id="c", type="piece", name="c", stock_qty=0.0, min_qty=None, created_at=d(1)),
        dict(id="s", type="sizes", name="s", stock_qty=100.0, min_qty=1.0, created_at=d(1)),
    ])
    variants = spark.createDataFrame([("v1", "s", "S", None), ("v2", "s", "M", 1.0)],
                                     "id string, product_id string, size string, stock_qty double")
    assert sorted(r.product_id for r in low_stock(products, variants).collect()) == ["a", "s"]


def test_fifo_after_return_case(spark):
    from dukkan.operators.postings import allocate_returns, reduce_lines
    lots = frame(spark, "purchase_items", [
        dict(id="a", purchase_id="P", product_id="x", qty=10.0, unit_price_buy=2.0, created_at=d(1)),
        dict(id="b", purchase_id="P", product_id="x", qty=5.0, unit_price_buy=3.0, created_at=d(2)),
    ])
    sales = frame(spark, "invoice_items", [
        dict(id="x", invoice_id="i1", product_id="x", qty=4.0, unit_price=1.0, created_at=d(3)),
        dict(id="y", invoice_id="i2", product_id="x", qty=8.0, unit_price=1.0, created_at=d(4)),
        dict(id="z", invoice_id="i3", product_id="x", qty=6.0, unit_price=1.0, created_at=d(5)),
    ])
    moves = frame(spark, "stock_movements", [
        dict(id="r", product_id="x", qty=5.0, type="return", invoice_id="i2", created_at=d(6))])
    net = reduce_lines(sales, allocate_returns(moves, sales))
    got = sorted((r.line_id, r.lot_id, r.qty) for r in fifo.fifo_allocate(lots, net).collect())
    assert got == [("x", "a", 4.0), ("y", "a", 3.0), ("z", "a", 3.0), ("z", "b", 3.0)]
    rem = {r.lot_id: (r.remaining, r.value_usd) for r in
           fifo.lot_remaining(lots, fifo.fifo_pieces(lots, net)).collect()}
    assert rem["b"] == (2.0, 6.0)


def test_deleted_entries_leave_the_balance_and_keep_their_values(spark):
    from dukkan.operators import cash
    ledger = spark.createDataFrame(
        [("a", "income", 10.0, "rent", False, None), ("b", "income", 5.0, None, None, None),
         ("c", "income", 7.0, "gone before", True, 6.0)],
        "id string, type string, amount double, note string, deleted boolean, prev_amount double"
    ).selectExpr("*", "cast(null as string) prev_note", "cast(null as timestamp) deleted_at",
                 "timestamp'2025-01-01' created_at", "timestamp'2025-01-01' updated_at",
                 "amount usd_amount", "'USD' amount_currency", "1.0D exchange_rate")
    ids = spark.createDataFrame([("b",), ("b",), ("c",), ("unknown",)], "id string")
    after = {r.id: r for r in cash.delete_entries(ledger, ids, "2026-01-01T00:00:00Z").collect()}
    assert len(after) == 3 and not after["a"].deleted and after["a"].prev_amount is None
    assert after["b"].deleted and (after["b"].amount, after["b"].prev_amount) == (5.0, 5.0)
    assert after["c"].prev_amount == 6.0 and after["c"].deleted_at is None
