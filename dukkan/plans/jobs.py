"""Jobs that change the shop's tables.

Each job reads the current tables from a folder, computes the changed tables and publishes
them as one new version of a versioned store (``dukkan.sources.store.Store``): written
in full, then made visible by a completion marker, so a failed run leaves nothing behind
and a reader never sees half a change.  The store folder defaults to a new folder under
the session's shared checkpoint folder.  Each job returns the rows its report shows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan import schema
from dukkan.functions.money import dec4, line_amount, round2
from dukkan.operators import cash as cash_ops
from dukkan.operators import debts as debt_ops
from dukkan.operators import fifo
from dukkan.operators import offers as offer_ops
from dukkan.operators import postings
from dukkan.operators.common import distinct_by_id
from dukkan.operators.invoices import invoice_snapshot

from dukkan.session import new_work_dir
from dukkan.sources.store import Store
from dukkan.sources.tables import evolve_schema, read_table

#: Run time used by the jobs when none is given.
DEFAULT_NOW = "2026-01-01T00:00:00Z"


def _store(spark: SparkSession, job: str, store_root: str | None) -> Store:
    return Store(spark, store_root or new_work_dir(spark, job))


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], schema.table_schema(table))


def _current(spark: SparkSession, store: Store, root: str | None, table: str) -> DataFrame:
    """The table's latest published version, else the source folder's, else empty."""
    if store.has(table):
        return store.read(table)
    if root is not None:
        return read_table(spark, root, table)
    return _empty(spark, table)


def ingest_invoices(spark: SparkSession, root: str, store_root: str | None = None,
                    now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Store uploaded invoices once per client key however often devices resend them,
    stamp the server time and keep only stored invoices' lines.

    The upload batch is the ``invoices`` and ``invoice_items`` tables under ``root``; the
    store starts empty, or holds what earlier runs into ``store_root`` stored.  Returns the
    newly stored invoices with their line counts."""
    store = _store(spark, "ingest_invoices", store_root)
    stored = _current(spark, store, None, "invoices")
    stored_items = _current(spark, store, None, "invoice_items")
    new, items = postings.ingest_invoices(stored, stored_items, read_table(spark, root, "invoices"),
                                          read_table(spark, root, "invoice_items"), now)
    version = store.begin()
    new = store.write(version, "_new_invoices", new)
    items = store.write(version, "_new_items", items)
    store.write(version, "invoices", stored.unionByName(new))
    store.write(version, "invoice_items", stored_items.unionByName(items))
    store.commit(version, ["invoices", "invoice_items"])
    counts = items.groupBy(F.col("invoice_id").alias("_i")).agg(F.count("*").alias("line_count"))
    return (new.join(counts, new["id"] == counts["_i"], "left")
            .select("id", "client_key", "created_at", "total_amount",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    "server_updated_at"))


def soft_delete_invoices(spark: SparkSession, root: str, ids: DataFrame,
                         store_root: str | None = None,
                         now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Mark the requested invoices deleted at ``now`` and restamp their server time;
    nothing cascades.  Returns ``(id, deleted, deleted_at, server_updated_at)`` of the
    requested invoices."""
    store = _store(spark, "soft_delete", store_root)
    invoices = _current(spark, store, root, "invoices")
    changed = postings.mark_invoices(invoices, ids, now, deleted=True, deleted_at="now")
    version = store.publish({"invoices": changed})
    out = store.read("invoices", version)
    return out.join(ids.select("id").distinct(), "id", "left_semi").select(
        "id", "deleted", "deleted_at", "server_updated_at")


def archive_invoices(spark: SparkSession, root: str, ids: DataFrame,
                     store_root: str | None = None,
                     now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Archive the requested invoices and restamp their server time; archived invoices
    still count in totals.  Returns ``(id, is_archived, server_updated_at,
    total_amount)`` of the requested invoices."""
    store = _store(spark, "archive_invoices", store_root)
    invoices = _current(spark, store, root, "invoices")
    changed = postings.mark_invoices(invoices, ids, now, is_archived=True)
    version = store.publish({"invoices": changed})
    out = store.read("invoices", version)
    return out.join(ids.select("id").distinct(), "id", "left_semi").select(
        "id", "is_archived", "server_updated_at", "total_amount")


def edit_ledger(spark: SparkSession, root: str, edits: DataFrame, store_root: str | None = None,
                now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Change the amount and note of cash entries ``(entry_id, amount, note)``, keeping
    the values just before the edit.  Returns the edited entries."""
    store = _store(spark, "edit_ledger", store_root)
    ledger = _current(spark, store, root, "cash_ledger")
    version = store.publish({"cash_ledger": cash_ops.edit_ledger(ledger, edits, now)})
    out = store.read("cash_ledger", version)
    return out.join(edits.select(F.col("entry_id").alias("id")).distinct(), "id",
                    "left_semi").select(F.col("id").alias("entry_id"), "amount", "prev_amount",
                                        "note", "prev_note", "edited", "updated_at")


def delete_ledger_entries(spark: SparkSession, root: str, ids: DataFrame,
                          store_root: str | None = None,
                          now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Mark cash entries (column ``id``) deleted, keeping the values they had; balances and
    summaries leave them out from then on.  Returns the requested entries."""
    store = _store(spark, "delete_ledger_entries", store_root)
    ledger = _current(spark, store, root, "cash_ledger")
    version = store.publish({"cash_ledger": cash_ops.delete_entries(ledger, ids, now)})
    return store.read("cash_ledger", version).join(
        ids.select("id").distinct(), "id", "left_semi").select(
        F.col("id").alias("entry_id"), "amount", "prev_amount", "note", "prev_note", "deleted",
        "deleted_at")


def post_payments(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Append the ``debt_payments`` rows under ``root`` as a batch to a store with no
    earlier payments, refresh each touched debt's stored paid amount and reject payments
    of unknown debts.  Returns ``(debt_id, paid_amount, status)`` per touched debt."""
    store = _store(spark, "post_payments", store_root)
    debts = _current(spark, store, root, "debts")
    stored = _current(spark, store, None, "debt_payments")
    rates = read_table(spark, root, "currency_rates")
    batch = read_table(spark, root, "debt_payments")
    payments, new_debts, refreshed, rejected = debt_ops.post_payments(debts, stored, batch, rates)
    version = store.begin()
    refreshed = store.write(version, "_refreshed", refreshed)
    store.write(version, "debt_payments", payments)
    store.write(version, "debts", new_debts)
    store.write(version, "rejected_payments", rejected)
    store.commit(version, ["debt_payments", "debts", "rejected_payments"])
    return refreshed


def post_purchases(spark: SparkSession, root: str, store_root: str | None = None,
                   now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Post the ``purchase_items`` rows under ``root`` as a batch of lots: each lot opens
    with its full quantity, stock of its product or size rises, and each purchase gets one
    cash outflow.  Lots that earlier batches posted are kept and not posted again; when a later
    lot of a posted purchase arrives, the purchase's cash entry is restated to the total of all its
    lots.  Returns the new cash entries."""
    store = _store(spark, "post_purchases", store_root)
    stored = _current(spark, store, None, "purchase_items")
    ledger = _current(spark, store, None, "cash_ledger")
    headers = _current(spark, store, None, "purchases")
    version = store.begin()
    batch = store.write(version, "_new_lots", read_table(spark, root, "purchase_items")
                        .join(stored.select("id"), "id", "left_anti").select(*stored.columns))
    every = stored.unionByName(batch.withColumn("remaining_qty", F.col("qty")))
    touched = every.join(batch.select("purchase_id").distinct(), "purchase_id", "left_semi")
    entries = evolve_schema(postings.purchase_cash_entries(touched, ledger, now), "cash_ledger", now)
    totals = touched.groupBy(F.col("purchase_id").alias("source_id")).agg(
        round2(F.sum(dec4("qty") * dec4("unit_price_buy"))).alias("new_amount"))
    products, variants = postings.raise_stock(_current(spark, store, root, "products"),
                                              _current(spark, store, root, "product_variants"),
                                              batch, now)
    opened = (batch.groupBy(F.col("purchase_id").alias("id"))
              .agg(F.min("created_at").alias("created_at"))
              .join(headers.select("id"), "id", "left_anti"))
    entries = store.write(version, "_new_cash", entries)
    store.write(version, "purchase_items", every)
    store.write(version, "purchases", headers.unionByName(evolve_schema(opened, "purchases", now)))
    store.write(version, "products", products)
    store.write(version, "product_variants", variants)
    store.write(version, "cash_ledger",
                postings.restate_cash(ledger, "purchase", totals, now).unionByName(entries))
    store.commit(version, ["purchase_items", "purchases", "products", "product_variants",
                           "cash_ledger"])
    return entries.select(F.col("source_id"), "type", "source_type", "amount", "currency_code",
                          "created_at")


def post_returns(spark: SparkSession, root: str, store_root: str | None = None,
                 now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Apply each return movement to its invoice's lines of the same product, latest line
    first, up to the quantities sold; then publish the movements, the reduced lines, the
    restored stock and the lots' remaining quantities from FIFO on the net quantities.  A
    return posted before is not posted again, and no refund is posted.  Returns
    ``(return_id, line_id, qty)`` pieces, unapplied quantity with a NULL line."""
    store = _store(spark, "post_returns", store_root)
    stored = _current(spark, store, None, "stock_movements")
    items = _current(spark, store, root, "invoice_items")
    lots = _current(spark, store, root, "purchase_items")
    version = store.begin()
    returns = store.write(version, "_new_returns", distinct_by_id(
        read_table(spark, root, "stock_movements").filter("type = 'return'")
        .join(stored.select("id"), "id", "left_anti").select(*stored.columns)))
    applied = store.write(version, "return_allocation", postings.allocate_returns(returns, items))
    net = store.write(version, "invoice_items", postings.reduce_lines(items, applied))
    products, variants = postings.raise_stock(
        _current(spark, store, root, "products"), _current(spark, store, root, "product_variants"),
        postings.returned_goods(returns, applied, net), now)
    store.write(version, "products", products)
    store.write(version, "product_variants", variants)
    store.write(version, "stock_movements", stored.unionByName(returns))
    store.write(version, "purchase_items", _restated_lots(lots, net))
    store.commit(version, ["return_allocation", "invoice_items", "products", "product_variants",
                           "stock_movements", "purchase_items"])
    return applied


def purge_deleted_products(spark: SparkSession, root: str,
                           store_root: str | None = None) -> DataFrame:
    """Hard-delete soft-deleted products with the schema's delete rules (dependent rows
    removed, references to removed sizes cleared) and publish every changed table.
    Returns per table the rows removed and the rows whose size reference was cleared."""
    names = ["products", "product_variants", "offers", "purchase_items", "invoice_items",
             "stock_movements"]
    store = _store(spark, "purge_deleted_products", store_root)
    tables = {n: read_table(spark, root, n) for n in names}
    new_tables, counts = postings.purge_plan(tables)
    version = store.begin()
    counts = store.write(version, "_purge_counts", counts)
    for name, df in new_tables.items():
        store.write(version, name, df)
    store.commit(version, list(new_tables))
    return counts


def write_snapshot(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Copy every table, row for row, into a new complete version: the shop's backup.

    Returns ``(table_name, row_count)`` counted from the written copy."""
    store = _store(spark, "write_snapshot", store_root)
    version = store.publish({n: read_table(spark, root, n) for n in schema.STORE_TABLES})
    parts = [store.read(n, version).agg(F.count("*").alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in schema.STORE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restore_snapshot(spark: SparkSession, store_root: str) -> dict[str, DataFrame]:
    """The tables of the latest complete backup version."""
    store = Store(spark, store_root)
    return {n: store.read(n) for n in schema.STORE_TABLES if store.has(n)}


def notify_low_stock(spark: SparkSession, root: str, store_root: str | None = None,
                     now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Append one low-stock alert for each low live product without an unread one, to a
    store whose notifications start empty.  Returns the new alerts."""
    store = _store(spark, "notify_low_stock", store_root)
    notes = _current(spark, store, None, "notifications")
    alerts = postings.new_low_stock_alerts(read_table(spark, root, "products"),
                                           read_table(spark, root, "product_variants"), notes,
                                           now)
    version = store.begin()
    alerts = store.write(version, "_new_alerts", alerts)
    store.write(version, "notifications", notes.unionByName(alerts))
    store.commit(version, ["notifications"])
    return alerts.select("product_id", "type", "read", "message")


def unread_count(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The notification badge: unread alerts after raising low-stock alerts for the
    products under ``root``.  One row ``(unread)``."""
    store = _store(spark, "unread_count", store_root)
    notify_low_stock(spark, root, store.root)
    return postings.unread_count(store.read("notifications"))




def post_sales(spark: SparkSession, root: str, store_root: str | None = None,
               now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Record the invoices and lines under ``root`` as a batch of sales: drop replays,
    price the lines with offers, total the invoices, allocate lots first in first out,
    write a stock movement per line and a cash entry per invoice, and lower stock.  Sales that
    earlier batches stored are kept, count towards offer limits and use up lots first.
    Returns per newly stored invoice its line count, priced total, FIFO cost in USD and
    uncosted quantity."""
    store = _store(spark, "post_sales", store_root)
    stored = _current(spark, store, None, "invoices")
    stored_items = _current(spark, store, None, "invoice_items")
    new, items = postings.ingest_invoices(stored, stored_items,
                                          read_table(spark, root, "invoices"),
                                          read_table(spark, root, "invoice_items"), now)
    version = store.begin()
    new = store.write(version, "_new_invoices", new)
    items = store.write(version, "_new_items", items)
    offers = read_table(spark, root, "offers")
    every = stored_items.unionByName(items)
    # Lines with quantity above 0 are priced with offers; others count at list price.
    offered = (offer_ops.offer_usage_detail(every, offers)
               .select("id", "invoice_id", "line_total")
               .join(items.select("id"), "id", "left_semi").select("id", "invoice_id", "line_total"))
    rest = items.filter(~(F.col("qty") > 0)).select(
        "id", "invoice_id", (F.col("qty") * F.col("unit_price")).alias("line_total"))
    priced = store.write(version, "_priced", offered.unionByName(rest))
    totals = priced.groupBy("invoice_id").agg(F.count("*").alias("line_count"),
                                              F.sum("line_total").alias("priced_total"))
    lots = _current(spark, store, root, "purchase_items")
    pieces = store.write(version, "_pieces", fifo.fifo_pieces(lots, every, "invoice_id"))
    cost = (pieces.groupBy("invoice_id")
            .agg(F.sum(F.when(F.col("lot_id").isNotNull(),
                              F.col("qty").cast("double") * F.col("unit_cost"))).alias("cost_usd"),
                 F.sum(F.when(F.col("lot_id").isNull(), F.col("qty").cast("double")))
                 .alias("uncosted_qty")))
    movements = postings.sale_movements(items)
    cash = evolve_schema(postings.sale_cash_entries(new, totals, now), "cash_ledger", now)
    products, variants = postings.lower_stock(_current(spark, store, root, "products"),
                                              _current(spark, store, root, "product_variants"),
                                              items, now)
    store.write(version, "invoices", stored.unionByName(new))
    store.write(version, "invoice_items", every)
    store.write(version, "stock_movements",
                _current(spark, store, None, "stock_movements").unionByName(
                    evolve_schema(movements, "stock_movements", now)))
    store.write(version, "cash_ledger",
                _current(spark, store, None, "cash_ledger").unionByName(cash))
    store.write(version, "purchase_items", _used_up(lots, pieces))
    store.write(version, "products", products)
    store.write(version, "product_variants", variants)
    store.commit(version, ["invoices", "invoice_items", "stock_movements", "cash_ledger",
                           "purchase_items", "products", "product_variants"])
    return (new.select(F.col("id").alias("invoice_id"))
            .join(totals, "invoice_id", "left").join(cost, "invoice_id", "left")
            .select("invoice_id", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("priced_total", F.lit(0.0)).alias("priced_total"),
                    F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"),
                    F.coalesce("uncosted_qty", F.lit(0.0)).alias("uncosted_qty")))


def _used_up(lots: DataFrame, pieces: DataFrame) -> DataFrame:
    """Lots with ``remaining_qty`` set to what ``pieces`` leave of them."""
    taken = (pieces.filter(F.col("lot_id").isNotNull()).groupBy(F.col("lot_id").alias("_lot"))
             .agg(F.sum("qty").alias("_taken")))
    left = (dec4("qty") - F.coalesce("_taken", F.lit(0).cast("decimal(38,4)"))).cast("double")
    return lots.join(taken, lots["id"] == taken["_lot"], "left").withColumn(
        "remaining_qty", F.when(F.col("qty") > 0, left).otherwise(F.col("remaining_qty"))).select(
        *lots.columns)


def _restated_lots(lots: DataFrame, sales: DataFrame) -> DataFrame:
    """Lots with ``remaining_qty`` recomputed by FIFO against ``sales``."""
    return _used_up(lots, fifo.fifo_pieces(lots, sales))


def edit_invoices(spark: SparkSession, root: str, new_lines: DataFrame,
                  store_root: str | None = None,
                  now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Replace the lines of the invoices named in ``new_lines`` (invoice_items rows), keep
    each invoice's previous version as its JSON snapshot, and restate the change: the
    invoice total, a sale or return movement per product whose quantity changed, the
    lots' FIFO remainders and the invoice's sale cash entry.

    Returns per edited invoice the old and new total, line counts and net quantity
    change."""
    store = _store(spark, "edit_invoices", store_root)
    invoices = _current(spark, store, root, "invoices")
    items = _current(spark, store, root, "invoice_items")
    version = store.begin()
    new_lines = store.write(version, "_new_lines", new_lines)
    edited = store.write(version, "_edited", new_lines.select("invoice_id").distinct())
    heads = invoices.join(edited.withColumnRenamed("invoice_id", "id"), "id", "left_semi")
    old = store.write(version, "_old_lines", distinct_by_id(
        items.join(edited, "invoice_id", "left_semi").select(*items.columns)))
    # Lines keep their time; a line that is new to the invoice takes the invoice's.
    fresh = store.write(version, "_fresh_lines", (evolve_schema(new_lines, "invoice_items", now)
             .join(heads.select(F.col("id").alias("invoice_id"), F.col("created_at").alias("_at")),
                   "invoice_id")
             .join(old.select("id", F.col("created_at").alias("_own")), "id", "left")
             .withColumn("created_at", F.coalesce("_own", "_at", "created_at"))
             .select(*items.columns)))
    new_items = store.write(version, "invoice_items", distinct_by_id(
        items.join(edited, "invoice_id", "left_anti").select(*items.columns)).unionByName(fresh))
    snap = store.write(version, "_snapshots", invoice_snapshot(
        heads.withColumn("edited", F.lit(True)), old))
    totals = store.write(version, "_totals", fresh.groupBy("invoice_id").agg(
        round2(F.sum(dec4(line_amount()))).alias("new_total"), F.count("*").alias("lines_after")))
    changes = store.write(version, "_changes",
                          postings.quantity_changes(old, fresh, ["invoice_id", "product_id"]))
    t = totals.join(snap, "invoice_id")
    upd = t.select(F.col("invoice_id").alias("_e"), "new_total", F.col("snapshot").alias("_snap"))
    hit = F.col("_e").isNotNull()
    replaced = {"total_amount": F.col("new_total"), "edited": F.lit(True),
                "prev_snapshot": F.col("_snap"), "updated_at": F.lit(now).cast("timestamp"),
                "server_updated_at": F.lit(now).cast("timestamp")}
    new_invoices = invoices.join(upd, invoices["id"] == upd["_e"], "left").select(*[
        F.when(hit, replaced[c]).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
        for c in invoices.columns])
    movements = _current(spark, store, root, "stock_movements").unionByName(
        postings.restated_movements(changes, now))
    ledger = postings.restate_cash(_current(spark, store, root, "cash_ledger"), "invoice",
                                   totals.select(F.col("invoice_id").alias("source_id"), "new_total")
                                   .withColumnRenamed("new_total", "new_amount"), now)
    lots = _restated_lots(_current(spark, store, root, "purchase_items"), new_items)
    products, variants = postings.raise_stock(
        _current(spark, store, root, "products"), _current(spark, store, root, "product_variants"),
        postings.quantity_changes(old, fresh, ["product_id", "variant_id"])
        .withColumn("qty", -F.col("delta")), now)
    written = {"invoices": new_invoices, "stock_movements": movements,
               "cash_ledger": ledger, "purchase_items": lots, "products": products,
               "product_variants": variants}
    for name, df in written.items():
        store.write(version, name, df)
    store.commit(version, ["invoice_items", *written])
    before = old.groupBy("invoice_id").agg(F.count("*").alias("lines_before"))
    net = changes.groupBy("invoice_id").agg(F.sum("delta").alias("qty_change"))
    return (heads.select(F.col("id").alias("invoice_id"), F.col("total_amount").alias("old_total"))
            .join(totals, "invoice_id", "left").join(before, "invoice_id", "left")
            .join(net, "invoice_id", "left")
            .select("invoice_id", "old_total", "new_total",
                    F.coalesce("lines_before", F.lit(0)).cast("bigint").alias("lines_before"),
                    F.coalesce("lines_after", F.lit(0)).cast("bigint").alias("lines_after"),
                    F.coalesce("qty_change", F.lit(0.0)).alias("qty_change")))


def edit_purchases(spark: SparkSession, root: str, new_lots: DataFrame,
                   store_root: str | None = None,
                   now: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Replace the lots of the purchases named in ``new_lots`` (purchase_items rows), mark
    those purchases edited, and restate the change: the lots' FIFO remainders against
    all sales and each purchase's cash outflow (keeping the previous amount).

    Returns per edited purchase the old and new total and lot counts."""
    store = _store(spark, "edit_purchases", store_root)
    lots = _current(spark, store, root, "purchase_items")
    version = store.begin()
    new_lots = store.write(version, "_new_lots", new_lots)
    edited = new_lots.select("purchase_id").distinct()
    old = lots.join(edited, "purchase_id", "left_semi")
    first_at = old.groupBy("purchase_id").agg(F.min("created_at").alias("_at"))
    # Lots keep their time, which decides the order they are used up in; a lot that is new to the
    # purchase takes its earliest one.
    own_at = old.select("id", F.col("created_at").alias("_own"))
    fresh = (evolve_schema(new_lots, "purchase_items", now).join(first_at, "purchase_id", "left")
             .join(own_at, "id", "left")
             .withColumn("created_at", F.coalesce("_own", "_at", "created_at"))
             .select(*lots.columns))
    kept = lots.join(edited, "purchase_id", "left_anti")
    sales = _current(spark, store, root, "invoice_items")

    def totals(df: DataFrame, name: str, count: str) -> DataFrame:
        return df.groupBy("purchase_id").agg(
            round2(F.sum(dec4("qty") * dec4("unit_price_buy"))).alias(name),
            F.count("*").alias(count))

    new_t = store.write(version, "_new_totals", totals(fresh, "new_total", "lots_after"))
    old_t = totals(old, "old_total", "lots_before")
    restated = _restated_lots(kept.unionByName(fresh), sales)
    headers = evolve_schema(new_t.select(F.col("purchase_id").alias("id"),
                                         F.lit(True).alias("edited"),
                                         F.lit(now).cast("timestamp").alias("updated_at")),
                            "purchases", now)
    ledger = postings.restate_cash(_current(spark, store, root, "cash_ledger"), "purchase",
                                   new_t.select(F.col("purchase_id").alias("source_id"),
                                                F.col("new_total").alias("new_amount")), now)
    earlier = _current(spark, store, None, "purchases")
    headers = (headers.join(earlier.select("id", F.col("created_at").alias("_at")), "id", "left")
               .withColumn("created_at", F.coalesce("_at", "created_at")).select(*earlier.columns))
    products, variants = postings.raise_stock(
        _current(spark, store, root, "products"), _current(spark, store, root, "product_variants"),
        postings.quantity_changes(old, fresh, ["product_id", "variant_id"])
        .withColumn("qty", F.col("delta")), now)
    written = {"purchase_items": restated, "cash_ledger": ledger, "products": products,
               "product_variants": variants,
               "purchases": earlier.join(headers, "id", "left_anti").unionByName(headers)}
    for name, df in written.items():
        store.write(version, name, df)
    store.commit(version, list(written))
    return (old_t.join(new_t, "purchase_id", "full")
            .select("purchase_id", "old_total", "new_total",
                    F.coalesce("lots_before", F.lit(0)).cast("bigint").alias("lots_before"),
                    F.coalesce("lots_after", F.lit(0)).cast("bigint").alias("lots_after")))
