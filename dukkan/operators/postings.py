"""Writes to the shop's books: ingesting invoices, posting purchases and returns, soft
deletes, archiving, purges and alerts.  Each function returns new versions of the
tables it changes; the jobs in ``dukkan.plans.jobs`` publish them together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.functions.money import dec4, round2
from dukkan.functions.time import new_id, now_utc
from dukkan.operators.common import distinct_by_id, first_per_key, is_true
from dukkan.operators.fifo import allocate_in_order
from dukkan.operators.inventory import low_stock


def ingest_invoices(stored: DataFrame, stored_items: DataFrame, incoming: DataFrame,
                    incoming_items: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Store uploaded invoices once per client key.

    Per non-NULL key only the first arrival (server_updated_at, id) is stored, and only if
    no stored invoice has that key; NULL keys never collide.  Rows whose id is already
    stored are skipped, so a replayed batch stores nothing.  Stored rows get
    ``server_updated_at = now``.  Returns ``(new_invoices, new_items)``: the rows to append,
    the items being the distinct lines of the newly stored invoices not yet stored."""
    fresh = incoming.join(stored.select("id"), "id", "left_anti")
    keyed = first_per_key(fresh.filter(F.col("client_key").isNotNull()), ["client_key"],
                          ["server_updated_at", "id"])
    keyed = keyed.join(stored.filter(F.col("client_key").isNotNull()).select("client_key"),
                       "client_key", "left_anti")
    new = keyed.unionByName(fresh.filter(F.col("client_key").isNull())).withColumn(
        "server_updated_at", now_utc(now))
    items = distinct_by_id(incoming_items)
    items = items.join(new.select(F.col("id").alias("invoice_id")), "invoice_id", "left_semi")
    items = items.join(stored_items.select("id"), "id", "left_anti").select(*incoming_items.columns)
    return new.select(*incoming.columns), items


def mark_invoices(invoices: DataFrame, ids: DataFrame, now, **changes) -> DataFrame:
    """Invoices with the requested ids changed: each keyword names a column and its new
    value (``"now"`` for the run time); ``server_updated_at`` is always restamped.
    Other rows are unchanged.  Nothing cascades to lines, movements or cash."""
    req = ids.select(F.col("id").alias("_req")).distinct()
    j = invoices.join(req, invoices["id"] == req["_req"], "left")
    hit = F.col("_req").isNotNull()
    stamp = now_utc(now)
    changes = {**changes, "server_updated_at": "now"}
    cols = []
    for c in invoices.columns:
        if c in changes:
            v = stamp if changes[c] == "now" else F.lit(changes[c])
            cols.append(F.when(hit, v.cast(invoices.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def purchase_cash_entries(lots: DataFrame, ledger: DataFrame, now) -> DataFrame:
    """One cash outflow per purchase in the batch, unless the ledger already has one:
    the exact lot total rounded once to 2 places, in USD, at the latest lot time.  Entry
    ids derive from the purchase id, so a retried run writes the same rows."""
    per = (lots.groupBy("purchase_id")
           .agg(F.sum(dec4("qty") * dec4("unit_price_buy")).alias("_total"),
                F.max("created_at").alias("created_at")))
    posted = ledger.filter((F.col("source_type") == "purchase") & F.col("source_id").isNotNull())
    per = per.join(posted.select(F.col("source_id").alias("purchase_id")), "purchase_id",
                   "left_anti")
    return per.select(
        new_id(F.lit("purchase"), F.col("purchase_id")).alias("id"),
        F.lit("purchase").alias("type"), round2(F.col("_total")).alias("amount"),
        F.lit(None).cast("string").alias("note"), F.lit("purchase").alias("source_type"),
        F.col("purchase_id").alias("source_id"), "created_at",
        now_utc(now).alias("updated_at"), F.lit("USD").alias("currency_code"))


def raise_stock(products: DataFrame, variants: DataFrame, lots: DataFrame,
                now=None) -> tuple[DataFrame, DataFrame]:
    """Add each lot's quantity to its size's stock, or its product's when it has none, and
    stamp the changed products."""
    by_variant = (lots.filter(F.col("variant_id").isNotNull()).groupBy("variant_id")
                  .agg(F.sum("qty").alias("_add")))
    by_product = (lots.filter(F.col("variant_id").isNull()).groupBy("product_id")
                  .agg(F.sum("qty").alias("_add")))
    changed = F.col("_add").isNotNull()
    stock = F.when(changed, F.coalesce("stock_qty", F.lit(0.0)) + F.col("_add")).otherwise(
        F.col("stock_qty"))
    v = variants.join(by_variant, variants["id"] == by_variant["variant_id"], "left").withColumn(
        "stock_qty", stock).select(*variants.columns)
    p = (products.join(by_product, products["id"] == by_product["product_id"], "left")
         .withColumn("stock_qty", stock)
         .withColumn("updated_at", F.when(changed, now_utc(now)).otherwise(F.col("updated_at")))
         .select(*products.columns))
    return p, v


def returned_goods(returns: DataFrame, applied: DataFrame, items: DataFrame) -> DataFrame:
    """Returned quantities as (product_id, variant_id, qty): to the size of the line they were
    taken off, else to the product."""
    lines = items.select(F.col("id").alias("line_id"), "variant_id")
    pieces = applied.join(lines, "line_id", "left").select(
        F.col("return_id").alias("id"), "variant_id", F.col("qty").alias("_part"))
    return returns.join(pieces, "id", "left").select(
        "product_id", "variant_id", F.coalesce("_part", "qty").alias("qty"))


def allocate_returns(movements: DataFrame, items: DataFrame) -> DataFrame:
    """Apply each return (in (created_at, id) order) to its invoice's lines of the same
    product, latest line first, each line giving at most what is left of it.

    ``(return_id, line_id, qty)``; quantity that no line can take has a NULL line.
    Returns without an invoice give no rows."""
    columns = ["id", "invoice_id", "product_id", "qty", "created_at"]
    returns = movements.filter((F.col("type") == "return") & F.col("invoice_id").isNotNull()
                               & (F.col("qty") > 0)).select(*columns)
    lines = items.filter(F.col("qty") > 0).select(*columns)
    out = allocate_in_order(lines, returns, ["invoice_id", "product_id"], latest_first=True)
    return out.select(F.col("demand_id").alias("return_id"), F.col("supply_id").alias("line_id"),
                      F.col("qty").cast("double").alias("qty"))


def reduce_lines(items: DataFrame, applied: DataFrame) -> DataFrame:
    """Sale lines with the returned quantities, and their share of the subtotal, taken off
    (distinct lines)."""
    back = (applied.filter(F.col("line_id").isNotNull()).groupBy(F.col("line_id").alias("_l"))
            .agg(F.sum("qty").alias("_back")))
    lines = distinct_by_id(items)
    left = (dec4("qty") - F.coalesce(dec4("_back"), F.lit(0))).cast("double")
    return (lines.join(back, lines["id"] == back["_l"], "left")
            .withColumn("subtotal", F.when(F.col("_back").isNotNull() & (F.col("qty") > 0),
                                           F.round(F.col("subtotal") * left / F.col("qty"), 2))
                        .otherwise(F.col("subtotal")))
            .withColumn("qty", left).select(*items.columns))


def purge_plan(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Hard-delete soft-deleted products with the schema's delete rules: dependent rows go,
    and references to removed sizes are cleared.  Returns the new tables and per-table
    counts ``(table_name, rows_removed, rows_nulled)``."""
    products = tables["products"]
    gone = products.filter(is_true("deleted")).select(F.col("id").alias("_gone"))
    gone_variants = tables["product_variants"].join(
        gone, F.col("product_id") == gone["_gone"], "left_semi").select(F.col("id").alias("_gv"))
    out = {"products": products.filter(~is_true("deleted"))}
    counts = [products.agg(F.count_if(is_true("deleted")).alias("rows_removed"))
              .select(F.lit("products").alias("table_name"), "rows_removed",
                      F.lit(0).cast("bigint").alias("rows_nulled"))]
    for name in ["product_variants", "offers", "purchase_items", "invoice_items",
                 "stock_movements"]:
        df = tables[name]
        flagged = df.join(gone, df["product_id"] == gone["_gone"], "left").withColumn(
            "_removed", F.col("_gone").isNotNull()).drop("_gone")
        if "variant_id" in df.columns and name != "product_variants":
            flagged = flagged.join(gone_variants, flagged["variant_id"] == gone_variants["_gv"],
                                   "left").withColumn(
                "_nulled", ~F.col("_removed") & F.col("_gv").isNotNull()).drop("_gv")
        else:
            flagged = flagged.withColumn("_nulled", F.lit(False))
        kept = flagged.filter(~F.col("_removed"))
        if name != "product_variants" and "variant_id" in df.columns:
            kept = kept.withColumn("variant_id", F.when(F.col("_nulled"), F.lit(None).cast("string"))
                                   .otherwise(F.col("variant_id")))
        out[name] = kept.select(*df.columns)
        counts.append(flagged.agg(F.count_if("_removed").alias("rows_removed"),
                                  F.count_if("_nulled").alias("rows_nulled"))
                      .select(F.lit(name).alias("table_name"), "rows_removed", "rows_nulled"))
    return out, reduce(DataFrame.unionByName, counts)


def new_low_stock_alerts(products: DataFrame, variants: DataFrame, notifications: DataFrame,
                         now) -> DataFrame:
    """One alert per low live product that has no unread low-stock alert yet."""
    low = low_stock(products, variants)
    unread = notifications.filter((F.col("type") == "low_stock") & ~is_true("read")).select(
        F.col("product_id").alias("_p"))
    fresh = low.join(unread, low["product_id"] == unread["_p"], "left_anti")
    stamp = now_utc(now)
    return fresh.select(
        new_id(F.lit("low_stock"), F.col("product_id"), stamp).alias("id"), "product_id",
        F.lit("low_stock").alias("type"),
        F.format_string("Low stock: %s has %s left (minimum %s)", F.col("name"),
                        F.col("stock").cast("decimal(18,2)"),
                        F.col("min_qty").cast("decimal(18,2)")).alias("message"),
        stamp.alias("created_at"), F.lit(False).alias("read"))


def sale_movements(lines: DataFrame) -> DataFrame:
    """One ``sale`` stock movement per line with quantity above 0; ids derive from the
    line id so a retried run writes the same rows."""
    return lines.filter(F.col("qty") > 0).select(
        new_id(F.lit("sale"), F.col("id")).alias("id"), "created_at", "product_id", "qty",
        F.lit("sale").alias("type"), F.lit(None).cast("string").alias("note"),
        F.col("invoice_id"), F.lit(None).cast("string").alias("purchase_id"))


def sale_cash_entries(invoices: DataFrame, totals: DataFrame, now) -> DataFrame:
    """One ``sale`` cash entry per invoice for its priced total, in its currency."""
    j = invoices.join(totals, invoices["id"] == totals["invoice_id"], "inner")
    return j.select(
        new_id(F.lit("sale"), F.col("id")).alias("id"), F.lit("sale").alias("type"),
        F.col("priced_total").alias("amount"), F.lit(None).cast("string").alias("note"),
        F.lit("invoice").alias("source_type"), F.col("id").alias("source_id"),
        "customer_id", "created_at", now_utc(now).alias("updated_at"), "currency_code",
        "rate_to_usd", F.col("priced_total").alias("amount_currency"))


def lower_stock(products: DataFrame, variants: DataFrame,
                lines: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """Take each sold line's quantity off its size's stock, or its product's."""
    neg = lines.filter(F.col("qty") > 0).withColumn("qty", -F.col("qty"))
    return raise_stock(products, variants, neg, now)


def quantity_changes(old_lines: DataFrame, new_lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the new quantity minus the old one (exact), where it changed."""
    old = old_lines.groupBy(*keys).agg(F.sum(dec4("qty")).alias("_old"))
    new = new_lines.groupBy(*keys).agg(F.sum(dec4("qty")).alias("_new"))
    j = old.join(new, [old[k].eqNullSafe(new[k]) for k in keys], "full")
    zero = F.lit(0).cast("decimal(28,4)")
    return j.select(*[F.coalesce(old[k], new[k]).alias(k) for k in keys],
                    (F.coalesce("_new", zero) - F.coalesce("_old", zero)).cast("double")
                    .alias("delta")).filter(F.col("delta") != 0)


def restated_movements(changes: DataFrame, now) -> DataFrame:
    """Stock movements for changed sale quantities: more sold is a ``sale``, less sold a
    ``return``, linked to the invoice; ids derive from invoice, product and run time."""
    stamp = now_utc(now)
    return changes.select(
        new_id(F.lit("edit"), F.col("invoice_id"), F.col("product_id"), stamp).alias("id"),
        stamp.alias("created_at"), "product_id", F.abs("delta").alias("qty"),
        F.when(F.col("delta") > 0, "sale").otherwise("return").alias("type"),
        F.lit("invoice edit").alias("note"), "invoice_id",
        F.lit(None).cast("string").alias("purchase_id"))


def restate_cash(ledger: DataFrame, source_type: str, amounts: DataFrame, now) -> DataFrame:
    """Ledger with the entries of ``source_type`` for the sources in ``amounts``
    ``(source_id, new_amount)`` set to the new amount, keeping the previous one."""
    a = amounts.select(F.col("source_id").alias("_sid"), F.col("new_amount").alias("_amt"))
    j = ledger.join(a, (ledger["source_type"] == F.lit(source_type)) & (ledger["source_id"] == a["_sid"]),
                    "left")
    hit = F.col("_sid").isNotNull()
    cols = []
    for c in ledger.columns:
        if c == "amount":
            cols.append(F.when(hit, F.col("_amt")).otherwise(F.col(c)).alias(c))
        elif c == "amount_currency":  # reports prefer these two to the amount
            cols.append(F.when(hit & F.col(c).isNotNull(), F.col("_amt")).otherwise(F.col(c))
                        .alias(c))
        elif c == "usd_amount":
            cols.append(F.when(~hit, F.col(c)).alias(c))
        elif c == "prev_amount":
            cols.append(F.when(hit, F.col("amount")).otherwise(F.col(c)).alias(c))
        elif c == "edited":
            cols.append(F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, now_utc(now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def unread_count(notifications: DataFrame) -> DataFrame:
    """The notification badge: one row with the number of unread alerts."""
    return notifications.agg(F.count_if(~is_true("read")).alias("unread"))
