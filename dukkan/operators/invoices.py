"""Invoices and their lines.

Devices resend invoices until the server confirms them, so the same sale can arrive more
than once under new ids but one idempotency ``client_key``.  The accepted invoices are, per
non-NULL key, the first to arrive by (server_updated_at, id); rows with a NULL key cannot
be told apart and all count.  Lines repeated with the same id are identical copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukkan.functions.money import dec4, line_amount, round2, usd_rate
from dukkan.operators.common import distinct_by_id, first_per_key, is_true


def accepted_invoices(invoices: DataFrame) -> DataFrame:
    """The first arrival of each non-NULL client key, plus every NULL-key invoice."""
    keyed = first_per_key(invoices.filter(F.col("client_key").isNotNull()), ["client_key"],
                          ["server_updated_at", "id"])
    return keyed.unionByName(invoices.filter(F.col("client_key").isNull()))


def accepted_live_invoices(invoices: DataFrame) -> DataFrame:
    """Accepted invoices that are not deleted; archived ones count."""
    return accepted_invoices(invoices).filter(~is_true("deleted"))


def invoice_lines(invoices: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct line of an existing invoice, with the name saved at sale time
    preferred over the catalog's current name, and its amount in invoice currency."""
    lines = distinct_by_id(items)
    inv = invoices.select(F.col("id").alias("_inv_id"), F.col("currency_code"),
                          F.col("created_at").alias("invoice_created_at"))
    names = products.select(F.col("id").alias("_p_id"), F.col("name").alias("_p_name"))
    return (lines.join(inv, lines["invoice_id"] == inv["_inv_id"], "inner")
            .join(names, lines["product_id"] == names["_p_id"], "left")
            .select(F.col("id").alias("line_id"), "invoice_id", "product_id", "variant_id",
                    F.coalesce("product_name", "_p_name").alias("product_name"), "qty",
                    line_amount().alias("amount"), "currency_code", "invoice_created_at"))


def invoice_totals(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Each invoice's exact line total and line count, and the gap from its stored total."""
    sums = (distinct_by_id(items.select("id", "invoice_id", "qty", "unit_price", "subtotal"))
            .groupBy("invoice_id")
            .agg(F.sum(dec4(line_amount())).alias("_lines"), F.count("*").alias("line_count")))
    j = invoices.join(sums, invoices["id"] == sums["invoice_id"], "left")
    lines_total = F.coalesce(F.col("_lines"), F.lit(0).cast("decimal(28,4)"))
    return j.select(
        F.col("id").alias("invoice_id"), "total_amount",
        round2(lines_total).alias("lines_total"),
        round2(dec4("total_amount") - lines_total).alias("gap"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))


def usd_lines(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct lines of the given invoices with the invoice's time, customer and the
    line's USD value (NULL when the invoice's rate is unknown)."""
    inv = invoices.select(F.col("id").alias("_inv_id"),
                          F.col("created_at").alias("invoice_created_at"),
                          F.col("customer_id"),
                          usd_rate("rate_to_usd", "currency_code").alias("_rate"))
    lines = distinct_by_id(items.select("id", "invoice_id", "product_id", "variant_id", "qty",
                                        "unit_price", "subtotal"))
    return (lines.join(inv, lines["invoice_id"] == inv["_inv_id"], "inner")
            .withColumn("usd", line_amount() * F.col("_rate"))
            .drop("_inv_id", "_rate"))


def invoice_snapshot(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """The JSON snapshot of each edited invoice: header fields and its lines sorted by id."""
    edited = invoices.filter(is_true("edited"))
    line = F.struct("id", "product_id", "variant_id", "qty", "unit_price", "subtotal")
    per_invoice = (distinct_by_id(items.select("id", "invoice_id", "product_id", "variant_id",
                                               "qty", "unit_price", "subtotal"))
                   .groupBy("invoice_id")
                   .agg(F.array_sort(F.collect_list(line)).alias("_items")))
    j = edited.join(per_invoice, edited["id"] == per_invoice["invoice_id"], "left")
    doc = F.struct(
        "total_amount", "note", "title", "customer_id", "currency_code", "rate_to_usd",
        F.coalesce("_items", F.array().cast(per_invoice.schema["_items"].dataType)).alias("items"))
    return j.select(F.col("id").alias("invoice_id"),
                    F.to_json(doc, {"ignoreNullFields": "false"}).alias("snapshot"))


def customer_invoices(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each customer's live invoices; a customer without any gets one row of NULLs."""
    inv = invoices.filter(~is_true("deleted")).select(
        F.col("customer_id").alias("_cust"), F.col("id").alias("invoice_id"),
        F.col("created_at").alias("_inv_created_at"), "total_amount", "currency_code")
    cust = customers.select(F.col("id").alias("customer_id"),
                            F.col("name").alias("customer_name"))
    return (cust.join(inv, cust["customer_id"] == inv["_cust"], "left")
            .select("customer_id", "customer_name", "invoice_id",
                    F.col("_inv_created_at").alias("created_at"), "total_amount",
                    "currency_code"))


def changes_since(df: DataFrame, cursor_col: str, cursor) -> DataFrame:
    """Rows whose ``cursor_col`` is at or after ``cursor`` (inclusive), for incremental sync.
    The comparison is a plain filter, so it reaches the Parquet scan."""
    return df.filter(F.col(cursor_col) >= F.lit(cursor).cast("timestamp"))


#: What a kept version says about an invoice's lines.
SNAPSHOT = ("items array<struct<id: string, qty: double, unit_price: double, subtotal: double>>, "
            "_broken string")


def edit_diff(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Lines of edited invoices that were added, removed or changed since the version kept before
    the edit, with the numbers of both versions.

    Lines match by id.  Invoices whose kept version can't be read as an object with a list of lines
    are left out; one with an empty list had no lines."""
    kept = F.from_json("prev_snapshot", SNAPSHOT, {"columnNameOfCorruptRecord": "_broken"})
    edited = (accepted_invoices(invoices).filter(is_true("edited") & F.col("prev_snapshot").isNotNull())
              .select(F.col("id").alias("invoice_id"), F.when(
                  F.col("prev_snapshot").rlike(r"^\s*\{"), kept).alias("_kept"))
              .filter("_kept._broken is null and _kept.items is not null")
              .filter(F.forall("_kept.items", lambda x: x.isNotNull() & x["id"].isNotNull())))
    numbers = ["qty", "unit_price", "subtotal"]
    before = (edited.select("invoice_id", F.inline("_kept.items"))
              .select("invoice_id", F.col("id").alias("line_id"), F.lit(True).alias("_before"),
                      *[F.col(c).alias(f"prev_{c}") for c in numbers]))
    now = (distinct_by_id(items.select("id", "invoice_id", *numbers))
           .join(edited.select("invoice_id"), "invoice_id", "left_semi")
           .select("invoice_id", F.col("id").alias("line_id"), F.lit(True).alias("_now"), *numbers))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in numbers])
    change = (F.when(F.col("_before").isNull(), "added").when(F.col("_now").isNull(), "removed")
              .when(~same, "changed"))
    return (before.join(now, ["invoice_id", "line_id"], "full").withColumn("change", change)
            .filter("change is not null")
            .select("invoice_id", "line_id", "change",
                    *[c for n in numbers for c in (f"prev_{n}", n)]))


def reconcile_invoices(invoices: DataFrame, items: DataFrame, movements: DataFrame,
                       ledger: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Accepted live invoices whose stock movements or cash entries don't match them:
    ``(invoice_id, finding, product_id, expected, found)``.

    ``stock`` compares the quantity sold per product with the invoice's sale movements, ``cash`` its
    total with its live sale entries, whatever their currency.  Both sides are added up in one
    aggregate, so missing, doubled and differing entries are found alike and no side is joined to
    the other."""
    live = accepted_live_invoices(invoices).select(F.col("id").alias("invoice_id"), "total_amount")
    none = F.lit(0).cast("decimal(18,4)")

    def side(df: DataFrame, finding: str, value: str, expected: bool, product: bool) -> DataFrame:
        amounts = (dec4(value), none) if expected else (none, dec4(value))
        return df.select("invoice_id", F.lit(finding).alias("finding"),
                         (F.col("product_id") if product else F.lit(None).cast("string"))
                         .alias("product_id"), amounts[0].alias("expected"), amounts[1].alias("found"))

    lines = distinct_by_id(items.select("id", "invoice_id", "product_id", "qty")).filter("qty > 0")
    moved = distinct_by_id(movements.filter("type = 'sale'").select("id", "invoice_id", "product_id", "qty"))
    cash = ledger.filter(~is_true("deleted") & (F.col("type") == "sale")
                         & (F.col("source_type") == "invoice")).withColumn("invoice_id", F.col("source_id"))
    entries = [side(lines, "stock", "qty", True, True), side(moved, "stock", "qty", False, True),
               side(cash, "cash", "amount", False, False)]
    sums = (reduce(DataFrame.unionByName, entries).join(live.select("invoice_id"), "invoice_id", "left_semi")
            .unionByName(side(live, "cash", "total_amount", True, False))
            .groupBy("invoice_id", "finding", "product_id")
            .agg(F.sum("expected").alias("expected"), F.sum("found").alias("found")))
    return sums.filter(F.abs(F.col("expected") - F.col("found")) > tolerance).select(
        "invoice_id", "finding", "product_id", F.col("expected").cast("double").alias("expected"),
        F.col("found").cast("double").alias("found"))


def repeated_sales(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Accepted live invoices that repeat an earlier one: ``(repeat_id, original_id, total_amount)``.

    Invoices are the same sale if time, customer, currency and total are equal and their lines hold
    the same goods, quantities and prices equally often.  Lines are compared by their number and two
    sums of 64-bit hashes, which are aggregated before the shuffle and need no order; NULLs are equal."""
    goods = ["product_id", "variant_id", "qty", "unit_price"]
    # Hashes skip NULLs, so where they stand is hashed too.
    values = [c for g in goods for c in (F.col(g).isNull(), F.col(g))]
    lines = (distinct_by_id(items.select("id", "invoice_id", *goods)).groupBy(F.col("invoice_id").alias("_inv"))
             .agg(F.count("*").alias("_lines"),
                  *[F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(20,0)")).alias(f"_sum{i}") for i in (0, 1)]))
    header = ["created_at", "customer_id", "currency_code", "total_amount"]
    same = [*header, "_lines", "_sum0", "_sum1"]
    sales = accepted_live_invoices(invoices).select("id", "server_updated_at", *header)
    sales = sales.join(lines, sales["id"] == lines["_inv"], "left").drop("_inv")
    first = (sales.groupBy(*[F.col(c).alias(f"_g{c}") for c in same])
             .agg(F.min(F.struct("server_updated_at", "id")).alias("_first"), F.count("*").alias("_n"))
             .filter("_n > 1"))
    match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g{c}")) for c in same])
    return (sales.join(first, match).filter(F.col("id") != F.col("_first.id"))
            .select(F.col("id").alias("repeat_id"), F.col("_first.id").alias("original_id"), "total_amount"))


def sales_restatement(invoices: DataFrame) -> DataFrame:
    """How each month's sales changed after its end, in USD: ``(month, closed_usd, late_usd,
    edited_usd, deleted_usd, current_usd)``.

    A month closes when the next one begins.  Invoices that arrived later were worth 0 at the close,
    as were those deleted by then; edits made later are undone by the total that the invoice kept.
    Invoices without a known rate are left out."""
    close = F.add_months(F.trunc("created_at", "month"), 1).cast("timestamp")
    deleted = is_true("deleted")
    late = F.coalesce(F.col("server_updated_at") >= close, F.lit(False))
    kept = F.from_json("prev_snapshot", "total_amount double")["total_amount"]
    edited = is_true("edited") & F.coalesce(F.col("updated_at") >= close, F.lit(False))
    closed = (F.when(late | (deleted & F.coalesce(F.col("deleted_at") < close, F.lit(True))), 0.0)
              .when(edited, F.coalesce(kept, "total_amount")).otherwise(F.col("total_amount")))
    valued = (accepted_invoices(invoices)
              .withColumn("_rate", usd_rate("rate_to_usd", "currency_code")).filter("_rate is not null")
              .select(F.trunc("created_at", "month").alias("month"),
                      F.when(late, "late").when(deleted, "deleted").otherwise("edited").alias("_why"),
                      (closed * F.col("_rate")).cast("decimal(28,10)").alias("_closed"),
                      (F.when(deleted, 0.0).otherwise(F.col("total_amount")) * F.col("_rate"))
                      .cast("decimal(28,10)").alias("_current")))
    change = F.col("_current") - F.col("_closed")

    def total(value: Column) -> Column:
        return round2(F.coalesce(F.sum(value), F.lit(0)))

    return valued.groupBy("month").agg(
        total(F.col("_closed")).alias("closed_usd"),
        *[total(F.when(F.col("_why") == why, change)).alias(f"{why}_usd") for why in ("late", "edited", "deleted")],
        total(F.col("_current")).alias("current_usd"))
