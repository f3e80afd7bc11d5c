"""Rebuilding a shop's books from its purchases and sales.

Everything that follows from a purchase or a sale (the purchase's header, its stock, its cash
entry, the sale's stock movements) is posted month by month into a store, each month as one
version.  A version is visible once it is complete, and a month whose version is complete is left
alone, so a replay that was stopped goes on where it ended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan.functions.money import dec4
from dukkan.functions.time import utc_month
from dukkan.operators.common import distinct_by_id, materialize
from dukkan.operators.invoices import accepted_invoices
from dukkan.session import new_work_dir
from dukkan.sources.store import Store
from dukkan.sources.tables import read_table


def _posted(lots: DataFrame, invoices: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """All tables that a batch of purchases and sales adds to."""
    paid = lots.groupBy("purchase_id", "month").agg(
        F.min("created_at").alias("created_at"),
        F.round(F.sum(dec4("qty") * dec4("unit_price_buy")), 2).cast("double").alias("amount"))
    sold = lines.filter("qty > 0")

    def entries(df: DataFrame, kind: str, source: str, key: str, amount: str) -> DataFrame:
        return df.select(F.col(key).alias("id"), "month", F.lit(kind).alias("type"),
                         F.lit(source).alias("source_type"), F.col(key).alias("source_id"),
                         dec4(amount).cast("double").alias("amount"), "created_at")

    change = (lots.select("product_id", dec4("qty").alias("qty"))
              .unionByName(sold.select("product_id", (-dec4("qty")).cast("decimal(18,4)").alias("qty"))))
    return {
        "purchases": paid.select(F.col("purchase_id").alias("id"), "month", "created_at"),
        "purchase_items": lots.withColumn("remaining_qty", F.col("qty")),
        "invoices": invoices,
        "invoice_items": lines,
        # A line has one movement, which takes its id.
        "stock_movements": sold.select("id", "month", "created_at", "product_id", "qty",
                                       F.lit("sale").alias("type"), "invoice_id"),
        "cash_ledger": entries(paid, "purchase", "purchase", "purchase_id", "amount").unionByName(
            entries(invoices, "sale", "invoice", "id", "total_amount")),
        "stock_changes": change.groupBy("product_id").agg(F.sum("qty").alias("qty")),
    }


def new_records(store: Store, after: int = 0) -> DataFrame | None:
    """What the batches after version ``after`` recorded, for devices to sync: every purchase,
    movement and cash entry once.  ``(table_name, row_key, month, product_id, qty, amount)``."""
    columns = {"product_id": "string", "qty": "double", "amount": "double"}
    parts = []
    for name in ("purchases", "stock_movements", "cash_ledger"):
        rows = store.read_all(name, after)
        if rows is None:
            return None
        parts.append(rows.select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_key"), "month",
            *[(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
              for c, kind in columns.items()]))
    return reduce(DataFrame.unionByName, parts)


def rebuild_books(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Replay all purchases and sales under ``root`` into a store, a month of arrival at a time.

    A purchase arrives with its earliest lot, an invoice when it reaches the server.  Of the invoices
    that share a client key only the first is stored, soft-deleted ones included.  Returns the records
    of ``new_records`` for all months, and the stock of every product as table ``stock``."""
    store = Store(spark, store_root or new_work_dir(spark, "rebuild_books"))
    lots = read_table(spark, root, "purchase_items")
    arrived = lots.groupBy("purchase_id").agg(utc_month(F.min("created_at")).alias("month"))
    lots = materialize(lots.join(arrived, "purchase_id"))
    invoices = materialize(accepted_invoices(read_table(spark, root, "invoices"))
                           .withColumn("month", utc_month("server_updated_at")))
    lines = materialize(distinct_by_id(read_table(spark, root, "invoice_items")).join(
        invoices.select(F.col("id").alias("invoice_id"), "month"), "invoice_id"))
    months = lots.select("month").union(invoices.select("month")).distinct().orderBy("month")
    for month in [r.month for r in months.collect()]:
        version = (month.year - 2000) * 12 + month.month
        if not store.done(version):
            store.publish(_posted(*[df.filter(F.col("month") == F.lit(month))
                                    for df in (lots, invoices, lines)]), version)
    found = new_records(store)
    if found is None:
        return spark.createDataFrame([], "table_name string, row_key string, month date, "
                                         "product_id string, qty double, amount double")
    stock = store.read_all("stock_changes").groupBy("product_id").agg(F.sum("qty").alias("qty"))
    none = F.lit(None)
    return found.unionByName(stock.select(
        F.lit("stock").alias("table_name"), F.col("product_id").alias("row_key"),
        none.cast("date").alias("month"), none.cast("string").alias("product_id"),
        F.col("qty").cast("double").alias("qty"), none.cast("double").alias("amount")))
