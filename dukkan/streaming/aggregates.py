"""Streaming aggregates kept per key in Spark's state store, emitted in update mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan.functions.time import utc_day
from dukkan.operators import cash as cash_ops
from dukkan.operators.inventory import product_stock
from dukkan.operators.postings import new_low_stock_alerts
from dukkan.session import new_work_dir
from dukkan.sources.store import Store
from dukkan.sources.tables import read_table
from dukkan.streaming.common import (latest_rows, read_stream, run_to_end, table_source,
                                     upsert_batch)


def _run_update(agg: DataFrame, keys: list[str], table: str, work_dir: str,
                on_batch=None) -> Store:
    """Run an update-mode aggregate into a versioned result table under ``work_dir``."""
    store = Store(agg.sparkSession, f"{work_dir}/result")

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(store, table, keys, batch, batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)

    run_to_end(agg, sink, work_dir, "update")
    return store


def sales_by_product_stream(movements: DataFrame) -> DataFrame:
    """Daily sold and returned quantity per product; each movement id counts once."""
    m = movements.dropDuplicates(["id"]).filter(F.col("type").isin("sale", "return"))
    return m.groupBy(utc_day("created_at").alias("day"), "product_id").agg(
        F.coalesce(F.sum(F.when(F.col("type") == "sale", F.col("qty"))), F.lit(0.0)).alias("sold"),
        F.coalesce(F.sum(F.when(F.col("type") == "return", F.col("qty"))), F.lit(0.0)).alias("returned"))


def stream_sales_by_product(spark: SparkSession, root: str, source: str | None = None,
                            work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming daily quantity sold and returned per product from stock movements; a
    late movement updates its own day.  Returns the result table after the stream has
    processed every upload."""
    work_dir = work_dir or new_work_dir(spark, "stream_sales_by_product")
    stream = read_stream(spark, source or table_source(root, "stock_movements"), "stock_movements",
                         max_files_per_trigger)
    store = _run_update(sales_by_product_stream(stream), ["day", "product_id"], "sales_by_product",
                        work_dir)
    return latest_rows(store, "sales_by_product", ["day", "product_id"])


def stream_daily_cash(spark: SparkSession, root: str, source: str | None = None,
                      work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming daily count and signed USD net of live cash entries; a late entry
    updates its day."""
    work_dir = work_dir or new_work_dir(spark, "stream_daily_cash")
    stream = read_stream(spark, source or table_source(root, "cash_ledger"), "cash_ledger",
                         max_files_per_trigger)
    store = _run_update(cash_ops.daily_net(stream), ["day"], "daily_cash", work_dir)
    return latest_rows(store, "daily_cash", ["day"])


def latest_rates(updates: DataFrame) -> DataFrame:
    """The latest rate per code; on equal times the larger rate wins."""
    best = updates.groupBy("code").agg(F.max(F.struct("updated_at", "rate")).alias("_b"))
    return best.select("code", F.col("_b.rate").alias("rate"), F.col("_b.updated_at").alias("updated_at"))


def stream_rates(spark: SparkSession, root: str, source: str | None = None,
                 work_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest rate per currency from a stream of rate updates (one state row per
    code)."""
    work_dir = work_dir or new_work_dir(spark, "stream_rates")
    stream = read_stream(spark, source or table_source(root, "currency_rates"), "currency_rates",
                         max_files_per_trigger)
    store = _run_update(latest_rates(stream), ["code"], "currency_rates", work_dir)
    return latest_rows(store, "currency_rates", ["code"])


def stream_low_stock(spark: SparkSession, root: str, source: str | None = None,
                     work_dir: str | None = None,
                     max_files_per_trigger: int | None = None,
                     now: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Track stock as movements stream in and flag products at or below their minimum.

    Net movement per product is state in the state store (each movement id once); each
    micro-batch joins the updated products to their starting stock and minimum and
    appends an alert for every product that became low without an unread alert.
    Returns ``(product_id, stock, low)`` for live products with a minimum and at least one
    counted movement."""
    work_dir = work_dir or new_work_dir(spark, "stream_low_stock")
    products = read_table(spark, root, "products")
    variants = read_table(spark, root, "product_variants")
    live = product_stock(products.filter(~F.coalesce("deleted", F.lit(False))), variants)
    start = live.filter(F.col("min_qty").isNotNull()).select(
        F.col("id").alias("product_id"), "name", F.col("stock").alias("start"), "min_qty")
    stream = read_stream(spark, source or table_source(root, "stock_movements"), "stock_movements",
                         max_files_per_trigger)
    net = (stream.dropDuplicates(["id"]).filter(F.col("type").isin("sale", "return"))
           .groupBy("product_id")
           .agg(F.sum(F.when(F.col("type") == "sale", -F.col("qty")).otherwise(F.col("qty")))
                .alias("net")))
    alerts = Store(spark, f"{work_dir}/alerts")

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if alerts.done(version):
            return
        now_state = batch.join(start, "product_id").withColumn("stock", F.col("start") + F.col("net"))
        low = now_state.filter(F.col("stock") <= F.col("min_qty")).select(
            F.col("product_id").alias("id"), "name", F.lit("piece").alias("type"),
            F.col("stock").alias("stock_qty"), "min_qty", F.lit(False).alias("deleted"))
        notes = alerts.read("notifications") if alerts.has("notifications") else \
            spark.createDataFrame([], "id string, product_id string, type string, message string, "
                                      "created_at timestamp, read boolean")
        fresh = new_low_stock_alerts(low, variants.limit(0), notes, now)
        alerts.publish({"notifications": notes.unionByName(fresh)}, version=version)

    store = _run_update(net, ["product_id"], "net_movement", work_dir, on_batch=raise_alerts)
    result = latest_rows(store, "net_movement", ["product_id"]).join(start, "product_id")
    return result.select("product_id", (F.col("start") + F.col("net")).alias("stock"),
                          ((F.col("start") + F.col("net")) <= F.col("min_qty")).alias("low"))
