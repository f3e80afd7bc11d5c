"""Stock: purchases, sales and returns per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.functions.money import dec4, round2
from dukkan.operators.common import distinct_by_id, hour_chunk, materialize, running_sum


def counted_movements(movements: DataFrame) -> DataFrame:
    """Distinct movements of type exactly ``sale`` or ``return``."""
    m = movements.select("id", "created_at", "product_id", "qty", "type", "invoice_id")
    return distinct_by_id(m).filter(F.col("type").isin("sale", "return"))


def stock_flow(lots: DataFrame, movements: DataFrame) -> DataFrame:
    """One signed history: lots add, sales subtract, returns add."""
    bought = lots.select(F.col("id").alias("source_id"), F.lit("purchase").alias("kind"),
                         "product_id", "variant_id", F.col("qty").alias("signed_qty"),
                         F.col("created_at").alias("at"))
    moved = counted_movements(movements).select(
        F.col("id").alias("source_id"), F.col("type").alias("kind"), "product_id",
        F.lit(None).cast("string").alias("variant_id"),
        F.when(F.col("type") == "sale", -F.col("qty")).otherwise(F.col("qty")).alias("signed_qty"),
        F.col("created_at").alias("at"))
    return bought.unionByName(moved)


def stock_on_hand(lots: DataFrame, movements: DataFrame) -> DataFrame:
    """Per product: purchased, sold, returned and on hand (which may be negative).

    Each source is pre-aggregated per product before the union, so a best-selling product
    is summed map-side rather than gathered in one task."""
    bought = lots.groupBy("product_id").agg(F.sum("qty").alias("purchased"))
    moved = (counted_movements(movements).groupBy("product_id")
             .agg(F.sum(F.when(F.col("type") == "sale", F.col("qty"))).alias("sold"),
                  F.sum(F.when(F.col("type") == "return", F.col("qty"))).alias("returned")))
    j = bought.join(moved, "product_id", "full")
    z = F.lit(0.0)
    purchased, sold, returned = (F.coalesce(c, z) for c in ("purchased", "sold", "returned"))
    return j.select("product_id", purchased.alias("purchased"), sold.alias("sold"),
                    returned.alias("returned"), (purchased - sold + returned).alias("on_hand"))


def returns_report(movements: DataFrame) -> DataFrame:
    """Per product: units sold and returned, the returned share and returns naming no
    invoice."""
    m = counted_movements(movements)
    agg = m.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("type") == "sale", F.col("qty"))), F.lit(0.0)).alias("sold"),
        F.coalesce(F.sum(F.when(F.col("type") == "return", F.col("qty"))), F.lit(0.0)).alias("returned"),
        F.count_if((F.col("type") == "return") & F.col("invoice_id").isNull()).alias("orphan_returns"))
    return agg.select("product_id", "sold", "returned",
                      F.when(F.col("sold") != 0, F.col("returned") / F.col("sold")).alias("return_rate"),
                      "orphan_returns")


def stockout_forecast(lots: DataFrame, movements: DataFrame, window_start, window_end,
                      days: int) -> DataFrame:
    """Days of stock left per product at its average net daily sales over a window."""
    m = counted_movements(movements)
    in_window = (F.col("created_at") >= F.lit(window_start).cast("timestamp")) & (
        F.col("created_at") < F.lit(window_end).cast("timestamp"))
    signed = F.when(F.col("type") == "sale", F.col("qty")).otherwise(-F.col("qty"))
    recent = (m.filter(in_window).groupBy("product_id")
              .agg((F.sum(signed) / days).alias("daily_rate"))
              .filter(F.col("daily_rate") > 0))
    onhand = stock_on_hand(lots, movements).select("product_id", "on_hand")
    j = recent.join(onhand, "product_id", "left")
    on_hand = F.coalesce("on_hand", F.lit(0.0))
    return j.select("product_id", on_hand.alias("on_hand"), "daily_rate",
                    (on_hand / F.col("daily_rate")).alias("days_left"))


def purchase_totals(lots: DataFrame) -> DataFrame:
    """Per purchase: lot count, exact total cost, first and last lot time."""
    return (lots.groupBy("purchase_id")
            .agg(F.count("*").alias("lots"),
                 F.sum(dec4("qty") * dec4("unit_price_buy")).alias("_total"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
            .select("purchase_id", "lots", round2(F.col("_total")).alias("total"),
                    "first_at", "last_at"))


def purchase_history(lots: DataFrame) -> DataFrame:
    """Each product's lots with their 1-based position by (created_at, id)."""
    seq = running_sum(lots, {"seq": F.lit(1)}, ["product_id"], ["created_at", "id"],
                      hour_chunk("created_at"))
    return seq.select("product_id", F.col("id").alias("lot_id"), "purchase_id", "variant_id",
                      "created_at", "qty", "unit_price_buy", "remaining_qty",
                      F.col("seq").cast("int").alias("seq"))


def trace_movements(movements: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each distinct movement with the invoice behind it, if found."""
    m = distinct_by_id(movements)
    inv = invoices.select(F.col("id").alias("_inv"), F.col("created_at").alias("invoice_created_at"),
                          "customer_id", F.col("deleted").alias("invoice_deleted"))
    j = m.join(inv, m["invoice_id"] == inv["_inv"], "left")
    return j.select(F.col("id").alias("movement_id"), "type", "product_id", "qty", "invoice_id",
                    "purchase_id", F.col("_inv").isNotNull().alias("invoice_found"),
                    "invoice_created_at", "customer_id", "invoice_deleted",
                    (F.unix_micros("created_at") - F.unix_micros("invoice_created_at"))
                    .alias("lag_us"))


def product_stock(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Products with ``stock``: variants summed for type ``sizes``, own stock otherwise,
    NULL counted as 0."""
    vsum = variants.groupBy(F.col("product_id").alias("_vp")).agg(
        F.sum(F.coalesce("stock_qty", F.lit(0.0))).alias("_vstock"))
    j = products.join(vsum, products["id"] == vsum["_vp"], "left")
    stock = F.when(F.col("type") == "sizes", F.coalesce("_vstock", F.lit(0.0))).otherwise(
        F.coalesce("stock_qty", F.lit(0.0)))
    return j.withColumn("stock", stock).drop("_vp", "_vstock")


def low_stock(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Live products at or below their minimum quantity."""
    live = products.filter(~F.coalesce("deleted", F.lit(False)))
    s = product_stock(live, variants)
    return (s.filter(F.col("min_qty").isNotNull() & (F.col("stock") <= F.col("min_qty")))
            .select(F.col("id").alias("product_id"), "name", "stock", "min_qty"))


def demand_forecast(movements: DataFrame, products: DataFrame, horizon_weeks: int = 4,
                    history_weeks: int = 8) -> DataFrame:
    """Weekly quantity sold per live product for the ``horizon_weeks`` weeks after the last
    complete one: the average weekly sales over the last ``history_weeks`` complete weeks (or
    those since the product's first sale, if fewer).  Weeks start on Monday (UTC); one is
    complete when the sales reach its Sunday.  Products first sold after it have no forecast.

    ``(product_id, week_start, forecast_qty, history_weeks_used)``."""
    sales = counted_movements(movements).filter(F.col("type") == "sale").withColumn(
        "week", F.to_date(F.date_trunc("week", "created_at")))
    reached = F.date_add(F.to_date(F.max("created_at")), 1)
    last_week = sales.agg(F.date_sub(F.to_date(F.date_trunc("week", reached)), 7)).first()[0]
    per = (sales.withColumn("last_week", F.lit(last_week).cast("date"))
           .filter("week <= last_week")
           .groupBy("product_id", "last_week")
           .agg(F.min("week").alias("first_week"),
                F.sum(F.when(F.col("week") > F.date_sub("last_week", 7 * history_weeks),
                             F.col("qty"))).alias("recent")))
    weeks = F.least(F.lit(history_weeks),
                    (F.datediff("last_week", "first_week") / 7 + 1).cast("int"))
    live = products.filter(~F.coalesce("deleted", F.lit(False))).select(F.col("id").alias("product_id"))
    rate = per.join(live, "product_id", "left_semi").select(
        "product_id", "last_week", weeks.alias("history_weeks_used"),
        (F.coalesce("recent", F.lit(0.0)) / weeks).alias("forecast_qty"))
    return rate.select("product_id",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("_h"),
                       "forecast_qty", "history_weeks_used", "last_week").select(
        "product_id", F.date_add("last_week", F.col("_h") * 7).alias("week_start"),
        "forecast_qty", "history_weeks_used")


def inventory_valuation(lot_rows: DataFrame) -> DataFrame:
    """Per product: lots with stock left, units left and their value at FIFO cost, from
    the lot remainders of ``fifo.lot_remaining``."""
    left = lot_rows.filter(F.col("remaining") > 0)
    return left.groupBy("product_id").agg(
        F.count("*").alias("open_lots"), F.sum("remaining").alias("units"),
        F.sum("value_usd").alias("value_usd"))


def dead_stock(lots: DataFrame, movements: DataFrame, products: DataFrame, as_of,
               days: int = 90) -> DataFrame:
    """Live products with stock on hand but no sale in the ``days`` before ``as_of``:
    ``(product_id, name, on_hand, last_sale_at)``; ``last_sale_at`` is NULL when the
    product never sold."""
    t = F.lit(as_of).cast("timestamp")
    onhand = stock_on_hand(lots, movements).filter(F.col("on_hand") > 0)
    sales = counted_movements(movements).filter(
        (F.col("type") == "sale") & (F.col("created_at") < t))
    last = sales.groupBy("product_id").agg(F.max("created_at").alias("last_sale_at"))
    live = products.filter(~F.coalesce("deleted", F.lit(False))).select(
        F.col("id").alias("product_id"), "name")
    j = onhand.join(live, "product_id").join(last, "product_id", "left")
    cutoff = t - F.make_interval(days=F.lit(days))
    return (j.filter(F.col("last_sale_at").isNull() | (F.col("last_sale_at") < cutoff))
            .select("product_id", "name", "on_hand", "last_sale_at"))


def stockout_periods(lots: DataFrame, movements: DataFrame) -> DataFrame:
    """Times without stock: ``(product_id, out_from, out_until, lowest)``.

    A product is out from the instant that takes its stock from above 0 to 0 or less until the next
    that takes it above 0 again (NULL: never).  Records of one instant count together.  Both the
    stock and the number of the stockout are running sums in chunks, so a best-seller's history
    is never scanned in one task."""
    instants = (stock_flow(lots, movements).filter(F.col("at").isNotNull())
                .groupBy("product_id", "at").agg(F.coalesce(F.sum(dec4("signed_qty")), F.lit(0)).alias("change")))
    stock = materialize(running_sum(materialize(instants), {"stock": F.col("change")}, ["product_id"],
                                    ["at"], hour_chunk("at")))
    before = F.col("stock") - F.col("change")
    runs_out = (before > 0) & (F.col("stock") <= 0)
    comes_back = (before <= 0) & (F.col("stock") > 0)
    numbered = running_sum(stock, {"_nth": runs_out.cast("int")}, ["product_id"], ["at"], hour_chunk("at"))
    # Stockout n holds all instants up to the next one; sales before any stock have number 0.
    return (numbered.filter("_nth > 0").groupBy("product_id", "_nth")
            .agg(F.min("at").alias("out_from"), F.min(F.when(comes_back, F.col("at"))).alias("out_until"),
                 F.min(F.when(F.col("stock") <= 0, F.col("stock"))).cast("double").alias("lowest"))
            .drop("_nth"))
