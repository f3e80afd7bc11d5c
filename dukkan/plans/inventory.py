"""Stock, purchase and first-in-first-out costing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan.operators import fifo
from dukkan.operators import inventory as inv_ops
from dukkan.sources.tables import read_table


def stock_flow(spark: SparkSession, root: str) -> DataFrame:
    """One signed history of quantities bought, sold and returned."""
    return inv_ops.stock_flow(read_table(spark, root, "purchase_items"),
                              read_table(spark, root, "stock_movements"))


def stock_on_hand(spark: SparkSession, root: str) -> DataFrame:
    """Per product: purchased minus sold plus returned."""
    return inv_ops.stock_on_hand(read_table(spark, root, "purchase_items"),
                                 read_table(spark, root, "stock_movements"))


def returns_report(spark: SparkSession, root: str) -> DataFrame:
    """Per product: units sold and returned, returned share, returns without invoice."""
    return inv_ops.returns_report(read_table(spark, root, "stock_movements"))


def stockout_forecast(spark: SparkSession, root: str,
                      window_start: str = "2025-12-04T00:00:00Z",
                      window_end: str = "2026-01-01T00:00:00Z", days: int = 28) -> DataFrame:
    """Days of stock left per product at its net daily sales over the last ``days``."""
    return inv_ops.stockout_forecast(read_table(spark, root, "purchase_items"),
                                     read_table(spark, root, "stock_movements"),
                                     window_start, window_end, days)


def purchase_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total cost, lot count and time span of each purchase."""
    return inv_ops.purchase_totals(read_table(spark, root, "purchase_items"))


def purchase_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product's lots in order, with cost and stored remainder."""
    return inv_ops.purchase_history(read_table(spark, root, "purchase_items"))


def trace_movements(spark: SparkSession, root: str) -> DataFrame:
    """Each stock movement with the invoice behind it, flagging missing invoices."""
    return inv_ops.trace_movements(read_table(spark, root, "stock_movements"),
                                   read_table(spark, root, "invoices"))


def low_stock(spark: SparkSession, root: str) -> DataFrame:
    """Live products at or below their minimum quantity."""
    return inv_ops.low_stock(read_table(spark, root, "products"),
                             read_table(spark, root, "product_variants"))


def fifo_allocate(spark: SparkSession, root: str) -> DataFrame:
    """Each sale line split across the oldest lots of its product and size."""
    return fifo.fifo_allocate(read_table(spark, root, "purchase_items"),
                              read_table(spark, root, "invoice_items"))


def lot_remaining(spark: SparkSession, root: str) -> DataFrame:
    """Unsold quantity of every lot after FIFO allocation, and its value at cost."""
    lots = read_table(spark, root, "purchase_items")
    pieces = fifo.fifo_pieces(lots, read_table(spark, root, "invoice_items"))
    return fifo.lot_remaining(lots, pieces).drop("remaining_qty")


def fifo_margin(spark: SparkSession, root: str) -> DataFrame:
    """Per product: USD revenue, FIFO cost, margin and uncosted quantity."""
    items = read_table(spark, root, "invoice_items")
    pieces = fifo.fifo_pieces(read_table(spark, root, "purchase_items"), items)
    return fifo.fifo_margin(pieces, items, read_table(spark, root, "invoices"))


def reconcile_lot_remaining(spark: SparkSession, root: str, tolerance: float = 0.0001) -> DataFrame:
    """Lots whose stored remaining quantity disagrees with the FIFO remainder."""
    lots = read_table(spark, root, "purchase_items")
    pieces = fifo.fifo_pieces(lots, read_table(spark, root, "invoice_items"))
    rem = fifo.lot_remaining(lots, pieces).filter(F.col("remaining_qty").isNotNull())
    diff = F.col("remaining_qty") - F.col("remaining")
    return (rem.filter(F.abs(diff) > tolerance)
            .select("lot_id", "product_id", F.col("remaining_qty").alias("stored"),
                    F.col("remaining").alias("computed"), diff.alias("diff")))


def demand_forecast(spark: SparkSession, root: str, horizon_weeks: int = 4,
                    history_weeks: int = 8) -> DataFrame:
    """Weekly quantity sold per live product for the coming weeks, from the average of
    its recent weeks, to plan purchases before stock runs low."""
    return inv_ops.demand_forecast(read_table(spark, root, "stock_movements"),
                                   read_table(spark, root, "products"), horizon_weeks,
                                   history_weeks)


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Per product: lots with stock left, units left and their value at FIFO cost."""
    lots = read_table(spark, root, "purchase_items")
    pieces = fifo.fifo_pieces(lots, read_table(spark, root, "invoice_items"))
    return inv_ops.inventory_valuation(fifo.lot_remaining(lots, pieces))


def dead_stock(spark: SparkSession, root: str, as_of: str = "2026-01-01T00:00:00Z",
               days: int = 90) -> DataFrame:
    """Live products with stock on hand and no sale in the last ``days`` before ``as_of``."""
    return inv_ops.dead_stock(read_table(spark, root, "purchase_items"),
                              read_table(spark, root, "stock_movements"),
                              read_table(spark, root, "products"), as_of, days)


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each product was out of stock, and how far its stock fell below 0."""
    return inv_ops.stockout_periods(read_table(spark, root, "purchase_items"),
                                    read_table(spark, root, "stock_movements"))
