"""Invoice and sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dukkan.operators import invoices as inv_ops
from dukkan.operators import sales as sales_ops
from dukkan.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct line of an existing invoice with its invoice's currency and time and
    the product name saved at sale time (else the catalog's current name)."""
    invoices, items, products = _t(spark, root, "invoices", "invoice_items", "products")
    return inv_ops.invoice_lines(invoices, items, products)


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice's exact line total, line count and gap from its stored total."""
    invoices, items = _t(spark, root, "invoices", "invoice_items")
    return inv_ops.invoice_totals(invoices, items)


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily accepted live invoices, quantity sold and USD revenue."""
    invoices, items = _t(spark, root, "invoices", "invoice_items")
    return sales_ops.sales_report(invoices, items)


def monthly_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly quantity, line count and USD revenue per product."""
    invoices, items = _t(spark, root, "invoices", "invoice_items")
    return sales_ops.monthly_product_sales(invoices, items)


def top_products_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each month's ``n`` products with the highest USD revenue."""
    invoices, items = _t(spark, root, "invoices", "invoice_items")
    return sales_ops.top_products_by_revenue(sales_ops.monthly_product_sales(invoices, items), n)


def convert_currency(spark: SparkSession, root: str, target: str = "EUR") -> DataFrame:
    """Accepted live invoice totals restated in a display currency at current rates."""
    invoices, rates = _t(spark, root, "invoices", "currency_rates")
    return sales_ops.convert_currency(invoices, rates, target)


def customer_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's live invoices, one row of NULLs for a customer without any."""
    customers, invoices = _t(spark, root, "customers", "invoices")
    return inv_ops.customer_invoices(customers, invoices)


def customer_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: invoices, USD spend, first and last purchase and USD cash received."""
    customers, invoices, items, ledger = _t(spark, root, "customers", "invoices",
                                            "invoice_items", "cash_ledger")
    return sales_ops.customer_statement(customers, invoices, items, ledger)


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of sale: invoices, late arrivals (over 24 hours) and the longest delay."""
    (invoices,) = _t(spark, root, "invoices")
    return sales_ops.late_arrivals_report(invoices)


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per month: invoices with a customer and the estimated number of distinct buyers."""
    (invoices,) = _t(spark, root, "invoices")
    return sales_ops.approx_distinct_customers(invoices)


def invoice_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per month: approximate median, 90th and 99th percentile of invoice value in USD."""
    (invoices,) = _t(spark, root, "invoices")
    return sales_ops.invoice_value_quantiles(invoices)


def invoice_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The JSON snapshot of each edited invoice's current header and lines."""
    invoices, items = _t(spark, root, "invoices", "invoice_items")
    return inv_ops.invoice_snapshot(invoices, items)


def changes_since(spark: SparkSession, root: str,
                  cursor: str = "2025-10-01T00:00:00Z") -> DataFrame:
    """Invoices changed at or after a sync cursor, soft deletes and replays included."""
    (invoices,) = _t(spark, root, "invoices")
    return inv_ops.changes_since(invoices, "server_updated_at", cursor).select(
        "id", "client_key", "server_updated_at", "deleted")


def abc_classification(spark: SparkSession, root: str) -> DataFrame:
    """Products in classes A, B and C by their share of total USD revenue."""
    invoices, items = _t(spark, root, "invoices", "invoice_items")
    return sales_ops.abc_classification(sales_ops.monthly_product_sales(invoices, items))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products sold together, with their lift, for offers and shelf placement."""
    return sales_ops.bought_together(*_t(spark, root, "invoices", "invoice_items"))


def invoice_edit_diff(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the lines of each edited invoice."""
    return inv_ops.edit_diff(*_t(spark, root, "invoices", "invoice_items"))


def reconcile_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose stock movements or cash entries are missing, doubled or different."""
    return inv_ops.reconcile_invoices(*_t(spark, root, "invoices", "invoice_items",
                                          "stock_movements", "cash_ledger"))


def profit_and_loss(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profit and loss in USD."""
    return sales_ops.profit_and_loss(*_t(spark, root, "invoices", "invoice_items", "stock_movements",
                                         "purchase_items", "cash_ledger"))


def repeated_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales stored more than once because they were sent again under another key or none."""
    return inv_ops.repeated_sales(*_t(spark, root, "invoices", "invoice_items"))


def sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales when the month closed, and what late, edited and deleted invoices changed."""
    return inv_ops.sales_restatement(read_table(spark, root, "invoices"))
