"""Streaming jobs run over the uploads under a dataset root until every upload is
processed.  Each run takes a new folder under the shared checkpoint folder for its
checkpoint and stored tables."""

from dukkan.streaming.aggregates import (stream_daily_cash, stream_low_stock, stream_rates,
                                         stream_sales_by_product)
from dukkan.streaming.stores import stream_dedup, stream_invoices, stream_sync

__all__ = ["stream_daily_cash", "stream_low_stock", "stream_rates", "stream_sales_by_product",
           "stream_dedup", "stream_invoices", "stream_sync"]
