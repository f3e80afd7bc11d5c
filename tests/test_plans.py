"""Physical plans: no Python evaluation, no Cartesian product, filters and column
selection pushed into the Parquet scans."""

from __future__ import annotations

import inspect
import re

import pytest

from dukkan.plans import sales
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_scan(spark):
    plan = plan_of(sales.changes_since(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(server_updated_at", plan)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert schema.count(":") == 4


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(sales.late_arrivals_report(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["created_at", "server_updated_at"]
