"""Shared fixtures: one local Spark session, the test tables and DuckDB views over them.

The folder holding the sf0.001, sf0.01 and sf0.1 tables (and the ``odd`` copy with
NULLs, repeated rows and repeated keys) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["products", "product_variants", "product_mix_links", "customers", "offers", "purchase_items", "invoices",
          "invoice_items", "stock_movements", "cash_ledger", "debts", "debt_payments",
          "currency_rates"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    builder = (SparkSession.builder.master("local[*]")
               .appName("dukkan-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture
def scratch():
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-")


_DUCK = {}


def duck(dataset: str):
    """A DuckDB connection with one view per table of ``dataset`` (sf0.01, odd, ...)."""
    import duckdb
    if dataset not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            path = os.path.join(data_dir(dataset), f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[dataset] = con
    return _DUCK[dataset]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.3f}"))
        else:
            out.append((2, str(v)))
    return out


def assert_rows_equal(got, want, rel=1e-9, abs_tol=1e-6):
    """Compare two row lists as multisets, floats within a tolerance."""
    got = sorted([tuple(_norm(v) for v in r) for r in got], key=_sort_key)
    want = sorted([tuple(_norm(v) for v in r) for r in want], key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
