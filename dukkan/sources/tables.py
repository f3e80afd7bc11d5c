"""Typed table reads.

Every table is read with its declared schema, never an inferred one, so a file that lacks a
newer column still loads (the column reads as NULL) and filters and column pruning reach
the Parquet scan.  Exports in CSV or JSON load the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan import schema
from dukkan.functions.time import new_id, now_utc


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under a dataset root."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


#: Text exports write timestamps with microseconds and an offset.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               multiline: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    Parquet is the native format; JSON-lines and CSV exports (header row, RFC 4180
    quoting) load the same way.  ``multiline`` is needed only for CSV text fields with
    line breaks, and makes each file one task.  Also pins the session time zone to UTC,
    since days and months are UTC everywhere.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read.schema(schema.table_schema(name)).format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"').option(
            "multiLine", str(multiline).lower())
    return reader.load(table_path(root, name, fmt))


def write_export(df: DataFrame, root: str, name: str, fmt: str) -> None:
    """Write a table as a JSON-lines or CSV export that ``read_table`` reads back
    unchanged."""
    writer = df.write.format(fmt).option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer.save(table_path(root, name, fmt))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables; the result maps table name to DataFrame."""
    return {n: read_table(spark, root, n) for n in names}


def _default(table: str, column: str, now: Column) -> Column | None:
    rule = schema.DEFAULTS[table].get(column)
    if rule is None:
        return None
    if rule == "now":
        return now
    if rule == "uuid":
        return new_id()
    return F.lit(rule)


def evolve_schema(df: DataFrame, table: str, now: str | dt.datetime | None = None) -> DataFrame:
    """Bring rows written under an older schema up to the declared one.

    Columns missing from ``df`` are added, filled with their default or NULL; present
    columns are cast to their declared type and put in declared order.  Applying it twice
    changes nothing.
    """
    target = schema.table_schema(table)
    present = set(df.columns)
    stamp = now_utc(now)
    cols = []
    for field in target.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = _default(table, field.name, stamp)
            value = value if value is not None else F.lit(None)
            cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def apply_defaults(rows: DataFrame, table: str, now: str | dt.datetime | None = None) -> DataFrame:
    """Fill omitted columns of incoming rows with their defaults.

    Only columns absent from ``rows`` are defaulted; a column that is present keeps its
    values, so an explicit NULL stays NULL.
    """
    return evolve_schema(rows, table, now)
