"""Integrity report and validated loading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan import schema
from dukkan.operators.integrity import integrity_report as report_op
from dukkan.operators.integrity import quarantine_rule
from dukkan.session import new_work_dir
from dukkan.sources.store import Store
from dukkan.sources.tables import evolve_schema, read_table, table_path


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of required columns, allowed values, unique keys and foreign keys
    across the store's tables."""
    tables = {n: read_table(spark, root, n) for n in schema.STORE_TABLES}
    return report_op(tables)


class LoadRefused(RuntimeError):
    """A table could not be read; nothing was published."""


def validate_and_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Read every table with its declared schema, quarantine rows that break a required
    column or allowed-value rule, collapse identical repeats and load the rest.

    Loaded tables and quarantined rows (with the rule they broke) are written into one new
    store version, published only when every table was read and written.  Returns one row
    per table: rows read, distinct rows, distinct rows quarantined and rows loaded."""
    tables = {}
    for name in schema.STORE_TABLES:
        try:
            # Only the columns that the files have: absent ones get their defaults.
            found = set(spark.read.parquet(table_path(root, name)).columns)
            df = read_table(spark, root, name)
            tables[name] = evolve_schema(df.select(*[c for c in df.columns if c in found]), name)
        except Exception as err:
            raise LoadRefused(f"cannot read {name}: {err}") from err
    store = Store(spark, store_root or new_work_dir(spark, "validate_and_load"))
    version = store.begin()
    stats = []
    written = []
    for name, df in tables.items():
        distinct = df.distinct().withColumn("_rule", quarantine_rule(name, df.columns))
        staged = store.write(version, f"_staged_{name}", distinct)
        bad = staged.filter(F.col("_rule").isNotNull())
        store.write(version, f"quarantine_{name}", bad.withColumnRenamed("_rule", "rule"))
        store.write(version, name, staged.filter(F.col("_rule").isNull()).drop("_rule"))
        written += [f"quarantine_{name}", name]
        counts = staged.agg(F.count("*").alias("d"), F.count("_rule").alias("q")).withColumn(
            "table_name", F.lit(name))
        read = df.agg(F.count("*").alias("rows_read")).withColumn("table_name", F.lit(name))
        stats.append(counts.join(read, "table_name"))
    store.commit(version, written)
    out = reduce(DataFrame.unionByName, stats)
    return out.select("table_name", "rows_read", F.col("d").alias("rows_distinct"),
                      F.col("q").alias("rows_quarantined"),
                      (F.col("d") - F.col("q")).alias("rows_loaded"))


class IntegrityViolations(RuntimeError):
    """Publishing was refused because the tables break integrity rules."""

    def __init__(self, violations: int):
        super().__init__(f"{violations} integrity violations; nothing was published")
        self.violations = violations


def publish_if_clean(store: Store, tables: dict[str, DataFrame]) -> int:
    """Publish ``tables`` as a new store version only if the integrity report over them
    is empty; otherwise raise ``IntegrityViolations`` and publish nothing."""
    found = report_op(tables).limit(1).count()
    if found:
        raise IntegrityViolations(report_op(tables).count())
    return store.publish(tables)
