"""Integrity checks driven by the declared schema.

Every check returns violation rows ``(table_name, rule, column_name, row_key)`` instead of
failing, so one pass reports everything, and writers refuse to publish while any exist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan import schema

_VIOLATION = "table_name string, rule string, column_name string, row_key string"


def _rows(df: DataFrame, table: str, rule: str, column: str, key: F.Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"), key.cast("string").alias("row_key"))


def check_not_null(df: DataFrame, table: str) -> DataFrame:
    """NULLs in required columns, in one scan: each row yields the names of its NULL
    required columns, which are then exploded."""
    required = [c for c in schema.REQUIRED[table] if c in df.columns]
    key = schema.key_column(table)
    if not required:
        return _rows(df.limit(0), table, "not_null", "", F.lit(None))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    exploded = df.select(F.col(key).alias("_key"), F.explode(missing).alias("_col"))
    return exploded.select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
                           F.col("_col").alias("column_name"),
                           F.col("_key").cast("string").alias("row_key"))


def check_domains(df: DataFrame, table: str) -> DataFrame:
    """Values outside a column's allowed list (exact match; NULLs are not_null's job)."""
    key = schema.key_column(table)
    parts = [_rows(df.filter(F.col(c).isNotNull() & ~F.col(c).isin(*values)), table, "domain", c,
                   F.col(key))
             for (t, c), values in schema.DOMAINS.items() if t == table and c in df.columns]
    return reduce(DataFrame.unionByName, parts) if parts else _rows(
        df.limit(0), table, "domain", "", F.lit(None))


def check_row_rules(df: DataFrame, table: str) -> DataFrame:
    """Required-column and allowed-value violations together, in one scan: each row
    yields an array of the rules it breaks, which is then exploded."""
    key = schema.key_column(table)
    checks = [(F.col(c).isNull(), "not_null", c) for c in schema.REQUIRED[table]
              if c in df.columns]
    checks += [(F.col(c).isNotNull() & ~F.col(c).isin(*values), "domain", c)
               for (t, c), values in schema.DOMAINS.items() if t == table and c in df.columns]
    if not checks:
        return df.sparkSession.createDataFrame([], _VIOLATION)
    broken = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
        for cond, rule, c in checks]))
    return (df.select(F.col(key).cast("string").alias("row_key"), F.explode(broken).alias("_v"))
            .select(F.lit(table).alias("table_name"), "_v.rule", "_v.column_name", "row_key"))


def check_unique(df: DataFrame, table: str) -> DataFrame:
    """Repeated values of the key column and the other unique columns; NULLs exempt,
    soft-deleted rows count.  The counts are aggregated map-side."""
    cols = [schema.key_column(table), *schema.EXTRA_UNIQUE.get(table, [])]
    parts = []
    for c in cols:
        if c not in df.columns:
            continue
        dup = df.filter(F.col(c).isNotNull()).groupBy(c).count().filter(F.col("count") > 1)
        parts.append(_rows(dup, table, "unique", c, F.col(c)))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: dict[str, DataFrame],
                       keys: list[tuple[str, str, str]] = schema.FOREIGN_KEYS) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row (soft-deleted parents
    count as present).  Each check is a left anti join on the reference."""
    parts = []
    for child, column, parent in keys:
        if child not in tables or parent not in tables:
            continue
        c = tables[child]
        p = tables[parent].select(F.col(schema.key_column(parent)).alias("_pk"))
        orphans = c.filter(F.col(column).isNotNull()).join(p, F.col(column) == p["_pk"],
                                                           "left_anti")
        parts.append(_rows(orphans, child, "foreign_key", column,
                           F.col(schema.key_column(child))))
    if not parts:
        any_table = next(iter(tables.values()))
        return any_table.sparkSession.createDataFrame([], _VIOLATION)
    return reduce(DataFrame.unionByName, parts)


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of required columns, allowed values, unique keys and foreign keys
    across ``tables``, one row per distinct (table, rule, column, key)."""
    parts = []
    for name, df in tables.items():
        parts += [check_row_rules(df, name), check_unique(df, name)]
    parts.append(check_foreign_keys(tables))
    return reduce(DataFrame.unionByName, parts).distinct()


def quarantine_rule(table: str, columns: list[str]) -> F.Column:
    """The first rule a row breaks (``not_null:<col>`` or ``domain:<col>``), else NULL."""
    checks = []
    for c in schema.REQUIRED[table]:
        if c in columns:
            checks.append((F.col(c).isNull(), f"not_null:{c}"))
    for (t, c), values in schema.DOMAINS.items():
        if t == table and c in columns:
            checks.append((F.col(c).isNotNull() & ~F.col(c).isin(*values), f"domain:{c}"))
    rule = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    return rule
