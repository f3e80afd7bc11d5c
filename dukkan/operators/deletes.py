"""Deletes that follow the schema's rules.

Hard deletes cascade to dependent rows and clear optional references, as declared in
``schema.DELETE_RULES``; soft deletes only flag rows.  Invoices whose customer reference
is cleared are restamped, because any change to an invoice restamps its server time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan import schema
from dukkan.functions.time import now_utc


def stamp_server_time(rows: DataFrame, now, changed: F.Column | None = None) -> DataFrame:
    """Set ``server_updated_at`` to ``now`` on the changed rows (all rows by default),
    whatever time the client sent."""
    stamp = now_utc(now)
    value = stamp if changed is None else F.when(changed, stamp).otherwise(F.col("server_updated_at"))
    return rows.withColumn("server_updated_at", value)


def delete_set_null(child: DataFrame, column: str, deleted_keys: DataFrame) -> DataFrame:
    """Clear ``column`` where it points at a deleted parent key (``deleted_keys`` holds
    one column ``key``).  Adds ``_cleared`` for the caller; other rows are unchanged."""
    k = deleted_keys.select(F.col("key").alias("_gone")).distinct()
    j = child.join(k, child[column] == k["_gone"], "left")
    cleared = F.col("_gone").isNotNull()
    return j.withColumn(column, F.when(cleared, F.lit(None).cast(child.schema[column].dataType))
                        .otherwise(F.col(column))).withColumn(
        "_cleared", F.coalesce(F.col("_cleared"), F.lit(False)) | cleared
        if "_cleared" in child.columns else cleared).drop("_gone")


def delete_cascade(db: dict[str, DataFrame], table: str, keys: DataFrame, now=None,
                   rules=schema.DELETE_RULES) -> dict[str, DataFrame]:
    """Delete the rows of ``table`` whose key is in ``keys`` (one column ``key``) and apply
    the delete rules transitively: cascading children are deleted (parents first) and
    optional references to any deleted row are cleared.  Returns the changed tables;
    tables not in ``db`` are skipped.  Invoices that lose their customer are restamped."""
    deleted: dict[str, DataFrame] = {}
    pending = [(table, keys.select(F.col("key")).distinct())]
    out = dict(db)
    while pending:
        name, gone = pending.pop(0)
        pk = schema.key_column(name)
        current = out[name]
        removed = current.join(gone, current[pk] == gone["key"], "left_semi")
        out[name] = current.join(gone, current[pk] == gone["key"], "left_anti")
        removed_keys = removed.select(F.col(pk).alias("key"))
        deleted[name] = removed_keys if name not in deleted else deleted[name].unionByName(removed_keys)
        for child, column, parent, action in rules:
            if parent != name or child not in out:
                continue
            if action == "cascade":
                c = out[child]
                ck = schema.key_column(child)
                hit = c.join(removed_keys, c[column] == removed_keys["key"], "left_semi").select(
                    F.col(ck).alias("key"))
                pending.append((child, hit))
            else:
                changed = delete_set_null(out[child], column, removed_keys)
                if child == "invoices":
                    changed = stamp_server_time(changed, now, F.col("_cleared"))
                out[child] = changed.drop("_cleared")
    return out


def soft_delete(df: DataFrame, ids: DataFrame, now, key: str = "id") -> DataFrame:
    """Flag the rows whose key is in ``ids`` (column ``id``) deleted, with ``deleted_at``
    where the table has it; nothing cascades."""
    req = ids.select(F.col("id").alias("_req")).distinct()
    j = df.join(req, df[key] == req["_req"], "left")
    hit = F.col("_req").isNotNull()
    out = j.withColumn("deleted", F.when(hit, F.lit(True)).otherwise(F.col("deleted")))
    if "deleted_at" in df.columns:
        out = out.withColumn("deleted_at", F.when(hit, now_utc(now)).otherwise(F.col("deleted_at")))
    return out.select(*df.columns)
