"""Synchronizing copies of a table: upserts, replica merges and device uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.operators.common import first_per_key, is_true


def upsert(target: DataFrame, rows: DataFrame, keys: list[str],
           update_cols: list[str] | None = None) -> DataFrame:
    """Insert rows with new keys; for existing keys overwrite only ``update_cols`` (all
    non-key columns by default).  A NULL in an incoming row is a value, not "no change".
    ``rows`` must have unique keys."""
    cols = target.columns
    update = set(update_cols if update_cols is not None else [c for c in cols if c not in keys])
    src = rows.select(*[F.col(c).alias(f"_n_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(src[f"_n_{k}"])
        cond = c if cond is None else cond & c
    j = target.withColumn("_old", F.lit(True)).join(src, cond, "full")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c))
        elif c in update:
            out.append(F.when(F.col("_hit").isNotNull(), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.col("_old").isNotNull(), F.col(c)).otherwise(F.col(f"_n_{c}")).alias(c))
    return j.select(*out)


def latest_change(df: DataFrame) -> F.Column:
    """When a row last changed: ``updated_at``, else ``created_at``."""
    if "updated_at" in df.columns:
        return F.coalesce(F.col("updated_at"), F.col("created_at"))
    return F.col("created_at")


def merge_replicas(local: DataFrame, remote: DataFrame, key: str = "id") -> DataFrame:
    """Reconcile a device copy with the cloud copy: per key the latest change wins and the
    cloud wins ties.  Tables without ``updated_at`` take the device row.  Adds ``origin``
    (``local`` or ``remote``)."""
    has_time = "updated_at" in local.columns
    both = (local.withColumn("origin", F.lit("local")).withColumn("_pref", F.lit(1 if has_time else 0))
            .unionByName(remote.withColumn("origin", F.lit("remote"))
                         .withColumn("_pref", F.lit(0 if has_time else 1))))
    order = [latest_change(both).desc_nulls_last(), F.col("_pref").asc()] if has_time else [
        F.col("_pref").asc()]
    return first_per_key(both, [key], order).drop("_pref")


def pending_changes(device_rows: DataFrame) -> DataFrame:
    """Device rows to upload next: dirty ones and ones the server does not know yet."""
    return device_rows.filter(is_true("dirty") | F.col("remote_id").isNull())


def resolve_remote_ids(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Translate a device integer reference ``column`` of ``child`` to the parent's server
    id using the parent's device copy ``(id, remote_id)``; adds ``<column>_remote`` and
    ``resolved`` (false while the parent is not synced yet)."""
    p = parent.select(F.col("id").alias("_local"), F.col("remote_id").alias(f"{column}_remote"))
    j = child.join(p, child[column] == p["_local"], "left").drop("_local")
    return j.withColumn("resolved", F.col(f"{column}_remote").isNotNull() | F.col(column).isNull())
