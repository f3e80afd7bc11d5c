"""Streams folded into stored tables by ``foreachBatch``.

Every micro-batch publishes a new version of the stored tables under its batch id; a
batch that is re-run after a restart finds its version complete and does nothing, so
restarts neither lose nor repeat rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan import schema
from dukkan.functions.time import now_utc
from dukkan.operators.common import first_per_key
from dukkan.operators.dedup import CHILD_TABLES, collapse_chains, repoint, survivor_map
from dukkan.operators.sync import latest_change
from dukkan.schema import PRODUCT_DEDUP_KEY
from dukkan.session import new_work_dir
from dukkan.sources.store import Store
from dukkan.sources.tables import read_table
from dukkan.streaming.common import (latest_rows, read_stream, run_to_end, table_source,
                                     upsert_batch)


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], schema.table_schema(table))


def _stored(spark: SparkSession, store: Store, table: str) -> DataFrame:
    return store.read(table) if store.has(table) else _empty(spark, table)


def first_arrivals(invoices: DataFrame, now: str | dt.datetime | None = None) -> DataFrame:
    """The invoice of each client key that reached the server first, by the time it was sent and
    then its id, and every invoice without a key.

    An aggregate, so on a stream Spark keeps one row per key for ever and a row that is read late
    can still take the place of another.  Rows carry the time they were stored; it stays
    when the same invoice is sent again."""
    others = [c for c in invoices.columns if c not in ("server_updated_at", "id")]
    first = F.min(F.struct("server_updated_at", "id", *others, "_stored_at"))
    # Invoices without a key are told apart by their id.
    own = F.when(F.col("client_key").isNull(), F.col("id")).alias("_own")
    return (invoices.withColumn("_stored_at", now_utc(now))
            .groupBy(F.col("client_key").alias("_key"), own).agg(first.alias("_first"))
            .select("_key", "_own", "_first.*").drop("server_updated_at")
            .withColumnRenamed("_stored_at", "server_updated_at")
            .select("_key", "_own", *invoices.columns))


def stream_invoices(spark: SparkSession, root: str, source: str | None = None,
                    work_dir: str | None = None, max_files_per_trigger: int | None = None,
                    now: str | dt.datetime | None = None) -> DataFrame:
    """Store each streamed invoice once per client key, however late or often it is resent.

    Which invoice of a key is stored doesn't depend on the order or the batches in which they are
    read (see ``first_arrivals``).  A batch works only on its own keys; nothing stored is read.
    Returns ``(id, client_key, created_at, total_amount)`` of every stored invoice."""
    work_dir = work_dir or new_work_dir(spark, "stream_invoices")
    store, keys = Store(spark, f"{work_dir}/store"), ["_key", "_own"]
    stream = read_stream(spark, source or table_source(root, "invoices"), "invoices",
                         max_files_per_trigger)
    run_to_end(first_arrivals(stream, now),
               lambda batch, number: upsert_batch(store, "invoices", keys, batch, number),
               work_dir, "update")
    stored = latest_rows(store, "invoices", keys)
    return (_empty(spark, "invoices") if stored is None else stored).select(
        "id", "client_key", "created_at", "total_amount")


def stream_sync(spark: SparkSession, root: str, source: str | None = None,
                work_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Initial load, then incremental sync of uploaded stock movements: a movement whose
    id was read before changes nothing; late rows are kept.  Spark remembers the ids, so a batch
    works only on its own rows.  Returns the stored movements."""
    work_dir = work_dir or new_work_dir(spark, "stream_sync")
    store = Store(spark, f"{work_dir}/store")
    stream = read_stream(spark, source or table_source(root, "stock_movements"),
                         "stock_movements", max_files_per_trigger)
    run_to_end(stream.dropDuplicates(["id"]),
               lambda batch, number: store.append(number + 1, "stock_movements", batch), work_dir)
    stored = store.read_all("stock_movements")
    return (_empty(spark, "stock_movements") if stored is None else stored).select(
        "id", "created_at", "product_id", "qty", "type", "invoice_id")


def stream_dedup(spark: SparkSession, root: str, source: str | None = None,
                 work_dir: str | None = None,
                 max_files_per_trigger: int | None = None,
                 children: list[str] | None = None) -> DataFrame:
    """Deduplicate the catalog after every micro-batch of product writes.

    Each batch merges duplicates over the kept catalog plus the batch; only the key groups
    the batch touches are recomputed (a null-safe semi join picks their kept rows).  A product
    written again takes its newest state, unless it was merged into another one, and a
    former survivor can itself be merged when an earlier row arrives late.  The cumulative id map keeps
    chains collapsed (every removed id points to its final survivor).  A catalog version is
    published per batch.  At the end of a run that merged something, the tables under ``root`` that
    refer to products (``children``, by default all exported ones) are repointed through the map
    and published together under ``<work_dir>/children``.  Returns the final id map
    ``(dup_id, keep_id)``."""
    work_dir = work_dir or new_work_dir(spark, "stream_dedup")
    store = Store(spark, f"{work_dir}/store")
    map_schema = "dup_id string, keep_id string"

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.done(version):
            return
        kept = _stored(spark, store, "products")
        old_map = store.read("product_id_map") if store.has("product_id_map") else \
            spark.createDataFrame([], map_schema)
        # The newest state of every written product; merged ones stay merged.
        known = kept.join(batch.select("id"), "id", "left_semi").withColumn("_written", F.lit(0))
        written = batch.withColumn("_written", F.lit(1)).unionByName(known)
        fresh = store.write(version, "_written", first_per_key(
            written, ["id"], [latest_change(written).desc_nulls_last(), F.desc("_written")])
            .join(old_map, F.col("id") == F.col("dup_id"), "left_anti").select(*kept.columns))
        others = kept.join(fresh.select("id"), "id", "left_anti")
        # Only groups the batch touches can change: their kept rows plus the batch.
        touched = fresh.select(*PRODUCT_DEDUP_KEY).distinct()
        affected = others.join(touched, [others[k].eqNullSafe(touched[k])
                                         for k in PRODUCT_DEDUP_KEY], "left_semi")
        step = store.write(version, "_step_map", survivor_map(affected.unionByName(fresh)))
        id_map = collapse_chains(old_map, step)
        catalog = others.unionByName(fresh)
        survivors = catalog.join(step, catalog["id"] == step["dup_id"], "left_anti")
        store.write(version, "products", survivors)
        store.write(version, "product_id_map", id_map)
        store.commit(version, ["products", "product_id_map"])

    run_to_end(read_stream(spark, source or table_source(root, "products"), "products",
                           max_files_per_trigger), sink, work_dir)
    last = store.latest()
    if last is None:
        return spark.createDataFrame([], map_schema)
    id_map = store.read("product_id_map")
    repointed = Store(spark, f"{work_dir}/children")
    if not repointed.done(last):
        names = CHILD_TABLES if children is None else children
        repointed.publish(repoint({n: read_table(spark, root, n) for n in names}, id_map), last)
    return id_map
