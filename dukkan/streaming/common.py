"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan import schema
from dukkan.operators.common import first_per_key
from dukkan.sources.store import Store


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``table`` rows from ``source``: a folder of upload files, or a single file
    (read as its folder filtered to that file name)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.readStream.schema(schema.table_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.isFile(path):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def table_source(root: str, table: str) -> str:
    """The upload location of ``table`` under a dataset root."""
    return f"{root.rstrip('/')}/{table}.parquet"


def run_to_end(rows: DataFrame, sink: Callable[[DataFrame, int], None], work_dir: str,
               mode: str = "append") -> None:
    """Give every micro-batch of ``rows`` and its number to ``sink``, until all uploads are read."""
    query = (rows.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_key(rows, keys, [F.col("_batch").desc()])


def upsert_batch(store: Store, table: str, keys: list[str], updates: DataFrame,
                 batch_id: int) -> None:
    """Record the updated rows of a micro-batch as version ``batch_id + 1``: a piece tagged with
    the batch, so a batch writes only the keys it changed.  A re-run batch finds its version
    complete and does nothing."""
    store.append(batch_id + 1, table, updates.withColumn("_batch", F.lit(batch_id).cast("bigint")),
                 lambda rows: _latest(rows, keys))


def latest_rows(store: Store, table: str, keys: list[str]) -> DataFrame | None:
    """The current rows of a table kept by ``upsert_batch``: per key, the row of the latest
    batch.  None when nothing has been written yet."""
    rows = store.read_all(table)
    return None if rows is None else _latest(rows, keys).drop("_batch")
