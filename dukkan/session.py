"""Spark session settings and the shared work folder.

Jobs that write take their folder from ``spark.checkpoint.dir``, the shared folder a
cluster names for checkpoints, so that every executor sees the same files and lost
executors can be recovered from them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session time, adaptive execution (runtime broadcast of
#: small join sides after measuring them, skew-join splitting, partition coalescing) and
#: ANSI arithmetic.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the DataFrames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams keep per-key state for ever (no watermark), so state lives in RocksDB on
    # local disk with changelog checkpoints, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "dukkan",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """Create or reuse a session with the engine's settings.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds roughly
    128-256 MB of the largest fact table; adaptive execution coalesces smaller ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        spark.conf.set(key, settings[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh folder is made under the system
    temporary folder and registered as the checkpoint folder.  On a cluster an unset folder
    is an error: a machine-local folder would not survive the loss of that machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_work_dir(spark: SparkSession, job: str) -> str:
    """Path of a new, unique folder for one run of ``job`` inside the shared folder; Spark
    makes the folder when it first writes there."""
    root = shared_dir(spark)
    return f"{root}/dukkan/{job}/{uuid.uuid4().hex}"
