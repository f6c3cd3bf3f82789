"""Session settings and the shared working folder of a job.

Jobs write tables, checkpoints and scratch copies under the folder named by
``spark.checkpoint.dir``, which on a cluster is shared storage that every
executor and a restarted driver can reach. When a session names no such
folder, the session's warehouse folder is used and registered as the
checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Every time computation and partition date is in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join
    # partitions, switch to broadcast when a side proves small at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rewriting one day of production replaces only that day's partitions.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Shuffle partitions are coalesced or split toward this size at run time,
    # so one setting serves a one-day load and a multi-year backfill; set
    # spark.sql.shuffle.partitions high (e.g. 4 x total cores) and let
    # adaptive execution merge.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits: wide raw features with long descriptions.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Stream dedup state covers the whole history (no watermark drops late
    # files), so it lives in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "alertlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (date literals and ``to_date`` rely on it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from the warehouse
    folder when the session names none."""
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a SparkContext (Spark Connect)
        sc = None
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        if warehouse.startswith("file:"):
            warehouse = warehouse[len("file:"):]
        root = os.path.join(warehouse, "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "alertlake", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise ``df`` to the shared checkpoint folder and return a plan
    that reads it back, so iterative jobs keep short lineages and survive lost
    executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
