"""A loaded warehouse built from a folder of raw feature tables.

``loaded_warehouse`` runs the backfill over every landing day of
``alert_features`` and the zone load over ``zone_features`` into a folder
under the shared checkpoint folder, and returns its table locations. The
result is remembered per session and per raw-table snapshot (path, size and
modification time), so the questions asked of one history share one load,
the way reports share a warehouse.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.plans.loads import backfill, load_zones
from alertlake.plans.tables import TableLocations, path_exists, read_production, read_zone_lookup
from alertlake.session import run_folder, use_utc

_LOCK = threading.Lock()
_LOADED: dict[tuple, TableLocations] = {}


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _snapshot(spark: SparkSession, data_dir: str) -> tuple:
    """What the tables consist of now: every file's path, length and time, as
    the file system of the path lists them."""
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    parts = []
    for name in ("alert_features", "zone_features"):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            parts.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return (spark.sparkContext.applicationId, data_dir, tuple(sorted(parts)))


def load_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> TableLocations:
    """Load every landing day of ``alert_features`` and the ``zone_features``
    snapshot into a fresh warehouse folder."""
    use_utc(spark)
    tables = TableLocations.under(root or run_folder(spark, "warehouse"))
    raw = read_table(spark, data_dir, "alert_features")
    first, last = raw.agg(F.min("batch_date"), F.max("batch_date")).first()
    if first is not None:
        backfill(spark, raw, first, last, tables)
    else:
        from alertlake.plans.tables import ensure_tables

        ensure_tables(spark, tables)
    load_zones(spark, read_table(spark, data_dir, "zone_features"), tables, allow_empty=True)
    return tables


def loaded_warehouse(spark: SparkSession, data_dir: str) -> TableLocations:
    """The warehouse loaded from ``data_dir``, loading it on first use."""
    key = _snapshot(spark, data_dir)
    with _LOCK:
        tables = _LOADED.get(key)
        if tables is None or not path_exists(spark, tables.production):
            tables = load_warehouse(spark, data_dir)
            _LOADED[key] = tables
        return tables


def production(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production fact table loaded from ``data_dir``."""
    use_utc(spark)
    return read_production(spark, loaded_warehouse(spark, data_dir))


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup loaded from ``data_dir``."""
    use_utc(spark)
    return read_zone_lookup(spark, loaded_warehouse(spark, data_dir))
