"""Warehouse tables as Parquet folders on shared storage.

Layout under a warehouse root::

    staging/weather_alerts      latest transformed batch, overwritten per run
    staging/new_alerts          rows of the latest batch that production lacked
    production/weather_alerts   fact table, append-only, partitioned by effective_date
    production/zone_lookup      zone dimension, replaced by each zone load
    production/load_log         one row per loaded landing day
    production/id_deliveries    the delivery, such as a landing day, that each production id belongs to
    raw/alerts                  landed raw features, JSON lines per batch_date
    raw/quarantine              API responses that could not be loaded, with the reason
    raw/zones                   landed zone records of the latest snapshot, JSON lines
    raw/zone_quarantine         zone responses that could not be loaded, with the reason
    production/zone_summaries   sketches of each zone's alerts per day of effective
    production/alert_states     state of each alert per landing day
    production/alert_history    states of each alert with the days they held
    production/alert_episodes   the weather episode that each alert belongs to
    production/zone_history     names and states of zones with the times they held
    production/packed_files     production's files as the last compaction left them
    production/replaced_rows    rows that a correction took out or overwrote, with the issue
    staging/correction          rows and days of a correction on its way

Parquet has no transactions, so a single writer per table is assumed. Appends
and overwrites go through Spark's file commit protocol; what an append leaves
unfinished if it fails during its commit, the next run of its day completes
(``plans.appends``).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake.schemas import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    PARTITION_COLUMN,
    PRODUCTION_COLUMNS,
    PRODUCTION_SCHEMA,
    ZONE_LOOKUP_SCHEMA,
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_date", T.DateType()),
        T.StructField("features", T.LongType()),
        T.StructField("staged_rows", T.LongType()),
        T.StructField("appended_rows", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ID_DELIVERIES_SCHEMA = "id string, delivery string"

# Of production's files: alert texts are long, and take little more than half the space that they do by default.
COMPRESSION = "zstd"

# In place of a delivery: the id's rows are complete. Sorts before all others.
SETTLED = ""


@dataclass(frozen=True)
class TableLocations:
    """Where the staging and production tables live."""

    staging: str
    staged_new: str
    production: str
    zone_lookup: str
    load_log: str
    id_deliveries: str
    zone_summaries: str
    raw_alerts: str
    quarantine: str
    raw_zones: str
    zone_quarantine: str
    alert_states: str
    alert_history: str
    alert_episodes: str
    zone_history: str
    packed_files: str
    replaced_rows: str
    correction: str

    @classmethod
    def under(cls, root: str) -> "TableLocations":
        root = root.rstrip("/")
        return cls(
            staging=f"{root}/staging/weather_alerts",
            staged_new=f"{root}/staging/new_alerts",
            production=f"{root}/production/weather_alerts",
            zone_lookup=f"{root}/production/zone_lookup",
            load_log=f"{root}/production/load_log",
            id_deliveries=f"{root}/production/id_deliveries",
            zone_summaries=f"{root}/production/zone_summaries",
            raw_alerts=f"{root}/raw/alerts",
            quarantine=f"{root}/raw/quarantine",
            raw_zones=f"{root}/raw/zones",
            zone_quarantine=f"{root}/raw/zone_quarantine",
            alert_states=f"{root}/production/alert_states",
            alert_history=f"{root}/production/alert_history",
            alert_episodes=f"{root}/production/alert_episodes",
            zone_history=f"{root}/production/zone_history",
            packed_files=f"{root}/production/packed_files",
            replaced_rows=f"{root}/production/replaced_rows",
            correction=f"{root}/staging/correction",
        )


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (through the Hadoop file system API, so
    any shared store works)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def ensure_tables(spark: SparkSession, tables: TableLocations) -> None:
    """Create the staging and production tables when absent, so a first run can
    read them; existing tables are left as they are.

    A new table is a file without rows that declares the columns. Production's
    lies in a partition of its own, which declares ``effective_date`` as well,
    so any reader of the folder finds all 26 columns."""
    schemas = {tables.production: PRODUCTION_SCHEMA, tables.staging: FACT_SCHEMA, tables.staged_new: PRODUCTION_SCHEMA, tables.load_log: LOAD_LOG_SCHEMA}
    for path, schema in schemas.items():
        if not path_exists(spark, path):
            partition = f"{path}/{PARTITION_COLUMN}=1970-01-01" if path == tables.production else path
            columns = [c for c in schema if path != tables.production or c.name != PARTITION_COLUMN]
            spark.createDataFrame([], T.StructType(columns)).coalesce(1).write.mode("append").parquet(partition)
    if not path_exists(spark, tables.id_deliveries):
        # Production of an older layout: its ids belong to deliveries before this table.
        ids = existing_ids(spark, tables).distinct().select("id", F.lit(SETTLED).alias("delivery"))
        if read_load_log(spark, tables).isEmpty():
            ids = spark.createDataFrame([], ID_DELIVERIES_SCHEMA)
        ids.write.mode("append").parquet(tables.id_deliveries)


def read_production(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """The production fact table, partition column included."""
    return spark.read.schema(PRODUCTION_SCHEMA).parquet(tables.production)


def read_staging(spark: SparkSession, tables: TableLocations) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(tables.staging)


def read_zone_lookup(spark: SparkSession, tables: TableLocations) -> DataFrame:
    return spark.read.schema(ZONE_LOOKUP_SCHEMA).parquet(tables.zone_lookup)


def read_load_log(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """The load log: one row per loaded landing day and run."""
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(tables.load_log)


def read_id_deliveries(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """``id`` and ``delivery``: the one whose rows production keeps."""
    return spark.read.schema(ID_DELIVERIES_SCHEMA).parquet(tables.id_deliveries)


def existing_ids(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """The ``id`` of every production row, over the whole history: the key
    can reappear on any later day, so no date bound is safe."""
    return read_production(spark, tables).select("id")


def write_staging(batch: DataFrame, tables: TableLocations) -> None:
    """Replace staging with the whole transformed batch."""
    batch.select(*FACT_COLUMNS).write.mode("overwrite").parquet(tables.staging)


def cluster_by_zone(df: DataFrame, files: int | None = None, dropped: DataFrame | None = None) -> DataFrame:
    """Lay rows out for zone filters: each file holds a range of (day, zone), so
    a day that fills several files has every zone in one of them, or in
    neighbours if the zone is large. Sorted inside, their min/max statistics
    let scans skip the rest. ``files`` ranges are made, or as many as the
    session shuffles to.

    Rows equal to one of ``dropped`` in all its columns, of which the first are
    day, zone and id, are left out. They are found on the way, so that whole rows
    are shuffled only once."""
    ranges, place = [] if files is None else [files], [PARTITION_COLUMN, "affectedZone", "id"]
    if dropped is None:
        laid = df.repartitionByRange(*ranges, *place)
    else:
        marked = df.withColumn("_dropped", F.lit(False)).unionByName(dropped.withColumn("_dropped", F.lit(True)), allowMissingColumns=True)
        alike = Window.partitionBy(*dropped.columns)
        laid = marked.repartitionByRange(*ranges, *place).withColumn("_dropped", F.max("_dropped").over(alike)).where("NOT _dropped").drop("_dropped")
    return laid.sortWithinPartitions(PARTITION_COLUMN, "affectedZone")


def append_alerts(rows: DataFrame, tables: TableLocations, cluster: bool = True, dropped: DataFrame | None = None) -> None:
    """Append fact rows to production, partitioned by ``effective_date``, without
    those that equal one of ``dropped`` in its columns."""
    if cluster:
        rows = cluster_by_zone(rows, dropped=dropped)
    elif dropped is not None:
        rows = rows.join(dropped.select("id", "delivery").distinct(), ["id", "delivery"], "left_anti")
    rows.select(*PRODUCTION_COLUMNS).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(tables.production, compression=COMPRESSION)


def in_days(days: list[_dt.date | None]) -> Column:
    """Filter on ``effective_date`` that reads only the partitions of ``days``."""
    dated = F.col(PARTITION_COLUMN).isin([d for d in days if d is not None])
    return dated | F.col(PARTITION_COLUMN).isNull() if None in days else dated


def replace_production_days(spark: SparkSession, rows: DataFrame, days: list[_dt.date | None], tables: TableLocations, files: int | None = None) -> None:
    """Replace exactly the ``effective_date`` partitions ``days`` by ``rows``, in
    about ``files`` files; other days are untouched. ``rows`` lie in these days
    and must not be read from production itself. A day without rows is replaced
    by an empty file."""
    kept = {r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()}  # at most one row per day
    if kept:
        out = cluster_by_zone(rows.select(*PRODUCTION_COLUMNS), files).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        out.partitionBy(PARTITION_COLUMN).parquet(tables.production, compression=COMPRESSION)
    columns = T.StructType([f for f in PRODUCTION_SCHEMA if f.name != PARTITION_COLUMN])
    for day in set(days) - kept:
        folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{tables.production}/{PARTITION_COLUMN}={folder}")


def production_files(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """``effective_date``, ``file`` and ``bytes`` of production's files; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(tables.production)
    day = F.regexp_extract("path", f"/{PARTITION_COLUMN}=([^/]*)/[^/]*$", 1).try_cast("date")
    return files.select(day.alias(PARTITION_COLUMN), F.substring_index("path", "/", -1).alias("file"), F.col("length").alias("bytes"))


def append_load_log(spark: SparkSession, rows: list[tuple], tables: TableLocations) -> None:
    """Record (batch_date, features, staged_rows, appended_rows) run rows."""
    now = _dt.datetime.now(_dt.timezone.utc)
    log = None
    for d, f, s, a in rows:
        row = spark.range(1).select(
            F.lit(d).cast("date").alias("batch_date"),
            F.lit(int(f)).cast("bigint").alias("features"),
            F.lit(int(s)).cast("bigint").alias("staged_rows"),
            F.lit(int(a)).cast("bigint").alias("appended_rows"),
            F.lit(now).alias("loaded_at"),
        )
        log = row if log is None else log.unionByName(row)
    if log is not None:
        log.coalesce(1).write.mode("append").parquet(tables.load_log)


def write_zone_lookup(zones: DataFrame, path: str, allow_empty: bool = False) -> None:
    """Replace the zone lookup with ``zones`` (id, name, state). An empty
    snapshot is rejected unless allowed, leaving the previous lookup."""
    lookup = zones.select("id", "name", "state")
    if not allow_empty and lookup.isEmpty():
        raise ValueError("zone snapshot is empty; refusing to replace the zone lookup")
    lookup.write.mode("overwrite").parquet(path)


def land_raw(features: DataFrame, root: str) -> None:
    """Land raw feature JSON (columns ``batch_date`` and ``feature``) as JSON
    lines partitioned by ``batch_date``. Landing a day again replaces only
    that day's records."""
    from alertlake.sources.payloads import single_line

    (
        features.select(single_line(F.col("feature")).alias("value"), "batch_date")
        .repartition("batch_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .text(root)
    )


def land_chosen(chosen: DataFrame, root: str) -> None:
    """Land the features of one chosen response per day (columns
    ``window_start`` and ``features``), replacing those days' landings in one
    job. A day whose response has no features is landed as a single blank
    line (a JSON-lines file with no records), so a refetch always replaces
    its day."""
    feats = chosen.select(F.col("window_start").alias("batch_date"), F.explode_outer("features").alias("feature"))
    land_raw(feats.select("batch_date", F.coalesce("feature", F.lit("")).alias("feature")), root)


def _landed_text(spark: SparkSession, root: str) -> DataFrame:
    # Blank lines mark landed days without features.
    lines = spark.read.text(root).where(F.col("value") != F.lit(""))
    if "batch_date" not in lines.columns:  # nothing landed yet
        return lines.select(F.col("value").alias("feature"), F.lit(None).cast("date").alias("batch_date"))
    return lines.select(F.col("value").alias("feature"), F.to_date(F.col("batch_date").cast("string")).alias("batch_date"))


def read_landed_features(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON lines back as raw feature columns plus ``batch_date``."""
    from alertlake.sources.payloads import features_from_json_text

    return features_from_json_text(_landed_text(spark, root), "feature")


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed records: ``batch_date``, ``feature_id``, ``alert_id``, ``feature``."""
    lines = _landed_text(spark, root)
    return lines.select(
        "batch_date",
        F.get_json_object("feature", "$.id").alias("feature_id"),
        F.get_json_object("feature", "$.properties.id").alias("alert_id"),
        "feature",
    )


def publish_production(spark: SparkSession, tables: TableLocations, name: str = "weather_alerts") -> None:
    """Offer production to SQL users under lasting names: the view ``name``,
    and the table function ``name_between(after, until)``.

    The function gives the rows whose ``effective`` is later than ``after`` and
    not later than ``until`` (no bound if left out), and reads only the days
    that can hold them."""
    ensure_tables(spark, tables)
    columns = ", ".join(f"`{c}`" for c in PRODUCTION_COLUMNS)
    typed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in PRODUCTION_SCHEMA)
    after, until = (f"date_from_unix_date(CAST(floor(unix_micros({t}) / 86400000000) AS INT))" for t in ("after", "until"))
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{tables.production}`")
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION {name}_between(after TIMESTAMP, until TIMESTAMP DEFAULT NULL) RETURNS TABLE ({typed}) RETURN
        SELECT {columns} FROM {name}
        WHERE effective > after AND {PARTITION_COLUMN} >= {after}
            AND (until IS NULL OR effective <= until AND {PARTITION_COLUMN} <= {until})
    """)


def register_views(spark: SparkSession, tables: TableLocations) -> None:
    """Expose the tables to SQL as session views (``weather_alerts``,
    ``weather_alerts_staging``, ``zone_lookup``, ``load_log``). Views read the
    folders at query time, so they always see the latest appends, and filters
    on ``effective_date`` still prune partitions."""
    ensure_tables(spark, tables)
    read_production(spark, tables).createOrReplaceTempView("weather_alerts")
    read_staging(spark, tables).createOrReplaceTempView("weather_alerts_staging")
    read_load_log(spark, tables).createOrReplaceTempView("load_log")
    if path_exists(spark, tables.zone_lookup):
        read_zone_lookup(spark, tables).createOrReplaceTempView("zone_lookup")


__all__ = [
    "publish_production",
    "read_id_deliveries",
    "register_views",
    "TableLocations",
    "ensure_tables",
    "read_production",
    "read_staging",
    "read_zone_lookup",
    "read_load_log",
    "existing_ids",
    "write_staging",
    "cluster_by_zone",
    "append_alerts",
    "replace_production_days",
    "append_load_log",
    "write_zone_lookup",
    "land_raw",
    "land_chosen",
    "read_landed_features",
    "read_landed_lines",
]
