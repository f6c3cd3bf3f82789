"""Scans of raw alert and zone features.

Two raw layouts exist: the feed's own files hold one JSON array per landing
day (``multi_line=True``), while landed copies hold one JSON record per line
(``multi_line=False``); the layout is always an explicit argument, since the
wrong setting silently reads only part of a file. Parquet copies of the raw
features carry a ``batch_date`` column.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.times import as_date, parse_instant, utc_date, utc_midnight
from alertlake.schemas import RAW_ALERT_FEATURE, RAW_ZONE_FEATURE


def read_alert_features(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Raw alert features stored as Parquet with a ``batch_date`` column.

    ``start``/``end`` (inclusive landing days) become filters on ``batch_date``
    that reach the Parquet scan.
    """
    df = spark.read.parquet(path)
    if start is not None:
        df = df.where(F.col("batch_date") >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col("batch_date") <= F.lit(as_date(end)))
    return df


def read_alert_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    multi_line: bool = True,
    mode: str = "FAILFAST",
    batch_date=None,
) -> DataFrame:
    """Raw alert features from JSON with the fixed feature schema.

    Bad input fails by default (``FAILFAST``): a truncated file would otherwise
    become one all-NULL row. Undeclared fields are ignored. With
    ``batch_date=None`` the landing day is taken from a file name like
    ``2025-03-30.json`` or from a ``batch_date=`` folder; pass a date to tag
    every row with it.
    """
    reader = spark.read.schema(RAW_ALERT_FEATURE).option("multiLine", multi_line).option("mode", mode)
    df = reader.json(list(paths) if not isinstance(paths, str) else paths)
    if batch_date is not None:
        return df.withColumn("batch_date", F.lit(as_date(batch_date)))
    name_date = F.regexp_extract(F.col("_metadata.file_path"), r"(\d{4}-\d{2}-\d{2})(\.json)?[^/]*$", 1)
    folder_date = F.regexp_extract(F.col("_metadata.file_path"), r"batch_date=(\d{4}-\d{2}-\d{2})", 1)
    day = F.when(folder_date != "", folder_date).otherwise(name_date)
    return df.withColumn("batch_date", F.to_date(F.nullif(day, F.lit(""))))


def day_file_paths(root: str, start, end) -> list[str]:
    """Paths ``<root>/<YYYY-MM-DD>.json`` for every day of ``[start, end]``."""
    first, last = as_date(start), as_date(end)
    days = (last - first).days + 1
    return [f"{root.rstrip('/')}/{(first + _dt.timedelta(d)).isoformat()}.json" for d in range(max(days, 0))]


def read_batches(spark: SparkSession, root: str, start, end, layout: str = "day_files", mode: str = "FAILFAST") -> DataFrame:
    """Raw alert features of the landing days ``[start, end]`` under ``root``,
    tagged with ``batch_date``.

    ``layout="day_files"`` reads ``<root>/<YYYY-MM-DD>.json`` (one JSON array
    per day; absent days are skipped); ``layout="json_lines"`` reads landed
    ``<root>/batch_date=<day>/`` JSON lines, where the day bound prunes
    folders.
    """
    first, last = as_date(start), as_date(end)
    if layout == "json_lines":
        from pyspark.sql import types as T

        schema = T.StructType(RAW_ALERT_FEATURE.fields + [T.StructField("batch_date", T.DateType())])
        df = spark.read.schema(schema).option("multiLine", False).option("mode", mode).json(root)
        return df.where((F.col("batch_date") >= F.lit(first)) & (F.col("batch_date") <= F.lit(last)))
    if layout != "day_files":
        raise ValueError(f"unknown layout {layout!r}")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = []
    for path in day_file_paths(root, first, last):
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(conf).exists(p):
            paths.append(path)
    if not paths:
        from pyspark.sql import types as T

        schema = T.StructType(RAW_ALERT_FEATURE.fields + [T.StructField("batch_date", T.DateType())])
        return spark.createDataFrame([], schema)
    return read_alert_json(spark, paths, multi_line=True, mode=mode)


def read_zone_features(spark: SparkSession, path: str) -> DataFrame:
    """A zone snapshot stored as Parquet."""
    return spark.read.parquet(path)


def read_zone_json(spark: SparkSession, path: str, multi_line: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """A zone snapshot from JSON (``id``, ``properties.name``, ``properties.state``)."""
    return spark.read.schema(RAW_ZONE_FEATURE).option("multiLine", multi_line).option("mode", mode).json(path)


def slice_days(features: DataFrame, start, end) -> DataFrame:
    """Alert features sent in ``[start, end)`` between two UTC midnights, tagged
    with their UTC sent day.

    ``sent`` is read with its offset; NULL or invalid text never qualifies. The
    row's landing day plays no part.
    """
    sent = parse_instant(F.col("properties.sent"))
    return (
        features.select(
            F.col("id").alias("feature_id"),
            F.col("properties.id").alias("alert_id"),
            sent.alias("sent"),
        )
        .where((F.col("sent") >= utc_midnight(as_date(start))) & (F.col("sent") < utc_midnight(as_date(end))))
        .withColumn("sent_date", utc_date("sent"))
    )
