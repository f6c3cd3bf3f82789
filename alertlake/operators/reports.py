"""Data-quality and delivery reports over the raw alert feed.

All counts are rows of the raw feed, repeats included, grouped by landing day
(``batch_date``) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake.functions.times import parse_instant, utc_date
from alertlake.operators.transform import geometry_wkt
from alertlake.schemas import STANDARD_SEVERITIES


def _count_if(cond) -> "F.Column":
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _bad_time(text) -> "F.Column":
    return text.isNotNull() & parse_instant(text).isNull()


def alert_quality_report(raw: DataFrame) -> DataFrame:
    """Per landing day: rows, missing alert ids, unparseable ``effective`` and
    ``sent`` text, Polygons that render no WKT, and severities outside the
    standard vocabulary (case-sensitive)."""
    severity = F.col("properties.severity")
    polygon = F.col("geometry.type") == F.lit("Polygon")
    return raw.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("properties.id").isNull()).alias("null_alert_id"),
        _count_if(_bad_time(F.col("properties.effective"))).alias("bad_effective"),
        _count_if(_bad_time(F.col("properties.sent"))).alias("bad_sent"),
        _count_if(F.coalesce(polygon, F.lit(False)) & geometry_wkt(raw).isNull()).alias("bad_polygon"),
        _count_if(severity.isNotNull() & ~severity.isin(STANDARD_SEVERITIES)).alias("odd_severity"),
    )


def dropped_alert_report(raw: DataFrame) -> DataFrame:
    """Rows that never reach production because they name no zone, by landing
    day and reason (``no_properties``, ``null_zones``, ``empty_zones``)."""
    zones = F.col("properties.affectedZones")
    reason = (
        F.when(F.col("properties").isNull(), F.lit("no_properties"))
        .when(zones.isNull(), F.lit("null_zones"))
        .when(F.size(zones) == 0, F.lit("empty_zones"))
    )
    return (
        raw.select("batch_date", reason.alias("reason"), F.col("properties.id").alias("alert_id"))
        .where(F.col("reason").isNotNull())
        .groupBy("batch_date", "reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("alert_id").alias("alert_count"))
    )


def duplicate_delivery_report(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in every column (nested values included, NULL
    equal to NULL) with two or more rows: the same feature delivered more than
    once in one landing day."""
    cols = list(raw.columns)
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("batch_date", F.col("id").alias("feature_id"), F.col("properties.id").alias("alert_id"), "copies")
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per landing day: rows, rows sent before the landing day, the largest
    such gap in days, the landing time, and hours from the end of the landing
    day to the landing time."""
    sent_day = utc_date(parse_instant(F.col("properties.sent")))
    gap = F.datediff(F.col("batch_date"), sent_day)
    late = sent_day < F.col("batch_date")
    day_end_micros = (F.unix_date(F.col("batch_date")).cast("bigint") + 1) * F.lit(86_400_000_000)
    return (
        raw.groupBy("batch_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(late).alias("late_rows"),
            F.coalesce(F.max(F.when(late, gap)), F.lit(0)).cast("int").alias("max_late_days"),
            F.max("landed_at").alias("landed_at"),
        )
        .withColumn(
            "landing_delay_hours",
            (F.unix_micros("landed_at") - day_end_micros) / F.lit(3_600_000_000.0),
        )
    )


def alert_version_history(raw: DataFrame) -> DataFrame:
    """Per alert id: deliveries, distinct landing days, first and last landing
    day, and the least successor id it was replaced by."""
    return (
        raw.where(F.col("properties.id").isNotNull())
        .groupBy(F.col("properties.id").alias("alert_id"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("batch_date").alias("days"),
            F.min("batch_date").alias("first_batch_date"),
            F.max("batch_date").alias("last_batch_date"),
            F.min("properties.replacedBy").alias("replaced_by"),
        )
    )


def load_report(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Per landing day, as the daily loads in ascending order would log it:
    raw features, staged fact rows, and rows whose id no earlier day
    produced. ``facts`` is the transform of ``raw`` with ``batch_date``."""
    from pyspark.sql import Window

    first = F.min("batch_date").over(Window.partitionBy("id"))
    staged = (
        facts.select("id", "batch_date")
        .withColumn("_new", F.col("batch_date") == first)
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("staged_rows"), _count_if(F.col("_new")).alias("appended_rows"))
    )
    features = raw.groupBy("batch_date").agg(F.count(F.lit(1)).alias("features"))
    return features.join(staged, "batch_date", "left").select(
        "batch_date",
        "features",
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        F.coalesce("appended_rows", F.lit(0)).cast("bigint").alias("appended_rows"),
    )
