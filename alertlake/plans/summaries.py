"""Daily summaries of production: which zones got how many alerts in any
period, without reading the alert history.

A summary is a sketch of the alerts that took effect for a zone on one day.
Sketches of several days, or of one day's later additions, merge into that of
all their alerts, and an alert that several hold counts once. So each load adds
summaries of its own rows only, and adding them again changes no answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.times import as_date
from alertlake.operators.approx import alert_sketch
from alertlake.plans.tables import TableLocations

SUMMARY_SCHEMA = "day date, affectedZone string, sketch binary"


def add_zone_summaries(rows: DataFrame, tables: TableLocations) -> None:
    """Add the summaries of new production rows.

    A day reaches from just after its UTC midnight to the next, so that a
    period that begins after a midnight consists of whole days."""
    day = F.date_from_unix_date(F.floor((F.unix_micros("effective") - 1) / F.lit(86_400_000_000)).cast("int"))
    dated = rows.where("effective IS NOT NULL AND affectedZone IS NOT NULL").select(day.alias("day"), "affectedZone", "alert_id")
    dated.groupBy("day", "affectedZone").agg(alert_sketch("alert_id").alias("sketch")).write.mode("append").parquet(tables.zone_summaries)


def recent_zone_estimates(spark: SparkSession, tables: TableLocations, days: Sequence[int], as_of) -> DataFrame:
    """``days``, ``affectedZone`` and ``alert_count`` for each number of days
    before ``as_of``: the estimated number of alerts since then."""
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(tables.zone_summaries)
    age = F.datediff(F.lit(as_date(as_of)), "day")
    periods = F.filter(F.array(*map(F.lit, days)), lambda n: n >= age)
    reached = summaries.select(F.explode(periods).alias("days"), "affectedZone", "sketch")
    return reached.groupBy("days", "affectedZone").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("alert_count"))
