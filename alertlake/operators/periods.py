"""When alerts are in force, and what they form together: the periods in which a
zone is under one kind of alert, and weather episodes across zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.times import parse_instant, utc_date
from alertlake.operators.components import connected_components


def alerts_in_force(raw: DataFrame) -> DataFrame:
    """``alert_id``, ``event``, ``zones``, ``start`` and ``end`` of every alert that
    is ever in force.

    An alert is what its latest landing day says. It ends with its own end or
    when its successor starts, whichever is earlier; a successor that the feed
    lacks starts at the alert's latest ``replacedAt``. Cancelled alerts, and ones
    without a start before their end, are left out."""
    zones = F.filter("properties.affectedZones", lambda zone: zone.isNotNull())
    days = (
        raw.where(F.col("properties.id").isNotNull())
        .groupBy(F.col("properties.id").alias("alert_id"), "batch_date")
        .agg(
            F.array_distinct(F.flatten(F.collect_set(zones))).alias("zones"),
            F.min("properties.event").alias("event"),
            F.min(parse_instant("properties.effective")).alias("start"),
            F.max(F.coalesce(parse_instant("properties.ends"), parse_instant("properties.expires"))).alias("own_end"),
            F.count_if(F.col("properties.messageType") == "Cancel").alias("cancels"),
            F.min("properties.replacedBy").alias("successor"),
            F.max(parse_instant("properties.replacedAt")).alias("replaced"),
        )
    )
    latest = F.max_by(F.struct("zones", "event", "start", "own_end", "cancels"), "batch_date").alias("latest")
    alerts = days.groupBy("alert_id").agg(latest, F.min("successor").alias("successor"), F.max("replaced").alias("replaced"))
    alerts = alerts.select("alert_id", "latest.*", "successor", "replaced")
    starts = alerts.select(F.col("alert_id").alias("successor"), F.col("start").alias("next_start"))
    ended = alerts.join(starts, "successor", "left").withColumn("end", F.least("own_end", F.coalesce("next_start", "replaced")))
    return ended.where("cancels = 0 AND start < end").select("alert_id", "event", "zones", "start", "end")


def with_period_start(intervals: DataFrame, key: str) -> DataFrame:
    """``intervals`` (``start``, ``end``) with ``period_start``: when the period
    begins that the interval forms with all of its ``key`` that overlap or touch,
    directly or through others.

    A period begins where an interval starts after all earlier ones have ended.
    Each day of a key is a group of its own, which gets the latest end and the
    latest beginning of the days before, so a hot key is spread over tasks."""
    place, days = F.struct(key, utc_date("start").alias("day")), Window.partitionBy("place.key").orderBy("place.day")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    ordered = Window.partitionBy("place").orderBy("start", "end")
    rows = intervals.withColumn("place", place.cast(place_type(intervals, key)))

    ends = rows.groupBy("place").agg(F.max("end").alias("day_end"))
    rows = rows.join(ends.select("place", F.max("day_end").over(before).alias("past_end")), "place")
    reached = F.greatest("past_end", F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("reached", reached).withColumn("begins", F.when(F.col("reached").isNull() | (F.col("start") > F.col("reached")), F.col("start")))

    begun = rows.groupBy("place").agg(F.max("begins").alias("day_begins"))
    rows = rows.join(begun.select("place", F.max("day_begins").over(before).alias("past_begins")), "place")
    latest = F.max("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("period_start", F.coalesce(latest, "past_begins")).select(*intervals.columns, "period_start")


def place_type(intervals: DataFrame, key: str) -> str:
    return f"struct<key: {intervals.schema[key].dataType.simpleString()}, day: date>"


def _zone_periods(alerts: DataFrame) -> DataFrame:
    """One row per alert and zone, with the period that it belongs to."""
    rows = alerts.select("alert_id", "start", "end", "event", F.explode("zones").alias("affectedZone"))
    return with_period_start(rows.withColumn("kind", F.struct("affectedZone", "event")), "kind")


def zone_warning_periods(alerts: DataFrame) -> DataFrame:
    """When each zone was under each kind of alert, from ``alerts_in_force``:
    alerts that overlap or touch form one period."""
    periods = _zone_periods(alerts).groupBy("affectedZone", "event", F.col("period_start").alias("started_at"))
    return periods.agg(F.max("end").alias("ended_at"), F.count("*").alias("alerts"))


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """``alerts`` with ``episode_id``. Alerts of one event that share a zone while
    their times overlap or touch are of one episode, directly or through others;
    the least alert id names it. Alerts without a zone are left out.

    All alerts of a period are linked through its least one, so links grow with
    the alerts and not with their pairs."""
    rows = _zone_periods(alerts)
    centres = rows.groupBy("kind", "period_start").agg(F.min("alert_id").alias("centre"))
    links = rows.select("kind", "period_start", "alert_id").join(centres, ["kind", "period_start"])
    found = connected_components(links, "alert_id", "centre").select(F.col("node").alias("alert_id"), "least")
    named = alerts.where(F.size("zones") > 0).join(found, "alert_id", "left")
    return named.withColumn("episode_id", F.coalesce("least", "alert_id")).drop("least")


def weather_episodes(alerts: DataFrame) -> DataFrame:
    """One row per episode of ``alert_episodes``: its event, time and size."""
    sizes = alerts.groupBy("episode_id").agg(F.count("*").alias("alerts"))
    zones = alerts.select("episode_id", "event", "start", "end", F.explode("zones").alias("zone")).groupBy("episode_id", "zone")
    zones = zones.agg(F.min("event").alias("event"), F.min("start").alias("start"), F.max("end").alias("end"))
    spans = zones.groupBy("episode_id").agg(
        F.min("event").alias("event"), F.min("start").alias("started_at"), F.max("end").alias("ended_at"), F.count("*").alias("zones")
    )
    return spans.join(sizes, "episode_id").select("episode_id", "event", "started_at", "ended_at", "alerts", "zones")
