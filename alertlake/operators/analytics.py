"""Questions asked of the production table: recent alerts, alerts per zone,
severity distribution, active durations and the most-alerted zones.

Facts are at (alert, zone) grain, so alert counts are distinct ``alert_id``
counts and per-alert statistics first keep one row per alert
(``latest_per_alert``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.times import as_date, seconds_between, utc_midnight
from alertlake.operators.production import latest_per_alert
from alertlake.operators.stats import exact_summary
from alertlake.operators.zones import sized_broadcast, with_zone_details
from alertlake.schemas import PARTITION_COLUMN


def recent_cutoff(days: int, as_of=None) -> _dt.date:
    """UTC midnight ``days`` before ``as_of`` (default: today in UTC)."""
    today = as_date(as_of) if as_of is not None else _dt.datetime.now(_dt.timezone.utc).date()
    return today - _dt.timedelta(days=days)


def recent_alerts(fact: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Rows effective strictly after UTC midnight ``days`` before ``as_of``,
    with no upper bound; NULL ``effective`` never qualifies.

    The same bound on the partition column lets the scan skip every
    ``effective_date`` partition before the cutoff day.
    """
    cutoff = recent_cutoff(days, as_of)
    cond = F.col("effective") > utc_midnight(cutoff)
    if PARTITION_COLUMN in fact.columns:
        cond = (F.col(PARTITION_COLUMN) >= F.lit(cutoff)) & cond
    return fact.where(cond)


def alerts_for_zones(fact: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Rows whose ``affectedZone`` equals one of ``zones`` exactly. Pushed to
    the Parquet scan, where zone-clustered row groups are skipped by their
    min/max statistics."""
    return fact.where(F.col("affectedZone").isin(list(zones)))


def zone_alert_counts(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL ``alert_id`` per non-NULL ``affectedZone``.

    The distinct count first aggregates on (zone, alert), so a zone holding a
    large share of all rows is spread over many tasks before its final count.
    """
    return (
        fact.where(F.col("affectedZone").isNotNull())
        .groupBy("affectedZone")
        .agg(F.count_distinct("alert_id").alias("alert_count"))
    )


def daily_zone_alert_counts(fact: DataFrame) -> DataFrame:
    """Distinct alerts per (effective_date, zone); NULL date is its own group."""
    return (
        fact.where(F.col("affectedZone").isNotNull())
        .groupBy(PARTITION_COLUMN, "affectedZone")
        .agg(F.count_distinct("alert_id").alias("alert_count"))
    )


def severity_distribution(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count and share of alerts per severity (within each ``by`` group).

    One row per alert first; values compare exactly and NULL is a group. The
    share's denominator is a window over the already aggregated rows.
    """
    by = list(by)
    alerts = latest_per_alert(fact, [*by, "alert_id", "severity", "sent", "id"])
    counts = alerts.groupBy(*by, "severity").agg(F.count(F.lit(1)).alias("alert_count"))
    total = F.sum("alert_count").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("alert_count") / total)


def alert_durations_input(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per alert with ``duration_s`` = coalesce(ends, expires) -
    effective in seconds; NULL and negative durations are dropped."""
    alerts = latest_per_alert(fact, [*by, "alert_id", "sent", "id", "effective", "ends", "expires"])
    duration = seconds_between("effective", F.coalesce("ends", "expires"))
    return alerts.select(*by, duration.alias("duration_s")).where(F.col("duration_s") >= 0)


def alert_durations(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, min, mean, exact median and 90th percentile, and max of active
    duration in seconds, per ``by`` group (one row overall by default)."""
    return exact_summary(alert_durations_input(fact, by), "duration_s", by=by, prefix="", suffix="_s")


def approx_duration_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """n, exact min and max, and approximate median and 90th percentile of
    active duration from a mergeable quantile sketch (rank error about
    1/``accuracy`` of n)."""
    d = alert_durations_input(fact)
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return d.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("duration_s").alias("min_s"),
        q.alias("_q"),
        F.max("duration_s").alias("max_s"),
    ).select("n", "min_s", F.col("_q")[0].alias("median_s"), F.col("_q")[1].alias("p90_s"), "max_s")


def recent_zone_counts(fact: DataFrame, days: int, as_of=None) -> DataFrame:
    """Distinct alerts per zone among recent rows."""
    return zone_alert_counts(recent_alerts(fact, days, as_of))


def top_zones(fact: DataFrame, zones: DataFrame, days: int = 30, k: int = 10, as_of=None) -> DataFrame:
    """The ``k`` zones with the most distinct alerts among rows effective in the
    past ``days`` (ties to the lower zone id), with zone name and state.

    The top-k is a per-partition bounded selection merged once
    (``TakeOrderedAndProject``); only ``k`` rows meet the zone lookup.
    """
    counts = recent_zone_counts(fact, days, as_of)
    top = counts.orderBy(F.col("alert_count").desc(), F.col("affectedZone").asc()).limit(k)
    lookup = zones.select(F.col("id").alias("_zone_id"), "name", "state")
    joined = top.join(lookup, top["affectedZone"] == lookup["_zone_id"], "left")
    return joined.select("affectedZone", "name", "state", "alert_count")


def rank_by_count(counts: DataFrame, count_column: str = "alert_count") -> DataFrame:
    """``rank`` = 1 + the number of rows with a strictly higher count (ties
    share a rank).

    Computed on the histogram of count values: there are at most about
    sqrt(2 * total) distinct counts, so the ordered window runs over a small
    table that is then joined back on the count value.
    """
    hist = counts.groupBy(count_column).agg(F.count(F.lit(1)).alias("_n"))
    higher = F.coalesce(
        F.sum("_n").over(Window.orderBy(F.col(count_column).desc()).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    ranks = hist.select(count_column, (higher + 1).cast("int").alias("rank"))
    return counts.join(F.broadcast(ranks), count_column)


def recent_zone_alert_counts(fact: DataFrame, zones: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Every zone with a recent row: distinct recent alerts, zone name and
    state, and its rank by count."""
    counts = recent_zone_counts(fact, days, as_of)
    ranked = rank_by_count(counts)
    detailed = with_zone_details(ranked, zones)
    return detailed.select("affectedZone", "name", "state", "alert_count", "rank")


def state_alert_counts(fact: DataFrame, zones: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Distinct recent alerts per state of the zone lookup; unknown zones and
    zones without a state form the NULL group."""
    recent = recent_alerts(fact, days, as_of).where(F.col("affectedZone").isNotNull())
    with_state = with_zone_details(recent.select("affectedZone", "alert_id"), zones)
    return with_state.groupBy("state").agg(F.count_distinct("alert_id").alias("alert_count"))


def unknown_zone_report(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Zones named by production rows but absent from the lookup: rows,
    distinct alerts and the first and last effective time."""
    named = fact.where(F.col("affectedZone").isNotNull())
    lookup = zones.select(F.col("id").alias("affectedZone"))
    unknown = named.join(sized_broadcast(lookup), "affectedZone", "left_anti")
    return unknown.groupBy("affectedZone").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("alert_id").alias("alert_count"),
        F.min("effective").alias("first_effective"),
        F.max("effective").alias("last_effective"),
    )


def active_alerts_at(fact: DataFrame, at) -> DataFrame:
    """Alerts in force at instant ``at`` (effective <= at < coalesce(ends,
    expires)), with their end and the number of distinct zones over all of
    the alert's rows.

    Zones are counted only for the active alerts: production is first
    semi-joined with their ids (a small set that adaptive execution
    broadcasts when it proves small).
    """
    from alertlake.functions.times import as_instant

    instant = F.lit(as_instant(at))
    kept = latest_per_alert(fact, ["alert_id", "event", "severity", "effective", "ends", "expires", "sent", "id"])
    active = kept.select(
        "alert_id", "event", "severity", "effective", F.coalesce("ends", "expires").alias("until")
    ).where((F.col("effective") <= instant) & (instant < F.col("until")))
    zones = (
        fact.join(active.select("alert_id"), "alert_id", "left_semi")
        .groupBy("alert_id")
        .agg(F.count_distinct("affectedZone").alias("zones"))
    )
    return active.join(zones, "alert_id", "left").select(
        "alert_id", "event", "severity", "effective", "until", F.coalesce("zones", F.lit(0)).alias("zones")
    )


def sender_alert_counts(fact: DataFrame) -> DataFrame:
    """Per sender: distinct alerts, production rows and distinct zones. Shows
    how concentrated the feed is on its busiest senders (NULL sender is a
    group)."""
    return fact.groupBy("sender").agg(
        F.count_distinct("alert_id").alias("alert_count"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("affectedZone").alias("zones"),
    )


def weekly_severity_trend(fact: DataFrame) -> DataFrame:
    """Alerts per (UTC week of ``effective``, severity), one row per alert as in
    the severity distribution, with each severity's share of its week. The
    week starts on Monday; alerts without ``effective`` are left out."""
    alerts = latest_per_alert(fact, ["alert_id", "severity", "sent", "id", "effective"])
    weekly = (
        alerts.where(F.col("effective").isNotNull())
        .select(F.to_date(F.date_trunc("week", "effective")).alias("week_start"), "severity")
        .groupBy("week_start", "severity")
        .agg(F.count(F.lit(1)).alias("alert_count"))
    )
    return weekly.withColumn("share", F.col("alert_count") / F.sum("alert_count").over(Window.partitionBy("week_start")))


def zone_type_alert_counts(fact: DataFrame, raw_zones: DataFrame) -> DataFrame:
    """Distinct alerts and zones per zone type (public, offshore, fire) of the
    zone snapshot; zones missing from the snapshot form the NULL group. An
    alert touching two zones of one type counts once."""
    from alertlake.operators.zones import sized_broadcast

    types = raw_zones.select(F.col("id").alias("affectedZone"), F.col("properties.type").alias("zone_type"))
    named = fact.where(F.col("affectedZone").isNotNull()).select("affectedZone", "alert_id")
    typed = named.join(sized_broadcast(types), "affectedZone", "left")
    return typed.groupBy("zone_type").agg(
        F.count_distinct("alert_id").alias("alert_count"),
        F.count_distinct("affectedZone").alias("zones"),
    )


def certainty_urgency_matrix(fact: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Alerts per (certainty, urgency) pair among alerts effective in the past
    ``days``, one row per alert as in the severity distribution, with each
    pair's share of those alerts."""
    recent = recent_alerts(fact, days, as_of)
    alerts = latest_per_alert(recent, ["alert_id", "certainty", "urgency", "sent", "id"])
    counts = alerts.groupBy("certainty", "urgency").agg(F.count(F.lit(1)).alias("alert_count"))
    return counts.withColumn("share", F.col("alert_count") / F.sum("alert_count").over(Window.partitionBy()))
