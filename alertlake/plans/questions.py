"""Questions over a folder of raw tables (``alert_features.parquet``,
``zone_features.parquet``, ``alert_payloads.parquet``).

Each function takes ``(spark, data_dir)`` plus keyword parameters and returns
a DataFrame. Questions about the production table read the warehouse that
the backfill loads from ``data_dir`` (``plans.warehouse``); questions about
the raw feed read the raw tables directly.

The default reporting parameters (``as_of`` 2026-06-01, 30 days, k = 10,
instant 2026-04-15 12:00 UTC) describe the spring 2026 history of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import analytics as A
from alertlake.operators import approx as AP
from alertlake.operators import chains as C
from alertlake.operators import history as H
from alertlake.operators import overlap as O
from alertlake.operators import intervals as I
from alertlake.operators import reports as R
from alertlake.operators import periods as W
from alertlake.operators import production as P
from alertlake.operators import transform as X
from alertlake.operators import zones as Z
from alertlake.plans.tables import publish_production
from alertlake.plans.warehouse import loaded_warehouse, production, read_table, zone_lookup
from alertlake.session import use_utc
from alertlake.functions.times import as_date
from alertlake.sources import features as S

AS_OF = "2026-06-01"
DAYS = 30
TOP_K = 10
ACTIVE_AT = "2026-04-15T12:00:00Z"
WATCHED_ZONES = ("zones/marine/WJZ100", "zones/forecast/AVZ100", "zones/county/QQC999")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "alert_features")


# --- questions of the production table ------------------------------------


def recent_alerts(spark: SparkSession, data_dir: str, days: int = DAYS, as_of=AS_OF) -> DataFrame:
    """Production rows effective in the past ``days`` (partition-pruned)."""
    return A.recent_alerts(production(spark, data_dir), days, as_of)


def alerts_for_zones(spark: SparkSession, data_dir: str, zones=WATCHED_ZONES) -> DataFrame:
    """Production rows of the given zones."""
    return A.alerts_for_zones(production(spark, data_dir), zones)


def with_zone_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rows with zone name and state."""
    return Z.with_zone_details(production(spark, data_dir), zone_lookup(spark, data_dir))


def zone_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alerts per zone over all of production."""
    return A.zone_alert_counts(production(spark, data_dir))


def daily_zone_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alerts per zone and effective day (heat map input)."""
    return A.daily_zone_alert_counts(production(spark, data_dir))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of alerts per severity."""
    return A.severity_distribution(production(spark, data_dir))


def severity_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity distribution within each event type."""
    return A.severity_distribution(production(spark, data_dir), by=["event"]).select(
        "event", "severity", "alert_count", "share"
    )


def alert_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact active-duration statistics over all alerts."""
    return A.alert_durations(production(spark, data_dir))


def alert_durations_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact active-duration statistics per event type."""
    return A.alert_durations(production(spark, data_dir), by=["event"]).where(F.col("n") > 0)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of active duration."""
    return A.approx_duration_percentiles(production(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str, days: int = DAYS, k: int = TOP_K, as_of=AS_OF) -> DataFrame:
    """The most-alerted zones of the past ``days``, with name and state."""
    return A.top_zones(production(spark, data_dir), zone_lookup(spark, data_dir), days, k, as_of)


def recent_zone_alert_counts(spark: SparkSession, data_dir: str, days: int = DAYS, as_of=AS_OF) -> DataFrame:
    """Every zone's recent distinct alerts, with name, state and rank."""
    return A.recent_zone_alert_counts(production(spark, data_dir), zone_lookup(spark, data_dir), days, as_of)


def state_alert_counts(spark: SparkSession, data_dir: str, days: int = DAYS, as_of=AS_OF) -> DataFrame:
    """Recent distinct alerts per state."""
    return A.state_alert_counts(production(spark, data_dir), zone_lookup(spark, data_dir), days, as_of)


def unknown_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones named by alerts but missing from the zone lookup."""
    return A.unknown_zone_report(production(spark, data_dir), zone_lookup(spark, data_dir))


def active_alerts_at(spark: SparkSession, data_dir: str, at=ACTIVE_AT) -> DataFrame:
    """Alerts in force at instant ``at``."""
    return A.active_alerts_at(production(spark, data_dir), at)


def existing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id of every production row."""
    return production(spark, data_dir).select("id")


# --- the transform and its parts, over the raw feed -----------------------


def transform_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw feature as fact rows."""
    return P.fact_columns(X.transform_alerts(_raw(spark, data_dir)))


def flatten_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert-grain flat table of the raw feed."""
    return X.flatten_alerts(_raw(spark, data_dir), keep=("batch_date",))


def with_geometry_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """WKT geometry of every raw feature."""
    return X.with_geometry_wkt(_raw(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five alert times of every raw feature as UTC instants."""
    return X.parse_timestamps(_raw(spark, data_dir))


def with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate key of every (alert, zone) pair of the raw feed."""
    fan = X.zone_fanout(_raw(spark, data_dir))
    return X.with_row_id(fan.select("alert_id", "affectedZone")).select("alert_id", "affectedZone", "id")


def zone_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw feature and zone element."""
    return X.zone_fanout(_raw(spark, data_dir)).select("alert_id", "batch_date", "affectedZone")


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per surrogate id over every landing day."""
    facts = P.fact_columns(X.transform_alerts(_raw(spark, data_dir)))
    return X.dedup_by_id(facts)


def slice_days(spark: SparkSession, data_dir: str, start="2026-03-01", end="2026-03-08") -> DataFrame:
    """Raw features sent in ``[start, end)``, tagged with their UTC sent day."""
    return S.slice_days(_raw(spark, data_dir), start, end)


def new_rows(spark: SparkSession, data_dir: str, day="2026-03-15") -> DataFrame:
    """Rows of landing day ``day`` whose id no earlier day produced."""
    raw = _raw(spark, data_dir)
    batch = X.transform_alerts(raw.where(F.col("batch_date") == F.lit(as_date(day))), keep=())
    earlier = X.transform_alerts(raw.where(F.col("batch_date") < F.lit(as_date(day))), keep=())
    return P.fact_columns(P.new_rows(batch, earlier.select("id")))


# --- the zone dimension ----------------------------------------------------


def zone_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems of the zone snapshot."""
    use_utc(spark)
    return Z.zone_snapshot_check(read_table(spark, data_dir, "zone_features"))


# --- raw-feed reports ------------------------------------------------------


def alert_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day validation counts."""
    return R.alert_quality_report(_raw(spark, data_dir))


def dropped_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that name no zone, by day and reason."""
    return R.dropped_alert_report(_raw(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features delivered more than once in one landing day."""
    return R.duplicate_delivery_report(_raw(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows and landing delay per landing day."""
    return R.late_arrival_report(_raw(spark, data_dir))


def alert_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, landing days and replacement per alert."""
    return R.alert_version_history(_raw(spark, data_dir))


# --- supersession ----------------------------------------------------------


def supersession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final superseding alert and hop count of every replaced alert."""
    return C.resolve_chains(C.successor_links(_raw(spark, data_dir)))


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every alert thread."""
    raw = _raw(spark, data_dir)
    return C.current_alerts(raw, C.resolve_chains(C.successor_links(raw)))


def alert_lifecycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From first sent to expiry or supersession, per thread of updates."""
    raw = _raw(spark, data_dir)
    return H.alert_lifecycles(raw, C.resolve_chains(C.successor_links(raw)))


# --- time in force ---------------------------------------------------------


def _zone_intervals(fact: DataFrame) -> DataFrame:
    kept = P.latest_per_alert(fact, ["alert_id", "sent", "id", "effective", "ends", "expires"])
    intervals = kept.select(
        "alert_id", F.col("effective").alias("start"), F.coalesce("ends", "expires").alias("end")
    ).where(F.col("start").isNotNull() & F.col("end").isNotNull() & (F.col("end") > F.col("start")))
    return intervals.join(P.alert_zones(fact), "alert_id")


def peak_concurrent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the most alerts in force at once and when that first held."""
    return I.peak_concurrency(_zone_intervals(production(spark, data_dir)), "affectedZone")


def zone_alert_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, hours under at least one alert and the longest stretch."""
    intervals = _zone_intervals(production(spark, data_dir))
    counts = intervals.groupBy("affectedZone").agg(F.count_distinct("alert_id").alias("alert_count"))
    covered = I.covered_time(intervals, "affectedZone")
    return counts.join(covered, "affectedZone").select(
        "affectedZone",
        "alert_count",
        (F.col("covered_s") / 3600.0).alias("covered_hours"),
        (F.col("longest_s") / 3600.0).alias("longest_hours"),
    )


def zone_warning_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each zone was under each kind of alert, updates and cancellations
    taken into account."""
    return W.zone_warning_periods(W.alerts_in_force(_raw(spark, data_dir)))


# --- approximate summaries -------------------------------------------------


def approx_zone_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct alerts per zone."""
    return AP.approx_zone_alert_counts(production(spark, data_dir))


def approx_top_zones(spark: SparkSession, data_dir: str, days: int = DAYS, k: int = TOP_K, as_of=AS_OF) -> DataFrame:
    """Most-alerted recent zones from per-zone sketches."""
    return AP.approx_top_zones(production(spark, data_dir), days, k, as_of)


# --- feed monitoring -------------------------------------------------------


def sender_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alerts, rows and zones per sender."""
    return A.sender_alert_counts(production(spark, data_dir))


def weekly_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and share per severity for each UTC week of effective."""
    return A.weekly_severity_trend(production(spark, data_dir))


def zone_type_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alerts and zones per zone type of the zone snapshot."""
    return A.zone_type_alert_counts(production(spark, data_dir), read_table(spark, data_dir, "zone_features"))


def certainty_urgency_matrix(spark: SparkSession, data_dir: str, days: int = DAYS, as_of=AS_OF) -> DataFrame:
    """Recent alerts per (certainty, urgency) pair, with shares."""
    return A.certainty_urgency_matrix(production(spark, data_dir), days, as_of)


def polygon_zone_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zones that each alert's polygon covers, how much of each, and
    whether the alert names them."""
    return O.polygon_zone_overlap(_raw(spark, data_dir), read_table(spark, data_dir, "zone_shapes"))


def sql_alert_period(spark: SparkSession, data_dir: str, after="2026-04-10T06:00:00Z", until="2026-04-12T18:00:00Z") -> DataFrame:
    """Production rows that took effect in a period, asked in SQL by the time
    alone. Without ``until`` the period is open."""
    use_utc(spark)
    publish_production(spark, loaded_warehouse(spark, data_dir))
    times = ", ".join(f"TIMESTAMP '{t}'" for t in (after, until) if t)
    return spark.sql(f"SELECT * FROM weather_alerts_between({times})")
