"""Raw alert API responses to landed features and production rows.

Per landing day, the usable response (status 200, body a JSON object) with
the latest fetch is chosen; its features are landed as JSON lines under
``raw/alerts/batch_date=...`` (a refetch replaces only its day); unusable
responses go to the quarantine table with their reason; the landed days are
then loaded like daily loads in window order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators.history import daily_states, state_history
from alertlake.operators.zones import zone_history
from alertlake.plans.loads import backfill, load_zones
from alertlake.plans.tables import TableLocations, land_chosen, read_landed_features, read_production
from alertlake.schemas import RAW_ZONE_FEATURE
from alertlake.session import run_folder, use_utc
from alertlake.sources.payloads import bad_payload_report, choose_daily_responses, classify_payloads, single_line, spread, stored_features

QUARANTINE_COLUMNS = ["fetch_id", "window_start", "fetched_at", "status_code", "reason"]


def quarantine(payloads: DataFrame, tables: TableLocations) -> None:
    """Append responses that cannot feed the load, with the reason. Those that
    the table already lists are not added again."""
    bad = classify_payloads(payloads).where(~F.col("usable")).select(*QUARANTINE_COLUMNS)
    bad.limit(0).write.mode("append").parquet(tables.quarantine)  # the table exists from here on
    listed = payloads.sparkSession.read.schema(bad.schema).parquet(tables.quarantine).select("fetch_id")
    bad.join(listed, "fetch_id", "left_anti").write.mode("append").parquet(tables.quarantine)


def land_payloads(payloads: DataFrame, tables: TableLocations) -> None:
    """Quarantine unusable responses and land the chosen features per day."""
    quarantine(payloads, tables)
    land_chosen(choose_daily_responses(classify_payloads(payloads)), tables.raw_alerts)


def ingest_payloads(spark: SparkSession, payloads: DataFrame, tables: TableLocations) -> DataFrame:
    """Land the responses and load the landed days into production."""
    use_utc(spark)
    land_payloads(payloads, tables)
    days = payloads.agg(F.min("window_start"), F.max("window_start")).first()
    landed = read_landed_features(spark, tables.raw_alerts)
    if days[0] is not None:
        backfill(spark, landed, days[0], days[1], tables)
    return read_production(spark, tables)


def judge_zone_responses(responses: DataFrame) -> DataFrame:
    """Zone responses with their ``features`` and the ``reason`` why one can't be
    used, NULL for usable ones: status 200 and a JSON object whose ``features``
    is an array with elements."""
    classified = classify_payloads(responses)
    filled = F.coalesce(F.size("features") > 0, F.lit(False))
    reason = F.coalesce("reason", F.when(~filled, "no_features"), F.when(~F.coalesce("usable", F.lit(False)), "http_error"))
    return classified.withColumn("reason", reason)


def ingest_zone_responses(spark: SparkSession, responses: DataFrame, tables: TableLocations) -> DataFrame:
    """Land the latest usable zone response and replace the zone lookup with its
    zones. Others go to the quarantine with their reason. Without a usable
    response the previous lookup stays, and ``ValueError`` is raised."""
    verdicts, folder = ["fetch_id", "fetched_at", "status_code", "reason"], run_folder(spark, "zone-verdicts")
    judge_zone_responses(responses).select(*verdicts).write.parquet(folder)
    judged = spark.read.parquet(folder)
    judged.where("reason IS NOT NULL").write.mode("overwrite").parquet(tables.zone_quarantine)

    chosen = judged.where("reason IS NULL").orderBy(F.desc("fetched_at"), F.desc("fetch_id")).first()
    if chosen is None:
        raise ValueError("no usable zone response; the zone lookup stays as it is")
    # Only the features of the chosen response are read.
    same_fetch = F.col("fetch_id").eqNullSafe(F.lit(chosen.fetch_id)) & F.col("fetched_at").eqNullSafe(F.lit(chosen.fetched_at))
    latest = judge_zone_responses(responses.where(same_fetch)).where("reason IS NULL").limit(1)
    lines = latest.select(F.explode("features").alias("feature")).select(F.coalesce(single_line(F.col("feature")), F.lit("null")).alias("value"))
    lines.write.mode("overwrite").text(tables.raw_zones)
    zones = spark.read.text(tables.raw_zones).select(F.from_json("value", RAW_ZONE_FEATURE).alias("zone")).select("zone.*")
    return load_zones(spark, zones, tables)


def record_zone_history(spark: SparkSession, responses: DataFrame, tables: TableLocations) -> DataFrame:
    """Replace the history of zone names and states by that of ``responses``."""
    judged, folder = judge_zone_responses(spread(responses)), run_folder(spark, "zone-features")
    features = stored_features(judged, ["fetch_id", "fetched_at", "reason"], folder)
    history = zone_history(features.where("reason IS NULL"))
    history.write.mode("overwrite").parquet(tables.zone_history)
    return spark.read.schema(history.schema).parquet(tables.zone_history)


def record_alert_states(spark: SparkSession, raw: DataFrame, tables: TableLocations) -> DataFrame:
    """Add the landing days of ``raw`` to the history of alert states, each at
    its place however late it comes, and return the whole history. A day that
    is recorded again replaces itself, so a rerun changes nothing."""
    use_utc(spark)
    states = daily_states(raw)
    by_day = states.hint("rebalance", "batch_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_day.partitionBy("batch_date").parquet(tables.alert_states)
    history = state_history(spark.read.schema(states.schema).parquet(tables.alert_states))
    history.write.mode("overwrite").parquet(tables.alert_history)
    return spark.read.schema(history.schema).parquet(tables.alert_history)


__all__ = ["quarantine", "land_payloads", "ingest_payloads", "judge_zone_responses", "ingest_zone_responses", "record_zone_history", "record_alert_states", "bad_payload_report"]
