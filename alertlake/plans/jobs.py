"""The loading jobs run over a folder of raw tables, each into a fresh
warehouse folder under the shared checkpoint folder; each returns the table
it produced."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.times import as_date
from alertlake.operators import history as H
from alertlake.operators import periods as W
from alertlake.operators import production as P
from alertlake.operators import transform as X
from alertlake.operators import zones as Z
from alertlake.plans import compaction, correction, ingest, loads, summaries
from alertlake.plans import tables as TB
from alertlake.plans.warehouse import production, read_table
from alertlake.schemas import PARTITION_COLUMN, PRODUCTION_COLUMNS
from alertlake.session import run_folder, use_utc
from alertlake.sources import payloads as PL


def _fresh_tables(spark: SparkSession, name: str) -> TB.TableLocations:
    use_utc(spark)
    return TB.TableLocations.under(run_folder(spark, name))


def _landing_days(raw: DataFrame) -> list[_dt.date]:
    # One row per landing day: the catch-up schedule of the daily job.
    return sorted(r[0] for r in raw.select("batch_date").distinct().collect())


def daily_alert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every landing day in ascending order, from empty
    tables; returns the production table."""
    tables = _fresh_tables(spark, "daily-load")
    raw = read_table(spark, data_dir, "alert_features")
    loads.load_days(spark, raw, _landing_days(raw), tables)
    return TB.read_production(spark, tables)


def alert_backfill(spark: SparkSession, data_dir: str, start="2026-03-01") -> DataFrame:
    """Production holding the days before ``start``, then one backfill job for
    ``start`` through the last landing day, run twice (the rerun adds
    nothing); returns the production table."""
    tables = _fresh_tables(spark, "backfill")
    raw = read_table(spark, data_dir, "alert_features")
    first, last = raw.agg(F.min("batch_date"), F.max("batch_date")).first()
    begin = as_date(start)
    if first is not None and first < begin:
        loads.backfill(spark, raw, first, begin - _dt.timedelta(days=1), tables)
    if last is not None and last >= begin:
        loads.backfill(spark, raw, begin, last, tables)
        loads.backfill(spark, raw, begin, last, tables)
    return TB.read_production(spark, tables)


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load log of loading every landing day from empty tables."""
    tables = _fresh_tables(spark, "load-report")
    raw = read_table(spark, data_dir, "alert_features")
    first, last = raw.agg(F.min("batch_date"), F.max("batch_date")).first()
    if first is not None:
        loads.backfill(spark, raw, first, last, tables)
    else:
        TB.ensure_tables(spark, tables)
    return TB.read_load_log(spark, tables).select("batch_date", "features", "staged_rows", "appended_rows")


def compact_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing day, then compact production to one row per id."""
    tables = _fresh_tables(spark, "compact")
    raw = read_table(spark, data_dir, "alert_features")
    first, last = raw.agg(F.min("batch_date"), F.max("batch_date")).first()
    if first is not None:
        loads.backfill(spark, raw, first, last, tables)
    else:
        TB.ensure_tables(spark, tables)
    compaction.compact_production(spark, tables)
    return TB.read_production(spark, tables)


def zone_count_summaries(spark: SparkSession, data_dir: str, days=(7, 30, 90), as_of="2026-06-01") -> DataFrame:
    """Load every landing day with its zone summaries, the last day by itself;
    returns the recent alerts per zone, estimated from the summaries alone."""
    tables = _fresh_tables(spark, "summaries")
    raw = read_table(spark, data_dir, "alert_features")
    first, last = raw.agg(F.min("batch_date"), F.max("batch_date")).first()
    if first is None:
        summaries.add_zone_summaries(P.production_rows(raw), tables)
    else:
        loads.backfill(spark, raw, first, last - _dt.timedelta(days=1), tables, summarize=True)
        loads.load_day(spark, raw, last, tables, summarize=True)
    return summaries.recent_zone_estimates(spark, tables, days, as_of)


def partition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row of the raw feed with ``effective_date``, stored
    partitioned by it (NULL dates in their own partition) and read back."""
    use_utc(spark)
    facts = X.partition_by_day(P.fact_columns(X.transform_alerts(read_table(spark, data_dir, "alert_features"))))
    out = run_folder(spark, "partitioned")
    TB.cluster_by_zone(facts).write.partitionBy(PARTITION_COLUMN).parquet(out)
    return spark.read.schema(facts.schema).parquet(out)


def cluster_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The production rows stored partitioned by day and clustered by zone,
    read back."""
    use_utc(spark)
    facts = X.partition_by_day(X.transform_alerts(read_table(spark, data_dir, "alert_features"), keep=("batch_date",)))
    out = run_folder(spark, "clustered")
    prod = TB.cluster_by_zone(facts, dropped=P.later_deliveries(facts)).select(*PRODUCTION_COLUMNS)
    prod.write.partitionBy(PARTITION_COLUMN).parquet(out)
    return spark.read.schema(prod.schema).parquet(out)


def production_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging and production tables (twice: creation is
    idempotent), then run the daily job for the first landing day against
    them; returns the production table."""
    tables = _fresh_tables(spark, "setup")
    TB.ensure_tables(spark, tables)
    TB.ensure_tables(spark, tables)
    raw = read_table(spark, data_dir, "alert_features")
    first = raw.agg(F.min("batch_date")).first()[0]
    if first is not None:
        loads.load_day(spark, raw, first, tables)
    return TB.read_production(spark, tables)


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the zone lookup with the zone snapshot."""
    tables = _fresh_tables(spark, "zones")
    return loads.load_zones(spark, read_table(spark, data_dir, "zone_features"), tables)


def payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine, land and load the raw API responses; returns production."""
    tables = _fresh_tables(spark, "ingest")
    return ingest.ingest_payloads(spark, read_table(spark, data_dir, "alert_payloads"), tables)


def raw_alert_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day's chosen response features as JSON lines; returns the
    landed records."""
    tables = _fresh_tables(spark, "landing")
    ingest.land_payloads(read_table(spark, data_dir, "alert_payloads"), tables)
    return TB.read_landed_lines(spark, tables.raw_alerts)


def zone_response_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest usable zone response and load the zone lookup from it."""
    tables = _fresh_tables(spark, "zone-responses")
    return ingest.ingest_zone_responses(spark, read_table(spark, data_dir, "zone_payloads"), tables)


def alert_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered state of each alert, with the days it held."""
    tables = _fresh_tables(spark, "states")
    return ingest.record_alert_states(spark, read_table(spark, data_dir, "alert_features"), tables)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rows at odds with a later refetch of the alert history.
    Refetched days that lack a page are written to a report in the run's folder."""
    use_utc(spark)
    folder, responses = run_folder(spark, "refetch"), PL.classify_payloads(PL.spread(read_table(spark, data_dir, "alert_refetches")))
    responses = PL.stored_features(responses, ["window_start", "page_id", "usable"], f"{folder}/features")
    windows = H.refetch_windows(responses)
    windows.where("NOT complete").select("window_start").write.parquet(f"{folder}/incomplete")
    features = responses.where("usable").select("feature")
    refetched = X.transform_alerts(PL.features_from_json_text(features), keep=())
    return H.reconcile_feed(production(spark, data_dir), refetched, windows)


def production_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing day, then correct production by the refetched history."""
    tables = _fresh_tables(spark, "correction")
    raw = read_table(spark, data_dir, "alert_features")
    first, last = raw.agg(F.min("batch_date"), F.max("batch_date")).first()
    if first is not None:
        loads.backfill(spark, raw, first, last, tables)
    else:
        TB.ensure_tables(spark, tables)
    return correction.correct_production(spark, read_table(spark, data_dir, "alert_refetches"), tables)


def zone_details_at_effective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rows with the zone name and state of their time, from the
    recorded history of zone responses."""
    tables = _fresh_tables(spark, "zone-history")
    history = ingest.record_zone_history(spark, read_table(spark, data_dir, "zone_payloads"), tables)
    return Z.with_zone_details_at_effective(production(spark, data_dir), history)


def weather_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather episodes, from a table that gives each alert its episode."""
    tables = _fresh_tables(spark, "episodes")
    episodes = W.alert_episodes(W.alerts_in_force(read_table(spark, data_dir, "alert_features")))
    episodes.write.mode("overwrite").parquet(tables.alert_episodes)
    return W.weather_episodes(spark.read.schema(episodes.schema).parquet(tables.alert_episodes))


def unwrap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per feature of every response that parses as a JSON object;
    bodies that do not parse are written to a rejected-responses report (with
    fetch_id) in the run's folder."""
    use_utc(spark)
    payloads = PL.classify_payloads(read_table(spark, data_dir, "alert_payloads"))
    PL.rejected_payloads(payloads).write.parquet(f"{run_folder(spark, 'unwrap')}/rejected")
    return PL.unwrap_features(payloads)


def bad_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that cannot feed the load, with the reason."""
    use_utc(spark)
    return PL.bad_payload_report(read_table(spark, data_dir, "alert_payloads"))
