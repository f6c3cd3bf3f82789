"""The alert loads: the daily job, the multi-day backfill, and the zone load.

Daily job (one landing day)::

    ensure tables -> transform the day's features -> overwrite staging
    -> anti-join staging with production ids -> cluster -> append to production
    -> record the run in the load log

Running it again for a loaded day appends nothing, and after a failed append a
rerun adds only the missing rows. The backfill loads a range of days in one
job with the same result as running the daily job day by day.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.times import as_date
from alertlake.operators.transform import partition_by_day, transform_alerts
from alertlake.operators.zones import flatten_zones
from alertlake.plans.appends import append_first_deliveries, append_missing
from alertlake.plans.tables import (
    TableLocations,
    append_load_log,
    ensure_tables,
    read_load_log,
    read_staging,
    write_staging,
    write_zone_lookup,
)
from alertlake.session import run_folder, use_utc


@dataclass(frozen=True)
class LoadResult:
    batch_date: _dt.date
    features: int
    staged_rows: int
    appended_rows: int


def _observed_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _observed(obs: Observation, fallback) -> int:
    # Adaptive execution can replace a plan proven empty, metrics node
    # included, and then there is no count; the fallback counts the stored copy.
    try:
        return int(obs.get["rows"])
    except Exception:
        return int(fallback())


def load_day(spark: SparkSession, raw: DataFrame, run_date, tables: TableLocations, cluster: bool = True, summarize: bool = False) -> LoadResult:
    """Load landing day ``run_date`` of ``raw`` (raw features with a
    ``batch_date`` column, or one day's features) into ``tables``, and with
    ``summarize`` into the daily summaries of zones (``plans.summaries``)."""
    use_utc(spark)
    day = as_date(run_date)
    ensure_tables(spark, tables)

    day_raw = raw.where(F.col("batch_date") == F.lit(day)) if "batch_date" in raw.columns else raw
    day_raw, features_obs = _observed_count(day_raw, "features")
    staged, staged_obs = _observed_count(transform_alerts(day_raw, keep=()), "staged")
    write_staging(staged, tables)

    # Production is fed from the staged copy, so the transform runs once.
    batch = read_staging(spark, tables)
    staged_rows = _observed(staged_obs, lambda: batch.count())
    batch = partition_by_day(batch).withColumn("delivery", F.lit(day.isoformat()))
    appended = append_missing(spark, batch, tables, tables.staged_new, batch_rows=staged_rows, cluster=cluster, summarize=summarize)
    result = LoadResult(day, _observed(features_obs, lambda: day_raw.count()), staged_rows, appended.count())
    append_load_log(spark, [(result.batch_date, result.features, result.staged_rows, result.appended_rows)], tables)
    return result


def load_days(spark: SparkSession, raw: DataFrame, days, tables: TableLocations) -> list[LoadResult]:
    """Run the daily job for each day, in ascending order (a catch-up run).

    The features are first stored by landing day, so each day reads its own only,
    not the whole history."""
    days = sorted(as_date(d) for d in days)
    if len(days) > 1 and "batch_date" in raw.columns:
        folder = run_folder(spark, "landing-days")
        raw.where(F.col("batch_date").isin(days)).write.partitionBy("batch_date").parquet(folder)
        raw = spark.read.schema(raw.schema).parquet(folder)
    return [load_day(spark, raw, d, tables) for d in days]


def backfill(spark: SparkSession, raw: DataFrame, start, end, tables: TableLocations, cluster: bool = True, summarize: bool = False) -> DataFrame:
    """Load every landing day in ``[start, end]`` of ``raw`` in one job.

    A row is appended when its id is not yet in production and its landing day
    is the earliest of its id within the range, with all its same-day copies:
    exactly what day-by-day loads would append. Returns the per-day load log rows of this run.
    """
    use_utc(spark)
    first, last = as_date(start), as_date(end)
    ensure_tables(spark, tables)
    in_range = raw.where((F.col("batch_date") >= F.lit(first)) & (F.col("batch_date") <= F.lit(last)))

    facts = partition_by_day(transform_alerts(in_range, keep=("batch_date",))).withColumn("delivery", F.col("batch_date").cast("string"))
    loaded = append_first_deliveries(spark, facts.drop("batch_date"), tables, cluster=cluster, summarize=summarize)

    features = in_range.groupBy("batch_date").agg(F.count(F.lit(1)).alias("features"))
    loaded = loaded.withColumn("batch_date", F.to_date("delivery"))
    log = (
        features.join(loaded, "batch_date", "left")
        .select(
            "batch_date",
            F.col("features").cast("bigint").alias("features"),
            F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
            F.coalesce("appended_rows", F.lit(0)).cast("bigint").alias("appended_rows"),
            F.current_timestamp().alias("loaded_at"),
        )
    )
    log.write.mode("append").parquet(tables.load_log)
    return read_load_log(spark, tables).where(
        (F.col("batch_date") >= F.lit(first)) & (F.col("batch_date") <= F.lit(last))
    )


def load_zones(spark: SparkSession, raw_zones: DataFrame, tables: TableLocations, allow_empty: bool = False) -> DataFrame:
    """Flatten a zone snapshot and replace the zone lookup with it."""
    write_zone_lookup(flatten_zones(raw_zones), tables.zone_lookup, allow_empty=allow_empty)
    from alertlake.plans.tables import read_zone_lookup

    return read_zone_lookup(spark, tables)
