"""Bring production in line with a later refetch of the alert history.

What never landed is added, what changed is corrected, and what was withdrawn is
taken out. Only the days of ``effective`` that hold such rows are rewritten.

The corrected days are staged as a whole before the first one is replaced. If a
run fails while it replaces them, the next one first completes it from the
staged rows, so production never stays half corrected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.operators import history as H
from alertlake.operators.transform import partition_by_day, transform_alerts
from alertlake.operators.zones import sized_broadcast
from alertlake.plans.tables import SETTLED, TableLocations, in_days, path_exists, read_production, replace_production_days
from alertlake.schemas import PARTITION_COLUMN, PRODUCTION_COLUMNS, PRODUCTION_SCHEMA
from alertlake.session import run_folder, use_utc
from alertlake.sources.payloads import classify_payloads, features_from_json_text, spread, stored_features

DAYS_SCHEMA = f"{PARTITION_COLUMN} date, correction string"


def correct_production(spark: SparkSession, responses: DataFrame, tables: TableLocations) -> DataFrame:
    """Correct production by the refetched ``responses`` and return it. Rows taken
    out or overwritten are kept in ``replaced_rows`` with their issue. Later loads
    leave the corrected ids alone; daily summaries of zones aren't corrected."""
    use_utc(spark)
    finish_correction(spark, tables)
    folder, columns = run_folder(spark, "correction"), ["window_start", "page_id", "fetched_at", "fetch_id", "usable"]
    responses = stored_features(classify_payloads(spread(responses)), columns, f"{folder}/features")
    features = responses.where("usable").select("fetched_at", "fetch_id", "feature")
    transform_alerts(features_from_json_text(features), keep=("fetched_at", "fetch_id")).write.parquet(f"{folder}/refetched")
    refetched = spark.read.parquet(f"{folder}/refetched")

    stored = read_production(spark, tables)
    issues = H.reconcile_feed(stored, refetched, H.refetch_windows(responses)).select("id", "issue")
    partition_by_day(H.refetched_rows(issues, refetched)).write.parquet(f"{folder}/fixes")
    fixes = spark.read.parquet(f"{folder}/fixes")

    values = fixes.select("id", "issue", *(F.col(c).alias(f"new_{c}") for c in (*H.REFETCHED_VALUES, PARTITION_COLUMN)))
    values = sized_broadcast(values)
    wrong = stored.join(values.where("issue <> 'missing'"), "id").select(*PRODUCTION_COLUMNS, "issue")
    wrong.write.mode("overwrite").parquet(f"{tables.correction}/replaced")
    wrong = spark.read.schema(wrong.schema).parquet(f"{tables.correction}/replaced")
    new_days = fixes.where("issue <> 'extra'").select(PARTITION_COLUMN)
    days = wrong.select(PARTITION_COLUMN).union(new_days).distinct()
    touched = [r[0] for r in days.collect()]  # at most one row per day

    changed = F.col("issue").eqNullSafe("changed")
    corrected = {c: F.when(changed, F.col(f"new_{c}")).otherwise(F.col(c)) for c in (*H.REFETCHED_VALUES, PARTITION_COLUMN)}
    kept = stored.where(in_days(touched)).join(values, "id", "left").where("issue IS NULL OR issue <> 'extra'").withColumns(corrected)
    rows = kept.select(*PRODUCTION_COLUMNS).unionByName(fixes.where("issue = 'missing'").select(*PRODUCTION_COLUMNS))
    rows.write.mode("overwrite").parquet(f"{tables.correction}/rows")
    fixes.select("id", F.lit(SETTLED).alias("delivery")).write.mode("overwrite").parquet(f"{tables.correction}/ids")
    # From here on the correction counts as begun.
    spark.createDataFrame([(day, uuid.uuid4().hex) for day in touched], DAYS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{tables.correction}/days")
    finish_correction(spark, tables)
    return read_production(spark, tables)


def finish_correction(spark: SparkSession, tables: TableLocations) -> None:
    """Carry out the staged correction, if there is one. Doing so again after a
    failure gives the same tables."""
    staged = f"{tables.correction}/days"
    if not path_exists(spark, staged):
        return
    days = spark.read.schema(DAYS_SCHEMA).parquet(staged).collect()  # one row per day
    if not days:
        return
    replaced = spark.read.parquet(f"{tables.correction}/replaced")
    replaced.write.mode("overwrite").parquet(f"{tables.replaced_rows}/correction={min(r.correction for r in days)}")
    spark.read.parquet(f"{tables.correction}/ids").write.mode("append").parquet(tables.id_deliveries)
    rows = spark.read.schema(PRODUCTION_SCHEMA).parquet(f"{tables.correction}/rows")
    replace_production_days(spark, rows, [r[0] for r in days], tables)
    spark.createDataFrame([], DAYS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(staged)
