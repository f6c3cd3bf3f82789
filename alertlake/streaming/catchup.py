"""Incremental catch-up load: every landed alert file not yet processed is
loaded into production, then the query stops.

Each micro-batch is loaded like a daily load: its transformed rows replace
staging, the rows of each id from the earliest-arriving file of the batch
(landing time, then landing day) are kept, and those whose id production
lacks are appended. Progress lives in the checkpoint and the id state lives
in the production table itself, so a restart or a replayed file never loses
or duplicates rows, and the result does not depend on how files are grouped
into micro-batches (as long as files land in arrival order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from alertlake.operators.transform import partition_by_day, transform_alerts
from alertlake.plans.appends import append_first_deliveries
from alertlake.plans.tables import TableLocations, ensure_tables
from alertlake.session import use_utc
from alertlake.streaming.sources import file_stream

ARRIVAL_ORDER = ("landed_at", "batch_date")


def load_micro_batch(batch: DataFrame, batch_id: int, tables: TableLocations) -> None:
    """Load one micro-batch of raw alert features (with ``batch_date`` and,
    when present, ``landed_at``) into ``tables``."""
    spark = batch.sparkSession
    order = [c for c in ARRIVAL_ORDER if c in batch.columns]
    # Staging keeps the arrival columns after the 25 fact columns.
    facts = transform_alerts(batch, keep=order)
    observed = Observation(f"staged-{batch_id}")
    facts.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(tables.staging)
    staged = spark.read.schema(facts.schema).parquet(tables.staging)
    try:
        staged_rows = int(observed.get.get("rows", 0))
    except Exception:  # metrics dropped by adaptive execution: count the copy
        staged_rows = staged.count()
    facts = partition_by_day(staged).withColumn("delivery", F.concat_ws(" ", *(F.col(c).cast("string") for c in order)))
    append_first_deliveries(spark, facts, tables, order=order, batch_rows=staged_rows)


def ingest_stream(
    spark: SparkSession,
    landing_root: str,
    schema: T.StructType,
    tables: TableLocations,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the catch-up load of every unprocessed file under
    ``landing_root``; the query stops once they are loaded."""
    use_utc(spark)
    ensure_tables(spark, tables)
    stream = file_stream(spark, landing_root, schema, fmt, max_files_per_trigger)
    if "landed_at" not in schema.names:
        # Files without a landing time arrived when they were last written.
        stream = stream.withColumn("landed_at", F.col("_metadata.file_modification_time"))
    return (
        stream.writeStream.foreachBatch(lambda df, bid: load_micro_batch(df, bid, tables))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
