"""Continuously maintained distinct-alert counts from the landing stream.

Each count is a streaming deduplication of (group, alert id) keys followed by
a streaming count per group, both with their state in the checkpoint. Every
micro-batch emits the groups whose count changed (update mode); they are
appended to a count log with the batch id, and the current count of a group
is its entry of the latest batch. A batch replayed after a failure writes the
same values again, so re-delivered rows, restarts and replays never raise a
count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertlake.functions.times import parse_instant


def _append_counts(path: str, keys: Sequence[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*keys, "alert_count", F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode(
            "append"
        ).parquet(path)

    return write


def _distinct_count_query(keyed: DataFrame, keys: list[str], out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    counts = keyed.dropDuplicates([*keys, "alert_id"]).groupBy(*keys).agg(F.count("alert_id").alias("alert_count"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_counts(out, keys))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def zone_alert_counts_stream(raw_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Distinct alerts per zone over raw alert features as they land."""
    keyed = raw_stream.select(
        F.explode(F.col("properties.affectedZones")).alias("affectedZone"),
        F.col("properties.id").alias("alert_id"),
    ).where(F.col("affectedZone").isNotNull())
    return _distinct_count_query(keyed, ["affectedZone"], out, checkpoint, available_now)


def hourly_event_counts_stream(raw_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Distinct alerts per (UTC hour of ``sent``, event) as features land.

    Windows are event-time tumbling hours; with no watermark a file landing
    days late still counts into its own hours.
    """
    sent = parse_instant(F.col("properties.sent"))
    keyed = (
        raw_stream.select(
            F.window(sent, "1 hour").getField("start").alias("window_start"),
            F.col("properties.event").alias("event"),
            F.col("properties.id").alias("alert_id"),
        )
        .where(F.col("window_start").isNotNull() & F.col("alert_id").isNotNull())
    )
    return _distinct_count_query(keyed, ["window_start", "event"], out, checkpoint, available_now)


def read_latest_counts(spark: SparkSession, out: str, keys: Sequence[str], key_types: Sequence[str] | None = None) -> DataFrame:
    """The current count per group: its entry from the latest batch. Before
    the first batch there is no log yet; ``key_types`` (Spark type names of
    ``keys``) then give the empty result its schema."""
    from alertlake.plans.tables import path_exists

    if not path_exists(spark, out):
        types = key_types or ["string"] * len(keys)
        return spark.createDataFrame([], ", ".join([f"`{k}` {t}" for k, t in zip(keys, types)] + ["alert_count bigint"]))
    log = spark.read.parquet(out)
    return log.groupBy(*keys).agg(F.max_by("alert_count", "batch_id").cast("bigint").alias("alert_count"))
