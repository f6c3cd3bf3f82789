"""Landing raw API responses as they are fetched.

Each micro-batch of responses is classified: unusable ones are appended to
the quarantine table; for every day, the newest usable response of the batch
replaces that day's landing when it is newer (fetch time, then fetch id)
than the response already landed, which a landing manifest records. Old
responses replayed later therefore never overwrite newer landings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alertlake.plans.ingest import QUARANTINE_COLUMNS
from alertlake.plans.tables import TableLocations, land_chosen, path_exists
from alertlake.session import run_folder
from alertlake.sources.payloads import choose_daily_responses, classify_payloads


def _manifest_path(tables: TableLocations) -> str:
    return f"{tables.raw_alerts}_manifest"


def read_chosen(batch: DataFrame, chosen: DataFrame) -> DataFrame:
    """``window_start`` and ``features`` of the responses of ``batch`` that ``chosen``
    names, at most one per day."""
    fetch = F.struct("window_start", "fetched_at", "fetch_id").alias("_fetch")  # structs match on NULLs too
    named = classify_payloads(batch.select("*", fetch).join(F.broadcast(chosen.select(fetch)), "_fetch"))
    # Should a fetch be listed twice, a usable row of it is taken.
    pick = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("usable"))).alias("_pick")
    return named.select("window_start", "features", pick).where("_pick = 1").drop("_pick")


def land_micro_batch(batch: DataFrame, batch_id: int, tables: TableLocations) -> None:
    spark, folder = batch.sparkSession, run_folder(batch.sparkSession, "fetch-verdicts")
    # All bodies are parsed once, for their verdicts. Only the chosen ones are read again, for their features.
    verdicts = classify_payloads(batch).withColumn("reason", F.when(~F.col("usable"), F.col("reason"))).select(*QUARANTINE_COLUMNS, "usable")
    verdicts.write.parquet(folder)
    judged = spark.read.schema(verdicts.schema).parquet(folder)
    judged.where(~F.col("usable")).select(*QUARANTINE_COLUMNS).write.mode("append").parquet(tables.quarantine)
    chosen = choose_daily_responses(judged)
    manifest = _manifest_path(tables)
    if path_exists(spark, manifest):
        landed = (
            spark.read.parquet(manifest)
            .groupBy("window_start")
            .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_landed"))
        )
        chosen = chosen.join(landed, "window_start", "left").where(
            F.col("_landed").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("_landed"))
        )
    land_chosen(read_chosen(batch, chosen), tables.raw_alerts)
    chosen.select("window_start", "fetched_at", "fetch_id", F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode(
        "append"
    ).parquet(manifest)


def raw_landing_stream(
    spark: SparkSession,
    payload_stream: DataFrame,
    tables: TableLocations,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing the responses of ``payload_stream`` (rows of
    fetch_id, window_start, window_end, fetched_at, status_code, body)."""
    writer = (
        payload_stream.writeStream.foreachBatch(lambda df, bid: land_micro_batch(df, bid, tables))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
