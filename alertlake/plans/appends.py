"""Appends to production that a failed run leaves unfinished, and the next one
completes.

An append that fails while its files are committed can leave some of its rows
behind. Whether an id is in production then doesn't tell whether all its
copies are. So each append first records the delivery, such as a landing day,
that its ids belong to. A load of another delivery leaves these ids alone, and
a load of the same one adds exactly the copies that are missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from alertlake.operators.production import BATCH_ID_BROADCAST_MAX
from alertlake.operators.zones import sized_broadcast
from alertlake.plans.summaries import add_zone_summaries
from alertlake.plans.tables import TableLocations, append_alerts, existing_ids, read_id_deliveries, read_production
from alertlake.schemas import PARTITION_COLUMN, PRODUCTION_COLUMNS
from alertlake.session import run_folder


def missing_copies(begun: DataFrame, production: DataFrame) -> DataFrame:
    """Rows of ``begun`` that production holds fewer times; equal rows count
    one by one. An id of which production holds a row that ``begun`` lacks was
    delivered anew with other values, and keeps the rows it has."""
    ids = begun.select("id", "delivery").distinct()
    written = production.join(sized_broadcast(ids), "id").select(begun.columns)
    return begun.exceptAll(written).join(written.exceptAll(begun).select("id"), "id", "left_anti").select(begun.columns)


def id_history(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Every recorded or stored ``id``, with its ``owner`` or as ``written``."""
    recorded = read_id_deliveries(spark, tables).select("id", F.col("delivery").alias("owner"), F.lit(False).alias("written"))
    return recorded.unionByName(existing_ids(spark, tables).select("id", F.lit(None).cast("string").alias("owner"), F.lit(True).alias("written")))


def known_ids(history: DataFrame) -> DataFrame:
    return history.groupBy("id").agg(F.min("owner").alias("owner"), F.max("written").alias("written"))


def append_missing(spark: SparkSession, batch: DataFrame, tables: TableLocations, staged: str, batch_rows: int | None = None, cluster: bool = True, summarize: bool = False) -> DataFrame:
    """Append the rows of ``batch`` that production lacks, and return them with
    their ``delivery``. ``batch`` has production's columns and ``delivery``, a name
    that a rerun gives them again, and all rows of an id are of one delivery.
    ``staged`` is the folder for rows on their way.

    With ``summarize`` the daily summaries of zones are brought up to date.

    The history is read by id alone. A batch of few rows (``batch_rows``, if
    known) is broadcast to it, so the history isn't shuffled."""
    history = id_history(spark, tables)
    if batch_rows is not None and batch_rows <= BATCH_ID_BROADCAST_MAX:
        history = history.join(F.broadcast(batch.select("id")), "id", "left_semi")
    known = known_ids(history)
    batch = batch.select(*PRODUCTION_COLUMNS, "delivery")
    own = batch.join(known, "id", "left").where(F.col("owner").isNull() | (F.col("owner") == F.col("delivery")))
    marked = own.select(*batch.columns, F.col("owner").isNotNull().alias("recorded"), F.coalesce("written", F.lit(False)).alias("written"))
    counted = Observation("marked")
    marked.observe(counted, F.count_if("written").alias("written")).write.mode("overwrite").parquet(staged)
    marked = spark.read.schema(marked.schema).parquet(staged)

    rows = marked.where("NOT written").select(batch.columns)
    begun = marked.where("written").select(batch.columns)
    if has_rows(counted, "written", begun):  # these ids belong to the same delivery: a rerun, or an append that failed
        lacking, folder = missing_copies(begun, read_production(spark, tables)), run_folder(spark, "missing-copies")
        lacking.write.parquet(folder)
        rows = rows.unionByName(spark.read.schema(lacking.schema).parquet(folder))
    marked.where("NOT recorded").select("id", "delivery").write.mode("append").parquet(tables.id_deliveries)
    if summarize:  # before the append, and with what a failed one has written
        add_zone_summaries(marked, tables)
    append_alerts(rows.drop("delivery"), tables, cluster=cluster)
    return rows


def append_first_deliveries(spark: SparkSession, facts: DataFrame, tables: TableLocations, order: Sequence[str] = ("delivery",), batch_rows: int | None = None, cluster: bool = True, summarize: bool = False) -> DataFrame:
    """Append what ``append_missing`` would for the first delivery of each id in
    ``facts``, which has production's columns, ``delivery`` and the columns ``order``
    that tell which delivery came first. Returns ``staged_rows`` and ``appended_rows`` per delivery.

    For batches of several deliveries: what becomes of a row is decided on its id and
    place alone, and whole rows are shuffled once, to where they are stored. As in
    ``append_missing``, few ``batch_rows`` are broadcast to the history."""
    place, folder = [PARTITION_COLUMN, "affectedZone", "id", "delivery"], run_folder(spark, "deliveries")
    columns = [*place, "alert_id", "effective"] if summarize else place
    history, arrival = id_history(spark, tables), F.struct(*order)
    if batch_rows is not None and batch_rows <= BATCH_ID_BROADCAST_MAX:
        history = history.join(F.broadcast(facts.select("id")), "id", "left_semi")
    is_first = (arrival == F.min(arrival).over(Window.partitionBy("id"))).alias("is_first")
    marks = facts.select(*columns, is_first).join(known_ids(history), "id", "left")
    own = F.col("owner").isNull() | (F.col("owner") == F.col("delivery"))
    flags = {"kept": F.col("is_first") & own, "recorded": F.col("owner").isNotNull(), "written": F.coalesce("written", F.lit(False))}
    marks = marks.withColumns(flags).groupBy(*columns, *flags).agg(F.count("*").alias("copies"))
    marks.write.parquet(f"{folder}/marks")
    marks = spark.read.schema(marks.schema).parquet(f"{folder}/marks")

    fresh, begun = marks.where("kept AND NOT written"), marks.where("kept AND written")
    lacking = facts.limit(0)
    if not begun.isEmpty():  # a rerun, or an append that failed
        short_ids(facts, begun, read_production(spark, tables)).write.parquet(f"{folder}/short")
        short = spark.read.schema("id string, delivery string").parquet(f"{folder}/short")
        if not short.isEmpty():
            rows = facts.select(*PRODUCTION_COLUMNS, "delivery").join(short, ["id", "delivery"], "left_semi").select(*PRODUCTION_COLUMNS, "delivery")
            missing_copies(rows, read_production(spark, tables)).write.parquet(f"{folder}/lacking")
            lacking = spark.read.schema(rows.schema).parquet(f"{folder}/lacking")
    marks.where("kept AND NOT recorded").select("id", "delivery").write.mode("append").parquet(tables.id_deliveries)
    if summarize:  # before the append, and with what a failed one has written
        add_zone_summaries(marks.where("kept"), tables)
    if not lacking.isEmpty():
        append_alerts(lacking, tables, cluster=cluster)
    if not fresh.isEmpty():
        append_alerts(facts.select(*PRODUCTION_COLUMNS, "delivery"), tables, cluster=cluster, dropped=marks.where("written OR NOT kept").select(place).distinct())
    counts = marks.select("delivery", F.col("copies").alias("staged"), F.when(F.col("kept") & ~F.col("written"), F.col("copies")).otherwise(0).alias("appended"))
    counts = counts.unionByName(lacking.select("delivery", F.lit(0).alias("staged"), F.lit(1).alias("appended")))
    return counts.groupBy("delivery").agg(F.sum("staged").alias("staged_rows"), F.sum("appended").alias("appended_rows"))


def short_ids(facts: DataFrame, begun: DataFrame, production: DataFrame) -> DataFrame:
    """``id`` and ``delivery`` of the ``begun`` ids of which production holds some rows
    of ``facts`` fewer times, and none that ``facts`` lacks. Rows are compared by
    128 bits of hashes, so only these are shuffled."""
    values = [v for c in PRODUCTION_COLUMNS for v in (F.col(c).isNull(), F.col(c))]  # hashes pass over NULLs
    digest = F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b")).alias("digest")
    due = facts.select("id", "delivery", digest).join(begun.select("id", "delivery"), ["id", "delivery"], "left_semi")
    held = production.select("id", F.lit(None).cast("string").alias("delivery"), digest, F.lit(-1).alias("n"))
    rows = due.withColumn("n", F.lit(1)).unionByName(held).groupBy("id", "digest").agg(F.sum("n").alias("n"), F.max("delivery").alias("delivery"))
    ids = rows.groupBy("id").agg(F.max("delivery").alias("delivery"), F.max("n").alias("most"), F.min("n").alias("least"))
    return ids.where("delivery IS NOT NULL AND most > 0 AND least >= 0").select("id", "delivery")


def has_rows(counted: Observation, name: str, rows: DataFrame) -> bool:
    """Whether ``rows`` has any, as counted while they were written. Adaptive
    execution can drop the count with a plan that proves empty; then they are read."""
    try:
        return counted.get[name] > 0
    except Exception:
        return not rows.isEmpty()
