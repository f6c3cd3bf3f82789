"""Rules of the incremental load, stated as set operations.

The production table is append-only: a day's fact rows are appended when their
surrogate ``id`` is not yet in production, all in-day copies included; a later
copy of a known id (even a replaced one) adds nothing. Loading days one at a
time in ascending order therefore keeps exactly the rows whose landing day is
the earliest landing day of their id. ``first_delivery`` applies that rule to
many days in one job; ``new_rows`` is the keyed difference of one load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.operators.transform import partition_by_day, transform_alerts
from alertlake.schemas import FACT_COLUMNS, PARTITION_COLUMN, PRODUCTION_COLUMNS


# A batch with at most this many distinct ids has them broadcast to filter the
# history scan (about 60 bytes per id).
BATCH_ID_BROADCAST_MAX = 1_000_000


def new_rows(
    batch: DataFrame,
    existing_ids: DataFrame,
    broadcast_max: int | None = BATCH_ID_BROADCAST_MAX,
    batch_rows: int | None = None,
) -> DataFrame:
    """Rows of ``batch`` whose ``id`` is not among ``existing_ids`` (left anti
    join on ``id``). Duplicates inside the batch are kept.

    Only the ``id`` column of production is read. A left anti join can only
    broadcast its right side, the ever-growing history, so a plain join would
    shuffle every production id on every load. When the batch's distinct ids
    are few (checked with a bounded count of its rows), they are broadcast
    instead to keep only the matching history ids map-side, and the batch is
    anti-joined with that small set. Larger batches use the shuffle join.
    ``batch_rows``, a known row count of the batch, saves the count.
    """
    history = existing_ids.select("id")
    if broadcast_max:
        # Repeated ids are harmless in the broadcast hash relation of a semi
        # join, so the batch's id column is broadcast as is, without a shuffle.
        batch_ids = batch.select("id")
        small = batch_rows <= broadcast_max if batch_rows is not None else None
        if small is None:
            small = batch_ids.limit(broadcast_max + 1).count() <= broadcast_max
        if small:
            hits = history.join(F.broadcast(batch_ids), on="id", how="left_semi")
            return batch.join(hits, on="id", how="left_anti")
    return batch.join(history, on="id", how="left_anti")


def first_delivery(facts: DataFrame, order: Sequence[str] = ("batch_date",)) -> DataFrame:
    """Keep the rows whose ``order`` value (e.g. landing day, or landing time
    then day) is the least among rows of the same ``id``; ties keep all copies.

    One shuffle on ``id``. An id is a single (alert, zone) pair, so a hot zone
    or a hot sender does not concentrate rows here.
    """
    key = F.struct(*[F.col(c) for c in order])
    first = F.min(key).over(Window.partitionBy("id"))
    return facts.withColumn("_first", first).where(key == F.col("_first")).drop("_first")


def later_deliveries(facts: DataFrame) -> DataFrame:
    """Day, zone, id and ``batch_date`` of the rows that ``first_delivery`` leaves
    out. Only these columns are shuffled."""
    key = F.struct("batch_date")
    places = facts.select(PARTITION_COLUMN, "affectedZone", "id", "batch_date")
    return places.withColumn("_first", F.min(key).over(Window.partitionBy("id"))).where(key > F.col("_first")).drop("_first").distinct()


def production_rows(raw: DataFrame) -> DataFrame:
    """The production table that day-by-day loads of ``raw`` (all landing days,
    starting empty) leave behind: 25 fact columns plus ``effective_date``."""
    facts = transform_alerts(raw, keep=("batch_date",))
    return partition_by_day(first_delivery(facts)).select(*PRODUCTION_COLUMNS)


def latest_per_alert(fact: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL ``alert_id``: the row with the latest ``sent``
    (NULL last), then the lowest ``id``."""
    w = Window.partitionBy("alert_id").orderBy(F.col("sent").desc_nulls_last(), F.col("id").asc())
    kept = (
        fact.where(F.col("alert_id").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
    return kept.select(*columns) if columns is not None else kept


def alert_zones(fact: DataFrame) -> DataFrame:
    """Distinct (alert_id, affectedZone) pairs with both values present: the
    zones an alert applies to, over all of its rows."""
    return (
        fact.where(F.col("alert_id").isNotNull() & F.col("affectedZone").isNotNull())
        .select("alert_id", "affectedZone")
        .distinct()
    )


def fact_columns(df: DataFrame) -> DataFrame:
    """Project to the 25 fact columns in table order."""
    return df.select(*FACT_COLUMNS)
