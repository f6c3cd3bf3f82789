"""The zone dimension: flattening, validation and enrichment of fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.schemas import RAW_ZONE_FEATURE

# A lookup up to this many rows is broadcast to the fact side; the zone
# snapshot is a national list of a few thousand zones.
ZONE_BROADCAST_MAX_ROWS = 2_000_000


def flatten_zones(raw_zones: DataFrame) -> DataFrame:
    """``id`` (the top-level id), ``name`` and ``state`` per zone feature, text
    unchanged; a NULL properties struct gives NULL name and state."""
    return raw_zones.select(
        F.col("id"),
        F.col("properties.name").alias("name"),
        F.col("properties.state").alias("state"),
    )


def zone_snapshot_check(raw_zones: DataFrame) -> DataFrame:
    """Rows of a zone snapshot with a problem: ``dup_id`` (id on another row
    too), ``no_name`` (NULL or blank name), ``untidy_name`` (surrounding white
    space), ``no_state``. Rows with no flag are not reported."""
    name = F.col("properties.name")
    # Leading and trailing white space of any kind (tabs and line breaks too).
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    flagged = raw_zones.select(
        "id",
        (F.count(F.lit(1)).over(Window.partitionBy("id")) > 1).alias("dup_id"),
        (name.isNull() | (trimmed == F.lit(""))).alias("no_name"),
        (name.isNotNull() & (name != trimmed)).alias("untidy_name"),
        F.col("properties.state").isNull().alias("no_state"),
    )
    return flagged.where(F.col("dup_id") | F.col("no_name") | F.col("untidy_name") | F.col("no_state"))


def sized_broadcast(df: DataFrame, max_rows: int = ZONE_BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``
    unchanged (a shuffle join with adaptive skew handling takes over)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_zone_details(fact: DataFrame, zones: DataFrame, checked: bool = True) -> DataFrame:
    """All fact columns plus ``name`` and ``state`` of the lookup row whose
    ``id`` equals ``affectedZone``; unknown and NULL zones keep their row with
    NULL details. Zone ids must be unique.

    The lookup is broadcast after its size is checked, so the hot zones of the
    fact side never meet in one shuffle partition.
    """
    lookup = zones.select(F.col("id").alias("_zone_id"), "name", "state")
    if checked:
        lookup = sized_broadcast(lookup)
    return fact.join(lookup, fact["affectedZone"] == lookup["_zone_id"], "left").drop("_zone_id")


def zone_history(features: DataFrame) -> DataFrame:
    """``id``, ``name``, ``state``, ``held_from`` and ``held_to`` of every zone, from
    the features of usable responses (``fetch_id``, ``fetched_at``, ``feature`` as JSON text).

    Each response replaces the whole lookup when it is fetched; of several at one
    time the largest ``fetch_id`` counts. What the first lookup says also held
    before it (``held_from`` NULL), and the last one still holds (``held_to``
    NULL). A zone that a lookup lacks has a gap."""
    fetches = features.groupBy("fetched_at").agg(F.max("fetch_id").alias("fetch_id"))
    in_order = Window.orderBy("fetched_at")  # one row per fetch of the whole feed
    lookups = fetches.select(
        "fetch_id",
        F.row_number().over(in_order).alias("lookup"),
        F.when(F.row_number().over(in_order) > 1, F.col("fetched_at")).alias("since"),
        F.lead("fetched_at").over(in_order).alias("until"),
    )
    features = features.join(lookups, "fetch_id")
    zones = features.select("lookup", "since", "until", F.from_json("feature", RAW_ZONE_FEATURE).alias("zone"))
    details = F.struct(F.col("zone.properties.name").alias("name"), F.col("zone.properties.state").alias("state"))
    zones = zones.groupBy("lookup", "since", "until", F.col("zone.id").alias("id")).agg(F.min(details).alias("details"))
    # Lookups in a row that say the same are as far apart as their places.
    run = F.col("lookup") - F.row_number().over(Window.partitionBy("id", "details").orderBy("lookup"))
    held = zones.where("id IS NOT NULL").withColumn("run", run).groupBy("id", "details", "run")
    held = held.agg(F.min_by("since", "lookup").alias("held_from"), F.max_by("until", "lookup").alias("held_to"))
    return held.select("id", "details.name", "details.state", "held_from", "held_to")


def with_zone_details_at_effective(fact: DataFrame, history: DataFrame) -> DataFrame:
    """All fact columns plus the ``name`` and ``state`` that the zone had at
    ``effective``, from ``zone_history``; NULL where no lookup of that time has it."""
    held = sized_broadcast(history.withColumnRenamed("id", "_zone_id"))
    began = F.col("held_from").isNull() | (F.col("effective") >= F.col("held_from"))
    lasts = F.col("held_to").isNull() | (F.col("effective") < F.col("held_to"))
    match = (F.col("affectedZone") == F.col("_zone_id")) & F.col("effective").isNotNull() & began & lasts
    return fact.join(held, match, "left").drop("_zone_id", "held_from", "held_to")
