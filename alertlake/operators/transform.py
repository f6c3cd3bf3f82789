"""The alert transform: raw GeoJSON features to fact rows.

``transform_alerts`` = geometry to WKT, properties lifted to columns, times
parsed, fan-out to one row per affected zone, surrogate key. Everything that
does not depend on the zone is computed once per feature, before the fan-out,
and no step shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.keys import row_id
from alertlake.functions.times import parse_instant, utc_date
from alertlake.functions.wkt import polygon_coordinates, polygon_wkt
from alertlake.schemas import (
    ALERT_PROPERTY_NAMES,
    FACT_COLUMNS,
    PARTITION_COLUMN,
    TIME_PROPERTIES,
)

# Columns of the raw feature that ride along with fact rows when present.
CARRIED_COLUMNS = ("batch_date", "landed_at")


def _carried(raw: DataFrame, keep: Sequence[str] | None) -> list[str]:
    names = CARRIED_COLUMNS if keep is None else keep
    return [c for c in names if c in raw.columns]


def flatten_alerts(raw: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Alert-grain flat table: every property lifted to a same-named column
    with its text unchanged (``id`` becomes ``alert_id``), one row per raw
    feature, zones not fanned out; the feature's own id, type and geometry are
    dropped. A NULL ``properties`` gives NULL in every lifted column."""
    lifted = [
        F.col(f"properties.{name}").alias("alert_id" if name == "id" else name)
        for name in ALERT_PROPERTY_NAMES
    ]
    # alert_id first, then the properties in feed order.
    lifted = [lifted[ALERT_PROPERTY_NAMES.index("id")]] + [
        c for n, c in zip(ALERT_PROPERTY_NAMES, lifted) if n != "id"
    ]
    return raw.select(*lifted, *_carried(raw, keep))


def geometry_wkt(raw: DataFrame) -> "F.Column":
    """WKT column of a raw feature's ``geometry`` (Polygon only, else NULL)."""
    coords_type = raw.schema["geometry"].dataType["coordinates"].dataType
    geometry = F.col("geometry")
    return polygon_wkt(geometry.getField("type"), polygon_coordinates(geometry, coords_type))


def with_geometry_wkt(raw: DataFrame) -> DataFrame:
    """One row per raw feature: ``feature_id``, ``alert_id``, ``batch_date``
    and ``geometry_wkt``."""
    return raw.select(
        F.col("id").alias("feature_id"),
        F.col("properties.id").alias("alert_id"),
        *_carried(raw, ("batch_date",)),
        geometry_wkt(raw).alias("geometry_wkt"),
    )


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """One row per raw feature: the five time properties as UTC instants
    (invalid text gives NULL), ``onset`` unchanged as text."""
    return raw.select(
        F.col("properties.id").alias("alert_id"),
        *_carried(raw, ("batch_date",)),
        *[parse_instant(F.col(f"properties.{name}")).alias(name) for name in TIME_PROPERTIES],
        F.col("properties.onset").alias("onset"),
    )


def explode_zones(df: DataFrame, array_column: str = "affectedZones", zone_column: str = "affectedZone") -> DataFrame:
    """One row per element of the zone array. A NULL or empty array drops the
    row; repeated and NULL elements are kept (``explode``, not
    ``explode_outer``)."""
    others = [c for c in df.columns if c != array_column]
    return df.select(*others, F.explode(F.col(array_column)).alias(zone_column))


def zone_fanout(raw: DataFrame) -> DataFrame:
    """``alert_id``, ``batch_date`` and ``affectedZone`` per raw feature and
    zone element."""
    base = raw.select(
        F.col("properties.id").alias("alert_id"),
        *_carried(raw, ("batch_date",)),
        F.col("properties.affectedZones").alias("affectedZones"),
    )
    return explode_zones(base)


def with_row_id(df: DataFrame) -> DataFrame:
    """Prepend the surrogate key ``id`` of each (alert_id, affectedZone) row."""
    return df.select(row_id("alert_id", "affectedZone").alias("id"), *[c for c in df.columns if c != "id"])


def transform_alerts(raw: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Raw alert features to the 25 fact columns, one row per affected zone.

    ``keep`` names raw columns to carry after the fact columns (by default
    ``batch_date`` and ``landed_at`` when present).
    """
    carried = _carried(raw, keep)
    per_feature = raw.select(
        geometry_wkt(raw).alias("geometry_wkt"),
        F.col("properties.affectedZones").alias("affectedZones"),
        *[
            (
                parse_instant(F.col(f"properties.{name}"))
                if name in TIME_PROPERTIES
                else F.col(f"properties.{name}")
            ).alias("alert_id" if name == "id" else name)
            for name in ALERT_PROPERTY_NAMES
            if name != "affectedZones"
        ],
        *carried,
    )
    fanned = explode_zones(per_feature)
    return fanned.select(
        row_id("alert_id", "affectedZone").alias("id"),
        *[c for c in FACT_COLUMNS if c != "id"],
        *carried,
    )


def partition_by_day(facts: DataFrame) -> DataFrame:
    """Attach ``effective_date``, the UTC calendar date of ``effective``
    (NULL when ``effective`` is NULL); the stored partition column."""
    return facts.withColumn(PARTITION_COLUMN, utc_date("effective"))


def dedup_by_id(facts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly one row per ``id``: the latest ``sent`` (NULL last), then the
    least remaining columns compared left to right (NULL first). Exact repeats
    collapse to one row.

    Rows are hash-partitioned on ``id``, which has no hot key: an id is one
    (alert, zone) pair.
    """
    cols = list(columns) if columns is not None else list(facts.columns)
    order = [F.col("sent").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in cols if c not in ("id", "sent")]
    w = Window.partitionBy("id").orderBy(*order)
    return facts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
