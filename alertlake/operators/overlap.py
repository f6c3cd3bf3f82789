"""Which zones an alert's polygon covers, and how much of each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.functions.areas import common_area, ring_edges
from alertlake.functions.wkt import polygon_coordinates
from alertlake.operators.transform import geometry_wkt

# Smaller common areas come from shared borders.
LEAST_AREA = 1e-6

# Shapes meet by the cells of a grid that they reach. What lies beyond the
# globe counts with the cells at its edge, which bounds the cells of a shape.
CELL_DEGREES = 1.0
GRID = {"x": (-360, 360), "y": (-90, 90)}


def polygons(features: DataFrame, *keep: Column) -> DataFrame:
    """``keep`` columns with ``wkt`` and ``rings`` (NULL unless the geometry is
    a polygon that has a WKT text)."""
    rings = polygon_coordinates(F.col("geometry"), features.schema["geometry"].dataType["coordinates"].dataType)
    rows = features.select(*keep, geometry_wkt(features).alias("wkt"), rings.alias("rings"))
    return rows.withColumn("rings", F.when(F.col("wkt").isNotNull(), F.col("rings")))


def with_box(shapes: DataFrame, prefix: str) -> DataFrame:
    """Shapes whose ordinates are all finite, with the borders of their box
    and one row per grid cell (``cell_x``, ``cell_y``) that it reaches."""
    points = F.flatten("rings")
    for axis, place in (("x", 0), ("y", 1)):
        ordinates = F.transform(points, lambda p: F.get(p, F.lit(place)))
        shapes = shapes.withColumns({f"{prefix}_{axis}": F.array_min(ordinates), f"{prefix}_{axis}_end": F.array_max(ordinates), f"finite_{axis}": F.forall(ordinates, lambda o: F.abs(o) < float("inf"))})
    shapes = shapes.where("finite_x AND finite_y").drop("finite_x", "finite_y")
    for axis in GRID:
        cells = F.sequence(cell(F.col(f"{prefix}_{axis}"), axis), cell(F.col(f"{prefix}_{axis}_end"), axis))
        shapes = shapes.withColumn(f"cell_{axis}", F.explode(cells))
    return shapes


def cell(ordinate: Column, axis: str) -> Column:
    lowest, highest = GRID[axis]
    return F.floor(F.greatest(F.least(ordinate, F.lit(float(highest))), F.lit(float(lowest))) / CELL_DEGREES)


def latest_polygons(raw: DataFrame) -> DataFrame:
    """One row per alert: ``alert_id``, the ``rings`` of its latest delivery
    with a polygon (ties to the lesser WKT), and all ``zones`` it ever named."""
    rows = polygons(raw, F.col("properties.id").alias("alert_id"), "batch_date", F.col("properties.affectedZones").alias("named_zones"))
    age = F.datediff(F.lit("9999-12-31"), "batch_date")
    latest = F.min(F.when(F.col("wkt").isNotNull(), F.struct(age.alias("age"), "wkt", "rings")))
    named = F.array_distinct(F.flatten(F.collect_set("named_zones")))
    return rows.where("alert_id IS NOT NULL").groupBy("alert_id").agg(latest.alias("latest"), named.alias("zones")).where("latest IS NOT NULL").select("alert_id", "latest.rings", "zones")


def measure_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [ring_edges(rings) for rings in batch.column("rings").to_pylist()]
        areas = pa.array([common_area(e, e) for e in edges], pa.float64())
        yield pa.RecordBatch.from_arrays([*batch.columns, areas], [*batch.schema.names, "area"])


def measure_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("rings").to_pylist(), batch.column("zone_rings").to_pylist())
        common = np.array([common_area(ring_edges(one), ring_edges(other)) for one, other in pairs])
        share = pa.array(common / batch.column("area").to_numpy())
        kept = pa.RecordBatch.from_arrays([batch.column("alert_id"), batch.column("zone_id"), share, batch.column("named")], ["alert_id", "zone_id", "zone_share", "named"])
        yield kept.filter(pa.array(common > LEAST_AREA))


def polygon_zone_overlap(raw: DataFrame, zone_shapes: DataFrame) -> DataFrame:
    """One row per alert and zone whose shapes share an area: ``alert_id``,
    ``zone_id``, ``zone_share`` (the part of the zone that the alert covers)
    and ``named``, whether the alert lists the zone.

    Both sides meet by grid cells, so only neighbours are compared. A pair that
    shares several cells is taken in the one with the lower left corner of
    the common part of both boxes."""
    zones = polygons(zone_shapes, F.col("id").alias("zone_id")).where("rings IS NOT NULL").select("zone_id", "rings")
    zones = zones.mapInArrow(measure_zones, "zone_id string, rings array<array<array<double>>>, area double").where(F.col("area") > LEAST_AREA)
    zones = with_box(zones.withColumnRenamed("rings", "zone_rings").withColumn("rings", F.col("zone_rings")), "zone").drop("rings")
    alerts = with_box(latest_polygons(raw), "alert")
    pairs = alerts.join(zones, ["cell_x", "cell_y"])
    for axis in GRID:
        low, high = F.greatest(f"alert_{axis}", f"zone_{axis}"), F.least(f"alert_{axis}_end", f"zone_{axis}_end")
        pairs = pairs.where((low < high) & (cell(low, axis) == F.col(f"cell_{axis}")))
    named = F.coalesce(F.array_contains("zones", F.col("zone_id")), F.lit(False))
    return pairs.select("alert_id", "rings", "zone_id", "zone_rings", "area", named.alias("named")).mapInArrow(
        measure_overlaps, "alert_id string, zone_id string, zone_share double, named boolean"
    )
