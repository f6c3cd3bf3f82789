"""Overlaps of polygons, against areas worked out by hand and by counting points."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from alertlake.functions.areas import common_area, ring_edges
from alertlake.operators.overlap import polygon_zone_overlap
from alertlake.plans import questions
from tests.conftest import data_dir

SQUARE = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]


def area(one, other):
    return common_area(ring_edges(one), ring_edges(other))


@pytest.mark.parametrize(
    ("other", "expected"),
    [
        ([SQUARE], 16),
        ([[[2, 2], [2, 6], [6, 6], [6, 2]]], 4),  # open, the other way round
        ([[[0, 0], [4, 4], [4, 0]]], 8),
        ([[[0, 0], [4, 4], [4, 0], [0, 4]]], 8),  # crosses itself
        ([SQUARE, [[1, 1], [3, 1], [3, 3], [1, 3]]], 12),
        ([SQUARE, [[1, 1], [3, 1], [3, 3], [1, 3]], [[2, 2], [9, 2], [9, 9], [2, 9]]], 9),  # holes that overlap
        ([[[4, 0], [8, 0], [8, 4], [4, 4]]], 0),
        ([[[1, 1], [2, 1]]], 0),
        ([[]], 0),
        ([[[-1, -1], [5, -1], [5, 5], [-1, 5]]], 16),
    ],
)
def test_areas_worked_out_by_hand(other, expected):
    assert area([SQUARE], other) == pytest.approx(expected) == area(other, [SQUARE])


def inside(x, y, rings):
    def odd(ring):
        edges = zip(ring, ring[1:] + ring[:1])
        return sum((a[1] > y) != (b[1] > y) and x < a[0] + (y - a[1]) / (b[1] - a[1]) * (b[0] - a[0]) for a, b in edges) % 2 == 1

    return odd(rings[0]) and not any(map(odd, rings[1:]))


def test_random_shapes_by_counting_points():
    rng = random.Random(7)
    points = [((i + 0.5) / 100, (j + 0.5) / 100) for i in range(100) for j in range(100)]
    for _ in range(12):
        one, other = ([[[rng.random(), rng.random()] for _ in range(rng.randint(3, 9))] for _ in range(rng.randint(1, 3))] for _ in range(2))
        counted = sum(inside(x, y, one) and inside(x, y, other) for x, y in points) / 10_000
        assert area(one, other) == pytest.approx(counted, abs=0.02)


def test_pairs_of_alerts_and_zones(spark):
    geometry = "struct<coordinates:array<array<array<double>>>,type:string>"

    def square(x, y, size):
        return ([[[x, y], [x + size, y], [x + size, y + size], [x, y + size]]], "Polygon")

    shapes = [("inside", square(0.25, 0.25, 0.5)), ("half", square(3.5, 0.0, 1.0)), ("apart", square(20.0, 0.0, 1.0)), ("beside", square(4.0, 3.0, 1.0)), ("far", square(1e9, 0.0, 2.0)), ("none", None), ("point", ([[[1.0, 1.0]]], "Polygon"))]
    zones = spark.createDataFrame(shapes, f"id string, geometry {geometry}")
    alerts = [
        ("a", "2026-03-01", square(50.0, 50.0, 1.0), ["half"]),
        ("a", "2026-03-02", square(0.0, 0.0, 4.0), None),
        ("a", "2026-03-03", None, ["apart", None]),
        ("b", "2026-03-01", ([[[math.nan, 0.0], [1.0, 0.0], [1.0, 1.0]]], "Polygon"), ["inside"]),
        ("c", "2026-03-01", square(1e9 + 1, 0.0, 9.0), ["far"]),
        (None, "2026-03-01", square(0.0, 0.0, 4.0), None),
    ]
    raw = spark.createDataFrame([(g, (i, z), d) for i, d, g, z in alerts + alerts[:2]], f"geometry {geometry}, properties struct<id:string,affectedZones:array<string>>, day string")
    raw = raw.withColumn("batch_date", F.to_date("day"))
    found = {(r["alert_id"], r["zone_id"]): (round(r["zone_share"], 9), r["named"]) for r in polygon_zone_overlap(raw, zones).collect()}
    assert found == {("a", "inside"): (1.0, False), ("a", "half"): (0.5, True), ("c", "far"): (0.5, True)}


def test_question_equals_comparing_all_pairs(spark):
    folder = data_dir("sf0.001")
    found = {(r["alert_id"], r["zone_id"]): r["zone_share"] for r in questions.polygon_zone_overlap(spark, folder).collect()}
    from alertlake.operators.overlap import latest_polygons, polygons

    alerts = latest_polygons(spark.read.parquet(os.path.join(folder, "alert_features.parquet"))).collect()
    zones = polygons(spark.read.parquet(os.path.join(folder, "zone_shapes.parquet")), F.col("id")).where("rings IS NOT NULL").collect()
    expected = {}
    for zone in zones:
        for alert in alerts[:60]:
            common = area(alert["rings"], zone["rings"])
            if common > 1e-6:
                expected[alert["alert_id"], zone["id"]] = common / area(zone["rings"], zone["rings"])
    chosen = {a["alert_id"] for a in alerts[:60]}
    assert {k: v for k, v in found.items() if k[0] in chosen} == pytest.approx(expected)
