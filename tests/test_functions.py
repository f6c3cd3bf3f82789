import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake.functions import parse_instant, polygon_wkt, row_id, utc_date
from alertlake.schemas import POLYGON_COORDINATES

SCHEMA = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", POLYGON_COORDINATES)])


def wkt(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return [r[0] for r in df.select(polygon_wkt(F.col("type"), F.col("coordinates"))).collect()]


def test_polygon_rendering(spark):
    got = wkt(
        spark,
        [
            ("Polygon", [[[-97.0, 35.0], [-96.5, 35.0], [-96.5, 35.25], [-97.0, 35.0]]]),
            ("Polygon", [[[0.0, 0.0], [9.0, 0.0], [9.0, 9.0], [0.0, 0.0]], [[5.0, 1.0], [6.0, 2.0], [6.0, 1.0], [5.0, 1.0]]]),
        ],
    )
    assert got == [
        "POLYGON((-97.0 35.0, -96.5 35.0, -96.5 35.25, -97.0 35.0))",
        "POLYGON((0.0 0.0, 9.0 0.0, 9.0 9.0, 0.0 0.0), (5.0 1.0, 6.0 2.0, 6.0 1.0, 5.0 1.0))",
    ]


@pytest.mark.parametrize(
    "geom_type,coords,expected",
    [
        ("Point", [[[1.0, 2.0]]], None),
        ("MultiPolygon", [[[1.0, 2.0]]], None),
        ("polygon", [[[1.0, 2.0]]], None),
        (None, [[[1.0, 2.0]]], None),
        ("Polygon", None, None),
        ("Polygon", [], None),
        ("Polygon", [[]], "POLYGON(())"),
        ("Polygon", [[[1.0, 2.0], [3.0, 4.0]]], "POLYGON((1.0 2.0, 3.0 4.0))"),
        ("Polygon", [[[1.0, 2.0, 3.0]]], "POLYGON((1.0 2.0))"),
        ("Polygon", [[[1.0]]], None),
        ("Polygon", [[[1.0, None]]], None),
        ("Polygon", [[None]], None),
        ("Polygon", [None], None),
        ("Polygon", [[[0.0005, 1.0]]], "POLYGON((5.0E-4 1.0))"),
    ],
)
def test_polygon_edge_cases(spark, geom_type, coords, expected):
    assert wkt(spark, [(geom_type, coords)]) == [expected]


def test_row_id(spark):
    df = spark.createDataFrame([(None, None), ("ab", "c"), ("a", "bc"), ("A", "z1")], "a string, z string")
    ids = [r[0] for r in df.select(row_id("a", "z")).collect()]
    assert ids[0] == "d41d8cd98f00b204e9800998ecf8427e"
    assert ids[1] == ids[2]
    assert ids[3] == hashlib.md5(b"Az1").hexdigest()


def test_parse_instant(spark):
    df = spark.createDataFrame(
        [("2025-03-30T08:00:00+10:00",), ("2026-03-09T18:37:03-07:00",), ("junk",), ("",), (None,),
         ("2026-02-30T25:61:00Z",), ("not available",)],
        "s string",
    )
    rows = df.select(parse_instant("s").alias("t")).select(F.date_format("t", "yyyy-MM-dd HH:mm:ss")).collect()
    assert [r[0] for r in rows] == ["2025-03-29 22:00:00", "2026-03-10 01:37:03", None, None, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("2025-03-30T22:30:00-05:00",)], "s string")
        assert df.select(utc_date(parse_instant("s"))).first()[0].isoformat() == "2025-03-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
