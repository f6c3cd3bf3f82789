"""GeoJSON Polygon geometry to WKT text as a native Spark expression.

The whole rendering is built from higher-order functions (``forall``,
``transform``, ``array_join``) so it runs in the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake.schemas import POLYGON_COORDINATES


def polygon_coordinates(geometry: Column, coordinates_type: T.DataType) -> Column:
    """Typed Polygon coordinates (rings -> positions -> ordinates).

    Raw JSON feeds keep ``coordinates`` as JSON text, because its nesting depends
    on the geometry type; it is parsed only for Polygons, and nesting that does
    not fit (a MultiPolygon mislabelled, say) yields NULL. Already typed
    coordinates pass through.
    """
    coords = geometry.getField("coordinates")
    if isinstance(coordinates_type, T.StringType):
        return F.when(
            geometry.getField("type") == F.lit("Polygon"),
            F.from_json(coords, POLYGON_COORDINATES),
        )
    return coords


def _ordinate(x: Column) -> Column:
    # Doubles print with at least one decimal (35 -> 35.0); magnitudes under
    # 1e-3 print in exponent form of the same value (5.0E-4).
    return x.cast("string")


def _position_ok(p: Column) -> Column:
    return (
        p.isNotNull()
        & (F.size(p) >= 2)
        & F.get(p, 0).isNotNull()
        & F.get(p, 1).isNotNull()
    )


def _ring_ok(r: Column) -> Column:
    return r.isNotNull() & F.forall(r, _position_ok)


def _ring_text(r: Column) -> Column:
    positions = F.transform(r, lambda p: F.concat(_ordinate(F.get(p, 0)), F.lit(" "), _ordinate(F.get(p, 1))))
    return F.concat(F.lit("("), F.array_join(positions, ", "), F.lit(")"))


def polygon_wkt(geom_type: Column, coordinates: Column) -> Column:
    """``POLYGON((lon lat, ...), (...))`` for type exactly ``Polygon`` with at
    least one ring; NULL otherwise.

    Ring and position order are kept and rings are not closed or validated; an
    empty ring gives ``()``. Only the first two ordinates of a position are
    used. A NULL ring, NULL position, NULL ordinate or a position with fewer
    than two values makes the whole value NULL.
    """
    rendered = F.concat(F.lit("POLYGON("), F.array_join(F.transform(coordinates, _ring_text), ", "), F.lit(")"))
    usable = (
        (geom_type == F.lit("Polygon"))
        & coordinates.isNotNull()
        & (F.size(coordinates) > 0)
        & F.forall(coordinates, _ring_ok)
    )
    return F.when(usable, rendered)
