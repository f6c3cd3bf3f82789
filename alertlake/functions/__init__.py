"""Column expressions shared by the operators; all run inside the JVM."""

from alertlake.functions.keys import row_id
from alertlake.functions.times import parse_instant, utc_date, utc_midnight, seconds_between
from alertlake.functions.wkt import polygon_wkt, polygon_coordinates

__all__ = [
    "row_id",
    "parse_instant",
    "utc_date",
    "utc_midnight",
    "seconds_between",
    "polygon_wkt",
    "polygon_coordinates",
]
