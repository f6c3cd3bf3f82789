"""Fixed schemas of the raw feeds and the warehouse tables.

Schemas are declared, never inferred, and every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Alert properties in the order of the feed's feature schema.
ALERT_PROPERTY_NAMES = [
    "affectedZones", "areaDesc", "category", "certainty", "description",
    "effective", "ends", "event", "expires", "headline", "id", "instruction",
    "messageType", "onset", "replacedAt", "replacedBy", "response", "sender",
    "senderName", "sent", "severity", "status", "urgency",
]

# Properties parsed from ISO-8601 text into UTC instants; onset stays text.
TIME_PROPERTIES = ["effective", "ends", "expires", "replacedAt", "sent"]

ALERT_PROPERTIES = T.StructType(
    [
        T.StructField(name, T.ArrayType(T.StringType()) if name == "affectedZones" else T.StringType())
        for name in ALERT_PROPERTY_NAMES
    ]
)

# Polygon coordinates: rings -> positions -> [lon, lat, ...].
POLYGON_COORDINATES = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))

# Geometry as read from raw JSON: coordinates are kept as JSON text so that
# any geometry type (Point, MultiPolygon, ...) reads without failing the file;
# Polygon coordinates are parsed later.
RAW_GEOMETRY = T.StructType(
    [T.StructField("coordinates", T.StringType()), T.StructField("type", T.StringType())]
)

# One raw alert feature as delivered in a JSON feed.
RAW_ALERT_FEATURE = T.StructType(
    [
        T.StructField("geometry", RAW_GEOMETRY),
        T.StructField("id", T.StringType()),
        T.StructField("properties", ALERT_PROPERTIES),
        T.StructField("type", T.StringType()),
    ]
)

# One raw zone feature.
RAW_ZONE_FEATURE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "properties",
            T.StructType([T.StructField("name", T.StringType()), T.StructField("state", T.StringType())]),
        ),
    ]
)

# The fact table: one row per (alert, affected zone), in table order.
FACT_FIELDS = [
    ("id", T.StringType()),
    ("geometry_wkt", T.StringType()),
    ("affectedZone", T.StringType()),
    ("areaDesc", T.StringType()),
    ("category", T.StringType()),
    ("certainty", T.StringType()),
    ("description", T.StringType()),
    ("effective", T.TimestampType()),
    ("ends", T.TimestampType()),
    ("event", T.StringType()),
    ("expires", T.TimestampType()),
    ("headline", T.StringType()),
    ("alert_id", T.StringType()),
    ("instruction", T.StringType()),
    ("messageType", T.StringType()),
    ("onset", T.StringType()),
    ("replacedAt", T.TimestampType()),
    ("replacedBy", T.StringType()),
    ("response", T.StringType()),
    ("sender", T.StringType()),
    ("senderName", T.StringType()),
    ("sent", T.TimestampType()),
    ("severity", T.StringType()),
    ("status", T.StringType()),
    ("urgency", T.StringType()),
]
FACT_COLUMNS = [name for name, _ in FACT_FIELDS]
FACT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FACT_FIELDS])

# The stored production table adds its partition column.
PARTITION_COLUMN = "effective_date"
PRODUCTION_COLUMNS = FACT_COLUMNS + [PARTITION_COLUMN]
PRODUCTION_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])

ZONE_LOOKUP_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType()), T.StructField("state", T.StringType())]
)

# Severity values of the alert vocabulary.
STANDARD_SEVERITIES = ["Extreme", "Severe", "Moderate", "Minor", "Unknown"]
