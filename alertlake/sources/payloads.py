"""Raw alert API responses: validation, choice of one response per day, and
unwrapping of the response envelope into one record per feature.

A response row has ``fetch_id``, ``window_start`` (the UTC day it covers),
``fetched_at``, ``status_code`` and ``body`` (the response text). Bodies may be
error documents, truncated, pretty-printed, or lack ``features``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertlake.schemas import RAW_ALERT_FEATURE

# The envelope as far as the load needs it: each feature stays JSON text.
_ENVELOPE = "struct<features: array<string>>"


def _as_json(elements: Column) -> Column:
    """The elements of ``features`` as valid JSON each: reading them as text takes
    the quotes off a string and turns null into NULL. The body is parsed once for
    all its elements."""
    typed = F.try_variant_get(F.try_parse_json(F.col("body")), "$.features", "array<variant>")

    def written(text: Column, element: Column) -> Column:
        return F.when(text.isNull(), "null").when(F.schema_of_variant(element) == "STRING", F.to_json(element)).otherwise(text)

    return F.zip_with(elements, F.coalesce(typed, F.array().cast("array<variant>")), written)


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``is_object`` (body parses as a JSON object), ``features`` (the
    elements of a ``features`` array as single-line JSON, NULL when the key is
    missing or not an array), ``usable`` (status 200 and a JSON object) and
    ``reason`` (``http_error``, ``invalid_json`` or ``no_features``; NULL for
    a clean response)."""
    # Spark's JSON functions ignore what follows the first value. In brackets,
    # a body must be one value alone; it also has to end with its own brace.
    alone = F.size(F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<string>")) == 1
    ended = F.col("body").rlike(r"\}\s*\z")
    is_object = F.coalesce(F.json_object_keys(F.col("body")).isNotNull() & alone & ended, F.lit(False))
    features = F.when(is_object, _as_json(F.from_json(F.col("body"), _ENVELOPE).getField("features")))
    return (
        payloads.withColumn("is_object", is_object)
        .withColumn("features", features)
        .withColumn("usable", (F.col("status_code") == 200) & F.col("is_object"))
        .withColumn(
            "reason",
            F.when(F.col("status_code") != 200, F.lit("http_error"))
            .when(~F.col("is_object"), F.lit("invalid_json"))
            .when(F.col("features").isNull(), F.lit("no_features")),
        )
    )


def stored_features(responses: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """``columns`` of the classified ``responses`` with one ``feature`` a row (NULL
    for a response without any), stored at ``path`` and read back: whatever is asked
    of them afterwards, each body is parsed once."""
    rows = responses.select(*columns, F.explode_outer("features").alias("feature"))
    rows.write.parquet(path)
    return responses.sparkSession.read.schema(rows.schema).parquet(path)


def spread(responses: DataFrame) -> DataFrame:
    """Deal responses out to all tasks. They are few and large, so one task may
    read the file that holds them all, and would parse them alone."""
    return responses.repartition(responses.sparkSession.sparkContext.defaultParallelism)


def choose_daily_responses(classified: DataFrame) -> DataFrame:
    """The response that feeds each day: among usable responses of a
    ``window_start``, the latest ``fetched_at``, ties to the larger
    ``fetch_id``."""
    w = Window.partitionBy("window_start").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return (
        classified.where(F.col("usable"))
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def unwrap_features(payloads: DataFrame) -> DataFrame:
    """One record per element of ``features`` of every body that parses as a
    JSON object, whatever its status; ``position`` is the 0-based index and
    ``feature`` the element as JSON text (equal to it as a JSON value,
    undeclared fields included). A missing or NULL ``features`` gives no rows."""
    classified = payloads if "is_object" in payloads.columns else classify_payloads(payloads)
    return classified.where(F.col("is_object")).select(
        "fetch_id",
        "window_start",
        F.posexplode("features").alias("position", "feature"),
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Responses whose body does not parse as a JSON object, with fetch_id."""
    classified = payloads if "is_object" in payloads.columns else classify_payloads(payloads)
    return classified.where(~F.col("is_object")).select(
        "fetch_id", "window_start", "fetched_at", "status_code", F.lit("invalid_json").alias("reason")
    )


def bad_payload_report(payloads: DataFrame) -> DataFrame:
    """Responses that cannot feed the load, with the first reason that applies,
    and whether a usable response for the same day was fetched later
    (``superseded``)."""
    classified = payloads if "reason" in payloads.columns else classify_payloads(payloads)
    latest_usable = F.max(F.when(F.col("usable"), F.col("fetched_at"))).over(Window.partitionBy("window_start"))
    return (
        classified.select("fetch_id", "window_start", "fetched_at", "status_code", "reason", "usable")
        .withColumn("superseded", F.coalesce(latest_usable > F.col("fetched_at"), F.lit(False)))
        .where(F.col("reason").isNotNull())
        .select("fetch_id", "window_start", "fetched_at", "status_code", "reason", "superseded")
    )


def single_line(feature_json) -> "F.Column":
    """JSON text on one line: line breaks can only sit between tokens of valid
    JSON, so replacing them keeps the value unchanged."""
    return F.regexp_replace(feature_json, r"[\r\n]+", " ")


def features_from_json_text(df: DataFrame, column: str = "feature") -> DataFrame:
    """Parse feature JSON text into the raw alert feature columns
    (``geometry``, ``id``, ``properties``, ``type``), keeping other columns.

    Geometry coordinates stay JSON text, so MultiPolygons and other shapes keep
    their row and simply render no WKT."""
    parsed = F.from_json(F.col(column), RAW_ALERT_FEATURE)
    others = [c for c in df.columns if c != column]
    return df.select(*others, parsed.alias("_f")).select(
        *others,
        F.col("_f.geometry").alias("geometry"),
        F.col("_f.id").alias("id"),
        F.col("_f.properties").alias("properties"),
        F.col("_f.type").alias("type"),
    )
