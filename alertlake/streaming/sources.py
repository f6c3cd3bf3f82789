"""File streams over landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A stream of the files landing under ``root``, oldest first.

    Files are taken in modification-time order. ``maxFileAge`` is lifted so
    that a file landing long after its neighbours is still picked up.
    ``schema`` may include partition columns of the folder layout (e.g.
    ``batch_date``). JSON landings are read as JSON lines.
    """
    reader = (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
    )
    if fmt == "json":
        reader = reader.option("multiLine", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(root)
