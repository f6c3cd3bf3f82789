"""Maintenance of production: one row per surrogate id, in files of a good size.

The load lets in-day repeats through (every copy of a new id is appended), and
each load adds files of its own to the days it touches. Compaction keeps, per
id, the row with the latest ``sent`` (NULL last), then the least remaining
columns, and packs days that lie in more files than their size needs. Only days
with something to mend are rewritten: their rows are written to the run's
folder first and then replace exactly those partitions.

The files that a compaction leaves are recorded. A day is looked at again only
once it has files that the record lacks.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from alertlake.operators.transform import dedup_by_id
from alertlake.operators.zones import sized_broadcast
from alertlake.plans.tables import SETTLED, TableLocations, in_days, path_exists, production_files, read_production, replace_production_days
from alertlake.schemas import PARTITION_COLUMN, PRODUCTION_COLUMNS
from alertlake.session import run_folder, use_utc

PACKED_FILE_BYTES = 256 << 20


def compact_production(spark: SparkSession, tables: TableLocations, file_bytes: int = PACKED_FILE_BYTES) -> int:
    """Compact production in place, in files of about ``file_bytes``; returns the
    number of rewritten partitions (0 when there is nothing to do). Compacting
    twice equals compacting once."""
    use_utc(spark)
    files = production_files(spark, tables)
    packed = spark.read.schema(files.schema).parquet(tables.packed_files) if path_exists(spark, tables.packed_files) else files.limit(0)
    packed = packed.select(F.struct(PARTITION_COLUMN, "file").alias("place"), F.lit(True).alias("packed"))
    known = files.withColumn("place", F.struct(PARTITION_COLUMN, "file")).join(packed, "place", "left")
    sizes = known.groupBy(PARTITION_COLUMN).agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.count_if(F.col("packed").isNull()).alias("fresh"))
    bytes_of = {r[PARTITION_COLUMN]: r for r in sizes.collect()}  # one row per day
    if not any(r.fresh for r in bytes_of.values()):
        return 0
    scattered = {day for day, r in bytes_of.items() if r.fresh and r.files > math.ceil(r.bytes / file_bytes)}

    prod = read_production(spark, tables)
    repeated = prod.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("id")
    # The partitions holding a repeated id: at most one row per day.
    days = list(scattered | {r[0] for r in prod.join(repeated, "id", "left_semi").select(PARTITION_COLUMN).distinct().collect()})
    if days:
        # Loads no longer add copies of these ids, whatever delivery they are of.
        repeated.select("id", F.lit(SETTLED).alias("delivery")).write.mode("append").parquet(tables.id_deliveries)
        # Partition pruning: only the affected days are read and rewritten.
        scratch = run_folder(spark, "compact")
        rows, several = prod.where(in_days(days)).select(*PRODUCTION_COLUMNS), sized_broadcast(repeated)
        kept = dedup_by_id(rows.join(several, "id", "left_semi")).select(*PRODUCTION_COLUMNS)
        rows.join(several, "id", "left_anti").select(*PRODUCTION_COLUMNS).unionByName(kept).write.parquet(scratch)
        count = math.ceil(sum(bytes_of[day].bytes for day in days) / file_bytes)
        replace_production_days(spark, spark.read.schema(prod.schema).parquet(scratch), days, tables, files=count)
    production_files(spark, tables).write.mode("overwrite").parquet(tables.packed_files)
    return len(days)
