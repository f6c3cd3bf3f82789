"""Exact summary statistics that scale: quantiles from a value histogram.

An exact percentile aggregate buffers every value of a group in one task. Here
values are first counted per distinct value (a map-side combined
aggregation). The distinct values are then dealt to ranges, each holding values
within about a percent of each other; ranks start from the ranges' totals and
go on inside each range, so a group is spread over many tasks.

Quantiles use linear interpolation between closest ranks: the p-quantile of
sorted values v0..v(n-1) sits at position p*(n-1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_QUANTILES = (("median", 0.5), ("p90", 0.9))

# Ranges that a growth of the value by the factor e is cut into.
RANGES_PER_E = 64


def exact_summary(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    quantiles: Sequence[tuple[str, float]] = DEFAULT_QUANTILES,
    prefix: str = "",
    suffix: str = "",
) -> DataFrame:
    """Per ``by`` group: ``n``, ``min``, ``mean``, each quantile and ``max`` of
    the non-NULL ``value``. With no ``by`` there is always one row (NULL
    statistics when n = 0)."""
    by = list(by)
    vals = df.where(F.col(value).isNotNull())
    hist = vals.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    # Grows with the value, so ranges are in order.
    value_range = F.signum(value) * F.rint(F.log1p(F.abs(F.col(value))) * RANGES_PER_E)
    hist = hist.withColumn("_range", value_range)
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = hist.groupBy(*by, "_range").agg(F.sum("_c").alias("_in_range"))
    totals = totals.select(
        F.struct(*by, "_range").alias("_place"),
        F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_in_range").over(group).alias("_n"),
    )
    running = Window.partitionBy("_place").orderBy(F.col(value).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hist.withColumn("_place", F.struct(*by, "_range")).join(totals, "_place")  # structs match on NULLs too
    ranked = placed.withColumn("_upto", F.col("_before") + F.sum("_c").over(running))

    aggs = [
        F.sum("_c").alias("n"),
        F.min(value).alias("_min"),
        (F.sum(F.col(value) * F.col("_c")) / F.sum("_c")).alias("_mean"),
        F.max(value).alias("_max"),
    ]
    for name, p in quantiles:
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        # The value at 0-based rank r is the first value whose running count exceeds r.
        aggs.append(F.min(F.when(F.col("_upto") > lo, F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_upto") > hi, F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - lo).alias(f"_{name}_frac"))
    summary = ranked.groupBy(*by).agg(*aggs)

    out = [*by, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")]
    out.append(F.col("_min").cast("double").alias(f"{prefix}min{suffix}"))
    out.append(F.col("_mean").cast("double").alias(f"{prefix}mean{suffix}"))
    for name, _ in quantiles:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append((lo_v + (hi_v - lo_v) * frac).cast("double").alias(f"{prefix}{name}{suffix}"))
    out.append(F.col("_max").cast("double").alias(f"{prefix}max{suffix}"))
    return summary.select(*out)
