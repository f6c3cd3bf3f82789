"""Bounded-memory summaries for very large histories.

Distinct counts use HyperLogLog sketches, which merge map-side and keep a
bounded size per group however many alerts a zone sees; they hold up to about
2,000 alerts one by one, so small zones are counted exactly but for chance
collisions. Quantiles use the mergeable sketch behind ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.operators.analytics import recent_alerts

# 2**14 registers: a relative standard error of 0.8 percent.
SKETCH_BITS = 14


def alert_sketch(alert_id: str) -> Column:
    """A sketch of the distinct values of a column."""
    return F.hll_sketch_agg(alert_id, SKETCH_BITS)


def approx_zone_alert_counts(fact: DataFrame) -> DataFrame:
    """Estimated distinct alerts per non-NULL zone; repeats never change an
    estimate."""
    return (
        fact.where(F.col("affectedZone").isNotNull())
        .groupBy("affectedZone")
        .agg(F.hll_sketch_estimate(alert_sketch("alert_id")).alias("alert_count"))
    )


def approx_top_zones(fact: DataFrame, days: int = 30, k: int = 10, as_of=None) -> DataFrame:
    """The ``k`` zones with the highest estimated distinct recent alerts,
    from one sketch per zone (ties to the lower zone id)."""
    counts = approx_zone_alert_counts(recent_alerts(fact, days, as_of))
    return counts.orderBy(F.col("alert_count").desc(), F.col("affectedZone").asc()).limit(k)
