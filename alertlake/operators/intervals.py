"""Interval sweeps per key: concurrency peaks and covered time.

Each interval [start, end) becomes a +1 event at ``start`` and a -1 event at
``end``; events at one instant are netted, so an interval ending at ``t``
never overlaps one starting at ``t``. The running sum of the net events in
time order is the number of intervals in force.

A running sum per key would put every event of a hot key (one marine zone
carries a tenth of all alerts) into a single task. The sweep is therefore a
two-level prefix sum: events are cut into (key, time bucket) groups, each
bucket's total is prefix-summed over the key's buckets (a table of one row
per bucket), and every bucket then runs its own running sum from that
offset. No task ever holds more than one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.times import seconds_between

# Width of the time buckets that split a key's events across tasks.
BUCKET_MICROS = 86_400_000_000


def net_events(intervals: DataFrame, key: str, start: str = "start", end: str = "end") -> DataFrame:
    """(key, t, d): net change of the in-force count at each instant.

    Both events of an interval come from one pass over it, and events of one
    (key, instant) are combined map-side before the shuffle."""
    events = F.array(
        F.struct(F.col(start).alias("t"), F.lit(1).alias("d")),
        F.struct(F.col(end).alias("t"), F.lit(-1).alias("d")),
    )
    return (
        intervals.select(key, F.explode(events).alias("_e"))
        .select(key, "_e.t", "_e.d")
        .groupBy(key, "t")
        .agg(F.sum("d").cast("bigint").alias("d"))
    )


def _bucket(t: str = "t") -> "F.Column":
    return F.floor(F.unix_micros(F.col(t)) / F.lit(BUCKET_MICROS)).cast("bigint")


def sweep(events: DataFrame, key: str) -> DataFrame:
    """(key, t, d, c, t_next, _b): ``c`` is the count in force on
    [t, t_next); the last event of a key has c = 0 and no t_next."""
    ev = events.withColumn("_b", _bucket())
    buckets = ev.groupBy(key, "_b").agg(F.sum("d").alias("_bs"), F.min("t").alias("_bt"))
    over_key = Window.partitionBy(key).orderBy("_b")
    offsets = buckets.select(
        key,
        "_b",
        F.coalesce(F.sum("_bs").over(over_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.lead("_bt").over(over_key).alias("_next_bt"),
    )
    in_bucket = Window.partitionBy(key, "_b").orderBy("t")
    return (
        ev.join(offsets, [key, "_b"])
        .withColumn("c", F.col("_off") + F.sum("d").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("t_next", F.coalesce(F.lead("t").over(in_bucket), F.col("_next_bt")))
        .drop("_off", "_next_bt")
    )


def peak_concurrency(intervals: DataFrame, key: str, start: str = "start", end: str = "end") -> DataFrame:
    """Per key: ``peak``, the most intervals in force at one instant, and
    ``peak_start``, the earliest instant where it holds."""
    swept = sweep(net_events(intervals, key, start, end), key)
    best = F.max(F.struct(F.col("c"), (-F.unix_micros("t")).alias("_nt")))
    return swept.groupBy(key).agg(best.alias("_m")).select(
        key,
        F.col("_m.c").cast("bigint").alias("peak"),
        F.timestamp_micros(-F.col("_m._nt")).alias("peak_start"),
    )


def covered_time(intervals: DataFrame, key: str, start: str = "start", end: str = "end") -> DataFrame:
    """Per key: ``covered_s``, the length of the union of its intervals
    (overlapping and touching intervals merge), and ``longest_s``, the
    longest merged stretch, both in seconds."""
    swept = sweep(net_events(intervals, key, start, end), key)
    # A merged stretch runs between two instants where the count is zero;
    # each segment belongs to the stretch after the last zero point before it.
    zero_t = F.when(F.col("c") == 0, F.col("t"))
    last_zero_by_bucket = swept.groupBy(key, "_b").agg(F.max(zero_t).alias("_lz"))
    carry = last_zero_by_bucket.select(
        key,
        "_b",
        F.max("_lz").over(Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    in_bucket = Window.partitionBy(key, "_b").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    segments = (
        swept.join(carry, [key, "_b"])
        .withColumn("_z", F.coalesce(F.max(zero_t).over(in_bucket), F.col("_carry")))
        .where(F.col("c") > 0)
        .withColumn("_len", seconds_between("t", "t_next"))
    )
    stretches = segments.groupBy(key, "_z").agg(F.sum("_len").alias("_stretch"))
    return stretches.groupBy(key).agg(F.sum("_stretch").alias("covered_s"), F.max("_stretch").alias("longest_s"))
