"""What became of each alert: its delivered states over time, the life of its
thread of updates, and how production compares with a later refetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.times import parse_instant, seconds_between, utc_date
from alertlake.schemas import FACT_COLUMNS

STATE_COLUMNS = ("headline", "severity", "ends", "expires", "replacedAt", "replacedBy")


# What a refetch can correct.
REFETCHED_VALUES = ("effective", "expires", "severity")


def daily_states(raw: DataFrame) -> DataFrame:
    """The state of each alert on each landing day that delivered it:
    ``batch_date``, ``alert_id`` and the state columns. Of several rows a day,
    the one replaced last counts, then the one sent last, then the least."""
    times = ("ends", "expires", "replacedAt")
    values = [(parse_instant(F.col(f"properties.{c}")) if c in times else F.col(f"properties.{c}")).alias(c) for c in STATE_COLUMNS]
    rows = raw.where(F.col("properties.id").isNotNull()).select(
        "batch_date", F.col("properties.id").alias("alert_id"), F.struct(*values).alias("state"), parse_instant("properties.sent").alias("sent")
    )
    # The least of these is the latest time, and no time comes last.
    latest_first = [F.coalesce(-F.unix_micros(c), F.lit(2**63 - 1)) for c in ("state.replacedAt", "sent")]
    chosen = rows.groupBy("batch_date", "alert_id").agg(F.min(F.struct(*latest_first, "state")).alias("least"))
    return chosen.select("batch_date", "alert_id", "least.state.*")


def state_history(states: DataFrame) -> DataFrame:
    """One row per state begun, from ``daily_states``: ``valid_from`` is the
    first day it was delivered, ``valid_to`` the day the next one began (NULL
    for the last). Days without a delivery change nothing."""
    days = Window.partitionBy("alert_id").orderBy("batch_date")
    state = F.struct(*STATE_COLUMNS)
    begun = states.withColumn("same", state.eqNullSafe(F.lag(state).over(days))).where(~F.col("same"))
    return begun.select("alert_id", F.col("batch_date").alias("valid_from"), F.lead("batch_date").over(days).alias("valid_to"), *STATE_COLUMNS)


def alert_lifecycles(raw: DataFrame, chains: DataFrame) -> DataFrame:
    """One row per thread of updates: its delivered alerts, first ``sent``, and
    when and why it ended. The final alert's own end counts (``expired``), as its
    latest landing day has it; without one, the thread's last ``replacedAt``
    (``superseded``). Alerts whose chain runs in a circle are left out."""
    ends = F.coalesce(parse_instant("properties.ends"), parse_instant("properties.expires"))
    alerts = (
        raw.where(F.col("properties.id").isNotNull())
        .groupBy(F.col("properties.id").alias("alert_id"))
        .agg(
            F.min(parse_instant("properties.sent")).alias("first_sent"),
            F.max(parse_instant("properties.replacedAt")).alias("last_replaced"),
            F.max(F.struct("batch_date", ends.alias("ends"))).getField("ends").alias("own_end"),
        )
    )
    linked = chains.select("alert_id", "final_alert_id", F.lit(True).alias("linked"))
    members = alerts.join(linked, "alert_id", "left").where("linked IS NULL OR final_alert_id IS NOT NULL")
    threads = (
        members.withColumn("final_alert_id", F.coalesce("final_alert_id", "alert_id"))
        .groupBy("final_alert_id")
        .agg(
            F.count("*").alias("alerts"),
            F.min("first_sent").alias("first_sent"),
            F.max("last_replaced").alias("last_replaced"),
            F.max(F.when(F.col("alert_id") == F.col("final_alert_id"), F.col("own_end"))).alias("own_end"),
        )
    )
    reason = F.when(F.col("own_end").isNotNull(), "expired").when(F.col("last_replaced").isNotNull(), "superseded")
    ended = threads.withColumns({"ended_at": F.coalesce("own_end", "last_replaced"), "end_reason": reason})
    return ended.drop("own_end").withColumn("lifetime_s", seconds_between("first_sent", "ended_at"))


def refetched_rows(issues: DataFrame, refetched: DataFrame) -> DataFrame:
    """``issues`` (``id``, ``issue``) with the refetched fact row that each id takes
    its values from: one of its latest response (``fetched_at``, then
    ``fetch_id``), and of several the least. Withdrawn ids have none."""
    latest_first = (-F.unix_micros("fetched_at")).alias("age"), (-F.col("fetch_id")).alias("fetch")
    least = F.min(F.struct(*latest_first, *FACT_COLUMNS)).alias("row")
    chosen = refetched.join(issues, "id", "left_semi").groupBy("id").agg(least)
    others = [F.col(f"row.{c}") for c in FACT_COLUMNS if c != "id"]
    return issues.join(chosen, "id", "left").select("id", *others, "issue")


def refetch_windows(responses: DataFrame) -> DataFrame:
    """``window_start`` and ``complete`` of every refetched day: whether each of
    its pages has a usable response. Takes classified responses."""
    pages = responses.groupBy("window_start", "page_id").agg(F.max("usable").alias("usable"))
    return pages.groupBy("window_start").agg(F.min("usable").alias("complete"))


def reconcile_feed(production: DataFrame, refetched: DataFrame, windows: DataFrame) -> DataFrame:
    """Ids at odds between production and a refetch (fact rows both):
    ``missing`` from production, ``extra`` there though a complete window lacks
    them, or ``changed`` in effective, expires or severity in every row."""
    complete = windows.where("complete").select(F.col("window_start").alias("sent_day"), F.lit(True).alias("due"))
    stored = production.withColumn("sent_day", utc_date("sent")).join(complete, "sent_day", "left")
    values = REFETCHED_VALUES
    pair = F.struct("alert_id", "affectedZone")

    def side(rows: DataFrame, is_stored: bool, due) -> DataFrame:
        here, there = (pair, F.lit(None)) if is_stored else (F.lit(None), pair)
        kind = "struct<alert_id: string, affectedZone: string>"
        return rows.select("id", *values, here.cast(kind).alias("stored"), there.cast(kind).alias("fetched"), due.alias("due"))

    both = side(stored, True, F.col("due")).unionByName(side(refetched, False, F.lit(None).cast("boolean")))
    sides = [F.min("stored").alias("stored"), F.min("fetched").alias("fetched"), F.max("due").alias("due")]
    # Rows with the same values first, so that a match shows as a group with both sides.
    alike = both.groupBy("id", *values).agg(*sides)
    match = F.max(F.col("stored").isNotNull() & F.col("fetched").isNotNull()).alias("match")
    ids = alike.groupBy("id").agg(*sides, match)
    issue = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("fetched").isNull(), F.when(F.col("due"), "extra"))
        .when(~F.col("match"), "changed")
    )
    named = F.coalesce("stored", "fetched")
    return ids.select("id", named.alias("named"), issue.alias("issue")).where("issue IS NOT NULL").select("id", "named.alert_id", "named.affectedZone", "issue")
