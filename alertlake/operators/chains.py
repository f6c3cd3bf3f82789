"""Supersession chains: following ``replacedBy`` links to the final alert.

Links are resolved by pointer doubling: every round replaces each alert's
pointer with its pointer's pointer and adds the hop counts, so a chain of
length L resolves in about log2(L) distributed join rounds. An alert that has
made more hops than there are linked alerts without reaching an alert
without successor has revisited an alert: it is in, or leads into, a cycle.
Each round's result is checkpointed to cut the lineage. Many alerts can point
at one popular successor; that hot join key is split by adaptive execution's
skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alertlake.functions.times import parse_instant
from alertlake.session import cut_lineage


def successor_links(raw: DataFrame) -> DataFrame:
    """(alert_id, successor): the least ``replacedBy`` among an alert's rows."""
    return (
        raw.where(F.col("properties.id").isNotNull() & F.col("properties.replacedBy").isNotNull())
        .groupBy(F.col("properties.id").alias("alert_id"))
        .agg(F.min("properties.replacedBy").alias("successor"))
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """(alert_id, final_alert_id, hops) for every alert with a successor;
    NULL final and hops for alerts whose path revisits an alert."""
    links = cut_lineage(links.select("alert_id", "successor"))
    n_linked = links.count()
    # State per linked alert: the alert reached (ptr) after ``hops`` links.
    # A pointer is unresolved while ptr itself has a successor.
    state = links.select("alert_id", F.col("successor").alias("ptr"), F.lit(1).cast("long").alias("hops"))
    step = links.select(F.col("alert_id").alias("_node"), F.col("successor").alias("_next"))

    while True:
        # Pointer doubling uses the current state as its own jump table.
        jump = state.select(F.col("alert_id").alias("_node"), F.col("ptr").alias("_jptr"), F.col("hops").alias("_jhops"))
        nxt = state.join(jump, state["ptr"] == jump["_node"], "left")
        unresolved = F.col("_jptr").isNotNull()
        state = cut_lineage(
            nxt.select(
                "alert_id",
                F.when(unresolved, F.col("_jptr")).otherwise(F.col("ptr")).alias("ptr"),
                F.when(unresolved, F.col("hops") + F.col("_jhops")).otherwise(F.col("hops")).alias("hops"),
            )
        )
        still = state.join(step, state["ptr"] == step["_node"], "left_semi")
        pending = still.where(F.col("hops") <= F.lit(n_linked)).limit(1).count()
        if pending == 0:
            break
    # Resolved when the pointer has no successor; otherwise a cycle.
    resolved = state.join(step, state["ptr"] == step["_node"], "left_anti")
    cyclic = state.join(step, state["ptr"] == step["_node"], "left_semi")
    return resolved.select(
        "alert_id", F.col("ptr").alias("final_alert_id"), F.col("hops").cast("int").alias("hops")
    ).unionByName(
        cyclic.select("alert_id", F.lit(None).cast("string").alias("final_alert_id"), F.lit(None).cast("int").alias("hops"))
    )


def current_alerts(raw: DataFrame, chains: DataFrame) -> DataFrame:
    """One row per final alert that occurs in the feed: thread size, first
    valid ``sent`` in the thread, and message type, event and severity of its
    latest delivery (latest landing day, then latest sent, then least feature
    id). Alerts in cycles are left out."""
    alerts = raw.where(F.col("properties.id").isNotNull()).select(
        F.col("properties.id").alias("alert_id"),
        F.col("id").alias("feature_id"),
        "batch_date",
        parse_instant(F.col("properties.sent")).alias("sent"),
        F.col("properties.messageType").alias("message_type"),
        F.col("properties.event").alias("event"),
        F.col("properties.severity").alias("severity"),
    )
    # Thread of each alert: its chain's final alert, or itself without
    # successor; alerts whose chain ends in a cycle belong to no thread.
    marked = chains.select("alert_id", "final_alert_id", F.lit(True).alias("_linked"))
    membership = alerts.select("alert_id").distinct().join(marked, "alert_id", "left")
    membership = membership.where(
        F.col("final_alert_id").isNotNull() | F.col("_linked").isNull()
    ).select("alert_id", F.coalesce("final_alert_id", "alert_id").alias("thread"))
    # Chain members whose own rows are absent still count toward the thread.
    linked = chains.where(F.col("final_alert_id").isNotNull()).select(
        "alert_id", F.col("final_alert_id").alias("thread")
    )
    members = membership.unionByName(linked).distinct()
    size = members.groupBy("thread").agg(F.count_distinct("alert_id").alias("_members"))
    first_sent = (
        members.join(alerts.groupBy("alert_id").agg(F.min("sent").alias("_first")), "alert_id")
        .groupBy("thread")
        .agg(F.min("_first").alias("first_sent"))
    )
    w = Window.partitionBy("alert_id").orderBy(
        F.col("batch_date").desc(), F.col("sent").desc_nulls_last(), F.col("feature_id").asc_nulls_last()
    )
    latest = alerts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    finals = latest.join(chains.select("alert_id"), "alert_id", "left_anti")
    out = (
        finals.join(size, finals["alert_id"] == size["thread"])
        .join(first_sent, "thread", "left")
    )
    return out.select(
        F.col("alert_id").alias("final_alert_id"),
        F.col("_members").cast("bigint").alias("thread_size"),
        "first_sent",
        "message_type",
        "event",
        "severity",
    )
