"""State history, thread life and reconciliation, on rows made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from alertlake.operators import history as H
from alertlake.operators.chains import resolve_chains, successor_links
from alertlake.operators.transform import transform_alerts
from alertlake.plans.ingest import ingest_zone_responses, record_alert_states
from alertlake.plans.tables import TableLocations, read_zone_lookup
from alertlake.sources.payloads import classify_payloads, features_from_json_text, unwrap_features


def feed(spark, *rows):
    """Raw features from (landing day in March 2026, properties)."""
    lines = [(dt.date(2026, 3, day), json.dumps({"properties": properties})) for day, properties in rows]
    return features_from_json_text(spark.createDataFrame(lines, "batch_date date, feature string"))


def at(day, hour=0):
    return f"2026-03-{day:02d}T{hour:02d}:00:00Z"


def test_states_keep_their_days_in_any_order_of_landing(spark, workdir):
    rows = [
        (1, {"id": "A", "severity": "Minor"}),
        (1, {"id": "A", "severity": "Severe", "replacedAt": at(1)}),  # replaced last, so it counts
        (3, {"id": "A", "severity": "Severe", "replacedAt": at(1)}),
        (4, {"id": "A", "severity": None}),
        (6, {"id": "A", "severity": "Severe", "replacedAt": at(1)}),  # an earlier state again
        (2, {"id": None, "severity": "Minor"}),
    ]
    tables = TableLocations.under(workdir)
    for part in (rows[3:], rows[:3], rows[:3]):  # the first days land late, and twice
        history = record_alert_states(spark, feed(spark, *part), tables)
    found = [(r.alert_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.severity) for r in history.orderBy("valid_from").collect()]
    assert found == [("A", 1, 4, "Severe"), ("A", 4, 6, None), ("A", 6, None, "Severe")]


def test_threads_end_by_expiry_or_supersession(spark):
    raw = feed(
        spark,
        (1, {"id": "A", "sent": at(1), "replacedBy": "B", "replacedAt": at(2)}),
        (2, {"id": "B", "sent": at(2), "expires": at(9)}),
        (3, {"id": "B", "sent": at(2), "expires": at(3), "ends": at(4)}),
        (3, {"id": "B", "sent": at(2), "expires": at(3), "ends": at(4)}),
        (1, {"id": "C", "sent": at(1), "replacedBy": "gone", "replacedAt": at(1, 6)}),
        (1, {"id": "D"}),
        (1, {"id": "X", "sent": at(1), "replacedBy": "Y"}),
        (1, {"id": "Y", "sent": at(1), "replacedBy": "X"}),
    )
    rows = H.alert_lifecycles(raw, resolve_chains(successor_links(raw))).orderBy("final_alert_id").collect()
    assert [(r.final_alert_id, r.alerts, r.end_reason, r.lifetime_s) for r in rows] == [
        ("B", 2, "expired", 3 * 86400.0), ("D", 1, None, None), ("gone", 1, "superseded", 6 * 3600.0)
    ]


def test_reconciliation_names_each_issue(spark):
    def alert(name, severity="Minor", day=1):
        return day, {"id": name, "affectedZones": ["z"], "severity": severity, "sent": at(day)}

    stored = transform_alerts(feed(spark, alert("same"), alert("same"), alert("changed"), alert("withdrawn"), alert("unknown", day=2)), keep=())
    fetched = transform_alerts(feed(spark, alert("same"), alert("same", "Severe"), alert("changed", "minor"), alert("new")), keep=())
    pages = [(1, 1, False), (1, 1, True), (1, 2, True), (2, 3, True), (2, 4, False)]
    responses = spark.createDataFrame([(dt.date(2026, 3, d), p, u) for d, p, u in pages], "window_start date, page_id bigint, usable boolean")
    found = H.reconcile_feed(stored, fetched, H.refetch_windows(responses))
    assert {(r.alert_id, r.issue) for r in found.collect()} == {("changed", "changed"), ("withdrawn", "extra"), ("new", "missing")}


def responses(spark, *rows):
    return spark.createDataFrame([(i, dt.datetime(2026, 3, day), status, body) for i, (day, status, body) in enumerate(rows)], "fetch_id bigint, fetched_at timestamp, status_code int, body string")


def test_latest_usable_zone_response_replaces_the_lookup(spark, workdir):
    tables = TableLocations.under(workdir)
    zones = [{"id": "z1", "properties": {"name": " É ", "state": None}, "other": 1}, {"id": "z2", "properties": None}, {"id": "z2", "properties": None}]
    good = json.dumps({"features": zones}, indent=1)
    rows = responses(spark, (1, 200, '{"features": [{"id": "old"}]}'), (2, 200, good), (3, 500, good), (4, 200, good + " x"), (5, 200, '{"features": []}'), (6, None, good))
    found = ingest_zone_responses(spark, rows, tables)
    assert sorted(map(tuple, found.collect()), key=str) == [("z1", " É ", None), ("z2", None, None), ("z2", None, None)]
    assert [json.loads(r.value) for r in spark.read.text(tables.raw_zones).collect()] == zones
    bad = {(r.fetch_id, r.reason) for r in spark.read.parquet(tables.zone_quarantine).collect()}
    assert bad == {(2, "http_error"), (3, "invalid_json"), (4, "no_features"), (5, "http_error")}
    with pytest.raises(ValueError):
        ingest_zone_responses(spark, rows.where("fetch_id > 1"), tables)
    assert read_zone_lookup(spark, tables).count() == 3


def test_elements_of_any_kind_stay_json(spark):
    elements = [{"id": "a", "n": 1.5}, "text", "{}", "12", 12, None, True, [1, "x"]]
    body = json.dumps({"features": elements})
    rows = responses(spark, (1, 200, body)).withColumn("window_start", F.to_date("fetched_at"))
    found = unwrap_features(classify_payloads(rows)).orderBy("position").collect()
    assert [json.loads(r.feature) for r in found] == elements
