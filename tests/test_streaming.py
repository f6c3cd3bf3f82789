"""Stream jobs on small landed files built by the tests."""

import json
import os
import time
from collections import Counter
from datetime import date, datetime

from pyspark.sql import types as T

from alertlake.plans import loads
from alertlake.plans.tables import TableLocations, read_production
from alertlake.schemas import RAW_ALERT_FEATURE
from alertlake.sources.features import read_alert_json
from alertlake.streaming import file_stream, ingest_stream, read_latest_counts, zone_alert_counts_stream
from tests.fixtures import DAY1, DAY2, write_feeds

SCHEMA = T.StructType(RAW_ALERT_FEATURE.fields + [T.StructField("batch_date", T.DateType())])


def land(root, day, features, mtime, name="part-0.json"):
    folder = os.path.join(root, f"batch_date={day}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        for feat in features:
            f.write(json.dumps(feat) + "\n")
    os.utime(path, (mtime, mtime))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def daily_result(spark, workdir):
    raw_dir = write_feeds(workdir)
    raw = read_alert_json(spark, [f"{raw_dir}/2025-03-30.json", f"{raw_dir}/2025-03-31.json"])
    tables = TableLocations.under(f"{workdir}/daily")
    for day in ("2025-03-30", "2025-03-31"):
        loads.load_day(spark, raw, day, tables)
    return rows(read_production(spark, tables))


def test_catchup_stream_equals_daily_loads(spark, workdir):
    expected = daily_result(spark, workdir)
    now = time.time()
    for files_per_trigger in (1, None):
        root = os.path.join(workdir, f"s{files_per_trigger}")
        landing = os.path.join(root, "landing")
        land(landing, "2025-03-30", DAY1, now - 100)
        land(landing, "2025-03-31", DAY2, now - 50)
        tables = TableLocations.under(os.path.join(root, "wh"))
        ckpt = os.path.join(root, "ckpt")
        q = ingest_stream(spark, landing, SCHEMA, tables, ckpt, fmt="json", max_files_per_trigger=files_per_trigger)
        q.awaitTermination()
        assert rows(read_production(spark, tables)) == expected
        # Restart: nothing new. Replay a file under a new name: nothing added.
        ingest_stream(spark, landing, SCHEMA, tables, ckpt, fmt="json").awaitTermination()
        land(landing, "2025-03-31", DAY2, now, name="part-replay.json")
        ingest_stream(spark, landing, SCHEMA, tables, ckpt, fmt="json").awaitTermination()
        assert rows(read_production(spark, tables)) == expected


def test_first_file_to_arrive_wins_however_files_are_batched(spark, workdir):
    now = time.time()

    def alert(headline):  # made up for the test
        return {"properties": {"id": "A", "headline": headline, "effective": "2025-03-30T10:00:00Z", "affectedZones": ["z1"]}}

    for files_per_trigger in (1, None):
        root = os.path.join(workdir, f"late{files_per_trigger}")
        landing, tables = os.path.join(root, "landing"), TableLocations.under(os.path.join(root, "wh"))
        land(landing, "2025-03-31", [alert("arrived first")], now - 100)
        land(landing, "2025-03-30", [alert("arrived late")], now - 50)
        ingest_stream(spark, landing, SCHEMA, tables, os.path.join(root, "ckpt"), "json", files_per_trigger).awaitTermination()
        assert [r["headline"] for r in read_production(spark, tables).collect()] == ["arrived first"]


def test_zone_count_stream_equals_batch_counts(spark, workdir):
    landing = os.path.join(workdir, "landing")
    now = time.time()
    land(landing, "2025-03-30", DAY1, now - 100)
    land(landing, "2025-03-31", DAY2, now - 50)
    out, ckpt = os.path.join(workdir, "counts"), os.path.join(workdir, "ckpt")

    def run():
        zone_alert_counts_stream(file_stream(spark, landing, SCHEMA, "json", 1), out, ckpt).awaitTermination()

    run()
    land(landing, "2025-03-30", DAY1, now, name="part-replay.json")  # a re-delivered file
    run()
    got = {r.affectedZone: r.alert_count for r in read_latest_counts(spark, out, ["affectedZone"]).collect()}
    assert got == {"z1": 3, "z2": 1, "z3": 1, "z9": 1}


def test_hourly_counts_accept_a_late_file(spark, workdir):
    from alertlake.streaming import hourly_event_counts_stream

    landing = os.path.join(workdir, "landing")
    out, ckpt = os.path.join(workdir, "hourly"), os.path.join(workdir, "ckpt")
    assert read_latest_counts(spark, out, ["window_start", "event"], ["timestamp", "string"]).count() == 0
    now = time.time()
    # Made-up alerts: the earlier day's file lands after the later day's.
    later = [{"properties": {"id": "L", "event": "Flood Watch", "sent": "2025-03-31T10:20:00Z", "affectedZones": ["z1"]}}]
    early = [{"properties": {"id": "E", "event": "Flood Watch", "sent": "2025-03-30T10:40:00+01:00", "affectedZones": ["z1"]}},
             {"properties": {"id": "E2", "event": None, "sent": "2025-03-30T09:05:00Z", "affectedZones": ["z1"]}},
             {"properties": {"id": None, "event": "Flood Watch", "sent": "2025-03-30T09:10:00Z"}}]
    land(landing, "2025-03-31", later, now - 100)

    def run():
        hourly_event_counts_stream(file_stream(spark, landing, SCHEMA, "json", 1), out, ckpt).awaitTermination()

    run()
    land(landing, "2025-03-30", early, now)
    run()
    got = sorted(((r.window_start.isoformat(), r.event, r.alert_count)
                  for r in read_latest_counts(spark, out, ["window_start", "event"]).collect()),
                 key=lambda t: (t[0], t[1] or ""))
    assert got == [("2025-03-30T09:00:00", None, 1), ("2025-03-30T09:00:00", "Flood Watch", 1),
                   ("2025-03-31T10:00:00", "Flood Watch", 1)]


def test_responses_are_chosen_before_their_features_are_read(spark, workdir, monkeypatch):
    from alertlake.plans.tables import read_landed_lines
    from alertlake.streaming import landing

    def fetch(number, day, hour, status, *ids):  # made-up responses
        body = json.dumps({"features": [{"id": i, "properties": {"id": i}} for i in ids]})
        return number, date(2025, 3, day), datetime(2025, 4, 1, hour), status, body

    def land_fetches(number, *fetches):
        batch = spark.createDataFrame(fetches, "fetch_id long, window_start date, fetched_at timestamp, status_code int, body string")
        landing.land_micro_batch(batch, number, tables)
        return sorted((r.batch_date.day, r.alert_id) for r in read_landed_lines(spark, tables.raw_alerts).collect())

    tables, choose, chosen_from = TableLocations.under(f"{workdir}/wh"), landing.choose_daily_responses, []
    monkeypatch.setattr(landing, "choose_daily_responses", lambda judged: chosen_from.append(judged.columns) or choose(judged))
    late = fetch(2, 30, 9, 200, "B", "C")
    assert land_fetches(0, fetch(1, 30, 8, 200, "A"), late, late, fetch(3, 30, 10, 500, "D"), fetch(4, 31, 8, 200, "E")) == [(30, "B"), (30, "C"), (31, "E")]
    assert land_fetches(1, fetch(1, 30, 8, 200, "A"), fetch(5, 31, 9, 200, "F")) == [(30, "B"), (30, "C"), (31, "F")]
    assert [(r.fetch_id, r.reason) for r in spark.read.parquet(tables.quarantine).collect()] == [(3, "http_error")]
    assert len(chosen_from) == 2 and not any({"features", "body"} & set(columns) for columns in chosen_from)
