"""Correction by a refetch, zone details over time and packing of files, on rows made up for the tests."""

import datetime as dt
import json
from collections import Counter

import pytest

from alertlake.operators import history as H
from alertlake.operators.transform import transform_alerts
from alertlake.operators.zones import with_zone_details_at_effective
from alertlake.plans import compaction, correction, ingest, loads
from alertlake.plans.tables import TableLocations, production_files, read_production
from alertlake.sources.payloads import classify_payloads, features_from_json_text
from pyspark.sql import functions as F
from tests.test_history import at, feed, responses


def alert(name, severity="Minor", day=1, effective=1):
    return {"id": name, "affectedZones": ["z"], "severity": severity, "sent": at(day), "effective": at(effective), "headline": name}


def refetch(spark, *rows):
    """Refetched pages from (fetched day, status, alerts), all for one day."""
    found = responses(spark, *((day, status, json.dumps({"features": [{"properties": a} for a in alerts]})) for day, status, alerts in rows))
    return found.withColumns({"page_id": F.lit(1), "window_start": F.lit(dt.date(2026, 3, 1))})


def contents(spark, tables):
    return Counter((r.alert_id, r.severity, r.effective and r.effective.day, r.effective_date and r.effective_date.day, r.headline) for r in read_production(spark, tables).collect())


def load(spark, root):
    tables = TableLocations.under(root)
    stored = [alert("same"), alert("same"), alert("moved"), alert("moved", "Severe"), alert("withdrawn", effective=3), alert("other", day=2), alert("timeless")]
    loads.backfill(spark, feed(spark, *((1, a) for a in stored)), "2026-03-01", "2026-03-01", tables)
    return tables


CORRECTED = Counter({("same", "Minor", 1, 1, "same"): 2, ("moved", "Extreme", 5, 5, "moved"): 2, ("other", "Minor", 1, 1, "other"): 1,
                     ("timeless", None, None, None, "timeless"): 1, ("new", "Minor", 4, 4, "new"): 1})


def pages(spark):
    late = [alert("same"), alert("moved", "Extreme", effective=5), alert("new", effective=4), {**alert("timeless", None), "effective": None}]
    return refetch(spark, (8, 200, [alert("moved", "Unknown"), alert("new", "Old")]), (9, 200, late), (10, 500, [alert("error")]))


def test_correction_leaves_no_issue_and_keeps_what_it_replaced(spark, workdir):
    tables, fetched = load(spark, f"{workdir}/wh"), pages(spark)
    correction.correct_production(spark, fetched, tables)
    assert contents(spark, tables) == CORRECTED
    replaced = spark.read.parquet(tables.replaced_rows)
    assert Counter((r.alert_id, r.issue) for r in replaced.collect()) == {("moved", "changed"): 2, ("withdrawn", "extra"): 1, ("timeless", "changed"): 1}

    judged = classify_payloads(fetched)
    rows = transform_alerts(features_from_json_text(judged.where("usable").select(F.explode("features").alias("feature"))), keep=())
    assert H.reconcile_feed(read_production(spark, tables), rows, H.refetch_windows(judged)).isEmpty()
    correction.correct_production(spark, fetched, tables)
    assert contents(spark, tables) == CORRECTED and replaced.count() == 4
    loads.load_day(spark, feed(spark, (2, alert("withdrawn")), (2, alert("new"))), "2026-03-02", tables)  # corrected ids stay as they are
    assert contents(spark, tables) == CORRECTED


def test_refetched_pages_of_one_file_are_parsed_by_several_tasks(spark, workdir, monkeypatch):
    monkeypatch.setattr(correction, "run_folder", lambda spark, name: f"{workdir}/run")
    tables = load(spark, f"{workdir}/wh")
    correction.correct_production(spark, pages(spark).coalesce(1), tables)
    assert contents(spark, tables) == CORRECTED
    stored = spark.read.parquet(f"{workdir}/run/features")
    assert stored.count() == 7 and stored.select("_metadata.file_path").distinct().count() > 1


def test_failed_correction_is_completed_by_the_next(spark, workdir, monkeypatch):
    tables, replace = load(spark, f"{workdir}/wh"), correction.replace_production_days

    def fail_half_way(spark, rows, days, tables):
        moved_to = [dt.date(2026, 3, 5)]  # the rows' new day is written, their old one is not
        replace(spark, rows.where(F.col("effective_date").isin(moved_to)), moved_to, tables)
        raise OSError("made up for the test")

    monkeypatch.setattr(correction, "replace_production_days", fail_half_way)
    with pytest.raises(OSError):
        correction.correct_production(spark, pages(spark), tables)
    assert contents(spark, tables) != CORRECTED
    monkeypatch.setattr(correction, "replace_production_days", replace)
    correction.correct_production(spark, pages(spark), tables)
    assert contents(spark, tables) == CORRECTED
    assert spark.read.parquet(tables.replaced_rows).count() == 4


def test_zone_details_are_those_of_their_time(spark, workdir):
    def lookup(**names):
        return json.dumps({"features": [{"id": z, "properties": {"name": n, "state": None}} for z, ns in names.items() for n in ns]})

    fetched = [(4, lookup(a=["Old"], b=["B"])), (6, lookup(a=["ignored"])), (6, lookup(a=["Old"])), (8, lookup(a=["New", "Newer"], b=["B"])), (9, "{}")]
    history = ingest.record_zone_history(spark, responses(spark, *((d, 200, b) for d, b in reversed(fetched[:1] + fetched[3:])), *((d, 200, b) for d, b in fetched[1:3])), TableLocations.under(workdir))
    assert history.count() == 4  # a: Old over two lookups, then New; b: before and after its gap
    asked = [("a", 1), ("a", 7), ("a", 8), ("a", None), ("b", 5), ("b", 6), ("b", 20), ("c", 5), (None, 5), ("a", 8)]
    facts = spark.createDataFrame([(z, d and dt.datetime(2026, 3, d)) for z, d in asked], "affectedZone string, effective timestamp")
    found = Counter((r.affectedZone, r.effective and r.effective.day, r.name) for r in with_zone_details_at_effective(facts, history).collect())
    expected = ["Old", "Old", "New", None, "B", None, "B", None, None, "New"]
    assert found == Counter((*a, name) for a, name in zip(asked, expected))


def test_zone_responses_of_one_file_are_parsed_by_several_tasks(spark, workdir, monkeypatch):
    monkeypatch.setattr(ingest, "run_folder", lambda spark, name: f"{workdir}/run")
    fetched = [(day, 200, json.dumps({"features": [{"id": "a", "properties": {"name": f"A{day}"}}]})) for day in range(1, 9)]
    history = ingest.record_zone_history(spark, responses(spark, *fetched).coalesce(1), TableLocations.under(workdir))
    assert {r.name for r in history.collect()} == {f"A{day}" for day in range(1, 9)}
    assert spark.read.parquet(f"{workdir}/run").select("_metadata.file_path").distinct().count() > 1


def test_compaction_packs_small_files_and_skips_packed_days(spark, workdir):
    tables = TableLocations.under(f"{workdir}/wh")
    for day in (1, 2, 3):
        loads.load_day(spark, feed(spark, (day, alert(f"A{day}")), (day, alert(f"B{day}", effective=day + 10))), f"2026-03-0{day}", tables)
    before, rows = production_files(spark, tables).count(), contents(spark, tables)
    assert compaction.compact_production(spark, tables) == 1  # the day that every load added to
    assert production_files(spark, tables).count() == before - 2
    assert contents(spark, tables) == rows
    assert compaction.compact_production(spark, tables) == 0

    loads.load_day(spark, feed(spark, (4, alert("C", effective=12)), (4, alert("C", effective=12))), "2026-03-04", tables)
    assert compaction.compact_production(spark, tables) == 1
    assert contents(spark, tables) == rows + Counter({("C", "Minor", 12, 12, "C"): 1})
