"""The daily load, backfill, compaction and zone load on the hand-written feeds."""

import hashlib
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from alertlake.operators import analytics as A
from alertlake.operators.production import later_deliveries, production_rows
from alertlake.operators.transform import dedup_by_id, partition_by_day, transform_alerts
from alertlake.plans import compaction, loads
from alertlake.plans.tables import (
    TableLocations,
    append_alerts,
    cluster_by_zone,
    ensure_tables,
    publish_production,
    read_id_deliveries,
    read_load_log,
    read_production,
    read_zone_lookup,
)
from alertlake.schemas import PRODUCTION_COLUMNS, PRODUCTION_SCHEMA
from alertlake.sources.features import read_alert_json, read_zone_json
from alertlake.streaming.catchup import load_micro_batch
from tests.fixtures import write_feeds


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def feeds(spark, workdir):
    raw_dir = write_feeds(workdir)
    raw = read_alert_json(spark, [f"{raw_dir}/2025-03-30.json", f"{raw_dir}/2025-03-31.json"])
    return workdir, raw_dir, raw


def test_golden_daily_loads(spark, feeds):
    workdir, raw_dir, raw = feeds
    tables = TableLocations.under(f"{workdir}/wh")
    r1 = loads.load_day(spark, raw, "2025-03-30", tables)
    assert (r1.features, r1.staged_rows, r1.appended_rows) == (5, 6, 6)
    r2 = loads.load_day(spark, raw, "2025-03-31", tables)
    assert (r2.features, r2.staged_rows, r2.appended_rows) == (2, 4, 2)
    prod = read_production(spark, tables)
    assert prod.count() == 8
    assert prod.select("id").distinct().count() == 7
    # Replays add nothing.
    assert loads.load_day(spark, raw, "2025-03-30", tables).appended_rows == 0
    assert loads.load_day(spark, raw, "2025-03-31", tables).appended_rows == 0
    assert prod.count() == 8

    by_key = {(r.alert_id, r.affectedZone): r for r in prod.collect()}
    a1 = by_key[("A", "z1")]
    assert a1.id == hashlib.md5(b"Az1").hexdigest()
    assert a1.geometry_wkt == "POLYGON((-97.0 35.0, -96.5 35.0, -96.5 35.25, -97.0 35.0))"
    assert a1.replacedBy is None  # first write wins
    assert a1.effective.isoformat() == "2025-03-30T15:00:00"
    b = by_key[("B", "z1")]
    assert b.effective_date.isoformat() == "2025-03-31"  # the offset moves it to the next UTC day
    assert b.geometry_wkt is None
    e = by_key[("E", None)]
    assert e.id == hashlib.md5(b"E").hexdigest() and e.effective is None and e.geometry_wkt is None
    f = by_key[("F", "z3")]
    assert f.geometry_wkt == "POLYGON((0.0 0.0, 9.0 0.0, 9.0 9.0, 0.0 0.0), (5.0 1.0, 6.0 2.0, 6.0 1.0, 5.0 1.0))"
    assert dedup_by_id(prod).count() == 7

    log = read_load_log(spark, tables).orderBy("loaded_at").collect()
    assert [(r.features, r.staged_rows, r.appended_rows) for r in log][:2] == [(5, 6, 6), (2, 4, 2)]

    counts = {r.affectedZone: r.alert_count for r in A.zone_alert_counts(prod).collect()}
    assert counts == {"z1": 3, "z2": 1, "z3": 1, "z9": 1}
    recent = {r.affectedZone: r.alert_count for r in A.zone_alert_counts(A.recent_alerts(prod, 1, "2025-04-01")).collect()}
    assert recent == {"z1": 2, "z3": 1}
    sev = {r.severity: (r.alert_count, r.share) for r in A.severity_distribution(prod).collect()}
    assert sev == {"Extreme": (2, 0.5), "Moderate": (1, 0.25), "Minor": (1, 0.25)}
    active = [(r.alert_id, r.zones, r.until.isoformat()) for r in A.active_alerts_at(prod, "2025-03-30T15:15:00Z").collect()]
    assert active == [("A", 2, "2025-03-30T16:00:00")]
    active = [(r.alert_id, r.zones) for r in A.active_alerts_at(prod, "2025-03-31T04:00:00Z").collect()]
    assert active == [("B", 1)]
    d = A.alert_durations(prod).first()
    assert (d.n, d.min_s, d.mean_s, d.median_s, d.p90_s, d.max_s) == (3, 1800.0, 4200.0, 3600.0, 6480.0, 7200.0)


def test_backfill_equals_daily_loads(spark, feeds):
    workdir, raw_dir, raw = feeds
    daily = TableLocations.under(f"{workdir}/daily")
    for day in ("2025-03-30", "2025-03-31"):
        loads.load_day(spark, raw, day, daily)
    bulk = TableLocations.under(f"{workdir}/bulk")
    log = loads.backfill(spark, raw, "2025-03-30", "2025-03-31", bulk)
    assert rows(read_production(spark, bulk)) == rows(read_production(spark, daily))
    assert sorted((r.features, r.staged_rows, r.appended_rows) for r in log.collect()) == [(2, 4, 2), (5, 6, 6)]
    # A rerun of the same range adds nothing.
    loads.backfill(spark, raw, "2025-03-30", "2025-03-31", bulk)
    assert read_production(spark, bulk).count() == 8


def test_rerun_after_partial_append_adds_only_missing_rows(spark, feeds):
    workdir, raw_dir, raw = feeds
    tables = TableLocations.under(f"{workdir}/wh")
    loads.load_day(spark, raw, "2025-03-30", tables)
    prod = read_production(spark, tables)
    # Simulate a run that appended only part of its rows: keep the B rows only.
    partial = prod.where(F.col("alert_id") == "B")
    partial.write.mode("overwrite").parquet(f"{workdir}/partial")
    spark.read.parquet(f"{workdir}/partial").write.mode("overwrite").partitionBy("effective_date").parquet(
        f"{workdir}/wh2/production/weather_alerts"
    )
    again = TableLocations.under(f"{workdir}/wh2")
    result = loads.load_day(spark, raw, "2025-03-30", again)
    assert result.appended_rows == 4
    assert rows(read_production(spark, again)) == rows(read_production(spark, tables))


@pytest.mark.parametrize("how", ["daily", "backfill", "stream"])
def test_half_written_copies_are_completed(spark, feeds, how):
    workdir, raw_dir, raw = feeds
    day = raw.where(F.col("batch_date") == "2025-03-30")
    day = day.unionByName(day)  # every row has two copies

    def load(tables):
        if how == "daily":
            loads.load_day(spark, day, "2025-03-30", tables)
        elif how == "backfill":
            loads.backfill(spark, day, "2025-03-30", "2025-03-30", tables)
        else:
            ensure_tables(spark, tables)
            load_micro_batch(day, 0, tables)

    whole = TableLocations.under(f"{workdir}/whole")
    load(whole)
    expected = rows(read_production(spark, whole))
    assert sum(expected.values()) == 12

    # An append that stopped after one copy of each row, with and without its record.
    for root, record in (("begun", True), ("unknown", False)):
        again = TableLocations.under(f"{workdir}/{root}")
        ensure_tables(spark, again)
        append_alerts(read_production(spark, whole).distinct(), again)
        if record:
            read_id_deliveries(spark, whole).write.mode("append").parquet(again.id_deliveries)
        load(again)
        assert rows(read_production(spark, again)) == expected
        load(again)
        assert rows(read_production(spark, again)) == expected


def test_another_day_does_not_complete_rows(spark, feeds):
    workdir, _, raw = feeds
    first = raw.where(F.col("batch_date") == "2025-03-30")
    again = first.withColumn("batch_date", F.to_date(F.lit("2025-04-02")))
    tables = TableLocations.under(f"{workdir}/later")
    assert loads.load_day(spark, first, "2025-03-30", tables).appended_rows == 6
    assert loads.load_day(spark, again.unionByName(again), "2025-04-02", tables).appended_rows == 0
    # Nor does the same day, fetched again with other values.
    changed = first.withColumn("properties", F.col("properties").withField("headline", F.lit("changed")))
    assert loads.load_day(spark, changed, "2025-03-30", tables).appended_rows == 0


def test_a_new_table_declares_its_columns(spark, workdir):
    tables = TableLocations.under(f"{workdir}/new")
    ensure_tables(spark, tables)
    ensure_tables(spark, tables)
    plain = spark.read.parquet(tables.production)
    assert dict(plain.dtypes) == {f.name: f.dataType.simpleString() for f in PRODUCTION_SCHEMA} and plain.count() == 0
    assert len(spark.read.parquet(tables.staging).columns) == 25


def test_sql_period_reads_only_its_days(spark, feeds):
    workdir, _, raw = feeds
    tables = TableLocations.under(f"{workdir}/sql")
    publish_production(spark, tables, "published_alerts")
    loads.backfill(spark, raw, "2025-03-30", "2025-03-31", tables)
    whole = spark.table("published_alerts")
    assert whole.count() == 8 and whole.columns == read_production(spark, tables).columns

    def ask(*times):
        return spark.sql(f"SELECT * FROM published_alerts_between({', '.join(f'TIMESTAMP {t!r}' for t in times)})")

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # shows all partition filters
    try:
        for zone in ("UTC", "America/Chicago"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            closed, opened = ask("2025-03-30T15:00:00Z", "2025-03-31T03:30:00Z"), ask("2025-03-31T03:29:59Z")
            assert {r["alert_id"] for r in closed.collect()} == {"B"}
            assert {r["alert_id"] for r in opened.collect()} == {"B", "F"}
            plan = closed._jdf.queryExecution().executedPlan().toString()
            assert re.search(r"PartitionFilters: \[isnotnull\(effective_date#\d+\), \(effective_date#\d+ >= 2025-03-30\), \(effective_date#\d+ <= 2025-03-31", plan)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_empty_day_is_a_valid_load(spark, feeds, workdir):
    _, raw_dir, raw = feeds
    tables = TableLocations.under(f"{workdir}/empty")
    result = loads.load_day(spark, raw, "2025-04-05", tables)
    assert (result.features, result.staged_rows, result.appended_rows) == (0, 0, 0)
    assert read_production(spark, tables).count() == 0


def test_compaction_is_idempotent(spark, feeds):
    workdir, raw_dir, raw = feeds
    tables = TableLocations.under(f"{workdir}/wh")
    loads.backfill(spark, raw, "2025-03-30", "2025-03-31", tables)
    assert compaction.compact_production(spark, tables) == 1
    once = rows(read_production(spark, tables))
    assert sum(once.values()) == 7
    assert compaction.compact_production(spark, tables) == 0
    assert rows(read_production(spark, tables)) == once
    assert loads.load_day(spark, raw, "2025-03-30", tables).appended_rows == 0


def test_zone_load_replaces_and_rejects_empty(spark, feeds):
    workdir, raw_dir, _ = feeds
    tables = TableLocations.under(f"{workdir}/wh")
    zones = read_zone_json(spark, f"{raw_dir}/zones.json")
    lookup = loads.load_zones(spark, zones, tables)
    assert sorted(tuple(r) for r in lookup.collect()) == [
        ("z1", "North Plain", "OK"), ("z2", "South Plain", "OK"), ("z3", "Outer Waters", None), ("z4", "Quiet Valley", "TX")
    ]
    loads.load_zones(spark, zones.where(F.col("id") != "z4"), tables)
    assert read_zone_lookup(spark, tables).count() == 3
    with pytest.raises(ValueError):
        loads.load_zones(spark, zones.where(F.lit(False)), tables)
    assert read_zone_lookup(spark, tables).count() == 3


def test_truncated_file_fails_by_default(spark, workdir):
    path = f"{workdir}/2025-04-01.json"
    with open(path, "w") as f:
        f.write('[{"properties": {"id": "A", "affectedZones": ["z1"]}')  # made-up truncated feed
    with pytest.raises(Exception):
        read_alert_json(spark, path).collect()
    permissive = read_alert_json(spark, path, mode="PERMISSIVE").collect()
    assert len(permissive) == 1 and permissive[0].properties is None


def test_envelope_without_features(spark, workdir):
    from alertlake.sources.payloads import unwrap_features

    # Made-up API responses.
    payloads = spark.createDataFrame(
        [(1, '{"type": "FeatureCollection"}'), (2, '{"features": [{"id": "x"}, {"id": "y", "extra": [1, 2]}]}'),
         (3, '{"features": [')],
        "fetch_id bigint, body string",
    ).withColumn("window_start", F.lit(None).cast("date")).withColumn("status_code", F.lit(200))
    got = sorted((r.fetch_id, r.position, r.feature) for r in unwrap_features(payloads).collect())
    assert got == [(2, 0, '{"id":"x"}'), (2, 1, '{"id":"y","extra":[1,2]}')]


def test_read_batches_and_command_line(spark, workdir):
    import os

    from alertlake.__main__ import main
    from alertlake.sources.features import read_batches

    raw_dir = write_feeds(workdir)
    raw = read_batches(spark, raw_dir, "2025-03-29", "2025-04-01")
    assert raw.count() == 7
    assert sorted(r[0].isoformat() for r in raw.select("batch_date").distinct().collect()) == ["2025-03-30", "2025-03-31"]
    assert read_batches(spark, raw_dir, "2025-04-02", "2025-04-03").count() == 0
    wh = os.path.join(workdir, "cli")
    assert main(["load-day", "--run-date", "2025-03-30", "--raw-root", raw_dir, "--warehouse", wh]) == 0
    assert main(["load-day", "--run-date", "2025-03-31", "--raw-root", raw_dir, "--warehouse", wh]) == 0
    assert read_production(spark, TableLocations.under(wh)).count() == 8
    from alertlake.plans.tables import register_views

    register_views(spark, TableLocations.under(wh))
    assert spark.sql("SELECT count(DISTINCT id) FROM weather_alerts WHERE effective_date >= DATE'2025-03-31'").first()[0] == 3


def test_compaction_empties_partitions_left_without_rows(spark, workdir):
    import datetime as dt

    from alertlake.operators.transform import partition_by_day, transform_alerts
    from alertlake.plans.tables import append_alerts, ensure_tables
    from alertlake.schemas import PRODUCTION_COLUMNS, PRODUCTION_SCHEMA

    # Made-up same-day copies of one alert-zone pair with different effective
    # days; the older copy is the only row of its day.
    from pyspark.sql import types as T

    from alertlake.schemas import ALERT_PROPERTIES

    rows = [
        ("A", ["z1"], "2025-03-01T10:00:00Z", "2025-03-01T09:00:00Z", "old"),
        ("A", ["z1"], "2025-03-02T10:00:00Z", "2025-03-01T12:00:00Z", "new"),
        ("B", ["z1"], "2025-03-02T11:00:00Z", "2025-03-01T12:00:00Z", "other"),
    ]
    data = []
    for a, z, e, s, h in rows:
        props = dict.fromkeys(ALERT_PROPERTIES.names)
        props.update(id=a, affectedZones=z, effective=e, sent=s, headline=h)
        data.append((None, tuple(props[n] for n in ALERT_PROPERTIES.names)))
    schema = T.StructType([
        T.StructField("geometry", T.StructType([T.StructField("coordinates", T.StringType()),
                                                T.StructField("type", T.StringType())])),
        T.StructField("properties", ALERT_PROPERTIES),
    ])
    raw = spark.createDataFrame(data, schema)
    facts = partition_by_day(transform_alerts(raw))
    full = facts.select(*[
        (F.col(f.name) if f.name in facts.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in PRODUCTION_SCHEMA.fields
    ])
    tables = TableLocations.under(f"{workdir}/wh")
    ensure_tables(spark, tables)
    append_alerts(full, tables)
    assert read_production(spark, tables).count() == 3
    compaction.compact_production(spark, tables)
    after = sorted((r.alert_id, r.headline, r.effective_date) for r in read_production(spark, tables).collect())
    assert after == [("A", "new", dt.date(2025, 3, 2)), ("B", "other", dt.date(2025, 3, 2))]
    compaction.compact_production(spark, tables)
    assert read_production(spark, tables).count() == 2


def test_whole_rows_are_shuffled_once(spark, feeds, capsys):
    _, _, raw = feeds
    facts = partition_by_day(transform_alerts(raw, keep=("batch_date",)))
    laid = cluster_by_zone(facts, dropped=later_deliveries(facts)).select(*PRODUCTION_COLUMNS)
    laid.explain("formatted")  # before it runs; afterwards the plan is shown twice
    steps = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", capsys.readouterr().out, re.M)
    assert len(steps) > 1 and len([columns for columns in steps if "areaDesc" in columns]) == 1
    assert rows(laid) == rows(production_rows(raw))


def test_rerun_of_a_range_completes_a_part_of_it(spark, feeds):
    workdir, _, raw = feeds
    whole, again = TableLocations.under(f"{workdir}/whole"), TableLocations.under(f"{workdir}/again")
    loads.backfill(spark, raw, "2025-03-30", "2025-03-31", whole)
    stored = read_production(spark, whole)
    ensure_tables(spark, again)
    append_alerts(stored.where("alert_id = 'B'"), again)
    log = loads.backfill(spark, raw, "2025-03-30", "2025-03-31", again)
    assert rows(read_production(spark, again)) == rows(stored)
    assert log.agg(F.sum("appended_rows")).first()[0] == stored.where("alert_id <> 'B' OR alert_id IS NULL").count()


def test_a_catch_up_reads_each_day_from_its_own_files(feeds, spark, monkeypatch):
    workdir, _, raw = feeds
    given, load_day = [], loads.load_day
    monkeypatch.setattr(loads, "load_day", lambda spark, raw, *rest: given.append(raw) or load_day(spark, raw, *rest))
    tables = TableLocations.under(f"{workdir}/catch-up")
    results = loads.load_days(spark, raw.coalesce(1), ["2025-03-31", "2025-03-30"], tables)
    assert rows(read_production(spark, tables)) == rows(production_rows(raw))
    assert [r.features for r in results] == [r["count"] for r in raw.groupBy("batch_date").count().orderBy("batch_date").collect()]
    days = given[0].groupBy("_metadata.file_path").agg(F.count_distinct("batch_date").alias("days"))
    assert {r.days for r in days.collect()} == {1}


def test_production_files_are_packed_tightly(spark, feeds):
    workdir, _, raw = feeds
    tables = TableLocations.under(f"{workdir}/packed")
    loads.backfill(spark, raw, "2025-03-30", "2025-03-30", tables)
    loads.backfill(spark, raw, "2025-03-31", "2025-03-31", tables)

    def codecs():
        files = read_production(spark, tables).select("_metadata.file_path").distinct().collect()
        return {pq.ParquetFile(r.file_path.removeprefix("file:")).metadata.row_group(0).column(0).compression for r in files}

    assert codecs() == {"ZSTD"}
    compaction.compact_production(spark, tables)
    assert codecs() == {"ZSTD"}
