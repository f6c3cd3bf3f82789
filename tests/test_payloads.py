"""The response path checked against a direct Python reading of the bodies."""

import hashlib
import json
import os
import time
from collections import Counter

import pandas as pd
import pytest

from alertlake.plans import ingest
from alertlake.plans.tables import TableLocations, read_landed_lines
from alertlake.sources.payloads import classify_payloads, bad_payload_report, unwrap_features
from tests.conftest import data_dir


def parse_object(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def payload_frame(scale):
    return pd.read_parquet(os.path.join(data_dir(scale), "alert_payloads.parquet"))


def chosen(pdf):
    usable = []
    for r in pdf.itertuples():
        doc = parse_object(r.body)
        if r.status_code == 200 and doc is not None:
            usable.append((r.window_start, r.fetched_at, r.fetch_id, doc))
    best = {}
    for w, f, i, doc in usable:
        if w not in best or (f, i) > best[w][:2]:
            best[w] = (f, i, doc)
    return {w: v[2] for w, v in best.items()}


def features_of(doc):
    feats = doc.get("features")
    return feats if isinstance(feats, list) else []


def wkt(geom):
    if not isinstance(geom, dict) or geom.get("type") != "Polygon":
        return None
    coords = geom.get("coordinates")
    if not isinstance(coords, list) or not coords:
        return None
    rings = []
    for ring in coords:
        if not isinstance(ring, list):
            return None
        pos = []
        for p in ring:
            if not isinstance(p, list) or len(p) < 2 or p[0] is None or p[1] is None:
                return None
            if isinstance(p[0], list) or isinstance(p[1], list):
                return None
            pos.append(f"{float(p[0])!r} {float(p[1])!r}")
        rings.append("(" + ", ".join(pos) + ")")
    return "POLYGON(" + ", ".join(rings) + ")"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unwrap_features(spark, scale):
    pdf = payload_frame(scale)
    expected = Counter()
    for r in pdf.itertuples():
        doc = parse_object(r.body)
        if doc is None:
            continue
        for pos, feat in enumerate(features_of(doc)):
            expected[(r.fetch_id, pos, json.dumps(feat, sort_keys=True))] += 1
    df = unwrap_features(spark.read.parquet(os.path.join(data_dir(scale), "alert_payloads.parquet")))
    got = Counter((r.fetch_id, r.position, json.dumps(json.loads(r.feature), sort_keys=True)) for r in df.collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_and_ingest(spark, scale, workdir):
    pdf = payload_frame(scale)
    days = chosen(pdf)
    expected_landing = Counter()
    expected_prod = Counter()
    seen = set()
    for w in sorted(days):
        new = Counter()
        for feat in features_of(days[w]):
            props = feat.get("properties") or {}
            expected_landing[(w.isoformat(), feat.get("id"), props.get("id"), json.dumps(feat, sort_keys=True))] += 1
            zones = props.get("affectedZones") or []
            for z in zones:
                key = hashlib.md5(((props.get("id") or "") + (z or "")).encode()).hexdigest()
                if key not in seen:
                    new[(key, props.get("id"), z, wkt(feat.get("geometry")))] += 1
        seen.update(k[0] for k in new)
        expected_prod.update(new)

    raw = spark.read.parquet(os.path.join(data_dir(scale), "alert_payloads.parquet"))
    tables = TableLocations.under(f"{workdir}/wh")
    prod = ingest.ingest_payloads(spark, raw, tables)
    landed = read_landed_lines(spark, tables.raw_alerts)
    got_landing = Counter(
        (r.batch_date.isoformat(), r.feature_id, r.alert_id, json.dumps(json.loads(r.feature), sort_keys=True))
        for r in landed.collect()
    )
    assert got_landing == expected_landing
    assert all("\n" not in r.feature for r in landed.collect())
    got_prod = Counter((r.id, r.alert_id, r.affectedZone, r.geometry_wkt) for r in prod.collect())
    assert got_prod == expected_prod
    # Quarantine holds every unusable response.
    bad = spark.read.parquet(tables.quarantine)
    n_bad = sum(1 for r in pdf.itertuples() if not (r.status_code == 200 and parse_object(r.body) is not None))
    assert bad.count() == n_bad
    # Landing again replaces days rather than adding to them.
    ingest.land_payloads(raw, tables)
    assert read_landed_lines(spark, tables.raw_alerts).count() == sum(expected_landing.values())
    assert spark.read.parquet(tables.quarantine).count() == n_bad


def test_bad_payload_reasons(spark):
    pdf = payload_frame("odd")
    df = bad_payload_report(spark.read.parquet(os.path.join(data_dir("odd"), "alert_payloads.parquet")))
    got = {r.fetch_id: r.reason for r in df.collect()}
    for r in pdf.itertuples():
        doc = parse_object(r.body)
        if r.status_code != 200:
            assert got[r.fetch_id] == "http_error"
        elif doc is None:
            assert got[r.fetch_id] == "invalid_json"
        elif not isinstance(doc.get("features"), list):
            assert got[r.fetch_id] == "no_features"
        else:
            assert r.fetch_id not in got


def test_refetch_without_features_replaces_the_day(spark, workdir):
    import datetime as dt

    from pyspark.sql import functions as F

    # Made-up responses: day 1 first has two features, a later refetch has none.
    rows = [
        (1, dt.date(2026, 3, 1), dt.datetime(2026, 3, 2, 0, 10), 200, '{"features": [{"id": "a"}, {"id": "b"}]}'),
        (2, dt.date(2026, 3, 2), dt.datetime(2026, 3, 3, 0, 10), 200, '{"features": [{"id": "c"}]}'),
    ]
    schema = "fetch_id bigint, window_start date, fetched_at timestamp, status_code int, body string"
    tables = TableLocations.under(f"{workdir}/wh")
    ingest.land_payloads(spark.createDataFrame(rows, schema), tables)
    assert read_landed_lines(spark, tables.raw_alerts).count() == 3
    refetch = [(3, dt.date(2026, 3, 1), dt.datetime(2026, 3, 4, 0, 10), 200, '{"type": "FeatureCollection"}')]
    ingest.land_payloads(spark.createDataFrame(refetch, schema), tables)
    landed = read_landed_lines(spark, tables.raw_alerts)
    assert [(r.batch_date.isoformat(), r.feature_id) for r in landed.collect()] == [("2026-03-02", "c")]
    assert landed.where(F.col("feature") == "").count() == 0


def test_text_after_the_object_is_rejected(spark):
    bodies = ['{"features": []}', '{"features": []} \n', '{"features": []} trailing', '{"features": []}{}', '{"features": []}]', "[]"]
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "fetch_id int, status_code int, body string")
    found = {r["fetch_id"]: r["is_object"] for r in classify_payloads(rows).collect()}
    assert found == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False}


def test_a_large_response_is_parsed_once(spark):
    # Made up for this test: 12,000 small features, one of them a string.
    elements = [{"id": f"zone-{n}", "text": "x" * 80} for n in range(12_000)] + ['{"a": 1}']
    body = json.dumps({"features": elements})
    responses = spark.createDataFrame([(1, 200, body)], "fetch_id int, status_code int, body string")
    begun = time.monotonic()
    [found] = classify_payloads(responses).select("features").first()
    assert time.monotonic() - begun < 60  # minutes, if each feature parses the body again
    assert [json.loads(feature) for feature in found] == elements
