"""Operators without SQL, checked against direct Python computations on small
random inputs (made up for the tests)."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertlake.operators.chains import resolve_chains
from alertlake.operators.intervals import covered_time, peak_concurrency
from alertlake.operators.stats import exact_summary

BASE = dt.datetime(2026, 3, 1)


def random_intervals(seed, n=300, keys=("hot", "k1", "k2")):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(keys)
        start = BASE + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 6, 15))
        end = start + dt.timedelta(minutes=rnd.choice([15, 30, 60, 240, 900, 3000]))
        out.append((key, start, end))
    # Touching intervals and a duplicate.
    out.append(("k1", BASE, BASE + dt.timedelta(hours=1)))
    out.append(("k1", BASE + dt.timedelta(hours=1), BASE + dt.timedelta(hours=2)))
    out.append(("k1", BASE + dt.timedelta(hours=1), BASE + dt.timedelta(hours=2)))
    return out


def brute_peak(intervals):
    res = {}
    for key in {k for k, _, _ in intervals}:
        iv = [(s, e) for k, s, e in intervals if k == key]
        instants = sorted({s for s, _ in iv})
        best = max(((sum(1 for s, e in iv if s <= t < e), t) for t in instants), key=lambda x: (x[0], -x[1].timestamp()))
        res[key] = best
    return res


def brute_cover(intervals):
    res = {}
    for key in {k for k, _, _ in intervals}:
        iv = sorted((s, e) for k, s, e in intervals if k == key)
        merged = []
        for s, e in iv:
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], e)
            else:
                merged.append([s, e])
        lens = [(e - s).total_seconds() for s, e in merged]
        res[key] = (sum(lens), max(lens))
    return res


@pytest.mark.parametrize("seed", [1, 2])
def test_sweeps_match_brute_force(spark, seed):
    data = random_intervals(seed)
    df = spark.createDataFrame(data, "k string, start timestamp, end timestamp")
    peaks = {r.k: (r.peak, r.peak_start) for r in peak_concurrency(df, "k").collect()}
    assert peaks == brute_peak(data)
    cover = {r.k: (r.covered_s, r.longest_s) for r in covered_time(df, "k").collect()}
    assert cover == brute_cover(data)


def brute_chains(links):
    out = {}
    for a in links:
        seen, node, hops = {a}, links[a], 1
        while node in links:
            if node in seen:
                node, hops = None, None
                break
            seen.add(node)
            node, hops = links[node], hops + 1
        if node in seen and node is not None:
            node, hops = None, None
        out[a] = (node, hops)
    return out


def test_chains_match_brute_force(spark):
    rnd = random.Random(7)
    links = {}
    # Long chains, shared finals, a 3-cycle, a self-loop and a path into a cycle.
    for c in range(20):
        length = rnd.randint(1, 40)
        nodes = [f"c{c}n{i}" for i in range(length + 1)]
        links.update({nodes[i]: nodes[i + 1] for i in range(length)})
    links.update({"x1": "x2", "x2": "x3", "x3": "x1", "self": "self", "into": "x1", "m1": "c0n0"})
    df = spark.createDataFrame(list(links.items()), "alert_id string, successor string")
    got = {r.alert_id: (r.final_alert_id, r.hops) for r in resolve_chains(df).collect()}
    assert got == brute_chains(links)


def test_exact_summary_matches_numpy(spark):
    rnd = random.Random(3)
    values = [(g, float(rnd.choice([60, 120, 900, 3600, 7200]) + rnd.randint(0, 3))) for g in "ab" for _ in range(500)]
    values.append(("c", 42.0))
    df = spark.createDataFrame(values, "g string, v double")
    got = {r.g: r for r in exact_summary(df, "v", by=["g"]).collect()}
    for g in "abc":
        arr = np.array([v for k, v in values if k == g])
        r = got[g]
        assert r.n == len(arr)
        assert r.min == arr.min() and r.max == arr.max()
        assert r.mean == pytest.approx(arr.mean())
        assert r.median == pytest.approx(np.quantile(arr, 0.5))
        assert r.p90 == pytest.approx(np.quantile(arr, 0.9))
    empty = exact_summary(df.where(F.lit(False)), "v").first()
    assert empty.n == 0 and empty.median is None
