"""Sketch-based questions stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from alertlake.operators import analytics as A
from alertlake.operators.approx import approx_zone_alert_counts
from alertlake.plans import jobs, questions
from alertlake.plans.summaries import add_zone_summaries, recent_zone_estimates
from alertlake.plans.tables import TableLocations
from alertlake.plans.warehouse import production
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_zone_counts(spark, scale):
    exact = {r.affectedZone: r.alert_count for r in questions.zone_alert_counts(spark, data_dir(scale)).collect()}
    approx = {r.affectedZone: r.alert_count for r in questions.approx_zone_alert_counts(spark, data_dir(scale)).collect()}
    assert set(approx) == set(exact)
    for zone, n in exact.items():
        est = approx[zone]
        assert abs(est - n) <= (2 if n <= 100 else 0.08 * n)


def test_small_zones_are_counted_within_two(spark):
    alerts = spark.range(300_000).selectExpr("concat('zone', id % 3000) AS affectedZone", "concat('alert', id) AS alert_id")
    counts = approx_zone_alert_counts(alerts.unionByName(alerts.limit(1000))).agg(F.count("*"), F.min("alert_count"), F.max("alert_count")).first()
    assert counts[0] == 3000 and 98 <= counts[1] <= counts[2] <= 102


def test_summaries_answer_for_any_period(spark, workdir):
    found = {(r["days"], r["affectedZone"]): r["alert_count"] for r in jobs.zone_count_summaries(spark, data_dir("sf0.001")).collect()}
    fact = production(spark, data_dir("sf0.001"))
    exact = {(n, r["affectedZone"]): r["alert_count"] for n in (7, 30, 90) for r in A.recent_zone_counts(fact, n, "2026-06-01").collect()}
    assert set(found) == set(exact) and all(abs(found[k] - n) <= 2 for k, n in exact.items())

    # An alert at midnight belongs to the day that ends; adding rows again changes nothing.
    rows = spark.sql("SELECT 'z' AS affectedZone, id AS alert_id, timestamp(at) AS effective FROM VALUES ('a', '2026-05-25T00:00:00Z'), ('b', '2026-05-25T00:00:00.000001Z'), (NULL, '2026-05-31T00:00:00Z') AS t(id, at)")
    tables = TableLocations.under(workdir)
    for _ in range(2):
        add_zone_summaries(rows, tables)
        assert {r["days"]: r["alert_count"] for r in recent_zone_estimates(spark, tables, (7, 8), "2026-06-01").collect()} == {7: 1, 8: 2}


def test_approx_top_zones(spark):
    folder = data_dir("sf0.01")
    exact = {r.affectedZone: r.alert_count
             for r in A.recent_zone_counts(production(spark, folder), 30, "2026-06-01").collect()}
    total = sum(exact.values())
    got = {r.affectedZone: r.alert_count for r in questions.approx_top_zones(spark, folder).collect()}
    k = 10
    kth = sorted(exact.values(), reverse=True)[min(k, len(exact)) - 1]
    assert len(got) == min(k, len(exact))
    for zone, est in got.items():
        assert abs(est - exact[zone]) <= 0.01 * total
        assert exact[zone] >= kth - 0.01 * total
    for zone, n in exact.items():
        if n > kth + 0.02 * total:
            assert zone in got


def test_approx_duration_percentiles(spark):
    folder = data_dir("sf0.01")
    durations = sorted(r.duration_s for r in A.alert_durations_input(production(spark, folder)).collect())
    n = len(durations)
    got = questions.approx_duration_percentiles(spark, folder).first()
    assert got.n == n and got.min_s == durations[0] and got.max_s == durations[-1]
    for p, v in ((0.5, got.median_s), (0.9, got.p90_s)):
        assert v in durations
        ranks = [i for i, d in enumerate(durations) if d == v]
        target = p * (n - 1)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
