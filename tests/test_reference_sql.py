"""Each question against its reference SQL, on DuckDB over the same tables."""

import pytest

from alertlake.plans import jobs, questions
from alertlake.plans.reference_sql import REFERENCE_SQL
from tests.compare import duckdb_rows, spark_rows
from tests.conftest import data_dir

# Questions run by the library's own modules (stream jobs and the full
# day-by-day load are covered by their own tests).
NAMES = [
    n for n in REFERENCE_SQL
    if hasattr(questions, n) or (hasattr(jobs, n) and n != "daily_alert_load")
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name):
    folder = data_dir("sf0.01")
    fn = getattr(questions, name, None) or getattr(jobs, name)
    cols, got = spark_rows(fn(spark, folder))
    ecols, expected = duckdb_rows(folder, REFERENCE_SQL[name])
    assert [c.lower() for c in cols] == [c.lower() for c in ecols]
    assert got == expected


@pytest.mark.parametrize("name", ["zone_alert_counts", "peak_concurrent_alerts", "zone_alert_hours", "dedup_by_id",
                                  "alert_quality_report", "duplicate_delivery_report", "supersession_chains",
                                  "zone_warning_periods", "weather_episodes", "zone_details_at_effective"])
def test_matches_reference_sql_on_odd_rows(spark, name):
    folder = data_dir("odd")
    fn = getattr(questions, name, None) or getattr(jobs, name)
    _, got = spark_rows(fn(spark, folder))
    _, expected = duckdb_rows(folder, REFERENCE_SQL[name])
    assert got == expected
