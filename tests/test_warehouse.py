"""A loaded warehouse follows the files of its tables."""

import os

from pyspark.sql import functions as F

from alertlake.functions.times import parse_instant
from alertlake.plans import questions
from tests.conftest import data_dir


def test_days_that_land_later_are_seen(spark, workdir):
    source = data_dir("sf0.001")
    alerts = spark.read.parquet(f"{source}/alert_features.parquet")
    spark.read.parquet(f"{source}/zone_features.parquet").write.parquet(f"{workdir}/zone_features.parquet")
    table = f"file:{workdir}/alert_features.parquet"
    middle = alerts.agg(F.percentile_approx(F.unix_date("batch_date"), 0.5).alias("day")).first()["day"]
    late = F.unix_date("batch_date") > middle
    alerts.where(~late).write.parquet(os.path.join(table, "part=1"))
    before = questions.existing_ids(spark, f"file:{workdir}").count()
    alerts.where(late).write.parquet(os.path.join(table, "part=2"))
    assert questions.existing_ids(spark, f"file:{workdir}").count() > before


def test_only_full_times_are_read(spark):
    texts = ["10:30", "2026", "2026-03-09", "2026-03-09T10:00:00 America/Chicago", "2026-02-30T25:61:00Z", "", None]
    rows = spark.createDataFrame([(t,) for t in [*texts, "2026-03-09T18:37:03-07:00", "2026-03-09 18:37:00Z"]], "t string")
    parsed = rows.select(parse_instant("t").isNotNull().alias("ok")).collect()
    assert [r["ok"] for r in parsed] == [False] * len(texts) + [True, True]
