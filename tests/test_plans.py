"""Physical plans: no Python evaluation, pruning reaches the scans."""

from alertlake.operators import analytics as A
from alertlake.plans import questions
from alertlake.plans.tables import existing_ids, read_production
from alertlake.plans.warehouse import loaded_warehouse
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_transform_has_no_python_evaluation(spark):
    p = plan(questions.transform_alerts(spark, data_dir("sf0.001")))
    assert "Python" not in p and "ArrowEval" not in p
    assert "Generate explode" in p or "Generate" in p


def test_recent_alerts_prunes_partitions(spark):
    tables = loaded_warehouse(spark, data_dir("sf0.001"))
    p = plan(A.recent_alerts(read_production(spark, tables), 30, "2026-06-01"))
    assert "PartitionFilters: [isnotnull(effective_date" in p and "2026-05-02" in p


def test_existing_ids_reads_only_the_key(spark):
    tables = loaded_warehouse(spark, data_dir("sf0.001"))
    p = plan(existing_ids(spark, tables))
    assert "ReadSchema: struct<id:string>" in p


def test_zone_filter_reaches_the_scan(spark):
    tables = loaded_warehouse(spark, data_dir("sf0.001"))
    p = plan(A.alerts_for_zones(read_production(spark, tables), ["zones/marine/WJZ100"]))
    assert "PushedFilters: [In(affectedZone" in p or "PushedFilters: [IsNotNull(affectedZone), EqualTo(affectedZone" in p


def test_top_zones_is_a_bounded_selection(spark):
    p = plan(questions.top_zones(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in p


def test_daily_anti_join_filters_history_map_side(spark):
    from pyspark.sql import functions as F

    from alertlake.operators.production import new_rows
    from alertlake.operators.transform import transform_alerts

    folder = data_dir("sf0.001")
    tables = loaded_warehouse(spark, folder)
    raw = spark.read.parquet(f"{folder}/alert_features.parquet")
    batch = transform_alerts(raw.where(F.col("batch_date") == F.lit("2026-04-01").cast("date")), keep=())
    p = new_rows(batch, existing_ids(spark, tables), batch_rows=100)._jdf.queryExecution().executedPlan().toString()
    # The history is only scanned and semi-joined against the broadcast day ids.
    assert "LeftSemi" in p and "LeftAnti" in p
    history_scan = [line for line in p.splitlines() if "FileScan" in line and "ReadSchema: struct<id:string>" in line]
    assert len(history_scan) == 1
    semi = p[p.index("LeftSemi"):]
    assert "BroadcastExchange" in semi
