"""The refresh stages end to end on the smallest data folder."""

import pytest
from pyspark.sql import functions as F

from ordersight.plans import stages
from ordersight.sources.storage import database_of


@pytest.fixture(scope="module")
def refreshed(spark, data_root):
    r = stages.refresh_for(spark, f"{data_root}/sf0.001")
    log = stages.refresh_all(spark, r).collect()
    return r, log


def test_every_stage_runs_and_is_logged(refreshed):
    _, log = refreshed
    assert [row["stage"] for row in log] == stages.STAGE_ORDER
    assert all(row["status"] == "SUCCESS" and row["seconds"] >= 0 for row in log)


def test_stage_outputs(spark, refreshed):
    r, _ = refreshed
    tx = spark.read.parquet(r.path("transactions"))
    raw = spark.read.parquet(f"{r.data_dir}/order_lines.parquet")
    assert tx.count() == raw.count() and len(tx.columns) == 24
    card = {row["issue"]: row for row in spark.read.parquet(r.path("detection_scorecard")).collect()}
    for issue in ("sla_breach", "duplicate_transactions", "missing_values"):
        assert card[issue]["recall"] == 1.0
    alerts = spark.read.parquet(r.path("anomaly_alerts"))
    assert alerts.where(F.col("issue") == "multivariate_outlier").count() > 0
    verified = spark.read.parquet(r.path("forecast_accuracy"))
    assert verified.count() > 0
    for name in ("monthly_otif", "category_performance", "kpi_summary", "detection_scorecard", "anomaly_alerts"):
        assert spark.read.option("header", True).csv(f"{r.path('exports')}/{name}").count() > 0
    assert spark.read.parquet(r.path("executive_summary")).count() == 4


def test_warehouse_is_verified(spark, refreshed):
    r, _ = refreshed
    from ordersight.operators import warehouse

    report = warehouse.verify_warehouse(spark, r.database, stages.WAREHOUSE_TABLES, stages.WAREHOUSE_PROBES).collect()
    assert all(row["status"] == "OK" for row in report)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        stages.warehouse_load(spark, r)
    fact = spark.newSession().table(f"{r.database}.fact_order_items")
    assert "order_month=" in fact.inputFiles()[0]
    assert spark.newSession().table(f"{r.database}.v_otif_by_region").count() > 0


def test_a_second_run_keeps_the_first(spark, refreshed):
    r, _ = refreshed
    again = stages.refresh_for(spark, r.data_dir)
    stages.ingest(spark, again).collect()
    assert again.path("transactions") != r.path("transactions")
    assert spark.read.parquet(r.path("transactions")).count() == spark.read.parquet(again.path("transactions")).count()


def test_a_failing_stage_stops_the_run_and_is_logged(spark, data_root):
    r = stages.refresh_for(spark, f"{data_root}/does-not-exist")
    with pytest.raises(stages.StageFailed):
        stages.refresh_all(spark, r)
    log = spark.read.parquet(r.log("refresh_runs")).collect()
    assert [(row["stage"], row["status"]) for row in log] == [("ingest", "FAILED")]


def test_forecast_tables_of_an_earlier_run_are_used(spark, refreshed):
    r, _ = refreshed
    found = stages._read_if_made(spark, stages.refresh_for(spark, r.data_dir), "forecast_accuracy")
    assert sorted(found.collect()) == sorted(spark.read.parquet(r.path("forecast_accuracy")).collect())


def test_a_run_without_forecast_exports_and_summarizes_the_rest(spark, data_root, scratch_dir):
    r = stages.refresh_for(spark, f"{data_root}/sf0.001", database="ordersight_no_forecast")
    r.root = scratch_dir  # no earlier run has left a forecast there
    log = stages.refresh_all(spark, r, skip_forecast=True).collect()
    assert [row["stage"] for row in log] == [name for name in stages.STAGE_ORDER if name != "forecast"]
    assert all(row["status"] == "SUCCESS" for row in log)
    assert [row["section"] for row in spark.read.parquet(r.path("executive_summary")).orderBy("position").collect()] == [
        "Scope",
        "Promise kept",
        "Queue",
    ]


def test_the_current_transactions_are_replaced_for_every_session(spark, data_root):
    first = stages.ingest_order_extract(spark, f"{data_root}/sf0.001")
    files = set(first.inputFiles())
    stages.ingest_order_extract(spark, f"{data_root}/sf0.001")
    table = spark.newSession().table(f"{database_of(f'{data_root}/sf0.001')}.transactions")
    assert table.count() == first.count() and not files & set(table.inputFiles())
