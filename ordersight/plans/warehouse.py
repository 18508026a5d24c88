"""Warehouse-table jobs over a data folder: the order-item fact, the category dimension, the alert fact."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import demand, detectors, injection, kpis, warehouse
from ordersight.plans import detection
from ordersight.plans.inputs import standardized_lines, with_relations
from ordersight.sources.order_extract import CANONICAL_COLUMNS, STANDARDIZED_LINES_SQL
from ordersight.sources.storage import database_of, publish_view, replace_table, run_concurrently

log = logging.getLogger(__name__)

FACT_COLUMNS = CANONICAL_COLUMNS + ["order_dt", "shipping_dt"]


def promote_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the current ``fact_order_items`` table, partitioned by order month, and return it."""
    fact = warehouse.promote_order_items(standardized_lines(spark, data_dir))
    fact = fact.withColumn("order_month", F.trunc("order_dt", "month"))
    arranged = fact.hint("rebalance", "order_month").sortWithinPartitions("category_name", "market")
    return replace_table(spark, arranged, "fact_order_items", data_dir, ["order_month"]).select(*FACT_COLUMNS)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.dim_category(warehouse.promote_order_items(standardized_lines(spark, data_dir)))


def load_warehouse(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Load the warehouse tables of ``data_dir`` and publish the reporting views over them.

    Views read small stored marts, which only change with a load. Returns tables and views by name.
    """
    staging = replace_table(spark, standardized_lines(spark, data_dir), "stg_order_items", data_dir)
    weekly = replace_table(spark, demand.planned_weekly_demand(staging), "fct_weekly_demand", data_dir)
    faulted = injection.inject_transaction_faults(staging)
    fact = warehouse.promote_order_items(staging)
    made = run_concurrently(
        lambda: replace_table(spark, fact, "fct_order_items", data_dir),
        lambda: replace_table(spark, detectors.routed_alerts(faulted, weekly), "fct_anomaly_alerts", data_dir),
        lambda: replace_table(spark, warehouse.dim_category(fact), "dim_category", data_dir),
        lambda: replace_table(spark, warehouse.dim_date(spark), "dim_date", data_dir),
    )
    alerts = made[1]
    marts = {
        "vw_executive_kpi_scorecard": kpis.executive_kpi_scorecard(staging),
        "vw_otif_by_region": kpis.otif_by_region(staging),
        "vw_late_delivery_risk": kpis.late_delivery_risk(staging),
        "vw_inventory_cover": kpis.inventory_cover(weekly),
        "vw_forecast_accuracy_by_category": kpis.plan_accuracy_by_month(weekly),
        "vw_forecast_drift": kpis.forecast_drift_report(weekly),
        "vw_anomaly_alert_summary": kpis.alert_summary(alerts),
        "vw_cost_spike_alerts": kpis.cost_spike_alerts(alerts),
    }

    def publish(name: str, mart: DataFrame) -> DataFrame:
        stored = name.replace("vw_", "mart_", 1)
        replace_table(spark, mart, stored, data_dir)
        return publish_view(spark, f"{database_of(data_dir)}.{name}", f"SELECT * FROM {database_of(data_dir)}.{stored}")

    views = run_concurrently(*[lambda n=n, m=m: publish(n, m) for n, m in marts.items()])
    names = ["fct_order_items", "fct_anomaly_alerts", "dim_category", "dim_date"]
    return {"stg_order_items": staging, "fct_weekly_demand": weekly} | dict(zip(names, made)), dict(zip(marts, views))


def verify_names(spark: SparkSession, database: str, tables: list[str], views: list[str]) -> DataFrame:
    """Read every name in a new session: its kind, ``OK`` or ``FAIL``, and its row count if it can be read."""
    reader = spark.newSession()

    def read(kind: str, name: str) -> tuple:
        try:
            return name, kind, "OK", reader.table(f"{database}.{name}").count()
        except Exception:  # whatever keeps a name from being read is what this report is about
            log.exception("%s %s.%s cannot be read", kind, database, name)
            return name, kind, "FAIL", None

    rows = [read("table", name) for name in tables] + [read("view", name) for name in views]
    return spark.createDataFrame(rows, "name string, kind string, status string, rows bigint")


def verify_warehouse(spark: SparkSession, data_dir: str, fail_job: bool = False) -> DataFrame:
    """Load the warehouse and prove that a new session can read all of it by name.

    With ``fail_job`` a name that cannot be read ends the job in an error.
    """
    tables, views = load_warehouse(spark, data_dir)
    report = verify_names(spark, database_of(data_dir), list(tables), list(views))
    failed = [r["name"] for r in report.where("status = 'FAIL'").collect()] if fail_job else []
    if failed:
        raise warehouse.WarehouseIncomplete("cannot read " + ", ".join(failed))
    return report


def alert_fact(spark: SparkSession, data_dir: str, detected_at: dt.datetime | None = None) -> DataFrame:
    """Routed alerts with stable unique ids and the load time (now, unless given)."""
    when = detected_at or dt.datetime.now().replace(microsecond=0)
    return warehouse.alert_fact(detection.unordered_alerts(spark, data_dir), when)


PROMOTE_ORDER_ITEMS_SQL = with_relations(
    "SELECT *, CAST(order_date AS DATE) AS order_dt, CAST(shipping_date AS DATE) AS shipping_dt "
    "FROM tx WHERE order_item_id IS NOT NULL",
    ("tx", STANDARDIZED_LINES_SQL),
)
DIM_CATEGORY_SQL = with_relations(
    "SELECT category_name, min(CAST(order_date AS DATE)) AS first_seen, max(CAST(order_date AS DATE)) AS last_seen, "
    "count(DISTINCT product_name) AS n_products FROM tx WHERE order_item_id IS NOT NULL GROUP BY 1",
    ("tx", STANDARDIZED_LINES_SQL),
)
