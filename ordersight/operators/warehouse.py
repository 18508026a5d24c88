"""Warehouse model on Spark: typed tables, the order-item fact, dimensions, alert fact and views.

Tables are Parquet folders registered in the session catalog as external tables, so a reload
replaces the data without depending on catalog state. The order-item fact is partitioned by order
month and sorted by category and market within files, so date filters prune whole folders and
category filters skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.columns import expand_counts
from ordersight.operators import kpis
from ordersight.sources.storage import publish_table, run_concurrently, store_table

WEEKLY_DEMAND_SCHEMA = T.StructType(
    [
        T.StructField("category_name", T.StringType()),
        T.StructField("week", T.DateType()),
        T.StructField("demand_units", T.DoubleType()),
        T.StructField("demand_value", T.DoubleType()),
        T.StructField("orders", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("forecast_units", T.DoubleType()),
        T.StructField("inventory_units", T.DoubleType()),
        T.StructField("holding_cost", T.DoubleType()),
    ]
)
ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("issue", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("route_to", T.StringType()),
    ]
)
# Money columns stored as fixed-point decimals in the decimal dialect of the staging table.
DECIMAL_MONEY = {
    "product_price": T.DecimalType(12, 2),
    "discount": T.DecimalType(12, 2),
    "sales": T.DecimalType(14, 2),
    "order_item_total": T.DecimalType(14, 2),
    "order_profit": T.DecimalType(14, 2),
    "benefit_per_order": T.DecimalType(14, 2),
}


def staging_schema(decimal_money: bool = False) -> T.StructType:
    """Schema of the typed staging table; the decimal dialect stores money as fixed-point decimals."""
    from ordersight.sources.order_extract import CANONICAL_SCHEMA

    if not decimal_money:
        return CANONICAL_SCHEMA
    return T.StructType([T.StructField(f.name, DECIMAL_MONEY.get(f.name, f.dataType)) for f in CANONICAL_SCHEMA.fields])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types (absent columns become NULL)."""
    cols = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_typed_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    path: str,
    schema: T.StructType | None = None,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> DataFrame:
    """Replace ``table``: write ``df`` (conformed to ``schema``) to the new folder ``path`` and point
    the catalog table at it. The previous folder is left in place; nothing is deleted."""
    out = conform(df, schema) if schema is not None else df
    if partition_by:
        # rebalance lets adaptive execution split a large partition value (a busy month) over
        # several tasks and merge small ones, instead of one task per value
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return publish_table(spark, table, path, bool(partition_by))


def promote_order_items(staging: DataFrame) -> DataFrame:
    """The order-item fact: lines with an id (the only filter), plus calendar dates."""
    return staging.where(F.col("order_item_id").isNotNull()).withColumns(
        {"order_dt": F.col("order_date").cast("date"), "shipping_dt": F.col("shipping_date").cast("date")}
    )


def dim_category(fact: DataFrame) -> DataFrame:
    """Per category: first and last order day and the number of distinct product names."""
    return fact.groupBy("category_name").agg(
        F.min("order_dt").alias("first_seen"),
        F.max("order_dt").alias("last_seen"),
        F.count_distinct("product_name").alias("n_products"),
    )


def dim_date(spark: SparkSession, start: str | dt.date = "2015-01-01", end: str | dt.date = "2018-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("date_key")
    )
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.quarter("date_key").alias("quarter"),
        F.month("date_key").alias("month"),
        F.date_trunc("week", "date_key").cast("date").alias("week_start"),
        (F.quarter("date_key") == 4).alias("is_q4"),
    )


def alert_fact(alerts: DataFrame, detected_at: dt.datetime) -> DataFrame:
    """Every alert with a unique, reload-stable ``alert_id`` and the load time.

    Identical alerts are counted with a partial aggregation and re-expanded with an occurrence
    number, so the id is sha-256 of (alert, occurrence): no global ordering, no window, and a hot
    group of identical alerts is only counted, never gathered; its expansion is spread in chunks.
    """
    cols = ["issue", "key", "detail", "severity", "route_to"]
    counted = alerts.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    expanded = expand_counts(counted, "_n", occurrence="_occ")
    alert_id = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols], F.col("_occ"))), 256)
    return expanded.select(
        alert_id.alias("alert_id"), *cols, F.lit(detected_at).cast("timestamp_ntz").alias("detected_at")
    )


# Reporting views over the warehouse tables: name -> function of (fact, weekly, alerts).
def reporting_views(fact: DataFrame, weekly: DataFrame, alerts: DataFrame) -> dict[str, DataFrame]:
    return {
        "v_monthly_otif": kpis.monthly_otif(fact),
        "v_category_performance": kpis.category_performance(fact),
        "v_executive_kpi_scorecard": kpis.executive_kpi_scorecard(fact),
        "v_otif_by_region": kpis.otif_by_region(fact),
        "v_late_delivery_risk": kpis.late_delivery_risk(fact),
        "v_inventory_cover": kpis.inventory_cover(weekly),
        "v_plan_accuracy_by_month": kpis.plan_accuracy_by_month(weekly),
        "v_forecast_drift_report": kpis.forecast_drift_report(weekly),
        "v_alert_summary": kpis.alert_summary(alerts),
        "v_cost_spike_alerts": kpis.cost_spike_alerts(alerts),
    }


def publish_views(spark: SparkSession, database: str, path: str) -> list[str]:
    """Store the reporting marts over the tables of ``database`` and publish them there.

    They are small and only change with a load, so they are kept as tables under ``path``, which
    every session on the catalog can read.
    """
    fact, weekly, alerts = (spark.table(f"{database}.{name}") for name in ("fact_order_items", "weekly_demand", "alerts"))
    views = reporting_views(fact, weekly, alerts)

    def publish(name: str, df: DataFrame) -> str:
        store_table(df, f"{path}/{name}")
        publish_table(spark, f"{database}.{name}", f"{path}/{name}")
        return name

    return run_concurrently(*[lambda n=n, d=d: publish(n, d) for n, d in views.items()])


class WarehouseIncomplete(RuntimeError):
    """A published table or view cannot be read."""


def verify_warehouse(spark: SparkSession, database: str, tables: list[str], probes: dict[str, int | None]) -> DataFrame:
    """Status and row count per table, and per view probe (a probe may carry a LIMIT)."""
    rows = []
    for name in tables:
        if spark.catalog.tableExists(f"{database}.{name}"):
            rows.append(("table", name, "OK", spark.table(f"{database}.{name}").count()))
        else:
            rows.append(("table", name, "MISSING", None))
    for name, limit in probes.items():
        try:
            df = spark.table(f"{database}.{name}")
            if limit is not None:
                df = df.limit(limit)
            rows.append(("view", name, "OK", df.count()))
        except Exception as exc:  # a broken view is reported, not raised
            rows.append(("view", name, f"ERROR: {type(exc).__name__}", None))
    return spark.createDataFrame(rows, "kind string, name string, status string, rows bigint")

