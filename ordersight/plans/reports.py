"""KPI marts as jobs over a data folder: each reads the order extract and returns the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators import customers, freshness, history, kpis, profile
from ordersight.sources import order_extract
from ordersight.plans.inputs import standardized_lines
from ordersight.plans.inputs import with_relations as _with
from ordersight.sources.order_extract import STANDARDIZED_LINES_SQL as _TX


def otif_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.otif_by_region(standardized_lines(spark, data_dir))


def monthly_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_otif(standardized_lines(spark, data_dir))


def monthly_otif_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_otif_export(standardized_lines(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.category_performance(standardized_lines(spark, data_dir))


def category_performance_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.category_performance_export(standardized_lines(spark, data_dir))


def executive_kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.executive_kpi_scorecard(standardized_lines(spark, data_dir))


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.late_delivery_risk(standardized_lines(spark, data_dir))


# Expected-result SQL (DuckDB) of the marts above, over a view ``order_lines`` of the landed extract.

OTIF_BY_REGION_SQL = _with(kpis.OTIF_BY_REGION_SQL, ("tx", _TX))
MONTHLY_OTIF_SQL = _with(kpis.MONTHLY_OTIF_SQL, ("tx", _TX))
MONTHLY_OTIF_EXPORT_SQL = _with(kpis.MONTHLY_OTIF_EXPORT_SQL, ("tx", _TX))
CATEGORY_PERFORMANCE_SQL = _with(kpis.CATEGORY_PERFORMANCE_SQL, ("tx", _TX))
CATEGORY_PERFORMANCE_EXPORT_SQL = _with(kpis.CATEGORY_PERFORMANCE_EXPORT_SQL, ("tx", _TX))
EXECUTIVE_KPI_SCORECARD_SQL = _with(kpis.EXECUTIVE_KPI_SCORECARD_SQL, ("tx", _TX))
LATE_DELIVERY_RISK_SQL = _with(kpis.LATE_DELIVERY_RISK_SQL, ("tx", _TX))


def monthly_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_revenue_series(standardized_lines(spark, data_dir))


def sla_overview(
    spark: SparkSession,
    data_dir: str,
    markets: list[str] | None = None,
    categories: list[str] | None = None,
    shipping_modes: list[str] | None = None,
    date_from=None,
    date_to=None,
) -> DataFrame:
    """SLA overview of a slice of the extract (all lines when no filter is given)."""
    return kpis.sla_overview(
        standardized_lines(spark, data_dir), markets, categories, shipping_modes, date_from, date_to
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_profile(standardized_lines(spark, data_dir))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_numeric_profile(standardized_lines(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_customers_by_month(standardized_lines(spark, data_dir))


def approx_ship_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_ship_delay_quantiles(standardized_lines(spark, data_dir))


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_extract.ingest_profile(standardized_lines(spark, data_dir))


MONTHLY_REVENUE_SERIES_SQL = _with(kpis.MONTHLY_REVENUE_SERIES_SQL, ("tx", _TX))
SLA_OVERVIEW_SQL = _with(kpis.SLA_OVERVIEW_SQL, ("tx", _TX))
NUMERIC_PROFILE_SQL = _with(profile.NUMERIC_PROFILE_SQL, ("tx", _TX))
INGEST_PROFILE_SQL = _with(
    "SELECT count(*) AS rows, CAST(24 AS BIGINT) AS columns, min(order_date) AS first_order_date, "
    "max(order_date) AS last_order_date FROM tx",
    ("tx", _TX),
)


def otif_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.otif_by_segment(standardized_lines(spark, data_dir))


def extract_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return freshness.extract_latency(standardized_lines(spark, data_dir, with_extract=True))


def reextract_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return freshness.reextract_status_changes(standardized_lines(spark, data_dir, with_extract=True))


OTIF_BY_SEGMENT_SQL = _with(kpis.OTIF_BY_SEGMENT_SQL, ("tx", _TX))
EXTRACT_LATENCY_SQL = _with(
    freshness.EXTRACT_LATENCY_SQL,
    ("tx", _TX.replace("FROM order_lines", ", extracted_at, extract_file FROM order_lines")),
)


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order line with the time in which it was current."""
    return history.order_line_history(standardized_lines(spark, data_dir, with_extract=True))


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's figures as first reported and as known today."""
    return history.monthly_restatement(order_line_history(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Share of every month's revenue and lines that its ``k`` largest customers hold."""
    return customers.customer_concentration(standardized_lines(spark, data_dir), k)


def category_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agreed name of every spelling of a category."""
    return order_extract.category_name_map(standardized_lines(spark, data_dir))


ORDER_LINE_HISTORY_SQL = _with(history.ORDER_LINE_HISTORY_SQL, ("tx", order_extract.EXTRACTED_LINES_SQL))
MONTHLY_RESTATEMENT_SQL = _with(history.MONTHLY_RESTATEMENT_SQL, ("tx", order_extract.EXTRACTED_LINES_SQL))
CUSTOMER_CONCENTRATION_SQL = _with(customers.CUSTOMER_CONCENTRATION_SQL, ("tx", _TX))
CATEGORY_NAME_MAP_SQL = _with(order_extract.CATEGORY_NAME_MAP_SQL, ("tx", _TX))
