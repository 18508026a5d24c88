"""Fault injection, weekly demand and detection as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators import demand, detectors, drivers, injection, kpis, scoring
from ordersight.plans.inputs import standardized_lines
from ordersight.operators import detectors as _d
from ordersight.operators import demand as _w
from ordersight.operators import injection as _i
from ordersight.operators import kpis as _k
from ordersight.operators import scoring as _s
from ordersight.plans.inputs import with_relations as _with
from ordersight.sources.order_extract import STANDARDIZED_LINES_SQL as _TX
from ordersight.sources.storage import cut_lineage, replace_table


def planned_weeks(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Weekly demand of the standardized lines with plan, shocks and stock."""
    return demand.planned_weekly_demand(standardized_lines(spark, data_dir), seed=seed)


def inject_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    out = injection.inject_sla_breaches(standardized_lines(spark, data_dir))
    return out.select("order_item_id", "ship_days_actual", "delivery_status", "late_delivery_risk", "injected")


def inject_cost_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = injection.inject_sla_breaches(standardized_lines(spark, data_dir), flag="_sla")
    return injection.inject_cost_spikes(tx).select("order_item_id", "order_item_total", "injected")


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return injection.inject_duplicates(standardized_lines(spark, data_dir)).select("order_item_id", "copy")


def inject_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = injection.inject_duplicates(standardized_lines(spark, data_dir))
    return injection.inject_missing_values(tx).select("order_item_id", "copy", "sales", "quantity", "injected")


def _detection_inputs(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Faulted lines and shocked weekly demand.

    Every use of the lines scans only the columns it needs. The weekly table is small and read by
    several detectors, so it is computed once.
    """
    tx = standardized_lines(spark, data_dir)
    faulted = injection.inject_transaction_faults(tx, seed=seed)
    weekly = cut_lineage(demand.weekly_demand(tx))
    shocked = demand.inject_demand_shocks(demand.add_plan_forecast(weekly, seed=seed), seed=seed)
    return faulted, shocked


def injection_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    faulted, shocked = _detection_inputs(spark, data_dir)
    return injection.injection_manifest(faulted, shocked)


def weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekly_demand(standardized_lines(spark, data_dir))


def add_plan_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    wk = demand.add_plan_forecast(demand.weekly_demand(standardized_lines(spark, data_dir)))
    return wk.select("category_name", "week", "demand_units", "forecast_units")


def _shocked(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.inject_demand_shocks(demand.add_plan_forecast(demand.weekly_demand(standardized_lines(spark, data_dir))))


def inject_demand_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shocked(spark, data_dir).select("category_name", "week", "demand_units", "forecast_units", "shocked")


def add_inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    wk = demand.add_inventory_position(_shocked(spark, data_dir))
    return wk.select("category_name", "week", "demand_units", "inventory_units", "holding_cost")


def inventory_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.inventory_cover(planned_weeks(spark, data_dir))


def plan_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.plan_accuracy_by_month(_shocked(spark, data_dir))


def forecast_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.forecast_drift_report(_shocked(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = standardized_lines(spark, data_dir)
    return kpis.kpi_summary(tx, demand.weekly_demand(tx))


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.week_over_week_change(demand.weekly_demand(standardized_lines(spark, data_dir)))


def robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.robust_zscore(standardized_lines(spark, data_dir))


def detect_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.detect_sla_breaches(standardized_lines(spark, data_dir))


def detect_cost_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.detect_cost_spikes(standardized_lines(spark, data_dir))


def detect_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.detect_duplicates(standardized_lines(spark, data_dir))


def detect_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.detect_missing_values(standardized_lines(spark, data_dir))


def detect_demand_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.detect_demand_shocks(demand.weekly_demand(standardized_lines(spark, data_dir)))


def persistent_forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of weeks in which a category's demand stayed above or below plan."""
    return drivers.persistent_forecast_drift(_shocked(spark, data_dir))


def demand_shock_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts and the largest buyer behind every real demand shock."""
    tx = standardized_lines(spark, data_dir)
    return drivers.demand_shock_drivers(tx, cut_lineage(demand.weekly_demand(tx)))


def detect_forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.detect_forecast_drift(_shocked(spark, data_dir))


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detectors.route_alerts(*_detection_inputs(spark, data_dir))


def unordered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts of :func:`route_alerts` for jobs that go on with them."""
    return detectors.routed_alerts(*_detection_inputs(spark, data_dir))


def transaction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four transaction detectors over the real lines, nothing injected, routed to teams.

    The alerts replace the catalog table ``transaction_alerts``, from which they are returned.
    """
    alerts = detectors.route(detectors.detect_transactions(standardized_lines(spark, data_dir)))
    return detectors.present_by_severity(replace_table(spark, alerts, "transaction_alerts", data_dir))


def cost_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = detectors.route(detectors.detect_cost_spikes(standardized_lines(spark, data_dir)))
    return kpis.cost_spike_alerts(alerts)


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.alert_summary(unordered_alerts(spark, data_dir))


def detection_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    faulted, wk = _detection_inputs(spark, data_dir)
    alerts = detectors.routed_alerts(faulted, wk)
    return scoring.detection_scorecard(alerts, injection.injection_manifest(faulted, wk))


def recall_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.recall_gate(detection_scorecard(spark, data_dir))


def enforce_detection_recall(spark: SparkSession, data_dir: str, fail_job: bool = False) -> DataFrame:
    """Judge the detectors' recall as one verdict, and with ``fail_job`` end in an error if it is bad.

    The gate table is stored as catalog table ``recall_gate`` first, so a failed job can be looked into.
    """
    gate = replace_table(spark, recall_gate(spark, data_dir), "recall_gate", data_dir)
    return scoring.gate_verdict(scoring.enforce_recall_gate(gate) if fail_job else gate)


# Expected-result SQL (DuckDB) of the jobs above, over a view ``order_lines`` of the landed extract.

_LINES = ("tx", _TX)
_FAULTED = ("faulted", _i.FAULTED_LINES_SQL)
_WK = ("wk", _w.WEEKLY_DEMAND_SQL)
_SHOCKED = ("shocked", _w.SHOCKED_SQL)
_DEMAND_CHAIN = (_LINES, _WK, _SHOCKED)
_RAW_ALERTS = f"""
SELECT * FROM ({_d.DETECT_SLA_BREACHES_SQL})
UNION ALL SELECT * FROM ({_d.DETECT_COST_SPIKES_SQL})
UNION ALL SELECT * FROM ({_d.DETECT_DUPLICATES_SQL})
UNION ALL SELECT * FROM ({_d.DETECT_MISSING_VALUES_SQL})
UNION ALL SELECT * FROM ({_d.DETECT_DEMAND_SHOCKS_SQL.replace('FROM wk', 'FROM shocked')})
UNION ALL SELECT * FROM ({_d.DETECT_FORECAST_DRIFT_SQL.replace('FROM wk', 'FROM shocked')})
"""
_ALERTS = (_LINES, _FAULTED, ("lines", "SELECT * FROM faulted"), _WK, _SHOCKED, ("alerts_raw", _RAW_ALERTS))

INJECT_SLA_BREACHES_SQL = _with(_i.INJECT_SLA_BREACHES_SQL, _LINES)
INJECT_COST_SPIKES_SQL = _with(_i.INJECT_COST_SPIKES_SQL, _LINES)
INJECT_DUPLICATES_SQL = _with(_i.INJECT_DUPLICATES_SQL, _LINES)
INJECT_MISSING_VALUES_SQL = _with(_i.INJECT_MISSING_VALUES_SQL, _LINES)
INJECTION_MANIFEST_SQL = _with(_i.INJECTION_MANIFEST_SQL, _LINES, _FAULTED, _WK, _SHOCKED)
WEEKLY_DEMAND_SQL = _with("SELECT * FROM wk", _LINES, _WK)
ADD_PLAN_FORECAST_SQL = _with(
    "SELECT category_name, week, demand_units, forecast_units FROM planned", _LINES, _WK, ("planned", _w.PLANNED_SQL)
)
INJECT_DEMAND_SHOCKS_SQL = _with(
    "SELECT category_name, week, demand_units, forecast_units, shocked FROM shocked", *_DEMAND_CHAIN
)
ADD_INVENTORY_POSITION_SQL = _with(
    "SELECT category_name, week, demand_units, inventory_units, holding_cost FROM stocked",
    *_DEMAND_CHAIN,
    ("stocked", _w.STOCKED_SQL),
)
INVENTORY_COVER_SQL = _with(
    _k.INVENTORY_COVER_SQL.replace("FROM wk", "FROM stocked"), *_DEMAND_CHAIN, ("stocked", _w.STOCKED_SQL)
)
PLAN_ACCURACY_BY_MONTH_SQL = _with(_k.PLAN_ACCURACY_BY_MONTH_SQL.replace("FROM wk", "FROM shocked"), *_DEMAND_CHAIN)
FORECAST_DRIFT_REPORT_SQL = _with(_k.FORECAST_DRIFT_REPORT_SQL.replace("FROM wk", "FROM shocked"), *_DEMAND_CHAIN)
KPI_SUMMARY_SQL = _with(
    f"""SELECT round_even(coalesce(CAST(sum(CAST(sales AS DECIMAL(28,6))) AS DOUBLE), 0) * 100, 0) / 100 AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       round_even(CAST(count_if(coalesce(ship_days_actual <= ship_days_scheduled, false)) AS DOUBLE) / count(*) * 100 * 10, 0) / 10
         AS overall_otif_pct,
       count(DISTINCT category_name) AS categories,
       (SELECT count(DISTINCT week) FROM wk) AS weeks_covered
FROM tx""",
    _LINES,
    _WK,
)
WEEK_OVER_WEEK_CHANGE_SQL = _with(_d.WEEK_OVER_WEEK_CHANGE_SQL, _LINES, _WK)
ROBUST_ZSCORE_SQL = _with(_d.ROBUST_ZSCORE_SQL, _LINES)
DETECT_SLA_BREACHES_SQL = _with(_d.DETECT_SLA_BREACHES_SQL, _LINES, ("lines", "SELECT * FROM tx"))
DETECT_COST_SPIKES_SQL = _with(_d.DETECT_COST_SPIKES_SQL, _LINES, ("lines", "SELECT * FROM tx"))
DETECT_DUPLICATES_SQL = _with(_d.DETECT_DUPLICATES_SQL, _LINES, ("lines", "SELECT * FROM tx"))
DETECT_MISSING_VALUES_SQL = _with(_d.DETECT_MISSING_VALUES_SQL, _LINES, ("lines", "SELECT * FROM tx"))
DETECT_DEMAND_SHOCKS_SQL = _with(_d.DETECT_DEMAND_SHOCKS_SQL, _LINES, _WK)
DETECT_FORECAST_DRIFT_SQL = _with(_d.DETECT_FORECAST_DRIFT_SQL.replace("FROM wk", "FROM shocked"), *_DEMAND_CHAIN)
PERSISTENT_FORECAST_DRIFT_SQL = _with(
    drivers.PERSISTENT_FORECAST_DRIFT_SQL.replace("FROM wk", "FROM shocked"), *_DEMAND_CHAIN
)
DEMAND_SHOCK_DRIVERS_SQL = _with(
    drivers.DEMAND_SHOCK_DRIVERS_SQL, _LINES, _WK, ("alerts", _d.DETECT_DEMAND_SHOCKS_SQL)
)
ROUTE_ALERTS_SQL = _with(_d.ROUTE_SQL, *_ALERTS)
TRANSACTION_ALERTS_SQL = _with(
    _d.ROUTE_SQL,
    _LINES,
    ("lines", "SELECT * FROM tx"),
    (
        "alerts_raw",
        f"""SELECT * FROM ({_d.DETECT_SLA_BREACHES_SQL}) UNION ALL SELECT * FROM ({_d.DETECT_COST_SPIKES_SQL})
        UNION ALL SELECT * FROM ({_d.DETECT_DUPLICATES_SQL}) UNION ALL SELECT * FROM ({_d.DETECT_MISSING_VALUES_SQL})""",
    ),
)
COST_SPIKE_ALERTS_SQL = _with(
    "SELECT key AS order_item_id, detail, 'critical' AS severity, 'Finance Ops' AS route_to FROM c",
    _LINES,
    ("lines", "SELECT * FROM tx"),
    ("c", _d.DETECT_COST_SPIKES_SQL),
)
# The relations that end in ``alerts``: every detector's alerts, routed.
ROUTED_ALERT_RELATIONS = (*_ALERTS, ("alerts", _d.ROUTE_SQL))
ALERT_SUMMARY_SQL = _with(
    "SELECT severity, route_to, issue, count(*) AS alerts FROM alerts GROUP BY 1, 2, 3", *ROUTED_ALERT_RELATIONS
)
DETECTION_SCORECARD_SQL = _with(
    _s.DETECTION_SCORECARD_SQL,
    *_ALERTS,
    ("alerts", _d.ROUTE_SQL),
    ("manifest", _i.INJECTION_MANIFEST_SQL),
)
RECALL_GATE_SQL = _with(
    _s.RECALL_GATE_SQL,
    *_ALERTS,
    ("alerts", _d.ROUTE_SQL),
    ("manifest", _i.INJECTION_MANIFEST_SQL),
    ("scorecard", _s.DETECTION_SCORECARD_SQL),
)
ENFORCE_DETECTION_RECALL_SQL = f"""
SELECT CASE WHEN bool_and(passed) THEN 'PASSED' ELSE 'FAILED' END AS outcome, count(*) AS checked,
       coalesce(list_sort(list(issue) FILTER (NOT passed)), []) AS failed_issues
FROM ({RECALL_GATE_SQL})"""
