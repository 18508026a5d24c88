"""Insight and dashboard jobs over a data folder, built from alerts, KPIs and forecast accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators import demand, insights, kpis
from ordersight.plans import detection, forecasting
from ordersight.plans.inputs import standardized_lines, with_relations
from ordersight.sources.order_extract import STANDARDIZED_LINES_SQL


def action_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.action_items(detection.unordered_alerts(spark, data_dir))


def otif_latest_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.otif_latest_trend(kpis.monthly_otif_export(standardized_lines(spark, data_dir)))


def alert_posture(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.alert_posture(detection.unordered_alerts(spark, data_dir))


def forecast_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.forecast_health(forecasting.forecast_accuracy(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return insights.top_categories(kpis.category_performance_export(standardized_lines(spark, data_dir)), k)


def forecast_leaderboard(spark: SparkSession, data_dir: str, by: str = "wmape", k: int = 15) -> DataFrame:
    return insights.forecast_leaderboard(forecasting.forecast_accuracy(spark, data_dir), by, k)


def backtest_spotlight(spark: SparkSession, data_dir: str, pick: str = "most_rows") -> DataFrame:
    bt = forecasting.backtest(spark, data_dir)
    from ordersight.operators import forecast

    return insights.backtest_spotlight(bt, forecast.forecast_accuracy(bt), pick)


def alert_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.alert_breakdowns(detection.unordered_alerts(spark, data_dir))


def kpi_target_status(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = standardized_lines(spark, data_dir)
    kpi = kpis.kpi_summary(tx, demand.weekly_demand(tx))
    return insights.kpi_target_status(
        kpi, forecasting.forecast_accuracy(spark, data_dir), detection.unordered_alerts(spark, data_dir)
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = standardized_lines(spark, data_dir)
    return insights.executive_summary(
        kpis.kpi_summary(tx, demand.weekly_demand(tx)),
        kpis.monthly_otif_export(tx),
        detection.unordered_alerts(spark, data_dir),
        forecasting.forecast_accuracy(spark, data_dir),
    )


# Expected-result SQL (DuckDB) of the insight jobs, over a view ``order_lines``.
def _over_alerts(select_sql: str) -> str:
    return with_relations(select_sql, *detection.ROUTED_ALERT_RELATIONS)


ALERT_BREAKDOWNS_SQL = _over_alerts(
    """SELECT 'severity' AS dimension, severity AS value, count(*) AS alerts FROM alerts GROUP BY 2
    UNION ALL SELECT 'issue', issue, count(*) FROM alerts GROUP BY 2
    UNION ALL SELECT 'route_to', route_to, count(*) FROM alerts GROUP BY 2"""
)

ALERT_POSTURE_SQL = _over_alerts(
    """SELECT count(*) AS total_alerts, count_if(severity = 'critical') AS critical_alerts,
       count_if(severity = 'high') AS high_alerts,
       (SELECT route_to FROM alerts WHERE route_to IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, route_to LIMIT 1) AS top_team,
       (SELECT issue FROM alerts WHERE issue IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, issue LIMIT 1) AS top_issue
    FROM alerts"""
)

OTIF_LATEST_TREND_SQL = with_relations(
    """SELECT max(month) AS latest_month, arg_max(otif_pct, month) AS latest_otif_pct,
       min(month) AS prior_month, arg_min(otif_pct, month) AS prior_otif_pct,
       CASE WHEN arg_max(otif_pct, month) >= arg_min(otif_pct, month) THEN 'improved' ELSE 'declined' END AS trend
    FROM (SELECT * FROM m ORDER BY month DESC LIMIT 2) HAVING count(*) = 2""",
    ("tx", STANDARDIZED_LINES_SQL),
    ("m", kpis.MONTHLY_OTIF_EXPORT_SQL),
)

TOP_CATEGORIES_SQL = with_relations(
    """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category_name) AS INTEGER) AS rank,
       category_name, revenue, orders, profit, otif_pct FROM perf QUALIFY rank <= 10""",
    ("tx", STANDARDIZED_LINES_SQL),
    ("perf", kpis.CATEGORY_PERFORMANCE_EXPORT_SQL),
)

_ACCURACY = forecasting.FORECAST_ACCURACY_SQL

FORECAST_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY WMAPE_pct NULLS LAST, category_name) AS INTEGER) AS rank,
       category_name, WMAPE_pct, bias_pct, MAPE_pct
FROM ({_ACCURACY}) QUALIFY rank <= 15
"""

FORECAST_HEALTH_SQL = f"""
WITH acc AS (SELECT * FROM ({_ACCURACY}) WHERE WMAPE_pct IS NOT NULL),
b AS (SELECT category_name, WMAPE_pct FROM acc ORDER BY WMAPE_pct, category_name LIMIT 1),
w AS (SELECT category_name, WMAPE_pct FROM acc ORDER BY WMAPE_pct DESC, category_name LIMIT 1)
SELECT b.category_name AS best_category, b.WMAPE_pct AS best_wmape_pct,
       w.category_name AS worst_category, w.WMAPE_pct AS worst_wmape_pct
FROM b, w
"""

BACKTEST_SPOTLIGHT_SQL = forecasting.WALK_FORWARD_BACKTEST_SQL.replace(
    "SELECT * FROM (SELECT week, actual, predicted, category_name, model_used FROM bt)",
    """SELECT category_name, week, actual, predicted FROM bt
    WHERE category_name = (SELECT category_name FROM bt GROUP BY 1 ORDER BY count(*) DESC, category_name LIMIT 1)""",
)

KPI_TARGET_STATUS_SQL = f"""
WITH k AS ({detection.KPI_SUMMARY_SQL}),
a AS (SELECT count_if(WMAPE_pct > 30) AS watch FROM ({_ACCURACY})),
c AS ({_over_alerts("SELECT count_if(severity = 'critical') AS crit FROM alerts")})
SELECT 'otif_pct' AS kpi, CAST(overall_otif_pct AS DOUBLE) AS value, '>= 85' AS target,
       coalesce(overall_otif_pct >= 85, false) AS met FROM k
UNION ALL SELECT 'wmape_watchlist', CAST(watch AS DOUBLE), '= 0', watch = 0 FROM a
UNION ALL SELECT 'critical_alerts', CAST(crit AS DOUBLE), '= 0', crit = 0 FROM c
"""
