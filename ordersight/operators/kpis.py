"""KPI marts over order lines, weekly demand and alerts.

On time (OTIF) is the share of order lines with actual ship days within the scheduled days; a NULL
in either counts as late. Every mart is a single hash aggregation with partial (map-side)
aggregation, so a hot key such as one large reseller never lands whole in one task: only its partial
sums are shuffled. Distinct order counts add one extra shuffle on (group, order_id).

The dashboard exports round half to even; the SQL-view marts round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.columns import (
    exact_mean,
    money_sum,
    month_start,
    on_time,
    round_half_away,
    round_half_even,
    ship_delay,
)
from ordersight.functions.frames import combine_single_rows
from ordersight.functions.routing import severity_rank


def _otif_share() -> Column:
    """On-time lines over all lines of the group (NULL for an empty group)."""
    return F.try_divide(F.count_if(on_time()).cast("double"), F.count(F.lit(1)).cast("double"))


def _distinct_orders() -> Column:
    return F.count_distinct(F.col("order_id"))


def _mean_delay() -> Column:
    return F.avg(ship_delay())


def monthly_otif_export(tx: DataFrame) -> DataFrame:
    """Dashboard export per order month: orders, revenue, OTIF % and mean shipping days.

    Lines without an order date are dropped. ``otif_pct`` is the share rounded at 3 decimals, then
    as a percentage at 1; ``avg_ship_delay`` is the mean of actual shipping days (shipping time).
    """
    return (
        tx.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            _distinct_orders().alias("orders"),
            round_half_even(F.coalesce(money_sum("sales"), F.lit(0.0)), 3).alias("revenue"),
            round_half_even(round_half_even(_otif_share(), 3) * 100, 1).alias("otif_pct"),
            round_half_even(F.avg("ship_days_actual"), 3).alias("avg_ship_delay"),
        )
        .orderBy("month")
    )


def monthly_otif(tx: DataFrame) -> DataFrame:
    """Monthly OTIF view: orders, revenue, OTIF % and mean delay days; the NULL month is kept."""
    return (
        tx.groupBy(month_start("order_date").alias("month"))
        .agg(
            _distinct_orders().alias("orders"),
            round_half_away(money_sum("sales"), 2).alias("revenue"),
            round_half_away(_otif_share() * 100, 1).alias("otif_pct"),
            round_half_away(_mean_delay(), 2).alias("avg_delay_days"),
        )
        .orderBy("month")
    )


def category_performance_export(tx: DataFrame) -> DataFrame:
    """Dashboard export per category, highest revenue first; NULL categories are dropped.

    The on-time share is rounded at 2 decimals before scaling, so percentages are whole.
    """
    return (
        tx.where(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(
            round_half_even(F.coalesce(money_sum("sales"), F.lit(0.0)), 2).alias("revenue"),
            _distinct_orders().alias("orders"),
            round_half_even(F.coalesce(money_sum("order_profit"), F.lit(0.0)), 2).alias("profit"),
            round_half_even(round_half_even(_otif_share(), 2) * 100, 1).alias("otif_pct"),
        )
        .orderBy(F.desc("revenue"), F.asc("category_name"))
    )


def category_performance(tx: DataFrame) -> DataFrame:
    """Category view: revenue, orders, profit and OTIF % at 1 decimal, NULL category kept."""
    return (
        tx.groupBy("category_name")
        .agg(
            round_half_away(money_sum("sales"), 2).alias("revenue"),
            _distinct_orders().alias("orders"),
            round_half_away(money_sum("order_profit"), 2).alias("profit"),
            round_half_away(_otif_share() * 100, 1).alias("otif_pct"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("category_name"))
    )


def kpi_summary(tx: DataFrame, wk: DataFrame) -> DataFrame:
    """One-row KPI export: revenue, orders, OTIF %, categories, and weeks of demand covered."""
    lines = tx.agg(
        round_half_even(F.coalesce(money_sum("sales"), F.lit(0.0)), 2).alias("total_revenue"),
        _distinct_orders().alias("total_orders"),
        round_half_even(_otif_share() * 100, 1).alias("overall_otif_pct"),
        F.count_distinct("category_name").alias("categories"),
    )
    weeks = wk.agg(F.count_distinct("week").alias("weeks_covered"))
    return combine_single_rows(lines, weeks)


def executive_kpi_scorecard(tx: DataFrame) -> DataFrame:
    """One-row executive scorecard: revenue, orders, categories, OTIF % and profit."""
    return tx.agg(
        round_half_away(money_sum("sales"), 2).alias("total_revenue"),
        _distinct_orders().alias("total_orders"),
        F.count_distinct("category_name").alias("categories"),
        round_half_away(_otif_share() * 100, 1).alias("overall_otif_pct"),
        round_half_away(money_sum("order_profit"), 2).alias("total_profit"),
    )


def otif_by_region(tx: DataFrame) -> DataFrame:
    """OTIF by market, region and order month: orders, revenue, OTIF % and mean delay."""
    return (
        tx.groupBy("market", "order_region", month_start("order_date").alias("month"))
        .agg(
            _distinct_orders().alias("orders"),
            round_half_away(money_sum("sales"), 2).alias("revenue"),
            round_half_away(_otif_share() * 100, 1).alias("otif_pct"),
            round_half_away(_mean_delay(), 2).alias("avg_delay_days"),
        )
        .orderBy("market", "order_region", "month")
    )


def late_delivery_risk(tx: DataFrame) -> DataFrame:
    """Per category and shipping mode: lines, share flagged at risk (%), and mean delay."""
    return (
        tx.groupBy("category_name", "shipping_mode")
        .agg(
            F.count(F.lit(1)).alias("order_items"),
            round_half_away(F.avg(F.col("late_delivery_risk").cast("double")) * 100, 1).alias(
                "late_risk_pct"
            ),
            round_half_away(_mean_delay(), 2).alias("avg_delay_days"),
        )
        .orderBy("category_name", "shipping_mode")
    )


def inventory_cover(wk: DataFrame) -> DataFrame:
    """Days of stock cover per category-week; NULL when there is no demand."""
    d = F.col("demand_units")
    cover = F.when(d != 0, F.col("inventory_units") / d * 7)
    return wk.select(
        "category_name",
        "week",
        "demand_units",
        "inventory_units",
        round_half_away(cover, 1).alias("cover_days"),
        "holding_cost",
    )


def plan_accuracy_by_month(wk: DataFrame) -> DataFrame:
    """Planner-forecast accuracy per category and month of the week's Monday.

    Zero denominators give NULL: WMAPE when the month's demand sums to 0, bias when no week has
    demand.
    """
    d, f = F.col("demand_units"), F.col("forecast_units")
    total = F.sum(d)
    return (
        wk.groupBy("category_name", month_start("week").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("weeks"),
            total.alias("actual_units"),
            F.sum(f).alias("forecast_units"),
            round_half_away(F.when(total != 0, F.sum(F.abs(d - f)) / total * 100), 2).alias("wmape_pct"),
            round_half_away(exact_mean(F.when(d != 0, (f - d) / d * 100)), 2).alias("bias_pct"),
        )
        .orderBy("category_name", "month")
    )


def forecast_drift_report(wk: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Category-weeks whose demand drifted more than ``threshold`` from plan, largest first."""
    d, f = F.col("demand_units"), F.col("forecast_units")
    frac = F.when(f != 0, F.abs(d - f) / f)
    return (
        wk.select("category_name", "week", "demand_units", "forecast_units", frac.alias("_frac"))
        .where(F.col("_frac") > threshold)
        .select(
            "category_name",
            "week",
            "demand_units",
            "forecast_units",
            round_half_away(F.col("_frac") * 100, 1).alias("drift_pct"),
        )
        .orderBy(F.desc("drift_pct"), "category_name", "week")
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Alert counts per severity, team and issue; critical first, then by count."""
    return (
        alerts.groupBy("severity", "route_to", "issue")
        .agg(F.count(F.lit(1)).alias("alerts"))
        .orderBy(severity_rank(F.col("severity")), F.desc("alerts"), "route_to", "issue")
    )


def cost_spike_alerts(alerts: DataFrame) -> DataFrame:
    """Finance view of cost-spike alerts, with the alert key as ``order_item_id`` (text)."""
    return alerts.where(F.col("issue") == "cost_spike").select(
        F.col("key").alias("order_item_id"), "detail", "severity", "route_to"
    )


# Expected-result SQL (DuckDB) of the marts over a relation ``tx`` of standardized lines, or ``wk`` of
# weekly demand; tests compare each mart with it.
_SHARE_SQL = "CAST(count_if(coalesce(ship_days_actual <= ship_days_scheduled, false)) AS DOUBLE) / count(*)"
_MONEY_SQL = "CAST(sum(CAST({c} AS DECIMAL(28,6))) AS DOUBLE)"

OTIF_BY_REGION_SQL = f"""
SELECT market, order_region, CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(DISTINCT order_id) AS orders,
       round({_MONEY_SQL.format(c='sales')} * 100) / 100 AS revenue,
       round({_SHARE_SQL} * 100 * 10) / 10 AS otif_pct,
       round(avg(ship_days_actual - ship_days_scheduled) * 100) / 100 AS avg_delay_days
FROM tx GROUP BY 1, 2, 3
"""

MONTHLY_OTIF_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(DISTINCT order_id) AS orders,
       round({_MONEY_SQL.format(c='sales')} * 100) / 100 AS revenue,
       round({_SHARE_SQL} * 100 * 10) / 10 AS otif_pct,
       round(avg(ship_days_actual - ship_days_scheduled) * 100) / 100 AS avg_delay_days
FROM tx GROUP BY 1
"""

MONTHLY_OTIF_EXPORT_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(DISTINCT order_id) AS orders,
       round_even(coalesce({_MONEY_SQL.format(c='sales')}, 0) * 1000, 0) / 1000 AS revenue,
       round_even(round_even({_SHARE_SQL} * 1000, 0) / 1000 * 100 * 10, 0) / 10 AS otif_pct,
       round_even(avg(ship_days_actual) * 1000, 0) / 1000 AS avg_ship_delay
FROM tx WHERE order_date IS NOT NULL GROUP BY 1
"""

CATEGORY_PERFORMANCE_EXPORT_SQL = f"""
SELECT category_name,
       round_even(coalesce({_MONEY_SQL.format(c='sales')}, 0) * 100, 0) / 100 AS revenue,
       count(DISTINCT order_id) AS orders,
       round_even(coalesce({_MONEY_SQL.format(c='order_profit')}, 0) * 100, 0) / 100 AS profit,
       round_even(round_even({_SHARE_SQL} * 100, 0) / 100 * 100 * 10, 0) / 10 AS otif_pct
FROM tx WHERE category_name IS NOT NULL GROUP BY 1
"""

CATEGORY_PERFORMANCE_SQL = f"""
SELECT category_name,
       round({_MONEY_SQL.format(c='sales')} * 100) / 100 AS revenue,
       count(DISTINCT order_id) AS orders,
       round({_MONEY_SQL.format(c='order_profit')} * 100) / 100 AS profit,
       round({_SHARE_SQL} * 100 * 10) / 10 AS otif_pct
FROM tx GROUP BY 1
"""

EXECUTIVE_KPI_SCORECARD_SQL = f"""
SELECT round({_MONEY_SQL.format(c='sales')} * 100) / 100 AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT category_name) AS categories,
       round({_SHARE_SQL} * 100 * 10) / 10 AS overall_otif_pct,
       round({_MONEY_SQL.format(c='order_profit')} * 100) / 100 AS total_profit
FROM tx
"""

LATE_DELIVERY_RISK_SQL = """
SELECT category_name, shipping_mode, count(*) AS order_items,
       round(avg(CAST(late_delivery_risk AS DOUBLE)) * 100 * 10) / 10 AS late_risk_pct,
       round(avg(ship_days_actual - ship_days_scheduled) * 100) / 100 AS avg_delay_days
FROM tx GROUP BY 1, 2
"""

INVENTORY_COVER_SQL = """
SELECT category_name, week, demand_units, inventory_units,
       round(CASE WHEN demand_units <> 0 THEN inventory_units / demand_units * 7 END * 10) / 10 AS cover_days,
       holding_cost
FROM wk
"""

PLAN_ACCURACY_BY_MONTH_SQL = """
SELECT category_name, CAST(date_trunc('month', week) AS DATE) AS month,
       count(*) AS weeks, sum(demand_units) AS actual_units, sum(forecast_units) AS forecast_units,
       round(CASE WHEN sum(demand_units) <> 0
                  THEN sum(abs(demand_units - forecast_units)) / sum(demand_units) * 100 END * 100) / 100 AS wmape_pct,
       round((CAST(sum(CAST(CASE WHEN demand_units <> 0 THEN (forecast_units - demand_units) / demand_units * 100 END AS DECIMAL(38,12))) AS DOUBLE) / count(CASE WHEN demand_units <> 0 THEN (forecast_units - demand_units) / demand_units * 100 END)) * 100) / 100
         AS bias_pct
FROM wk GROUP BY 1, 2
"""

FORECAST_DRIFT_REPORT_SQL = """
SELECT category_name, week, demand_units, forecast_units,
       round(abs(demand_units - forecast_units) / forecast_units * 100 * 10) / 10 AS drift_pct
FROM wk
WHERE forecast_units <> 0 AND abs(demand_units - forecast_units) / forecast_units > 0.15
"""


def monthly_revenue_series(tx: DataFrame) -> DataFrame:
    """Monthly lines, revenue and OTIF % on a gap-free calendar from the first to the last month.

    The calendar comes from one global min/max aggregate exploded into months, so its size is the
    time span, independent of the data volume; months without lines have revenue 0 and NULL OTIF.
    """
    dated = tx.where(F.col("order_date").isNotNull())
    per_month = dated.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(money_sum("sales"), F.lit(0.0)).alias("_revenue"),
        _otif_share().alias("_share"),
    )
    bounds = per_month.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    calendar = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (
        calendar.join(per_month, "month", "left")
        .select(
            "month",
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            round_half_even(F.coalesce(F.col("_revenue"), F.lit(0.0)), 2).alias("revenue"),
            round_half_even(F.col("_share") * 100, 1).alias("otif_pct"),
        )
        .orderBy("month")
    )


def sla_overview(
    tx: DataFrame,
    markets: list[str] | None = None,
    categories: list[str] | None = None,
    shipping_modes: list[str] | None = None,
    date_from=None,
    date_to=None,
) -> DataFrame:
    """Average delay, late lines and the worst category by mean delay, for a filtered slice.

    Each filter is optional; a present one drops lines whose value is NULL. Dates bound the order
    day, both ends inclusive. The filters are plain predicates, so they reach the Parquet scan.
    """
    kept = tx
    if markets is not None:
        kept = kept.where(F.col("market").isin(list(markets)))
    if categories is not None:
        kept = kept.where(F.col("category_name").isin(list(categories)))
    if shipping_modes is not None:
        kept = kept.where(F.col("shipping_mode").isin(list(shipping_modes)))
    # day bounds as a timestamp range on the raw column, so Parquet row groups can be skipped
    if date_from is not None:
        start = F.lit(str(date_from)).cast("date").cast("timestamp_ntz")
        kept = kept.where(F.col("order_date") >= start)
    if date_to is not None:
        end = F.date_add(F.lit(str(date_to)).cast("date"), 1).cast("timestamp_ntz")
        kept = kept.where(F.col("order_date") < end)
    overall = kept.agg(
        F.count(F.lit(1)).alias("lines"),
        round_half_away(_mean_delay(), 2).alias("avg_delay_days"),
        F.count_if(F.col("ship_days_actual") > F.col("ship_days_scheduled")).alias("late_lines"),
    )
    per_category = (
        kept.where(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(_mean_delay().alias("_delay"))
        .where(F.col("_delay").isNotNull())
    )
    worst = per_category.agg(
        F.min_by(F.struct("category_name", "_delay"), F.struct(-F.col("_delay"), F.col("category_name"))).alias("_w")
    )
    worst = worst.select(
        F.col("_w.category_name").alias("worst_category"),
        round_half_away(F.col("_w._delay"), 2).alias("worst_category_delay"),
    )
    return combine_single_rows(overall, worst)


MONTHLY_REVENUE_SERIES_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
                  coalesce({_MONEY_SQL.format(c='sales')}, 0) AS revenue, {_SHARE_SQL} AS share
           FROM tx WHERE order_date IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT c.month, coalesce(m.lines, 0) AS lines, round_even(coalesce(m.revenue, 0) * 100, 0) / 100 AS revenue,
       round_even(m.share * 100 * 10, 0) / 10 AS otif_pct
FROM c LEFT JOIN m USING (month)
"""

SLA_OVERVIEW_SQL = """
WITH c AS (SELECT category_name, avg(ship_days_actual - ship_days_scheduled) AS d FROM tx
           WHERE category_name IS NOT NULL GROUP BY 1 HAVING d IS NOT NULL),
w AS (SELECT category_name, d FROM c ORDER BY d DESC, category_name LIMIT 1)
SELECT count(*) AS lines, round(avg(ship_days_actual - ship_days_scheduled) * 100) / 100 AS avg_delay_days,
       count_if(ship_days_actual > ship_days_scheduled) AS late_lines,
       (SELECT category_name FROM w) AS worst_category, (SELECT round(d * 100) / 100 FROM w) AS worst_category_delay
FROM tx
"""


def otif_by_segment(tx: DataFrame) -> DataFrame:
    """On-time delivery per customer segment and shipping mode: lines, OTIF % and mean delay.

    NULL segments and modes form their own groups; rounding half away from zero.
    """
    return (
        tx.groupBy("customer_segment", "shipping_mode")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _distinct_orders().alias("orders"),
            round_half_away(_otif_share() * 100, 1).alias("otif_pct"),
            round_half_away(_mean_delay(), 2).alias("avg_delay_days"),
        )
        .orderBy("customer_segment", "shipping_mode")
    )


OTIF_BY_SEGMENT_SQL = f"""
SELECT customer_segment, shipping_mode, count(*) AS lines, count(DISTINCT order_id) AS orders,
       round({_SHARE_SQL} * 100 * 10) / 10 AS otif_pct,
       round(avg(ship_days_actual - ship_days_scheduled) * 100) / 100 AS avg_delay_days
FROM tx GROUP BY 1, 2
"""
