"""What lies behind demand alerts: lasting drift from the plan, and what moved with a shock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.columns import money_sum, week_start
from ordersight.operators.detectors import demand_shocks, plan_drift_pct


def persistent_forecast_drift(wk: DataFrame, min_weeks: int = 2, pct: float = 15.0) -> DataFrame:
    """Spells of at least ``min_weeks`` successive weeks in which a category stayed off plan one way.

    A week that keeps to the plan, drifts the other way or is missing ends a spell. Weeks in a row
    share the day that lies as many weeks back as the week's number in its direction.
    """
    direction = F.when(F.col("demand_units") > F.col("forecast_units"), "above").otherwise("below")
    drifting = wk.where(plan_drift_pct() > pct).withColumn("direction", direction)
    number = F.row_number().over(Window.partitionBy("category_name", "direction").orderBy("week"))
    spells = drifting.withColumn("spell", F.date_sub("week", number * 7)).groupBy("category_name", "direction", "spell")
    totals = spells.agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count("*").alias("weeks"),
        F.sum("demand_units").alias("demand_units"),
        F.sum("forecast_units").alias("forecast_units"),
    )
    drift = (F.col("demand_units") - F.col("forecast_units")) / F.col("forecast_units") * 100
    return totals.where(F.col("weeks") >= min_weeks).select(
        "category_name", "first_week", "last_week", "weeks", "direction", "demand_units", "forecast_units", drift.alias("drift_pct")
    )


def demand_shock_drivers(tx: DataFrame, wk: DataFrame) -> DataFrame:
    """Discounts and the largest buyer in every week with a demand shock, beside the weeks around it.

    ``wk`` is the weekly demand of ``tx``. Discounts are summed per category and week first; single
    buyers are only looked at in the weeks with a shock.
    """
    shocks = demand_shocks(wk).select("category_name", "week", "demand_units", "median_units", "first_week", "last_week")
    lines = tx.where("order_date is not null and sales is not null and category_name is not null").withColumn("week", week_start("order_date"))
    weekly = lines.groupBy("category_name", F.col("week").alias("other_week")).agg(
        F.coalesce(money_sum("discount"), F.lit(0.0)).alias("discount"), money_sum("sales").alias("sales")
    )
    own = F.col("other_week") == F.col("week")

    def rate(which):
        return F.try_divide(F.sum(F.when(which, F.col("discount"))), F.sum(F.when(which, F.col("sales"))))

    around = shocks.join(weekly, "category_name").where("other_week between first_week and last_week")
    rates = around.groupBy("category_name", "week", "demand_units", "median_units").agg(
        rate(own).alias("discount_rate"), rate(~own).alias("usual_discount_rate")
    )
    bought = (
        lines.where(F.col("customer_id").isNotNull())
        .join(shocks.select("category_name", "week"), ["category_name", "week"], "left_semi")
        .groupBy("category_name", "week", "customer_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("units"))
    )
    first = F.min(F.struct((-F.col("units")).alias("order"), "customer_id", "units"))
    top = bought.groupBy("category_name", "week").agg(first.alias("top"))
    return rates.join(top, ["category_name", "week"], "left").select(
        "category_name", "week", "demand_units", "median_units", "discount_rate", "usual_discount_rate",
        F.col("top.customer_id").alias("top_customer_id"),
        F.try_divide("top.units", "demand_units").alias("top_customer_share"),
    )


# Expected spells in DuckDB SQL over weekly demand ``wk`` with its plan.
PERSISTENT_FORECAST_DRIFT_SQL = """
WITH d AS (
  SELECT *, CASE WHEN demand_units > forecast_units THEN 'above' ELSE 'below' END AS direction
  FROM wk WHERE forecast_units <> 0 AND abs(demand_units - forecast_units) / forecast_units * 100 > 15),
marked AS (
  SELECT *, CASE WHEN lag(week) OVER w = week - 7 THEN 0 ELSE 1 END AS opens
  FROM d WINDOW w AS (PARTITION BY category_name, direction ORDER BY week)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY category_name, direction ORDER BY week) AS spell FROM marked)
SELECT category_name, min(week) AS first_week, max(week) AS last_week, count(*) AS weeks, direction,
       sum(demand_units) AS demand_units, sum(forecast_units) AS forecast_units,
       (sum(demand_units) - sum(forecast_units)) / sum(forecast_units) * 100 AS drift_pct
FROM numbered GROUP BY category_name, direction, spell HAVING count(*) >= 2
"""

# Expected drivers over ``alerts`` of demand shocks (``key``), weekly demand ``wk`` and lines ``tx``.
DEMAND_SHOCK_DRIVERS_SQL = """
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY week) AS i FROM wk),
hit AS (SELECT n.* FROM numbered n JOIN alerts a ON a.key = category_name || '|' || strftime(week, '%Y-%m-%d')),
lines AS (
  SELECT *, CAST(date_trunc('week', order_date) AS DATE) AS week FROM tx
  WHERE order_date IS NOT NULL AND sales IS NOT NULL AND category_name IS NOT NULL),
near AS (SELECT h.category_name, h.week, n.week AS other, n.demand_units FROM hit h JOIN numbered n
         ON n.category_name = h.category_name AND n.i BETWEEN h.i - 4 AND h.i + 4),
med AS (SELECT category_name, week, quantile_cont(demand_units, 0.5) AS median_units FROM near GROUP BY ALL),
rates AS (
  SELECT n.category_name, n.week,
         sum(coalesce(discount, 0)) FILTER (other = n.week) / nullif(sum(sales) FILTER (other = n.week), 0) AS discount_rate,
         sum(coalesce(discount, 0)) FILTER (other <> n.week) / nullif(sum(sales) FILTER (other <> n.week), 0) AS usual_discount_rate
  FROM near n JOIN lines l ON l.category_name = n.category_name AND l.week = other GROUP BY ALL),
top AS (
  SELECT category_name, week, customer_id, coalesce(sum(quantity), 0) AS units FROM lines WHERE customer_id IS NOT NULL
  GROUP BY category_name, week, customer_id
  QUALIFY row_number() OVER (PARTITION BY category_name, week ORDER BY coalesce(sum(quantity), 0) DESC, customer_id) = 1)
SELECT h.category_name, h.week, demand_units, median_units, discount_rate, usual_discount_rate,
       customer_id AS top_customer_id, units / nullif(demand_units, 0) AS top_customer_share
FROM hit h JOIN med USING (category_name, week) JOIN rates USING (category_name, week)
LEFT JOIN top USING (category_name, week)
"""
