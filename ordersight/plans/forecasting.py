"""Forecasting jobs over a data folder: series, forecasts, backtests and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators import demand, forecast
from ordersight.plans.inputs import standardized_lines, with_relations
from ordersight.sources.storage import cut_lineage, replace_table
from ordersight.sources.order_extract import STANDARDIZED_LINES_SQL


def demand_series(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = forecast.KEY) -> DataFrame:
    """Gap-filled weekly demand series per key, from the standardized extract.

    The series are small (one row per key and week) and every backtest reads them several times,
    so they are materialized once (checkpointed) instead of being re-derived from the extract.
    """
    wk = demand.weekly_demand(standardized_lines(spark, data_dir), keys=keys)
    return cut_lineage(forecast.regularize_weekly(wk, keys=keys))


def regularize_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_series(spark, data_dir).select("category_name", "week", "idx", "y", "filled")


def forecast_seasonal_naive(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    out = forecast.forecast_ahead(demand_series(spark, data_dir), forecast.SEASONAL_NAIVE, horizon)
    return out.select("category_name", "h", "week", "predicted")


def forecast_holt_winters(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    """Next weeks per category from Holt-Winters (seasonal naive for series under two years)."""
    return forecast.forecast_ahead(demand_series(spark, data_dir), forecast.HOLT_WINTERS, horizon)


def forecast_trend_seasonal(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    """Next weeks per category from the trend + seasonality regression."""
    return forecast.forecast_ahead(demand_series(spark, data_dir), forecast.TREND_SEASONAL, horizon)


def select_forecast_model(spark: SparkSession, data_dir: str, tier: str = forecast.HOLT_WINTERS) -> DataFrame:
    folds = forecast.backtest_folds(demand_series(spark, data_dir))
    return forecast.select_forecast_model(folds, tier).select("category_name", "fold", "n", "model_used")


def backtest(spark: SparkSession, data_dir: str, tier: str = forecast.SEASONAL_NAIVE) -> DataFrame:
    return forecast.walk_forward_backtest(demand_series(spark, data_dir), tier)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(spark, data_dir).select("week", "actual", "predicted", "category_name", "model_used")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_accuracy(backtest(spark, data_dir))


def forecast_tier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All model tiers on the same weeks, and the best one for each category.

    The backtest rows replace the catalog table ``tier_backtests``.
    """
    rows = forecast.all_tiers_backtest(demand_series(spark, data_dir))
    return forecast.tier_comparison(replace_table(spark, rows, "tier_backtests", data_dir))


def overall_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.overall_forecast_accuracy(backtest(spark, data_dir))


def backtest_by_series_key(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("market", "category_name")
) -> DataFrame:
    """Seasonal-naive backtest for every (market, category) series, with each series' WMAPE."""
    bt = forecast.walk_forward_backtest(demand_series(spark, data_dir, keys), keys=keys)
    acc = forecast.forecast_accuracy(bt, keys=keys).select(*keys, "WMAPE_pct")
    return bt.join(acc, list(keys)).select(*keys, "week", "actual", "predicted", "WMAPE_pct")


# Expected-result SQL (DuckDB) of the seasonal-naive jobs over a view ``order_lines``.
def _series_sql(keys: tuple[str, ...] = forecast.KEY) -> str:
    k = ", ".join(keys)
    kn = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return f"""
WITH w AS (
  SELECT {k}, CAST(date_trunc('week', order_date) AS DATE) AS week, coalesce(sum(quantity), 0) AS y
  FROM tx WHERE order_date IS NOT NULL AND sales IS NOT NULL AND {kn} GROUP BY ALL),
b AS (SELECT *, lead(week) OVER (PARTITION BY {k} ORDER BY week) AS nw,
             lead(y) OVER (PARTITION BY {k} ORDER BY week) AS ny,
             min(week) OVER (PARTITION BY {k}) AS first_week,
             max(week) OVER (PARTITION BY {k}) AS last_week FROM w),
g AS (SELECT *, coalesce(CAST(datediff('day', week, nw) / 7 AS INTEGER), 1) AS gap FROM b
      WHERE datediff('day', first_week, last_week) / 7 + 1 >= 16),
e AS (SELECT {k}, week, y, ny, gap, first_week, unnest(range(0, gap)) AS j FROM g)
SELECT {k}, CAST(week + INTERVAL (7 * j) DAY AS DATE) AS week,
       CAST(datediff('day', first_week, CAST(week + INTERVAL (7 * j) DAY AS DATE)) / 7 AS BIGINT) AS idx,
       CASE WHEN j = 0 THEN y ELSE y + (ny - y) * j / gap END AS y, j > 0 AS filled
FROM e
"""


def _backtest_sql(keys: tuple[str, ...] = forecast.KEY) -> str:
    k = ", ".join(keys)

    def on(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{c} = {b}.{c}" for c in keys)

    return f"""
WITH L AS (SELECT {k}, count(*) AS len FROM s GROUP BY ALL),
f AS (SELECT {k}, len, unnest([len - 12, len - 8, len - 4]) AS n FROM L),
st AS (SELECT {", ".join("f." + c for c in keys)}, f.n, f.len,
              (CAST(sum(CAST(CASE WHEN s.idx >= f.n // 2 THEN s.y END AS DECIMAL(38,12))) AS DOUBLE) / count(CASE WHEN s.idx >= f.n // 2 THEN s.y END)) AS late,
              (CAST(sum(CAST(CASE WHEN s.idx < f.n // 2 THEN s.y END AS DECIMAL(38,12))) AS DOUBLE) / count(CASE WHEN s.idx < f.n // 2 THEN s.y END)) AS early
       FROM f JOIN s ON {on("s", "f")} AND s.idx < f.n GROUP BY ALL),
p AS (SELECT *, CASE WHEN n >= 52 THEN 52 ELSE greatest(4, n // 2) END AS per,
             (late - early) / greatest(n // 2, 1) AS slope, unnest(range(1, 5)) AS h FROM st),
q AS (SELECT p.*, s.y AS ysrc FROM p JOIN s ON {on("s", "p")} AND s.idx = p.n - p.per + (p.h - 1) % p.per)
SELECT a.week, a.y AS actual, round_even(greatest(0, q.ysrc + q.slope * q.h) * 10, 0) / 10 AS predicted,
       {", ".join("q." + c for c in keys)}, 'seasonal_naive' AS model_used, q.len AS weeks_history
FROM q JOIN s a ON {on("a", "q")} AND a.idx = q.n + q.h - 1
"""


_SERIES_SQL = _series_sql()
_BACKTEST_SQL = _backtest_sql()

REGULARIZE_WEEKLY_SQL = with_relations(_SERIES_SQL, ("tx", STANDARDIZED_LINES_SQL))
WALK_FORWARD_BACKTEST_SQL = with_relations(
    "SELECT week, actual, predicted, category_name, model_used FROM bt",
    ("tx", STANDARDIZED_LINES_SQL),
    ("s", _SERIES_SQL),
    ("bt", _BACKTEST_SQL),
)
FORECAST_ACCURACY_SQL = with_relations(
    """SELECT category_name, 'seasonal_naive' AS model, max(weeks_history) AS weeks_history, count(*) AS weeks_backtested,
       round_even((CAST(sum(CAST(CASE WHEN actual > 0 THEN abs(actual - predicted) / actual * 100 END AS DECIMAL(38,12))) AS DOUBLE) / count(CASE WHEN actual > 0 THEN abs(actual - predicted) / actual * 100 END)) * 100, 0) / 100 AS MAPE_pct,
       round_even(CAST(sum(CAST(abs(actual - predicted) AS DECIMAL(38,12))) AS DOUBLE) / greatest(CAST(sum(CAST(actual AS DECIMAL(38,12))) AS DOUBLE), 1e-9) * 100 * 100, 0) / 100 AS WMAPE_pct,
       round_even((CAST(sum(CAST(CASE WHEN actual > 0 THEN (predicted - actual) / actual * 100 END AS DECIMAL(38,12))) AS DOUBLE) / count(CASE WHEN actual > 0 THEN (predicted - actual) / actual * 100 END)) * 100, 0) / 100 AS bias_pct
    FROM bt GROUP BY 1""",
    ("tx", STANDARDIZED_LINES_SQL),
    ("s", _SERIES_SQL),
    ("bt", _BACKTEST_SQL),
)
OVERALL_FORECAST_ACCURACY_SQL = with_relations(
    """SELECT round_even(CAST(sum(CAST(abs(actual - predicted) AS DECIMAL(38,12))) AS DOUBLE) / greatest(coalesce(CAST(sum(CAST(actual AS DECIMAL(38,12))) AS DOUBLE), 0), 1e-9) * 100 * 100, 0) / 100
         AS WMAPE_pct,
       round_even((CAST(sum(CAST(CASE WHEN actual > 0 THEN abs(actual - predicted) / actual * 100 END AS DECIMAL(38,12))) AS DOUBLE) / count(CASE WHEN actual > 0 THEN abs(actual - predicted) / actual * 100 END)) * 100, 0) / 100 AS MAPE_pct,
       count(*) AS rows
    FROM bt""",
    ("tx", STANDARDIZED_LINES_SQL),
    ("s", _SERIES_SQL),
    ("bt", _BACKTEST_SQL),
)

SELECT_FORECAST_MODEL_SQL = with_relations(
    """SELECT category_name, CAST(fold AS INTEGER) AS fold, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 104 THEN 'holt_winters' ELSE 'seasonal_naive' END AS model_used
    FROM (SELECT category_name, unnest([1, 2, 3]) AS fold, unnest([len - 12, len - 8, len - 4]) AS n
          FROM (SELECT category_name, count(*) AS len FROM s GROUP BY 1))""",
    ("tx", STANDARDIZED_LINES_SQL),
    ("s", _SERIES_SQL),
)

FORECAST_SEASONAL_NAIVE_SQL = with_relations(
    """WITH L AS (SELECT category_name, count(*) AS n, max(week) AS last_week FROM s GROUP BY 1),
    st AS (SELECT L.category_name, L.n, L.last_week,
                  (CAST(sum(CAST(CASE WHEN s.idx >= L.n // 2 THEN s.y END AS DECIMAL(38,12))) AS DOUBLE) / count(CASE WHEN s.idx >= L.n // 2 THEN s.y END)) AS late,
                  (CAST(sum(CAST(CASE WHEN s.idx < L.n // 2 THEN s.y END AS DECIMAL(38,12))) AS DOUBLE) / count(CASE WHEN s.idx < L.n // 2 THEN s.y END)) AS early
           FROM L JOIN s USING (category_name) GROUP BY 1, 2, 3),
    p AS (SELECT *, CASE WHEN n >= 52 THEN 52 ELSE greatest(4, n // 2) END AS per,
                 (late - early) / greatest(n // 2, 1) AS slope, unnest(range(1, 5)) AS h FROM st)
    SELECT p.category_name, CAST(p.h AS INTEGER) AS h, CAST(p.last_week + INTERVAL (7 * p.h) DAY AS DATE) AS week,
           greatest(0, s.y + p.slope * p.h) AS predicted
    FROM p JOIN s ON s.category_name = p.category_name AND s.idx = p.n - p.per + (p.h - 1) % p.per""",
    ("tx", STANDARDIZED_LINES_SQL),
    ("s", _SERIES_SQL),
)

_BY_KEY = ("market", "category_name")
BACKTEST_BY_SERIES_KEY_SQL = with_relations(
    """SELECT bt.market, bt.category_name, week, actual, predicted, a.WMAPE_pct
    FROM bt JOIN (SELECT market, category_name,
                         round_even(CAST(sum(CAST(abs(actual - predicted) AS DECIMAL(38,12))) AS DOUBLE) / greatest(CAST(sum(CAST(actual AS DECIMAL(38,12))) AS DOUBLE), 1e-9) * 100 * 100, 0) / 100
                           AS WMAPE_pct
                  FROM bt GROUP BY 1, 2) a USING (market, category_name)""",
    ("tx", STANDARDIZED_LINES_SQL),
    ("s", _series_sql(_BY_KEY)),
    ("bt", _backtest_sql(_BY_KEY)),
)
