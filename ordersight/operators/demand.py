"""Weekly demand per category and the planning columns derived from it.

``weekly_demand`` is the one aggregation over order lines (partial aggregation, then a shuffle of
category-week partial sums). The planning columns are seeded per-row derivations keyed by
``<category>|<week>``, so they are deterministic and need no further shuffle; demand shocks pick a
fixed number of weeks with a bounded top-n.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.columns import (
    hash_uniform,
    iso_week_key,
    mean_money,
    money_sum,
    round_half_even,
    week_start,
)


def _week_key() -> Column:
    return iso_week_key(F.col("category_name"), F.col("week"))


def weekly_demand(tx: DataFrame, keys: tuple[str, ...] = ("category_name",)) -> DataFrame:
    """Demand per series key and Monday week: units, value, distinct orders and mean price.

    Lines without an order date, sales or any key value are dropped. ``demand_units`` is 0 when
    every quantity is NULL; ``avg_price`` is the unweighted mean of non-NULL prices.
    """
    kept = tx.where(F.col("order_date").isNotNull() & F.col("sales").isNotNull())
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*keys, week_start("order_date").alias("week")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("demand_units"),
        money_sum("sales").alias("demand_value"),
        F.count_distinct("order_id").alias("orders"),
        mean_money("product_price").alias("avg_price"),
    )


def add_plan_forecast(wk: DataFrame, bias: float = 0.02, sigma: float = 0.08, seed: int = 42) -> DataFrame:
    """Stand-in planner forecast: demand times (1 + N(bias, sigma)), at least 1, whole units.

    The normal draw is Box-Muller over two seeded uniforms of the category-week key.
    """
    u1 = hash_uniform("plan_1", _week_key(), seed)
    u2 = hash_uniform("plan_2", _week_key(), seed)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    plan = F.greatest(F.lit(1.0), F.col("demand_units") * (F.lit(1.0 + bias) + F.lit(sigma) * z))
    return wk.withColumn("forecast_units", round_half_even(plan, 0))


def inject_demand_shocks(wk: DataFrame, n: int = 6, seed: int = 42) -> DataFrame:
    """Shift demand of ``n`` seeded category-weeks by 45-80% up or down; mark them ``shocked``.

    The ``n`` weeks with the smallest draw are found with a bounded top-n (each partition keeps
    its best ``n``), and that n-row set is broadcast back: its size is fixed by ``n``, not by data.
    """
    key = _week_key()
    ranked = wk.select(
        "category_name", "week", hash_uniform("demand_shock", key, seed).alias("_u"), key.alias("_k")
    )
    chosen = ranked.orderBy("_u", "_k").limit(n).select("category_name", "week", F.lit(True).alias("_hit"))
    sign = F.when(hash_uniform("shock_sign", key, seed) < 0.5, F.lit(-1.0)).otherwise(F.lit(1.0))
    size = F.lit(0.45) + F.lit(0.35) * hash_uniform("shock_size", key, seed)
    shocked = F.coalesce(F.col("_hit"), F.lit(False))
    new_units = round_half_even(F.greatest(F.lit(1.0), F.col("demand_units") * (F.lit(1.0) + sign * size)), 0)
    return (
        wk.join(F.broadcast(chosen), ["category_name", "week"], "left")
        .withColumn("demand_units", F.when(shocked, new_units).otherwise(F.col("demand_units")))
        .withColumn("shocked", shocked)
        .drop("_hit")
    )


def add_inventory_position(
    wk: DataFrame,
    cover_days: tuple[float, float] = (12.0, 35.0),
    holding_rate: float = 0.18,
    default_price: float = 50.0,
    seed: int = 42,
) -> DataFrame:
    """Stand-in stock: ``cover`` days of demand (seeded in the range), and its weekly holding cost."""
    lo, hi = cover_days
    cover = F.lit(lo) + F.lit(hi - lo) * hash_uniform("cover_days", _week_key(), seed)
    inventory = round_half_even(F.col("demand_units") * cover / 7, 0)
    return wk.withColumn("inventory_units", inventory).withColumn(
        "holding_cost",
        round_half_even(
            F.col("inventory_units") * F.coalesce(F.col("avg_price"), F.lit(default_price)) * holding_rate / 52, 2
        ),
    )


def planned_weekly_demand(tx: DataFrame, seed: int = 42, shocks: int = 6) -> DataFrame:
    """Weekly demand with plan, shocks and stock, in that order: the plan sees pre-shock demand."""
    wk = weekly_demand(tx)
    wk = add_plan_forecast(wk, seed=seed)
    wk = inject_demand_shocks(wk, n=shocks, seed=seed)
    return add_inventory_position(wk, seed=seed)


# Expected-result SQL (DuckDB): weekly demand over ``tx``, and the planning chain over ``wk``.
def _u(salt: str, alias: str = "") -> str:
    from ordersight.functions.columns import hash_uniform_sql

    key = f"{alias}category_name || '|' || strftime({alias}week, '%Y-%m-%d')"
    return hash_uniform_sql(salt, key)


WEEKLY_DEMAND_SQL = """
SELECT category_name, CAST(date_trunc('week', order_date) AS DATE) AS week,
       coalesce(sum(quantity), 0) AS demand_units,
       CAST(sum(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS demand_value,
       count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(product_price AS DECIMAL(28,6))) AS DOUBLE) / count(product_price) AS avg_price
FROM tx
WHERE order_date IS NOT NULL AND sales IS NOT NULL AND category_name IS NOT NULL
GROUP BY 1, 2
"""

PLANNED_SQL = f"""
SELECT *, round_even(greatest(1.0, demand_units * (1.02 + 0.08 *
          (sqrt(-2.0 * ln({_u('plan_1')})) * cos(2 * pi() * {_u('plan_2')})))), 0) AS forecast_units
FROM wk
"""

SHOCKED_SQL = f"""
WITH planned AS ({PLANNED_SQL}),
chosen AS (SELECT category_name, week FROM planned
           ORDER BY {_u('demand_shock')}, category_name || '|' || strftime(week, '%Y-%m-%d') LIMIT 6)
SELECT p.* REPLACE (
         CASE WHEN c.week IS NOT NULL THEN round_even(greatest(1.0, p.demand_units * (1 +
              (CASE WHEN {_u('shock_sign', 'p.')} < 0.5 THEN -1.0 ELSE 1.0 END)
              * (0.45 + 0.35 * {_u('shock_size', 'p.')}))), 0)
              ELSE p.demand_units END AS demand_units),
       c.week IS NOT NULL AS shocked
FROM planned p LEFT JOIN chosen c ON p.category_name = c.category_name AND p.week = c.week
"""

STOCKED_SQL = f"""
SELECT *, round_even(inventory_units * coalesce(avg_price, 50) * 0.18 / 52 * 100, 0) / 100 AS holding_cost
FROM (SELECT *, round_even(demand_units * (12 + 23 * {_u('cover_days')}) / 7, 0) AS inventory_units FROM shocked)
"""
