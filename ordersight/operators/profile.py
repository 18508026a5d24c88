"""Descriptive statistics of order lines: exact and sketch-based variants.

Each profile is one global aggregation over the scan (partial aggregates per task, merged once),
unpivoted afterwards, so a column's statistics never require its values in one place. Exact
quartiles are bracketed by a sketch first. The approximate variants use
mergeable sketches instead (Greenwald-Khanna quantile summaries, HyperLogLog), whose size is fixed
by the requested accuracy, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.columns import exact_mean, month_start, round_half_even, ship_delay
from ordersight.functions.quantiles import exact_quantiles

PROFILE_COLUMNS = ["sales", "quantity", "product_price", "ship_days_actual"]
QUARTILES = [0.25, 0.5, 0.75]
# Quantile sketch accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketch size (log2 of buckets): about 0.8% relative standard error, exact on small sets.
HLL_LG_K = 14


def _profile(tx: DataFrame, columns: list[str], approx: bool) -> DataFrame:
    aggs, entries = [], []
    exact = [] if approx else exact_quantiles(tx, [F.col(c) for c in columns], QUARTILES)
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        q = (
            F.percentile_approx(x, QUARTILES, QUANTILE_ACCURACY)
            if approx
            else F.array(*[F.lit(v) for v in exact[i]]).cast("array<double>")
        )
        aggs += [
            F.count(x).alias(f"n{i}"),
            exact_mean(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            q.alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        entries.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"n{i}").alias("count"),
                round_half_even(F.col(f"mean{i}"), 2).alias("mean"),
                round_half_even(F.col(f"std{i}"), 2).alias("std"),
                round_half_even(F.col(f"min{i}"), 2).alias("min"),
                round_half_even(F.col(f"q{i}")[0], 2).alias("p25"),
                round_half_even(F.col(f"q{i}")[1], 2).alias("p50"),
                round_half_even(F.col(f"q{i}")[2], 2).alias("p75"),
                round_half_even(F.col(f"max{i}"), 2).alias("max"),
            )
        )
    return tx.agg(*aggs).select(F.inline(F.array(*entries)))


def numeric_profile(tx: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column (2 decimals)."""
    return _profile(tx, columns or PROFILE_COLUMNS, approx=False)


def approx_numeric_profile(tx: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """As :func:`numeric_profile`, with quartiles from a quantile sketch (each one of the values)."""
    return _profile(tx, columns or PROFILE_COLUMNS, approx=True)


def approx_distinct_customers_by_month(tx: DataFrame) -> DataFrame:
    """Estimated distinct customers per order month (HyperLogLog sketch) and exact line counts."""
    kept = tx.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return (
        kept.groupBy(month_start("order_date").alias("month"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id"), HLL_LG_K)).cast("double").alias("customers"),
            F.count(F.lit(1)).alias("lines"),
        )
        .orderBy("month")
    )


def approx_ship_delay_quantiles(tx: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile delay per shipping mode from a quantile sketch."""
    delay = ship_delay().cast("double")
    kept = tx.select("shipping_mode", delay.alias("delay")).where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        kept.groupBy("shipping_mode")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"), F.max("delay").alias("max_delay"))
        .select(
            "shipping_mode",
            "lines",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
            "max_delay",
        )
        .orderBy("shipping_mode")
    )


NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count,
       round_even(CAST(sum(CAST({c} AS DECIMAL(38,12))) AS DOUBLE) / count({c}) * 100, 0) / 100 AS mean, round_even(stddev_samp({c}) * 100, 0) / 100 AS std,
       round_even(min({c}) * 100, 0) / 100 AS min,
       round_even(quantile_cont({c}, 0.25) * 100, 0) / 100 AS p25,
       round_even(quantile_cont({c}, 0.5) * 100, 0) / 100 AS p50,
       round_even(quantile_cont({c}, 0.75) * 100, 0) / 100 AS p75,
       round_even(max({c}) * 100, 0) / 100 AS max FROM tx"""
    for c in PROFILE_COLUMNS
)
