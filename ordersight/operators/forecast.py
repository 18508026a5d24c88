"""Demand series, walk-forward backtests and forecast accuracy.

A series is the rows ``(key..., week, idx, y)`` of one key. Everything here is expressed on those
rows with joins, windows and aggregates, so thousands of series are processed in parallel and
nothing is collected: a backtest fold is a row ``(key..., fold, n)`` joined to the series on the key
with ``idx < n``. The seasonal-naive rule is pure DataFrame arithmetic. The Holt-Winters and
trend + seasonality tiers fit each (series, fold) in a Python worker with ``applyInPandas``; a
group holds one training series (a few hundred weeks), never a large table.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.columns import exact_mean, exact_sum, round_half_even
from ordersight.operators import models

# The model code travels with each task (pickled by value), so Python workers need no install.
cloudpickle.register_pickle_by_value(models)

SEASONAL_NAIVE = "seasonal_naive"
HOLT_WINTERS = "holt_winters"
TREND_SEASONAL = "trend_seasonal"
# Shortest training history each model tier accepts.
MIN_HISTORY = {HOLT_WINTERS: 104, TREND_SEASONAL: 20}

KEY = ("category_name",)


def regularize_weekly(
    wk: DataFrame, min_weeks: int = 16, keys: tuple[str, ...] = KEY, value: str = "demand_units"
) -> DataFrame:
    """Gap-free weekly series: missing Mondays filled by linear interpolation, short series dropped.

    Each present week emits itself and the missing weeks up to the next present one (``lead`` then
    ``explode(sequence)``), so filling is one window pass over the weekly table. Series shorter than
    ``min_weeks`` after filling are dropped; filled values count as actuals downstream.
    """
    order = Window.partitionBy(*keys).orderBy("week")
    whole = Window.partitionBy(*keys)
    base = wk.select(
        *keys,
        "week",
        F.col(value).cast("double").alias("y"),
        F.lead("week").over(order).alias("_next_week"),
        F.lead(F.col(value).cast("double")).over(order).alias("_next_y"),
        F.min("week").over(whole).alias("_first"),
        F.max("week").over(whole).alias("_last"),
    )
    gap = F.coalesce(F.datediff("_next_week", "week") / 7, F.lit(1)).cast("int")
    step = F.explode(F.sequence(F.lit(0), gap - 1)).alias("_j")
    filled = base.where(F.datediff("_last", "_first") / 7 + 1 >= min_weeks).select(
        *keys, "week", "y", "_next_y", gap.alias("_gap"), "_first", step
    )
    return filled.select(
        *keys,
        F.date_add("week", F.col("_j") * 7).alias("week"),
        (F.datediff(F.date_add("week", F.col("_j") * 7), "_first") / 7).cast("bigint").alias("idx"),
        F.when(F.col("_j") == 0, F.col("y"))
        .otherwise(F.col("y") + (F.col("_next_y") - F.col("y")) * F.col("_j") / F.col("_gap"))
        .alias("y"),
        (F.col("_j") > 0).alias("filled"),
    )


def series_lengths(series: DataFrame, keys: tuple[str, ...] = KEY) -> DataFrame:
    """``(key..., n_weeks, last_week)`` per series."""
    return series.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_weeks"), F.max("week").alias("last_week"))


def backtest_folds(
    series: DataFrame, keys: tuple[str, ...] = KEY, test_weeks: int = 12, step: int = 4
) -> DataFrame:
    """One row per series and fold: ``fold`` 1.., training length ``n`` = L - test_weeks + step * (fold-1)."""
    folds = test_weeks // step
    lengths = series_lengths(series, keys)
    return lengths.select(
        *keys,
        "n_weeks",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(folds - 1)), lambda i: F.col("n_weeks") - test_weeks + i * step)
        ).alias("_i", "n"),
    ).select(*keys, (F.col("_i") + 1).cast("int").alias("fold"), F.col("n").cast("bigint").alias("n"), "n_weeks")


def final_fold(series: DataFrame, keys: tuple[str, ...] = KEY) -> DataFrame:
    """A single 'fold' that trains on the whole series, for forecasting beyond its last week."""
    return series_lengths(series, keys).select(
        *keys, F.lit(0).alias("fold"), F.col("n_weeks").alias("n"), "n_weeks"
    )


def model_for(tier: str, n: Column) -> Column:
    """The model a fold uses: the tier when its history is long enough, else seasonal naive."""
    if tier in MIN_HISTORY:
        return F.when(n >= MIN_HISTORY[tier], F.lit(tier)).otherwise(F.lit(SEASONAL_NAIVE))
    if tier != SEASONAL_NAIVE:
        raise ValueError(f"unknown model tier {tier!r}")
    return F.lit(SEASONAL_NAIVE)


def select_forecast_model(folds: DataFrame, tier: str) -> DataFrame:
    """Adds ``model_used`` to each (series, fold) for the chosen tier."""
    return folds.withColumn("model_used", model_for(tier, F.col("n")))


def seasonal_naive(series: DataFrame, folds: DataFrame, horizon: int = 4, keys: tuple[str, ...] = KEY) -> DataFrame:
    """Drifted seasonal-naive forecasts for each (series, fold), h = 1..horizon, unrounded.

    With n training weeks: p = 52 if n >= 52 else max(4, n div 2); m = n div 2; slope = (mean of
    y[m..n-1] - mean of y[0..m-1]) / max(m, 1); prediction = max(0, y[n - p + (h-1) mod p] + slope h).
    The two means are conditional averages over the training rows; y[...] is an equi-join on idx.
    """
    f = folds.select(*keys, "fold", "n")
    train = series.join(f, list(keys)).where(F.col("idx") < F.col("n"))
    m = (F.col("n") / 2).cast("bigint")
    stats = train.groupBy(*keys, "fold", "n").agg(
        exact_mean(F.when(F.col("idx") >= m, F.col("y"))).alias("_late"),
        exact_mean(F.when(F.col("idx") < m, F.col("y"))).alias("_early"),
    )
    p = F.when(F.col("n") >= 52, F.lit(52)).otherwise(F.greatest(F.lit(4), (F.col("n") / 2).cast("bigint")))
    slope = (F.col("_late") - F.col("_early")) / F.greatest(m, F.lit(1))
    steps = stats.select(
        *keys,
        "fold",
        "n",
        slope.alias("_slope"),
        p.alias("_p"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
    )
    src = F.col("n") - F.col("_p") + F.pmod(F.col("h") - 1, F.col("_p"))
    # a negative position counts from the end of the training window
    src = F.when(src < 0, src + F.col("n")).otherwise(src)
    steps = steps.withColumn("_src", src)
    lookup = series.select(*keys, F.col("idx").alias("_src"), F.col("y").alias("_y_src"))
    joined = steps.join(lookup, [*keys, "_src"], "left")
    return joined.select(
        *keys,
        "fold",
        "n",
        F.col("h").cast("int").alias("h"),
        F.greatest(F.lit(0.0), F.col("_y_src") + F.col("_slope") * F.col("h")).alias("predicted"),
    )


_MODEL_FUNCS = {HOLT_WINTERS: models.holt_winters_forecast, TREND_SEASONAL: models.trend_seasonal_forecast}


def fitted_models(
    series: DataFrame, folds: DataFrame, model: str, horizon: int = 4, keys: tuple[str, ...] = KEY
) -> DataFrame:
    """Forecasts of a fitted model tier for the given (series, fold) rows, one Python group each."""
    fit = _MODEL_FUNCS[model]
    key_list = list(keys)
    f = folds.select(*keys, "fold", "n")
    train = series.join(f, key_list).where(F.col("idx") < F.col("n")).select(*keys, "fold", "n", "idx", "y")
    key_fields = [T.StructField(k, series.schema[k].dataType) for k in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("fold", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("h", T.IntegerType()),
            T.StructField("predicted", T.DoubleType()),
        ]
    )

    def per_group(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("idx")
        pred = fit(pdf["y"].to_numpy(dtype=float), horizon)
        head = {k: pdf[k].iloc[0] for k in key_list}
        return pd.DataFrame(
            {
                **{k: [v] * horizon for k, v in head.items()},
                "fold": np.full(horizon, int(pdf["fold"].iloc[0]), dtype="int32"),
                "n": np.full(horizon, int(pdf["n"].iloc[0]), dtype="int64"),
                "h": np.arange(1, horizon + 1, dtype="int32"),
                "predicted": pred.astype(float),
            }
        )

    return train.groupBy(*keys, "fold", "n").applyInPandas(per_group, schema)


def forecast(
    series: DataFrame, folds: DataFrame, tier: str = SEASONAL_NAIVE, horizon: int = 4, keys: tuple[str, ...] = KEY
) -> DataFrame:
    """Forecasts per (series, fold, h) from the chosen tier, with ``model_used``.

    Folds too short for the tier fall back to seasonal naive; only the folds that use a fitted
    model reach a Python worker.
    """
    chosen = select_forecast_model(folds, tier)
    naive_folds = chosen.where(F.col("model_used") == SEASONAL_NAIVE)
    out = seasonal_naive(series, naive_folds, horizon, keys).withColumn("model_used", F.lit(SEASONAL_NAIVE))
    if tier in _MODEL_FUNCS:
        fitted_folds = chosen.where(F.col("model_used") == tier)
        out = out.unionByName(fitted_models(series, fitted_folds, tier, horizon, keys).withColumn("model_used", F.lit(tier)))
    return out


def forecast_ahead(series: DataFrame, tier: str = SEASONAL_NAIVE, horizon: int = 4, keys: tuple[str, ...] = KEY) -> DataFrame:
    """Forecast the ``horizon`` weeks after each series' last week, trained on the whole series."""
    folds = final_fold(series, keys)
    preds = forecast(series, folds, tier, horizon, keys)
    last = series_lengths(series, keys).select(*keys, "last_week")
    return preds.join(last, list(keys)).select(
        *keys, "h", F.date_add("last_week", F.col("h") * 7).alias("week"), "predicted", "model_used"
    )


def walk_forward_backtest(
    series: DataFrame,
    tier: str = SEASONAL_NAIVE,
    test_weeks: int = 12,
    step: int = 4,
    keys: tuple[str, ...] = KEY,
) -> DataFrame:
    """Walk-forward backtest: folds train on the first L-12, L-8 and L-4 weeks and predict 4.

    Returns ``week, actual, predicted`` (half even at 1 decimal) per series and backtest week,
    with ``model_used``, ``fold`` and the series length ``weeks_history``.
    """
    folds = backtest_folds(series, keys, test_weeks, step)
    preds = forecast(series, folds, tier, step, keys)
    preds = preds.withColumn("idx", F.col("n") + F.col("h") - 1)
    actual = series.select(*keys, "idx", "week", F.col("y").alias("actual"))
    lengths = folds.select(*keys, "fold", F.col("n_weeks").alias("weeks_history"))
    return preds.join(actual, [*keys, "idx"]).join(lengths, [*keys, "fold"]).select(
        "week",
        "actual",
        round_half_even(F.col("predicted"), 1).alias("predicted"),
        *keys,
        "model_used",
        "fold",
        "weeks_history",
    )


def _accuracy_aggs() -> list[Column]:
    a, p = F.col("actual"), F.col("predicted")
    positive = a > 0
    return [
        round_half_even(exact_mean(F.when(positive, F.abs(a - p) / a * 100)), 2).alias("MAPE_pct"),
        round_half_even(exact_sum(F.abs(a - p)) / F.greatest(exact_sum(a), F.lit(1e-9)) * 100, 2).alias("WMAPE_pct"),
        round_half_even(exact_mean(F.when(positive, (p - a) / a * 100)), 2).alias("bias_pct"),
    ]


def forecast_accuracy(bt: DataFrame, model: str = SEASONAL_NAIVE, keys: tuple[str, ...] = KEY) -> DataFrame:
    """Per series: MAPE and bias over weeks with positive actuals, WMAPE over all, in percent.

    Computed from the rounded predictions; sorted by WMAPE.
    """
    history = F.max("weeks_history") if "weeks_history" in bt.columns else F.lit(None).cast("bigint")
    aggs = _accuracy_aggs()
    return (
        bt.groupBy(*keys)
        .agg(history.cast("bigint").alias("weeks_history"), F.count(F.lit(1)).alias("weeks_backtested"), *aggs)
        .select(*keys, F.lit(model).alias("model"), "weeks_history", "weeks_backtested", "MAPE_pct", "WMAPE_pct", "bias_pct")
        .orderBy("WMAPE_pct", *keys)
    )


TIERS = [SEASONAL_NAIVE, HOLT_WINTERS, TREND_SEASONAL]


def all_tiers_backtest(series: DataFrame) -> DataFrame:
    """Backtest rows of every model tier on the same folds and weeks."""
    rows = [walk_forward_backtest(series, tier).withColumn("tier", F.lit(tier)) for tier in TIERS]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def tier_comparison(backtests: DataFrame) -> DataFrame:
    """Accuracy of every tier per category, and which is best; ties go to the simpler tier.

    ``own_folds`` counts the folds that were long enough for the tier's own model.
    """
    own = F.count_distinct(F.when(F.col("model_used") == F.col("tier"), F.col("fold"))).cast("int")
    scored = backtests.groupBy("category_name", "tier").agg(own.alias("own_folds"), F.count("*").alias("weeks_backtested"), *_accuracy_aggs())
    order = F.struct("WMAPE_pct", F.array_position(F.array(*map(F.lit, TIERS)), F.col("tier")))
    best = F.min(order).over(Window.partitionBy("category_name")) == order
    return scored.select("category_name", "tier", "own_folds", "weeks_backtested", "WMAPE_pct", "MAPE_pct", "bias_pct", best.alias("best"))


def overall_forecast_accuracy(bt: DataFrame) -> DataFrame:
    """WMAPE and MAPE pooled over every backtest row, with the row count."""
    a, p = F.col("actual"), F.col("predicted")
    return bt.agg(
        round_half_even(
            exact_sum(F.abs(a - p)) / F.greatest(F.coalesce(exact_sum(a), F.lit(0.0)), F.lit(1e-9)) * 100, 2
        ).alias("WMAPE_pct"),
        round_half_even(exact_mean(F.when(a > 0, F.abs(a - p) / a * 100)), 2).alias("MAPE_pct"),
        F.count(F.lit(1)).alias("rows"),
    )
