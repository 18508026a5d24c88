import datetime as dt

import numpy as np
import pytest

from ordersight.operators import forecast, models

# Weekly series whose last 12 values, predictions and metrics are a worked example of the
# seasonal-naive backtest; the first 8 values are chosen to reproduce it.
Y = [11, 11, 11, 11, 6, 12, 11, 2, 8, 16, 8, 16, 9, 15, 16, 3, 8, 14, 13, 4]
PREDICTED = [5.2, 10.4, 8.6, 0.0, 11.0, 1.9, 7.9, 15.9, 8.2, 16.5, 8.8, 17.0]


def _series(spark, values, name="A", start=dt.date(2017, 1, 2)):
    rows = [(name, start + dt.timedelta(weeks=i), i, float(v), False) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "category_name string, week date, idx bigint, y double, filled boolean")


def test_backtest_reproduces_worked_example(spark):
    bt = forecast.walk_forward_backtest(_series(spark, Y))
    got = [r["predicted"] for r in bt.orderBy("week").collect()]
    assert got == PREDICTED
    acc = forecast.forecast_accuracy(bt).first()
    assert (acc["MAPE_pct"], acc["WMAPE_pct"], acc["bias_pct"]) == (95.45, 62.31, 38.73)
    assert acc["weeks_history"] == 20 and acc["weeks_backtested"] == 12


def test_regularize_fills_gaps_linearly_and_drops_short_series(spark):
    monday = dt.date(2017, 1, 2)
    rows = [("A", monday, 10.0), ("A", monday + dt.timedelta(weeks=3), 40.0)]
    rows += [("B", monday + dt.timedelta(weeks=i), 1.0) for i in range(15)]
    rows += [("C", monday + dt.timedelta(weeks=i), 1.0) for i in range(16)]
    wk = spark.createDataFrame(rows, "category_name string, week date, demand_units double")
    out = forecast.regularize_weekly(wk, min_weeks=4)
    a = [(r["idx"], r["y"], r["filled"]) for r in out.where("category_name = 'A'").orderBy("idx").collect()]
    assert a == [(0, 10.0, False), (1, 20.0, True), (2, 30.0, True), (3, 40.0, False)]
    kept = {r[0] for r in forecast.regularize_weekly(wk).select("category_name").distinct().collect()}
    assert kept == {"C"}


@pytest.mark.parametrize("tier, n, expected", [
    ("holt_winters", 103, "seasonal_naive"), ("holt_winters", 104, "holt_winters"),
    ("trend_seasonal", 19, "seasonal_naive"), ("trend_seasonal", 20, "trend_seasonal"),
])
def test_model_tier_thresholds(spark, tier, n, expected):
    folds = spark.createDataFrame([("A", 1, n, n + 12)], "category_name string, fold int, n bigint, n_weeks bigint")
    assert forecast.select_forecast_model(folds, tier).first()["model_used"] == expected


def _planted(n, seed=0):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 100 + 0.5 * t + 20 * np.sin(2 * np.pi * t / 52) + rng.normal(0, 1, n)


@pytest.mark.parametrize("fit", [models.holt_winters_forecast, models.trend_seasonal_forecast])
def test_models_recover_planted_trend_and_season(fit):
    y = _planted(160)
    truth = 100 + 0.5 * np.arange(160, 164) + 20 * np.sin(2 * np.pi * np.arange(160, 164) / 52)
    pred = fit(y, 4)
    assert np.all(pred >= 0)
    assert np.abs(pred - truth).mean() < 4.0


def test_fitted_tiers_beat_seasonal_naive_on_planted_series(spark):
    y = _planted(160, seed=1)
    series = _series(spark, y)
    naive = forecast.forecast_accuracy(forecast.walk_forward_backtest(series)).first()["WMAPE_pct"]
    for tier in (forecast.HOLT_WINTERS, forecast.TREND_SEASONAL):
        bt = forecast.walk_forward_backtest(series, tier)
        assert {r[0] for r in bt.select("model_used").distinct().collect()} == {tier}
        assert forecast.forecast_accuracy(bt).first()["WMAPE_pct"] < naive


def test_models_clip_at_zero():
    y = np.concatenate([np.full(110, 50.0), np.linspace(50, 0, 50)])
    assert np.all(models.holt_winters_forecast(y, 8) >= 0)
    assert np.all(models.trend_seasonal_forecast(y, 8) >= 0)
