"""Per-series forecasting models fitted with NumPy inside Spark tasks.

Each function takes one training series (oldest first) and returns point forecasts for the next
``horizon`` steps, clipped at zero. They are small and pure so that ``applyInPandas`` can fit
thousands of series in parallel, one group per (series, fold).

* Holt-Winters: additive level, additive trend and additive season (Winters, 1960), with the
  smoothing parameters chosen by a grid search on one-step-ahead squared error, evaluated for all
  grid points at once as NumPy vectors.
* Trend + seasonality: a piecewise-linear trend with changepoint hinges plus yearly Fourier terms,
  fitted by ridge regression (after Taylor and Letham, 2018); point forecast only.
"""

from __future__ import annotations

import itertools

import numpy as np

SEASON_WEEKS = 52
YEAR_WEEKS = 365.25 / 7

_ALPHAS = np.array([0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9])
_BETAS = np.array([0.0, 0.01, 0.05, 0.1, 0.2])
_GAMMAS = np.array([0.0, 0.05, 0.1, 0.2, 0.4])


def holt_winters_forecast(y: np.ndarray, horizon: int, period: int = SEASON_WEEKS) -> np.ndarray:
    """Additive Holt-Winters forecast; needs at least two full seasons of history."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 2 * period:
        raise ValueError(f"Holt-Winters needs {2 * period} points, got {n}")
    grid = np.array(list(itertools.product(_ALPHAS, _BETAS, _GAMMAS)))
    alpha, beta, gamma = grid[:, 0], grid[:, 1], grid[:, 2]
    first, second = y[:period].mean(), y[period : 2 * period].mean()
    level = np.full(len(grid), first)
    trend = np.full(len(grid), (second - first) / period)
    season = np.tile(y[:period] - first, (len(grid), 1))
    sse = np.zeros(len(grid))
    for t in range(n):
        s = season[:, t % period]
        pred = level + trend + s
        err = y[t] - pred
        sse += err * err
        new_level = alpha * (y[t] - s) + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        season[:, t % period] = gamma * (y[t] - new_level) + (1 - gamma) * s
        level = new_level
    best = int(np.argmin(sse))
    steps = np.arange(1, horizon + 1)
    seasonal = season[best, (n + steps - 1) % period]
    return np.maximum(level[best] + steps * trend[best] + seasonal, 0.0)


def trend_seasonal_forecast(
    y: np.ndarray,
    horizon: int,
    changepoints: int = 10,
    fourier_order: int = 10,
    changepoint_range: float = 0.8,
    ridge: float = 1.0,
) -> np.ndarray:
    """Piecewise-linear trend plus yearly seasonality by ridge regression; needs 20 points."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 20:
        raise ValueError(f"trend + seasonality needs 20 points, got {n}")
    scale = max(np.abs(y).max(), 1.0)
    t_all = np.arange(n + horizon, dtype=float)
    span = max(n - 1, 1)
    knots = np.linspace(0, changepoint_range * span, changepoints + 2)[1:-1]
    u = t_all / span
    cols = [np.ones_like(u), u]
    cols += [np.maximum(0.0, (t_all - k) / span) for k in knots]
    for k in range(1, fourier_order + 1):
        angle = 2 * np.pi * k * t_all / YEAR_WEEKS
        cols += [np.sin(angle), np.cos(angle)]
    x = np.column_stack(cols)
    penalty = np.full(x.shape[1], ridge)
    penalty[:2] = 1e-6
    xt = x[:n]
    coef = np.linalg.solve(xt.T @ xt + np.diag(penalty), xt.T @ (y / scale))
    return np.maximum(x[n:] @ coef * scale, 0.0)
