"""Exact quantiles without one task that holds all distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank error of the sketch that brackets each quantile, as a part of the row count: 1 / ACCURACY.
ACCURACY = 100_000


def exact_quantiles(
    df: DataFrame, columns: Sequence[Column], probabilities: Sequence[float], accuracy: int = ACCURACY
) -> list[list[float | None]]:
    """Interpolated quantiles of every column over its non-NULL values, None where there are none.

    A mergeable sketch first brackets each quantile from both sides, then the exact quantile is taken
    among the few values inside its bracket, at the rank that is left after counting those below it.
    """
    xs = [c.cast("double") for c in columns]
    sizes = df.agg(*[F.count(x) for x in xs]).first()
    asked = [(i, j) for i in range(len(xs)) for j in range(len(probabilities)) if sizes[i]]
    if not asked:
        return [[None] * len(probabilities) for _ in xs]

    def ends(n: int) -> list[float]:
        # two ranks at least, as a quantile may lie between two values
        margin = 2 / min(accuracy, max(n, 1))
        return [min(max(p + side, 0.0), 1.0) for p in probabilities for side in (-margin, margin)]

    sketch = df.agg(*[F.percentile_approx(x, ends(n), accuracy) for x, n in zip(xs, sizes)]).first()
    bracket = {(i, j): sketch[i][2 * j : 2 * j + 2] for i, j in asked}
    inside = {(i, j): xs[i].between(*[F.lit(v) for v in bracket[i, j]]) for i, j in asked}
    counts = df.agg(*[a for i, j in asked for a in (F.count_if(xs[i] < bracket[i, j][0]), F.count_if(inside[i, j]))]).first()
    exact = []
    for k, (i, j) in enumerate(asked):
        below, within = counts[2 * k], counts[2 * k + 1]
        rank = probabilities[j] * (sizes[i] - 1) - below
        exact.append(F.percentile(F.when(inside[i, j], xs[i]), min(max(rank / max(within - 1, 1), 0.0), 1.0)))
    found = dict(zip(asked, df.agg(*exact).first()))
    return [[found.get((i, j)) for j in range(len(probabilities))] for i in range(len(xs))]
