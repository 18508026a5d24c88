"""Sketch-based reports against exact answers computed by brute force."""

import pytest
from pyspark.sql import functions as F

from ordersight.functions.columns import month_start
from ordersight.operators import profile
from ordersight.plans.inputs import standardized_lines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_error_bound(spark, data_root, folder):
    tx = standardized_lines(spark, f"{data_root}/{folder}")
    got = {r["month"]: (r["customers"], r["lines"]) for r in profile.approx_distinct_customers_by_month(tx).collect()}
    kept = tx.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    exact = kept.groupBy(month_start("order_date").alias("month")).agg(
        F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("lines")
    )
    rows = exact.collect()
    assert set(got) == {r["month"] for r in rows}
    for r in rows:
        est, lines = got[r["month"]]
        assert lines == r["lines"]
        if r["n"] < 100:
            assert est == r["n"]
        else:
            assert abs(est - r["n"]) <= 0.05 * r["n"]


def _rank_ok(values, v, q, tol):
    """v is one of the values and its rank range overlaps q * n within tol * n."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return v in values and below - tol * n <= q * n <= upto + tol * n


def test_ship_delay_quantiles_rank_bounds(spark, data_root):
    tx = standardized_lines(spark, f"{data_root}/sf0.01")
    got = profile.approx_ship_delay_quantiles(tx).collect()
    delays = tx.select("shipping_mode", (F.col("ship_days_actual") - F.col("ship_days_scheduled")).cast("double").alias("d"))
    by_mode = {}
    for r in delays.where(F.col("d").isNotNull()).collect():
        by_mode.setdefault(r["shipping_mode"], []).append(r["d"])
    assert {r["shipping_mode"] for r in got} == set(by_mode)
    for r in got:
        values = sorted(by_mode[r["shipping_mode"]])
        assert r["lines"] == len(values) and r["max_delay"] == values[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q, 0.01)


def test_approx_profile_matches_exact_except_quartiles(spark, data_root):
    tx = standardized_lines(spark, f"{data_root}/odd")
    exact = {r["column"]: r for r in profile.numeric_profile(tx).collect()}
    approx = {r["column"]: r for r in profile.approx_numeric_profile(tx).collect()}
    for column, e in exact.items():
        a = approx[column]
        for stat in ("count", "mean", "std", "min", "max"):
            assert a[stat] == e[stat]
        values = sorted(r[0] for r in tx.select(F.col(column).cast("double")).where(F.col(column).isNotNull()).collect())
        rounded = {round(v, 2) for v in values}
        for q, stat in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert a[stat] in rounded
