"""Invariants across operators: agreement between gates and detectors, partitioning, rounding."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordersight.functions.columns import round_half_away, round_half_even
from ordersight.operators import detectors, kpis
from ordersight.plans.inputs import standardized_lines


def test_marts_do_not_depend_on_partitioning(spark, data_root):
    tx = standardized_lines(spark, f"{data_root}/odd")
    for mart in (kpis.otif_by_region, kpis.category_performance, kpis.monthly_otif_export):
        a = sorted(mart(tx).collect(), key=repr)
        b = sorted(mart(tx.repartition(13, "customer_id")).collect(), key=repr)
        assert a == b


@settings(max_examples=200, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=20),
       st.integers(min_value=0, max_value=3))
def test_rounding_helpers_match_numpy(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(round_half_even(F.col("x"), digits).alias("e"), round_half_away(F.col("x"), digits).alias("a")).collect()
    scale = 10.0 ** digits
    for v, row in zip(values, got):
        assert row["e"] == np.rint(v * scale) / scale
        scaled = v * scale
        assert row["a"] == np.copysign(np.floor(abs(scaled) + 0.5), scaled) / scale
