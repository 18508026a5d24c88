import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersight.functions.quantiles import exact_quantiles


def test_quantiles_equal_a_sorted_list_at_any_sketch_accuracy(spark):
    draw = random.Random(4)
    values = [round(draw.gauss(0, 100), 1) for _ in range(3000)] + [5.0] * 1500
    df = spark.createDataFrame([(v, None) for v in values] + [(None, None)], "v double, nothing double").repartition(4)
    probabilities = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    for accuracy in (50, 100_000):
        got, nothing = exact_quantiles(df, [F.col("v"), F.col("nothing")], probabilities, accuracy)
        assert got == pytest.approx(np.quantile(values, probabilities).tolist(), abs=1e-9)
        assert nothing == [None] * len(probabilities)
