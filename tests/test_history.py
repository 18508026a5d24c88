"""Versions of order lines and restated months, on hand-written extracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersight.operators.history import monthly_restatement, order_line_history
from tests.helpers import lines


def _extracts(spark, *rows):
    """Standardized lines, each with the moment of its extraction."""
    moments = [moment for moment, _ in rows]
    df = lines(spark, *[values for _, values in rows])
    at = F.element_at(F.array(*[F.lit(m).cast("timestamp_ntz") for m in moments]), (F.col("benefit_per_order") + 1).cast("int"))
    return df.withColumn("extracted_at", at).withColumn("benefit_per_order", F.lit(1.0))


def _day(month, day):
    return dt.datetime(2017, month, day)


@pytest.fixture()
def extracts(spark):
    states = [
        (_day(1, 5), {"order_item_id": 1, "order_status": "PENDING"}),
        (_day(1, 6), {"order_item_id": 1, "order_status": "PENDING"}),  # nothing new
        (_day(1, 7), {"order_item_id": 1, "order_status": "CLOSED"}),
        (_day(1, 9), {"order_item_id": 1, "order_status": "PENDING"}),  # back to the earlier values
        (_day(1, 5), {"order_item_id": 2, "sales": None}),
        (_day(1, 5), {"order_item_id": 2, "sales": 5.0}),  # two states at one moment: the larger counts
        (_day(1, 5), {"order_item_id": None}),
        (_day(1, 5), {"order_item_id": 3, "sales": None, "order_date": None}),
        (_day(1, 6), {"order_item_id": 3, "sales": None, "order_date": None}),
    ]
    return _extracts(spark, *[(m, {**v, "benefit_per_order": float(i)}) for i, (m, v) in enumerate(states)])


def test_versions_follow_changes_without_gaps(extracts):
    for order in (F.col("extracted_at"), F.col("extracted_at").desc()):
        found = order_line_history(extracts.union(extracts).orderBy(order)).orderBy("order_item_id", "version").collect()
        spans = [(r.order_item_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in found]
        assert spans == [(1, 1, 5, 7, False), (1, 2, 7, 9, False), (1, 3, 9, None, True), (2, 1, 5, None, True), (3, 1, 5, None, True)]
        assert found[3].sales == 5.0


def test_a_month_is_restated_by_corrections_after_its_report(spark):
    """January is reported on 8 February at midnight."""
    january, february = {"order_date": _day(1, 20)}, {"order_date": _day(2, 2)}
    states = [
        (_day(2, 8), {"order_item_id": 1, "sales": 10.0, **january}),  # just in time
        (_day(2, 9), {"order_item_id": 1, "sales": 30.0, "ship_days_actual": 9, **january}),
        (_day(1, 25), {"order_item_id": 2, "sales": 5.0, **january}),
        (_day(2, 20), {"order_item_id": 2, "sales": 5.0, **february}),  # moved to another month
        (_day(2, 10), {"order_item_id": 3, "sales": 1.0, **january}),  # came late
    ]
    extracts = _extracts(spark, *[(m, {**v, "benefit_per_order": float(i)}) for i, (m, v) in enumerate(states)])
    rows = {r.month.month: tuple(r)[1:] for r in monthly_restatement(order_line_history(extracts)).collect()}
    assert rows[1] == (2, 2, 15.0, 31.0, 100.0, 50.0)
    assert rows[2] == (1, 1, 5.0, 5.0, 100.0, 100.0)
