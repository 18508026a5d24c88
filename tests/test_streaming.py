"""Streaming jobs over files that land between runs; the order lines are made up."""

import datetime as dt

import pytest
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ordersight.sources.order_extract import CANONICAL_SCHEMA
from ordersight.streaming import alerts, otif
from tests.helpers import DEFAULTS

SCHEMA = StructType([*CANONICAL_SCHEMA, StructField("extracted_at", TimestampType()), StructField("extract_file", StringType())])


@pytest.fixture()
def land(spark, tmp_path):
    """Write lines, given as (id, day of January 2018 on which they were extracted, other columns), into one file."""

    def write(*lines):
        rows = []
        for line_id, day, columns in lines:
            line = DEFAULTS | {"order_item_id": line_id} | columns
            rows.append((*[line[f.name] for f in CANONICAL_SCHEMA], dt.datetime(2018, 1, day), f"day-{day}.csv"))
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")

    return write


def _run(job, spark, tmp_path):
    return job(spark, f"{tmp_path}/landing", f"{tmp_path}/state", SCHEMA, max_files=1)


def test_an_alert_is_raised_once_for_the_first_late_version(spark, land, tmp_path):
    def late(days):
        return {"ship_days_scheduled": 2, "ship_days_actual": None if days is None else 2 + days}

    land((1, 1, late(3)), (2, 1, late(None)), (3, 3, late(6)), (3, 2, late(5)), (None, 1, late(9)))
    assert [(r.key, r.detail) for r in _run(alerts.stream_sla_alerts, spark, tmp_path).collect()] == [("3", "shipped 5d past schedule")]
    land((1, 4, late(4)), (3, 4, late(7)))
    land((1, 5, late(5)))
    raised = _run(alerts.stream_sla_alerts, spark, tmp_path).collect()
    assert sorted((r.key, r.detail, r.first_seen.day) for r in raised) == [
        ("1", "shipped 4d past schedule", 4),
        ("3", "shipped 5d past schedule", 2),
    ]


def test_days_close_after_a_week_and_later_lines_are_set_aside(spark, land, tmp_path):
    def ordered(day, actual=2):
        date = None if day is None else dt.datetime(2018, 1, day, 15)
        return {"order_date": date, "ship_days_scheduled": 2, "ship_days_actual": actual}

    def days(df):
        return sorted(tuple(r) for r in df.collect())

    state = f"{tmp_path}/state"
    land((1, 2, ordered(1)), (2, 3, ordered(1, 4)), (3, 8, ordered(1, None)))
    first = (dt.date(2018, 1, 1), 3, 1, 33.3, 0)
    assert days(_run(otif.stream_daily_otif, spark, tmp_path)) == [first]
    assert days(otif.daily_otif(spark, state)) == []
    land((4, 9, ordered(1)), (5, 9, ordered(2)), (6, 9, ordered(None)))
    first = (*first[:4], 1)
    assert days(_run(otif.stream_daily_otif, spark, tmp_path)) == [first, (dt.date(2018, 1, 2), 1, 1, 100.0, 0)]
    assert days(otif.daily_otif(spark, state)) == [first]
    assert sorted(r.order_item_id for r in otif.late_lines(spark, state, SCHEMA).collect()) == [4, 6]
