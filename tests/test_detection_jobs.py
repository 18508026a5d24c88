"""Detection jobs read the real order lines, and the recall gate can end a job."""

import datetime as dt
import math

import pytest

from ordersight.functions.columns import money_sum, parse_order_timestamp
from ordersight.plans import detection

GATE = "issue string, recall double, floor double, passed boolean"


@pytest.fixture()
def extract(spark, tmp_path):
    """A made-up extract of clean order lines, on which no detector has anything to report."""
    columns = (
        "order_id bigint, order_item_id bigint, order_date string, shipping_date string, ship_days_actual bigint,"
        " ship_days_scheduled bigint, delivery_status string, late_delivery_risk bigint, order_status string,"
        " category_name string, product_price double, quantity double, discount double, sales double, order_item_total double"
    )
    rows = [
        (i, i, f"{1 + i % 12}/5/2016 2:30", f"{1 + i % 12}/7/2016 2:30", 2, 2, "Shipping on time", 0, "COMPLETE", "Tents", 10.0, 2.0, 0.0, 20.0, 20.0)
        for i in range(2000)
    ]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "order_lines.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    "detector", ["detect_sla_breaches", "detect_cost_spikes", "detect_duplicates", "detect_missing_values", "detect_demand_shocks"]
)
def test_detectors_report_nothing_on_clean_lines(spark, extract, detector):
    assert getattr(detection, detector)(spark, extract).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_order_times_do_not_depend_on_the_session_time_zone(spark, zone):
    texts = spark.createDataFrame([("3/13/2016 2:30",), ("13/3/2016 2:30",), ("3/13/2016 24:00",), ("N/A",), (None,)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [row[0] for row in texts.select(parse_order_timestamp(texts.t)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2016, 3, 13, 2, 30), None, None, None, None]


def test_an_infinite_amount_shows_in_the_total(spark):
    amounts = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", None), ("b", 1.0), ("b", math.inf), ("c", None)], "k string, x double")
    assert {r.k: r.s for r in amounts.groupBy("k").agg(money_sum("x").alias("s")).collect()} == {"a": 0.3, "b": math.inf, "c": None}
