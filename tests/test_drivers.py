"""Spells off plan, drivers of demand shocks, grants, throughput and category names on hand-written rows."""

import datetime as dt

from ordersight.operators import demand, drivers, runs
from ordersight.operators.customers import customer_concentration
from ordersight.sources.order_extract import category_name_map
from tests.helpers import lines

MONDAY = dt.date(2017, 1, 2)


def test_a_spell_ends_with_a_gap_a_turn_or_a_week_on_plan(spark):
    weeks = [(0, 130), (1, 120), (2, 105), (3, 130), (4, 70), (5, 80), (7, 70), (8, 116), (9, 117), (10, 118)]
    wk = spark.createDataFrame(
        [("Tents", MONDAY + dt.timedelta(weeks=w), float(units), 100.0) for w, units in weeks],
        "category_name string, week date, demand_units double, forecast_units double",
    )
    got = [((r.first_week - MONDAY).days // 7, r.weeks, r.direction, r.drift_pct) for r in drivers.persistent_forecast_drift(wk).orderBy("first_week").collect()]
    assert got == [(0, 2, "above", 25.0), (4, 2, "below", -25.0), (8, 3, "above", 17.0)]
    assert drivers.persistent_forecast_drift(wk, min_weeks=3).count() == 1


def test_drivers_match_a_hand_count(spark):
    units = [3, 4, 3, 5, 40, 4, 3, 4, 5, 3]
    rows = [
        {"order_date": dt.datetime(2017, 1, 3) + dt.timedelta(weeks=i), "quantity": float(n), "sales": 100.0, "discount": 10.0, "customer_id": 5}
        for i, n in enumerate(units)
    ]
    shock = dt.datetime(2017, 1, 3) + dt.timedelta(weeks=4)
    rows[4] |= {"quantity": 30.0, "discount": 60.0, "customer_id": 9}
    rows += [
        {"order_date": shock, "quantity": 10.0, "sales": 100.0, "discount": None, "customer_id": 4},
        {"order_date": shock, "quantity": None, "sales": 0.0, "discount": None, "customer_id": None},
        {"order_date": shock, "quantity": 99.0, "sales": None, "customer_id": 1},  # not part of the demand
    ]
    tx = lines(spark, *rows)
    (got,) = drivers.demand_shock_drivers(tx, demand.weekly_demand(tx)).collect()
    assert tuple(got)[1:] == (shock.date() - dt.timedelta(days=1), 40.0, 4.0, 0.3, 0.1, 9, 0.75)


def test_throughput_counts_unmeasured_runs_only_as_runs(spark):
    at = dt.datetime(2018, 1, 5)
    log = [("r1", "ingest", "SUCCESS", 2.0), ("r1", "ingest", "SUCCESS", 2.0), ("r2", "ingest", "FAILED", 9.0), ("r3", "ingest", "SUCCESS", 5.0), ("r4", "ingest", "SUCCESS", 2.0)]
    runs_log = spark.createDataFrame([(*row, None, at) for row in log], "run_id string, stage string, status string, seconds double, error string, started_at timestamp_ntz")
    inputs = spark.createDataFrame([("r1", 100), ("r1", 100), ("r2", 50), ("r4", 0), ("r9", 7)], "run_id string, input_lines long")
    (got,) = runs.stage_throughput(runs_log, inputs).collect()
    assert tuple(got)[2:] == (4, 2, 100, 4.0, 25.0)


def test_largest_customers_and_ties(spark):
    rows = [{"customer_id": c, "sales": s} for c, s in [(3, 10.0), (2, 10.0), (1, 5.0), (1, None), (None, 75.0)]]
    got = [tuple(r)[1:] for r in customer_concentration(lines(spark, *rows), 2).orderBy("rank").collect()]
    assert got == [(1, 2, 10.0, 1, 0.1, 0.2), (2, 3, 10.0, 1, 0.1, 0.2)]


def test_spellings_share_the_most_frequent_name(spark):
    names = ["Décor", "DÉCOR", "Decor", "TENTS", "TENTS", "Tents", None]
    got = {r.category_name: r.agreed_name for r in category_name_map(lines(spark, *[{"category_name": n} for n in names])).collect()}
    assert got == {"Décor": "Décor", "DÉCOR": "Décor", "Decor": "Decor", "TENTS": "TENTS", "Tents": "TENTS"}
