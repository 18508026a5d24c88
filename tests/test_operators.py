"""Boundary cases of the operators, on small tables built in the test."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from ordersight.functions.columns import hash_below, hash_uniform
from ordersight.operators import demand, detectors, injection, kpis, runs, warehouse
from ordersight.sources.order_extract import standardize
from tests.helpers import lines


def test_standardize_parses_strips_and_nulls(spark):
    # deliberately malformed extract text, made up for the test
    raw = spark.createDataFrame(
        [("1/1/2015 2:04", " \ta  b\xa0", "3.0", "NaN"), ("2017-13-45 10:00", "x", "oops", "2.5"), ("N/A", None, None, None)],
        "order_date string, category_name string, ship_days_actual string, sales string",
    )
    out = standardize(raw).collect()
    assert out[0]["order_date"] == dt.datetime(2015, 1, 1, 2, 4)
    assert out[0]["category_name"] == "a  b"
    assert out[0]["ship_days_actual"] == 3 and out[0]["sales"] is None
    assert out[1]["order_date"] is None and out[1]["ship_days_actual"] is None and out[1]["sales"] == 2.5
    assert out[2]["order_date"] is None


def test_weekly_demand_boundaries(spark):
    tx = lines(
        spark,
        {"order_date": dt.datetime(2017, 10, 1, 9, 0), "quantity": 2.0},  # a Sunday
        {"order_date": dt.datetime(2017, 10, 1, 9, 0), "sales": None},
        {"order_date": dt.datetime(2017, 9, 25, 9, 0), "quantity": None, "order_id": 2},
    )
    row = demand.weekly_demand(tx).collect()
    assert len(row) == 1
    assert row[0]["week"] == dt.date(2017, 9, 25)
    assert row[0]["demand_units"] == 2.0 and row[0]["orders"] == 2


@pytest.mark.parametrize("actual, alerts", [(5, 0), (6, 1), (None, 0)])
def test_sla_breach_threshold(spark, actual, alerts):
    tx = lines(spark, {"ship_days_actual": actual, "ship_days_scheduled": 2})
    out = detectors.detect_sla_breaches(tx).collect()
    assert len(out) == alerts
    if alerts:
        assert out[0]["detail"] == "shipped 4d past schedule" and out[0]["key"] == "1"


@pytest.mark.parametrize("total, price, alerts", [(150.0, 100.0, 0), (150.01, 100.0, 1), (500.0, 0.0, 0), (500.0, None, 0)])
def test_cost_spike_threshold(spark, total, price, alerts):
    tx = lines(spark, {"order_item_total": total, "product_price": price, "discount": None})
    assert detectors.detect_cost_spikes(tx).count() == alerts


def test_duplicates_give_k_minus_one_alerts_and_null_ids_share_a_value(spark):
    tx = lines(spark, {"order_item_id": 7}, {"order_item_id": 7}, {"order_item_id": 7},
               {"order_item_id": None}, {"order_item_id": None})
    keys = sorted((r["key"] or "") for r in detectors.detect_duplicates(tx).collect())
    assert keys == ["", "7", "7"]


def test_missing_values_alert(spark):
    tx = lines(spark, {"sales": None}, {"quantity": None}, {})
    assert detectors.detect_missing_values(tx).count() == 2


def _weeks(spark, values, category="A"):
    start = dt.date(2017, 1, 2)
    rows = [(category, start + dt.timedelta(weeks=i), float(v), 100.0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "category_name string, week date, demand_units double, forecast_units double")


def test_demand_shock_example_alerts_only_the_spike(spark):
    wk = _weeks(spark, [100, 104, 98, 101, 97, 103, 180, 99, 102, 96, 105, 100, 98])
    out = detectors.detect_demand_shocks(wk).collect()
    assert [(r["key"], r["detail"]) for r in out] == [("A|2017-02-13", "robust z=+17.8 vs rolling median")]


def test_demand_shock_needs_spread_and_rows(spark):
    assert detectors.detect_demand_shocks(_weeks(spark, [100] * 6 + [500] + [100] * 6)).count() == 0
    assert detectors.detect_demand_shocks(_weeks(spark, [1, 100, 1])).count() == 0


@pytest.mark.parametrize("actual, plan, alerts", [(115.0, 100.0, 0), (116.0, 100.0, 1), (5.0, 0.0, 0)])
def test_forecast_drift_threshold(spark, actual, plan, alerts):
    wk = spark.createDataFrame([("A", dt.date(2017, 1, 2), actual, plan)],
                               "category_name string, week date, demand_units double, forecast_units double")
    out = detectors.detect_forecast_drift(wk).collect()
    assert len(out) == alerts
    if alerts:
        assert out[0]["detail"] == "drift 16%"


def test_week_over_week_change_nulls(spark):
    wk = _weeks(spark, [10, 0, 5, 10])
    got = [r["wow_change"] for r in detectors.week_over_week_change(wk).orderBy("week").collect()]
    assert got == [None, -1.0, None, 1.0]


def test_otif_counts_null_as_late(spark):
    tx = lines(spark, {"ship_days_actual": 1}, {"ship_days_actual": None})
    assert kpis.otif_by_region(tx).first()["otif_pct"] == 50.0


def test_category_otif_rounding_export_vs_view(spark):
    tx = lines(spark, {"ship_days_actual": 1}, {"ship_days_actual": 5}, {"ship_days_actual": 5})
    assert kpis.category_performance_export(tx).first()["otif_pct"] == 33.0
    assert kpis.category_performance(tx).first()["otif_pct"] == 33.3


def test_injection_is_keyed_and_partition_independent(spark):
    tx = lines(spark, *[{"order_id": i // 3} for i in range(3000)])
    a = injection.inject_transaction_faults(tx).orderBy("order_item_id", "copy")
    b = injection.inject_transaction_faults(tx.repartition(7)).orderBy("order_item_id", "copy")
    assert a.collect() == b.collect()
    manifest = injection.injection_manifest(injection.inject_transaction_faults(tx))
    issues = {r["issue"] for r in manifest.collect()}
    assert issues == {"sla_breach", "cost_spike", "duplicate_transactions", "missing_values"}


def test_demand_shocks_pick_exactly_n(spark):
    wk = demand.add_plan_forecast(_weeks(spark, list(range(1, 41))).drop("forecast_units").withColumn("avg_price", F.lit(None).cast("double")))
    shocked = demand.inject_demand_shocks(wk, n=6)
    assert shocked.where("shocked").count() == 6
    assert demand.inject_demand_shocks(wk.limit(3), n=6).where("shocked").count() == 3


def test_alert_ids_unique_and_stable(spark):
    rows = [("missing_values", None, "critical field null", "medium", "Data Engineering")] * 3
    rows += [("sla_breach", "5", "shipped 4d past schedule", "high", "Logistics")]
    alerts = spark.createDataFrame(rows, "issue string, key string, detail string, severity string, route_to string")
    when = dt.datetime(2018, 1, 1)
    first = warehouse.alert_fact(alerts, when)
    second = warehouse.alert_fact(alerts.repartition(3), when)
    ids = [r["alert_id"] for r in first.collect()]
    assert len(ids) == 4 and len(set(ids)) == 4
    assert sorted(ids) == sorted(r["alert_id"] for r in second.collect())


def test_run_history_dedupes_and_finds_failure(spark):
    t = dt.datetime(2018, 1, 1)
    log = spark.createDataFrame(
        [("r1", "ingest", "SUCCESS", 1.0, None, t), ("r1", "ingest", "SUCCESS", 1.0, None, t),
         ("r1", "augment", "FAILED", 2.0, "boom", t + dt.timedelta(seconds=1)),
         ("r2", "ingest", "SUCCESS", 1.0, None, t), ("r2", "anomaly_detection", "SUCCESS", 3.0, None, t)],
        "run_id string, stage string, status string, seconds double, error string, started_at timestamp_ntz")
    got = {r["run_id"]: r for r in runs.run_history(log).collect()}
    assert got["r1"]["stages"] == 2 and got["r1"]["total_seconds"] == 3.0
    assert (got["r1"]["outcome"], got["r1"]["failed_stage"], got["r1"]["error"]) == ("FAILED", "augment", "boom")
    assert got["r2"]["forecast_skipped"] is True and got["r1"]["forecast_skipped"] is False


def test_sla_overview_filters_reach_the_scan(spark, data_root, scratch_dir):
    from ordersight.plans.inputs import standardized_lines

    standardized_lines(spark, f"{data_root}/sf0.001").write.parquet(f"{scratch_dir}/tx")
    tx = spark.read.parquet(f"{scratch_dir}/tx")
    df = kpis.sla_overview(tx, markets=["Europe"], shipping_modes=["First Class"], date_from="2016-01-01", date_to="2016-12-31")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert "EqualTo(market,Europe)" in plan and "EqualTo(shipping_mode,First Class)" in plan
    assert "GreaterThanOrEqual(order_date,2016-01-01T00:00)" in plan and "LessThan(order_date,2017-01-01T00:00)" in plan
    row = df.first()
    brute = tx.where("market = 'Europe' AND shipping_mode = 'First Class' AND year(order_date) = 2016")
    assert row["lines"] == brute.count() > 0
    assert row["late_lines"] == brute.where("ship_days_actual > ship_days_scheduled").count()


def test_expand_counts_spreads_hot_groups(spark):
    from ordersight.functions.columns import expand_counts

    df = spark.createDataFrame([("hot", 25), ("cold", 3)], "k string, n long")
    out = expand_counts(df, "n", first=1, chunk=4, occurrence="i")
    got = sorted((r["k"], r["i"]) for r in out.collect())
    assert got == sorted([("hot", i) for i in range(1, 26)] + [("cold", i) for i in range(1, 4)])
    assert expand_counts(df, "n", first=2, chunk=4).count() == 24 + 2


def test_decimal_staging_dialect(spark):
    from pyspark.sql import types as T

    tx = lines(spark, {"sales": 12.5, "product_price": 9.99})
    typed = warehouse.conform(tx, warehouse.staging_schema(decimal_money=True))
    assert typed.schema["sales"].dataType == T.DecimalType(14, 2)
    assert typed.schema["product_price"].dataType == T.DecimalType(12, 2)
    assert str(typed.first()["sales"]) == "12.50" and str(typed.first()["product_price"]) == "9.99"
    assert warehouse.staging_schema() == warehouse.conform(tx, warehouse.staging_schema()).schema


_ALERT_SCHEMA = "issue string, key string, detail string, severity string, route_to string"


def test_stage_table_round_trips_and_csv_fallback(spark, scratch_dir):
    from ordersight.sources.order_extract import CANONICAL_SCHEMA
    from ordersight.sources.storage import export_bi_tables, read_table_or_csv, store_table

    tx = lines(spark, {"sales": None}, {"order_date": dt.datetime(2016, 2, 29, 23, 59)}, {"category_name": "Café & Co"})
    store_table(tx, f"{scratch_dir}/tx")
    back = read_table_or_csv(spark, f"{scratch_dir}/tx", f"{scratch_dir}/missing", CANONICAL_SCHEMA)
    assert back.schema == tx.schema and sorted(back.collect()) == sorted(tx.collect())
    store_table(tx, f"{scratch_dir}/tx_csv", fmt="csv")
    from_csv = read_table_or_csv(spark, f"{scratch_dir}/absent", f"{scratch_dir}/tx_csv", CANONICAL_SCHEMA)
    assert from_csv.schema == tx.schema and sorted(from_csv.collect()) == sorted(tx.collect())
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store_table(tx, f"{scratch_dir}/tx")
    written = dict(export_bi_tables({"a": tx, "b": None}, f"{scratch_dir}/exports"))
    assert list(written) == ["a"]
    assert spark.read.option("header", True).csv(written["a"]).count() == 3


def test_order_dates_are_cut_at_plain_characters(spark):
    texts = {
        "1/6/2015 9:02": dt.datetime(2015, 1, 6, 9, 2),
        "12/31/2017 23:59": dt.datetime(2017, 12, 31, 23, 59),
        "13/1/2015 9:02": None,
        "2/30/2015 9:02": None,
        "1/6/2015 24:00": None,
        "1/6/2015 9:02:11": None,
        "1/6/15 9:02": None,
        "2015-01-06 09:02": None,
        "": None,
        None: None,
    }
    parsed = standardize(spark.createDataFrame([(t,) for t in texts], "order_date string").repartition(1))
    assert [r.order_date for r in parsed.collect()].count(None) == 8
    assert {r.order_date for r in parsed.collect()} == set(texts.values())
    assert "split(" not in parsed._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rate", [0.0, 2.0**-33, 0.004, 0.5, 1.0 - 2.0**-33, 1.0, 2.0])
def test_draws_below_a_rate_are_told_without_making_numbers(spark, rate):
    keys = spark.range(3000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("key"))
    draws = keys.select(hash_below("a", F.col("key"), rate).alias("hit"), (hash_uniform("a", F.col("key")) < rate).alias("want"))
    assert draws.where(~F.col("hit").eqNullSafe(F.col("want"))).count() == 0
    assert "conv(" not in keys.select(hash_below("a", F.col("key"), rate))._jdf.queryExecution().executedPlan().toString()
