"""Publishing: extract files that pass their gates, warehouse names, tier backtests."""

import datetime as dt

from pyspark.sql import functions as F

from ordersight.plans import forecasting, quality, reports, warehouse
from ordersight.sources.storage import database_of, replace_table
from tests.helpers import lines


def _extract(spark, folder, batches):
    """A data folder whose order lines are made-up files of given rows."""
    rows = [row for batch in batches.values() for row in batch]
    files = [name for name, batch in batches.items() for _ in batch]
    df = lines(spark, *[{**row, "benefit_per_order": float(i)} for i, row in enumerate(rows)])
    name = F.element_at(F.array(*map(F.lit, files)), (F.col("benefit_per_order") + 1).cast("int"))
    text = lambda c: F.date_format(c, "M/d/yyyy H:mm")
    df = df.withColumns({"extract_file": name, "extracted_at": F.lit(dt.datetime(2018, 1, 1)), "order_date": text("order_date"), "shipping_date": text("shipping_date")})
    df.write.parquet(f"{folder}/order_lines.parquet")


def test_every_line_is_published_or_held(spark, scratch_dir):
    good = [{"order_item_id": i} for i in range(50)]
    one_bad = [{"order_item_id": 100 + i, "quantity": 0.0 if i == 7 else 1.0} for i in range(50)]
    two_bad = [{"order_item_id": 200 + i, "sales": -5.0 if i < 2 else 100.0} for i in range(99)]
    repeated = [{"order_item_id": 5}, {"order_item_id": 5}]
    _extract(spark, scratch_dir, {"a": good, "b": one_bad, "c": two_bad, "d": repeated})
    got = {r.extract_file: (r.lines, r.broken_checks, r.decision) for r in quality.publish_passing_extracts(spark, scratch_dir).collect()}
    assert got["a"] == (50, [], "published") and got["b"] == (50, [], "published")
    assert got["c"] == (99, ["negative_sales", "sales_price_qty_mismatch"], "held") or got["c"] == (99, ["negative_sales"], "held")
    assert got["d"] == (2, ["duplicate_order_items"], "held")
    database = database_of(scratch_dir)
    assert spark.table(f"{database}.transactions").count() == 100
    held = spark.table(f"{database}.held_lines").groupBy("extract_file").count().collect()
    assert {r.extract_file: r["count"] for r in held} == {"c": 99, "d": 2}


def test_warehouse_names_are_read_in_a_new_session(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for _ in range(2):  # loading again changes nothing
        report = {r["name"]: (r.kind, r.status, r.rows) for r in warehouse.verify_warehouse(spark, data_dir, fail_job=True).collect()}
        assert len(report) == 14 and {status for _, status, _ in report.values()} == {"OK"}
        assert report["vw_otif_by_region"] == ("view", "OK", reports.otif_by_region(spark, data_dir).count())
        assert report["dim_date"] == ("table", "OK", 1461)
    found = warehouse.verify_names(spark, database_of(data_dir), ["dim_date", "never_loaded"], []).collect()
    assert [(r["name"], r.status, r.rows) for r in found] == [("dim_date", "OK", 1461), ("never_loaded", "FAIL", None)]


def test_a_partitioned_table_is_replaced_without_a_gap(spark, scratch_dir):
    first, second = (spark.createDataFrame([(i, i % 2)], "a int, part int") for i in (1, 2))
    reader = replace_table(spark, first, "parted", scratch_dir, ["part"])
    name = f"{database_of(scratch_dir)}.parted"
    assert spark.catalog.getTable(name).tableType == "VIEW"
    assert [tuple(r) for r in replace_table(spark, second, "parted", scratch_dir, ["part"]).collect()] == [(2, 0)]
    assert [tuple(r) for r in spark.newSession().table(name).collect()] == [(2, 0)]
    assert [tuple(r) for r in reader.collect()] == [(1, 1)]


def test_each_category_has_one_best_tier(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = forecasting.forecast_tier_comparison(spark, data_dir).collect()
    by_category = {}
    for r in rows:
        by_category.setdefault(r.category_name, {})[r.tier] = r
    naive = {r.category_name: (r.MAPE_pct, r.WMAPE_pct, r.bias_pct) for r in forecasting.forecast_accuracy(spark, data_dir).collect()}
    assert naive and naive.keys() == by_category.keys()
    for category, tiers in by_category.items():
        simple = tiers["seasonal_naive"]
        assert (simple.MAPE_pct, simple.WMAPE_pct, simple.bias_pct) == naive[category] and simple.own_folds == 3
        assert [r.best for r in tiers.values()].count(True) == 1
        assert min(r.WMAPE_pct for r in tiers.values()) == next(r.WMAPE_pct for r in tiers.values() if r.best)
        for r in tiers.values():
            assert r.own_folds or (r.MAPE_pct, r.WMAPE_pct, r.bias_pct) == naive[category]
