"""Extract freshness and corrections: how late lines arrive and what re-extracts change.

Both reports read the landed extract with its bookkeeping columns (``extracted_at``,
``extract_file``). They are single aggregations (per file, or per line id and then per status
pair), so they scale with the extract like the marts do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.columns import round_half_even

LATE_AFTER_DAYS = 7


def _latency_days() -> Column:
    micros = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("extracted_at").cast("timestamp_ntz"))
    return micros / 86_400_000_000.0


def extract_latency(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per extract file: lines, dated lines, lines extracted more than ``late_after_days`` after the
    order, their share (%), and the mean and largest latency in days (2 decimals, half even)."""
    latency = F.when(F.col("order_date").isNotNull(), _latency_days())
    return (
        lines.groupBy("extract_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(latency).alias("dated_lines"),
            F.count_if(latency > late_after_days).alias("late_lines"),
            F.avg(latency).alias("_mean"),
            F.max(latency).alias("_max"),
        )
        .select(
            "extract_file",
            "lines",
            "dated_lines",
            "late_lines",
            round_half_even(F.when(F.col("dated_lines") > 0, F.col("late_lines") / F.col("dated_lines") * 100), 2).alias(
                "late_pct"
            ),
            round_half_even(F.col("_mean"), 2).alias("mean_latency_days"),
            round_half_even(F.col("_max"), 2).alias("max_latency_days"),
        )
        .orderBy("extract_file")
    )


def reextract_status_changes(lines: DataFrame) -> DataFrame:
    """For line ids extracted at more than one time: first and latest ``order_status`` pairs.

    One row per (first_status, latest_status) with the number of lines and the mean extra days of
    shipping the correction added. Versions are ordered by extraction time (ties by file name and a
    row hash), with one partial aggregation per id, so no id's versions are ever gathered.
    """
    order = F.struct(
        F.col("extracted_at"), F.col("extract_file"), F.xxhash64("order_status", "ship_days_actual")
    )
    version = F.struct(F.col("order_status"), F.col("ship_days_actual"))
    per_line = (
        lines.where(F.col("order_item_id").isNotNull())
        .groupBy("order_item_id")
        .agg(
            F.count_distinct("extracted_at").alias("_versions"),
            F.min_by(version, order).alias("_first"),
            F.max_by(version, order).alias("_last"),
        )
        .where(F.col("_versions") > 1)
    )
    return (
        per_line.groupBy(F.col("_first.order_status").alias("first_status"), F.col("_last.order_status").alias("latest_status"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            round_half_even(F.avg(F.col("_last.ship_days_actual") - F.col("_first.ship_days_actual")), 2).alias(
                "mean_added_ship_days"
            ),
        )
        .orderBy(F.desc("lines"), "first_status", "latest_status")
    )


EXTRACT_LATENCY_SQL = """
SELECT extract_file, count(*) AS lines, count(lat) AS dated_lines, coalesce(count_if(lat > 7), 0) AS late_lines,
       round_even(CASE WHEN count(lat) > 0 THEN count_if(lat > 7) / count(lat) * 100 END * 100, 0) / 100 AS late_pct,
       round_even(avg(lat) * 100, 0) / 100 AS mean_latency_days,
       round_even(max(lat) * 100, 0) / 100 AS max_latency_days
FROM (SELECT *, datediff('microsecond', order_date, extracted_at) / 86400000000.0 AS lat FROM tx) GROUP BY 1
"""
