"""Streaming daily on-time delivery with a close rule and a side output for late lines.

A line belongs to its order day when it was extracted before the end of the seventh day after that
day (midnight of day + 8); otherwise it is late. That rule depends only on the line, so the numbers
do not depend on batch sizes. The stream's state holds a few counts per day. A day is closed
once a line was extracted after its last hour, and from then on its counts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.columns import on_time, round_half_even
from ordersight.sources.order_extract import EXTRACTED_LINES_SQL
from ordersight.streaming.common import append_rows, keep_state, order_line_stream, read_rows, read_state

CLOSE_AFTER_DAYS = 8
COUNTS_SCHEMA = "order_day date, in_time boolean, on_time boolean, n long, clock timestamp_ntz"


def _deadline(day: str):
    return F.date_add(day, CLOSE_AFTER_DAYS).cast("timestamp_ntz")


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``order_day`` and ``in_time``: extracted before the day's deadline. Undated lines are late."""
    dated = lines.withColumn("order_day", F.col("order_date").cast("date"))
    in_time = F.col("extracted_at").cast("timestamp_ntz") < _deadline("order_day")
    return dated.withColumn("in_time", F.coalesce(in_time, F.lit(False)))


def day_counts(lines: DataFrame) -> DataFrame:
    """Per order day, in time or late, on time or not: the number of lines and their latest extraction."""
    return lines.groupBy("order_day", "in_time", F.coalesce(on_time(), F.lit(False)).alias("on_time")).agg(
        F.count("*").alias("n"), F.max(F.col("extracted_at").cast("timestamp_ntz")).alias("clock")
    )


def daily_otif(spark: SparkSession, state_dir: str, closed_only: bool = True) -> DataFrame:
    """On-time delivery per order day after the last run, of closed days or of all days so far."""
    state = read_state(spark, state_dir, "day_counts")
    counts = spark.createDataFrame([], COUNTS_SCHEMA) if state is None else state.toDF(*T.StructType.fromDDL(COUNTS_SCHEMA).names)

    def lines(of):
        return F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0))

    days = counts.where(F.col("order_day").isNotNull()).groupBy("order_day").agg(
        lines(F.col("in_time")).alias("lines"),
        lines(F.col("in_time") & F.col("on_time")).alias("on_time_lines"),
        lines(~F.col("in_time")).alias("late_lines"),
    )
    if closed_only:
        now = counts.agg(F.max("clock").alias("now"))
        days = days.join(F.broadcast(now), F.col("now") >= _deadline("order_day"))
    share = F.when(F.col("lines") > 0, F.col("on_time_lines") / F.col("lines") * 100)
    return days.select("order_day", "lines", "on_time_lines", round_half_even(share, 1).alias("otif_pct"), "late_lines")


def late_lines(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """Lines that arrived after their day's deadline or have no order date; ``schema`` names their columns."""
    return read_rows(spark, state_dir, "late_lines", schema)


def stream_daily_otif(
    spark: SparkSession, landing: str, state_dir: str, schema: T.StructType, max_files: int = 200
) -> DataFrame:
    """Count the lines that landed since the last run; returns all days so far, open ones included.

    :func:`daily_otif` gives the closed days alone, and :func:`late_lines` the lines set aside.
    """
    lines = classify(order_line_stream(spark, landing, schema, max_files))
    keep_state(day_counts(lines), state_dir, "day_counts")
    append_rows(lines.where(~F.col("in_time")).drop("in_time"), state_dir, "late_lines")
    return daily_otif(spark, state_dir, closed_only=False)


# Expected result, open days included, over the landed lines ``order_lines``.
STREAM_DAILY_OTIF_SQL = f"""
WITH t AS (
  SELECT CAST(order_date AS DATE) AS order_day,
         coalesce(extracted_at < CAST(order_date AS DATE) + INTERVAL {CLOSE_AFTER_DAYS} DAY, false) AS in_time,
         coalesce(ship_days_actual <= ship_days_scheduled, false) AS on_time
  FROM ({EXTRACTED_LINES_SQL})
), d AS (
  SELECT order_day, count_if(in_time) AS lines, count_if(in_time AND on_time) AS on_time_lines, count_if(NOT in_time) AS late_lines
  FROM t WHERE order_day IS NOT NULL GROUP BY 1
)
SELECT order_day, lines, on_time_lines,
       CASE WHEN lines > 0 THEN round_even(on_time_lines / lines * 1000, 0) / 10 END AS otif_pct, late_lines
FROM d
"""
