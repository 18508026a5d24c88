"""Streaming SLA-breach alerts: one alert per order line, from its first late version."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.columns import ship_delay
from ordersight.sources.order_extract import EXTRACTED_LINES_SQL
from ordersight.streaming.common import append_rows, order_line_stream, read_rows

ALERT_SCHEMA = "issue string, key string, detail string, severity string, route_to string, first_seen timestamp_ntz"
BREACH_DAYS = 4


def first_breaches(lines: DataFrame, days: int = BREACH_DAYS) -> DataFrame:
    """The first version of each streamed order line that shipped ``days`` or more past schedule.

    The stream's state holds the ids that were reported, so later versions are silent. Only late
    lines reach it. Within a micro-batch the earliest extraction counts.
    """

    def report_once(key, versions, reported):
        earliest = [v.sort_values(["first_seen", "delay"]).head(1) for v in versions]
        if not reported.exists:
            reported.update((True,))
            yield pd.concat(earliest).sort_values(["first_seen", "delay"]).head(1)

    delay = ship_delay()
    late = lines.where(F.col("order_item_id").isNotNull() & (delay >= days)).select(
        "order_item_id", delay.cast("long").alias("delay"), F.col("extracted_at").cast("timestamp_ntz").alias("first_seen")
    )
    return late.groupBy("order_item_id").applyInPandasWithState(
        report_once, late.schema, "reported boolean", "append", "NoTimeout"
    )


def stream_sla_alerts(
    spark: SparkSession, landing: str, state_dir: str, schema: T.StructType, max_files: int = 200
) -> DataFrame:
    """Raise each line's SLA-breach alert once, as soon as a version of it is four or more days late.

    Appends to the alerts table and returns it. Extract files should arrive in extraction order.
    """
    alerts = first_breaches(order_line_stream(spark, landing, schema, max_files)).select(
        F.lit("sla_breach").alias("issue"),
        F.col("order_item_id").cast("string").alias("key"),
        F.concat(F.lit("shipped "), F.col("delay").cast("string"), F.lit("d past schedule")).alias("detail"),
        F.lit("high").alias("severity"),
        F.lit("Logistics").alias("route_to"),
        "first_seen",
    )
    append_rows(alerts, state_dir, "alerts")
    return read_rows(spark, state_dir, "alerts", ALERT_SCHEMA)


# Expected alerts over the landed lines ``order_lines``.
STREAM_SLA_ALERTS_SQL = f"""
SELECT 'sla_breach' AS issue, CAST(order_item_id AS VARCHAR) AS key, 'shipped ' || delay || 'd past schedule' AS detail,
       'high' AS severity, 'Logistics' AS route_to, extracted_at AS first_seen
FROM (SELECT *, ship_days_actual - ship_days_scheduled AS delay FROM ({EXTRACTED_LINES_SQL}))
WHERE order_item_id IS NOT NULL AND delay >= {BREACH_DAYS}
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY extracted_at, delay) = 1
"""
