"""Refresh-run log analytics: run history and per-stage reliability.

A log line written twice counts once: lines are deduplicated on (run_id, stage). The log is
pre-partitioned by run_id once, so de-duplication and the per-run roll-up share that partitioning
and need a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.columns import exact_mean, exact_sum, month_start, round_half_even

# Stages of a refresh, in run order.
STAGES = [
    "ingest",
    "augment",
    "quality_gates",
    "forecast",
    "anomaly_detection",
    "bi_export",
    "insight_generation",
    "warehouse_load",
    "governance_access_audit",
]
_AFTER_FORECAST = STAGES[STAGES.index("forecast") + 1 :]


def distinct_stage_lines(log: DataFrame) -> DataFrame:
    """One line per (run_id, stage)."""
    return (
        log.repartition("run_id")
        .groupBy("run_id", "stage")
        .agg(
            F.first("status").alias("status"),
            F.first("seconds").alias("seconds"),
            F.first("error").alias("error"),
            F.first("started_at").alias("started_at"),
        )
    )


def run_history(log: DataFrame) -> DataFrame:
    """Per run: start, stages run, total seconds, outcome, first failed stage and its error."""
    lines = distinct_stage_lines(log)
    failed = F.col("status") == "FAILED"
    failure = F.struct(F.col("started_at"), F.col("stage"), F.col("error"))
    last_failure = F.max(F.when(failed, failure))
    return (
        lines.groupBy("run_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.count(F.lit(1)).alias("stages"),
            round_half_even(F.sum("seconds"), 1).alias("total_seconds"),
            F.when(F.max(failed.cast("int")) == 1, F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("outcome"),
            last_failure["stage"].alias("failed_stage"),
            last_failure["error"].alias("error"),
            (
                (F.count_if(F.col("stage") == "forecast") == 0)
                & (F.count_if(F.col("stage").isin(_AFTER_FORECAST)) > 0)
            ).alias("forecast_skipped"),
        )
        .orderBy("started_at", "run_id")
    )


def stage_reliability(log: DataFrame) -> DataFrame:
    """Per stage: runs, failures, failure %, mean, median and 95th-percentile seconds."""
    lines = distinct_stage_lines(log)
    return (
        lines.groupBy("stage")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == "FAILED").alias("failures"),
            exact_mean(F.col("seconds")).alias("_mean"),
            F.percentile("seconds", F.array(F.lit(0.5), F.lit(0.95))).alias("_p"),
        )
        .select(
            "stage",
            "runs",
            "failures",
            round_half_even(F.col("failures") / F.col("runs") * 100, 2).alias("failure_pct"),
            round_half_even(F.col("_mean"), 2).alias("mean_seconds"),
            F.col("_p")[0].alias("p50_seconds"),
            F.col("_p")[1].alias("p95_seconds"),
        )
        .orderBy("stage")
    )


def stage_reliability_trend(log: DataFrame) -> DataFrame:
    """Per stage and month of the stage start: runs, failures, failure % and 95th-percentile seconds."""
    lines = distinct_stage_lines(log).withColumn("month", F.trunc(F.col("started_at").cast("date"), "month"))
    return (
        lines.groupBy("stage", "month")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == "FAILED").alias("failures"),
            F.percentile("seconds", 0.95).alias("p95_seconds"),
        )
        .withColumn("failure_pct", round_half_even(F.col("failures") / F.col("runs") * 100, 2))
        .select("stage", "month", "runs", "failures", "failure_pct", "p95_seconds")
        .orderBy("stage", "month")
    )


STAGE_RELIABILITY_TREND_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, stage) * FROM refresh_runs)
SELECT stage, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS runs,
       count_if(status = 'FAILED') AS failures,
       round_even(count_if(status = 'FAILED') / count(*) * 100 * 100, 0) / 100 AS failure_pct,
       quantile_cont(seconds, 0.95) AS p95_seconds
FROM l GROUP BY 1, 2
"""


RUN_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, stage) * FROM refresh_runs)
SELECT run_id, min(started_at) AS started_at, count(*) AS stages,
       round_even(sum(seconds) * 10, 0) / 10 AS total_seconds,
       CASE WHEN count_if(status = 'FAILED') > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS outcome,
       arg_max(stage, started_at) FILTER (WHERE status = 'FAILED') AS failed_stage,
       arg_max(error, started_at) FILTER (WHERE status = 'FAILED') AS error,
       count_if(stage = 'forecast') = 0 AND count_if(stage IN ('anomaly_detection', 'bi_export',
         'insight_generation', 'warehouse_load', 'governance_access_audit')) > 0 AS forecast_skipped
FROM l GROUP BY run_id
"""

STAGE_RELIABILITY_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, stage) * FROM refresh_runs)
SELECT stage, count(*) AS runs, count_if(status = 'FAILED') AS failures,
       round_even(count_if(status = 'FAILED') / count(*) * 100 * 100, 0) / 100 AS failure_pct,
       round_even((CAST(sum(CAST(seconds AS DECIMAL(38,12))) AS DOUBLE) / count(seconds)) * 100, 0) / 100 AS mean_seconds,
       quantile_cont(seconds, 0.5) AS p50_seconds, quantile_cont(seconds, 0.95) AS p95_seconds
FROM l GROUP BY stage
"""


def stage_throughput(log: DataFrame, inputs: DataFrame) -> DataFrame:
    """Lines per second of each stage and month, over successful stage runs whose input size is known.

    Copied lines of either log count once.
    """
    sizes = inputs.groupBy("run_id").agg(F.max("input_lines").alias("input_lines"))
    measured = (F.col("status") == "SUCCESS") & F.col("input_lines").isNotNull()
    seconds = F.coalesce(exact_sum(F.when(measured, F.col("seconds"))), F.lit(0.0))
    lines = F.coalesce(F.sum(F.when(measured, F.col("input_lines"))), F.lit(0))
    return (
        distinct_stage_lines(log)
        .join(sizes, "run_id", "left")
        .groupBy("stage", month_start("started_at").alias("month"))
        .agg(F.count("*").alias("runs"), F.count_if(measured).alias("measured_runs"), lines.alias("lines"), seconds.alias("seconds"))
        .withColumn("lines_per_second", F.try_divide("lines", "seconds"))
    )


STAGE_THROUGHPUT_SQL = """
WITH s AS (SELECT DISTINCT run_id, stage, status, seconds, started_at FROM refresh_runs),
i AS (SELECT DISTINCT run_id, input_lines FROM refresh_inputs),
m AS (SELECT s.*, input_lines, status = 'SUCCESS' AND input_lines IS NOT NULL AS ok FROM s LEFT JOIN i USING (run_id))
SELECT stage, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS runs, count_if(ok) AS measured_runs,
       coalesce(sum(input_lines) FILTER (ok), 0) AS lines, coalesce(sum(seconds) FILTER (ok), 0) AS seconds,
       sum(input_lines) FILTER (ok) / nullif(sum(seconds) FILTER (ok), 0) AS lines_per_second
FROM m GROUP BY ALL
"""
