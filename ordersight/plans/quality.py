"""Quality-gate jobs: one report over the whole extract, and a matrix across extract files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators import quality
from ordersight.plans.inputs import standardized_lines
from ordersight.sources.order_extract import CANONICAL_COLUMNS, EXTRACT_COLUMNS
from ordersight.sources.storage import append_log, output_path, replace_table

QUALITY_LOG = "quality_audit_log"


def _now() -> dt.datetime:
    return dt.datetime.now().replace(tzinfo=None)


def _this_run(spark: SparkSession, log_path: str, run_ts: dt.datetime) -> DataFrame:
    return spark.read.parquet(log_path).where(F.col("run_ts") == F.lit(run_ts).cast("timestamp_ntz"))


def run_quality_gates(
    spark: SparkSession,
    tx: DataFrame,
    source: str,
    log_path: str,
    run_ts: dt.datetime | None = None,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Run the eight gates over ``tx``, append the report to the audit log and return it."""
    run_ts = run_ts or _now()
    append_log(quality.quality_report(tx, source, run_ts, as_of), log_path)
    return _this_run(spark, log_path, run_ts).where(F.col("source") == source)


def quality_gate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report over the standardized extract of ``data_dir``, appended to the audit log."""
    tx = standardized_lines(spark, data_dir)
    report = run_quality_gates(spark, tx, "order_lines", output_path(spark, QUALITY_LOG))
    return report.select(*quality.REPORT_COLUMNS)


def run_quality_matrix(
    spark: SparkSession, tx: DataFrame, log_path: str, as_of: dt.datetime, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Gates per extract file, each file's rows appended to the audit log, then the matrix."""
    run_ts = run_ts or _now()
    append_log(quality.batch_quality_reports(tx, "extract_file", run_ts, as_of), log_path)
    return quality.quality_matrix(_this_run(spark, log_path, run_ts))


def publish_passing_extracts(spark: SparkSession, data_dir: str, max_failure_rate: float = 0.02) -> DataFrame:
    """Publish the extract files that pass the quality gates and hold back the others.

    Every file is judged by itself, as of its own latest extraction, and its report is appended to the
    quality log. The lines of published files replace the catalog table ``transactions``; those of
    held files replace ``held_lines``, where they carry their file and its broken checks. Returns the
    decision on every file.
    """
    lines = standardized_lines(spark, data_dir, with_extract=True)
    judged_at = lines.groupBy("extract_file").agg(F.max("extracted_at").cast("timestamp_ntz").alias("as_of"))
    run_ts, log_path = _now(), output_path(spark, QUALITY_LOG)
    counts = quality.gate_counts(lines.join(judged_at, "extract_file"), F.col("as_of"), batch="extract_file")
    append_log(quality.report_rows(counts, run_ts, "extract_file"), log_path)
    decisions = replace_table(
        spark, quality.extract_decisions(_this_run(spark, log_path, run_ts), max_failure_rate), "extract_decisions", data_dir
    )
    judged = lines.join(decisions.select("extract_file", "broken_checks", "decision"), "extract_file")
    held = judged.where("decision = 'held'").select(*CANONICAL_COLUMNS, *EXTRACT_COLUMNS, "broken_checks")
    replace_table(spark, judged.where("decision = 'published'").select(*CANONICAL_COLUMNS), "transactions", data_dir)
    replace_table(spark, held, "held_lines", data_dir)
    return decisions


def _as_of_end_of_extract(tx: DataFrame) -> dt.datetime:
    last = tx.agg(F.max("extracted_at")).first()[0]
    return (last or dt.datetime(1970, 1, 1)).replace(hour=23, minute=59, second=59, microsecond=999999)


def quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate failure rates per extraction month, judged as of the end of the last extraction day."""
    tx = standardized_lines(spark, data_dir, with_extract=True)
    return quality.quality_drift(tx, _as_of_end_of_extract(tx))


def quality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality matrix across the extract files of ``data_dir``.

    ``as_of`` is the end of the last extraction day in the data, so timeliness is judged as of the
    moment the extract was complete.
    """
    tx = standardized_lines(spark, data_dir, with_extract=True)
    return run_quality_matrix(spark, tx, output_path(spark, QUALITY_LOG), _as_of_end_of_extract(tx))
