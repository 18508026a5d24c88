"""Governance jobs: the access audit over all read requests, and access by role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators import governance, runs
from ordersight.plans.inputs import read_table
from ordersight.sources.storage import append_log, output_path

ACCESS_LOG = "access_audit_log"


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return governance.audit_access(
        read_table(spark, data_dir, "access_requests"),
        read_table(spark, data_dir, "role_grants"),
        read_table(spark, data_dir, "dataset_labels"),
    )


def governed_access_audit(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Decide every request of ``data_dir``, append all decisions to the access log, return them."""
    decided = decisions(spark, data_dir)
    append_log(decided, log_path or output_path(spark, ACCESS_LOG))
    return decided.select(*governance.AUDIT_COLUMNS)


def access_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return governance.access_by_role(decisions(spark, data_dir))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_history(read_table(spark, data_dir, "refresh_runs"))


def stage_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.stage_reliability(read_table(spark, data_dir, "refresh_runs"))


def stage_reliability_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.stage_reliability_trend(read_table(spark, data_dir, "refresh_runs"))


def stage_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per second of every refresh stage by month."""
    return runs.stage_throughput(read_table(spark, data_dir, "refresh_runs"), read_table(spark, data_dir, "refresh_inputs"))


def grant_usage_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of every role grant, to withdraw those that nobody needs."""
    return governance.grant_usage_review(read_table(spark, data_dir, "access_requests"), read_table(spark, data_dir, "role_grants"))


GOVERNED_ACCESS_AUDIT_SQL = """
SELECT r.request_id, CAST(r.requested_at AS TIMESTAMP) AS "timestamp", r.user_name AS "user", r.role, r.dataset,
       coalesce(l.confidentiality, 'internal') AS confidentiality,
       CASE WHEN ok THEN 'APPROVED' ELSE 'DENIED' END AS status,
       CASE WHEN ok THEN NULL ELSE 'insufficient role grants' END AS reason
FROM (SELECT *, coalesce(dataset IS NOT NULL AND EXISTS (SELECT 1 FROM role_grants g WHERE g.role = a.role
        AND (g.dataset = a.dataset OR g.dataset = '*')), false) AS ok FROM access_requests a) r
LEFT JOIN dataset_labels l ON l.dataset = r.dataset
"""

ACCESS_BY_ROLE_SQL = f"""
SELECT role, count(*) AS requests, count_if(status = 'APPROVED') AS approved, count_if(status = 'DENIED') AS denied,
       round(count_if(status = 'DENIED') / count(*) * 100 * 10) / 10 AS denied_pct
FROM ({GOVERNED_ACCESS_AUDIT_SQL}) GROUP BY role
"""

RUN_HISTORY_SQL = runs.RUN_HISTORY_SQL
STAGE_RELIABILITY_SQL = runs.STAGE_RELIABILITY_SQL
STAGE_RELIABILITY_TREND_SQL = runs.STAGE_RELIABILITY_TREND_SQL
STAGE_THROUGHPUT_SQL = runs.STAGE_THROUGHPUT_SQL
GRANT_USAGE_REVIEW_SQL = governance.GRANT_USAGE_REVIEW_SQL
