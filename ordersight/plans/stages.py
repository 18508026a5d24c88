"""The refresh stages as Spark jobs, and the full refresh that runs them in order.

Every stage reads its inputs from the tables the previous stage wrote and writes its own outputs
under one refresh folder. Writing and re-reading stage tables cuts the lineage between stages, so
a lost executor only recomputes work inside the current stage, and no stage recomputes another.

    ingest -> augment -> quality_gates -> forecast -> anomaly_detection -> bi_export
           -> insight_generation -> warehouse_load -> governance_access_audit
"""

from __future__ import annotations

import contextlib
import dataclasses
import datetime as dt
import hashlib
import logging
import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.operators import (
    demand,
    detectors,
    forecast,
    governance,
    iforest,
    injection,
    insights,
    kpis,
    quality,
    scoring,
    warehouse,
)
from ordersight.plans.inputs import read_table, table_path
from ordersight.sources import order_extract
from ordersight.sources.storage import (
    append_log,
    database_of,
    export_bi_tables,
    new_token,
    newest_run,
    output_path,
    path_exists,
    publish_table,
    read_stage_table,
    run_concurrently,
    store_table,
)

log = logging.getLogger(__name__)

@dataclasses.dataclass
class Refresh:
    """Where one refresh reads its inputs and writes its outputs, and its parameters."""

    data_dir: str
    root: str
    seed: int = 42
    tier: str = forecast.HOLT_WINTERS
    run_ts: dt.datetime = dataclasses.field(default_factory=lambda: dt.datetime.now().replace(tzinfo=None))
    database: str = "ordersight"
    decimal_money: bool = False
    run_token: str = dataclasses.field(default_factory=new_token)

    def path(self, name: str) -> str:
        """This run's folder of stage table ``name`` (each run writes its own)."""
        return f"{self.root}/{name}/run={self.run_token}"

    def log(self, name: str) -> str:
        """An append-only log shared by all runs."""
        return f"{self.root}/{name}"


def refresh_for(spark: SparkSession, data_dir: str, **kwargs) -> Refresh:
    """A refresh of ``data_dir`` writing under the session's output root, one folder per input."""
    absolute = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    slug = os.path.basename(data_dir.rstrip("/")) + "-" + hashlib.sha1(absolute.encode()).hexdigest()[:8]
    return Refresh(data_dir=data_dir, root=output_path(spark, "refresh", slug), **kwargs)


def _read(spark: SparkSession, r: Refresh, name: str) -> DataFrame:
    return read_stage_table(spark, r.path(name))


def _read_if_made(spark: SparkSession, r: Refresh, name: str) -> DataFrame | None:
    """A table of a stage that a run may leave out: this run's, else the latest earlier one."""
    path = r.path(name) if path_exists(spark, r.path(name)) else newest_run(spark, f"{r.root}/{name}")
    return read_stage_table(spark, path) if path else None


# ---------------------------------------------------------------------------------------- stages


def ingest(spark: SparkSession, r: Refresh) -> DataFrame:
    """Standardize the raw extract into this run's transactions table; keeps and returns the load profile."""
    raw = spark.read.parquet(table_path(r.data_dir, "order_lines"))
    mapped, missing = order_extract.map_columns(raw)
    if missing:
        log.warning("extract is missing mapped columns: %s", missing)
    store_table(order_extract.coerce_types(mapped), r.path("transactions"))
    store_table(order_extract.ingest_profile(_read(spark, r, "transactions")), r.path("load_profile"))
    return _read(spark, r, "load_profile")


def augment(spark: SparkSession, r: Refresh) -> DataFrame:
    """Inject labelled faults, build planned weekly demand, and write the fault manifest."""
    tx = _read(spark, r, "transactions")
    run_concurrently(
        lambda: store_table(injection.inject_transaction_faults(tx, seed=r.seed), r.path("transactions_faulted")),
        lambda: store_table(demand.planned_weekly_demand(tx, seed=r.seed), r.path("weekly_demand")),
    )
    manifest = injection.injection_manifest(_read(spark, r, "transactions_faulted"), _read(spark, r, "weekly_demand"))
    store_table(manifest, r.path("injection_manifest"))
    return _read(spark, r, "injection_manifest").groupBy("issue").count()


def quality_gates(spark: SparkSession, r: Refresh) -> DataFrame:
    """Run the gates over the transactions and append the report to the quality audit log."""
    report = quality.quality_report(_read(spark, r, "transactions"), "transactions", r.run_ts)
    append_log(report, r.log("quality_audit_log"))
    logged = read_stage_table(spark, r.log("quality_audit_log"))
    return logged.where(F.col("run_ts") == F.lit(r.run_ts).cast("timestamp_ntz"))


def forecast_stage(spark: SparkSession, r: Refresh) -> DataFrame:
    """Regularize weekly demand, backtest the chosen tier, write backtest rows and accuracy."""
    series = forecast.regularize_weekly(_read(spark, r, "weekly_demand"))
    bt = forecast.walk_forward_backtest(series, r.tier)
    store_table(bt, r.path("forecast_backtest"))
    bt = _read(spark, r, "forecast_backtest")
    store_table(forecast.forecast_accuracy(bt, model=r.tier), r.path("forecast_accuracy"))
    return _read(spark, r, "forecast_accuracy")


def anomaly_detection(spark: SparkSession, r: Refresh) -> DataFrame:
    """Seven detectors over faulted lines and weekly demand, routed, then scored against the manifest."""
    faulted = _read(spark, r, "transactions_faulted")
    wk = _read(spark, r, "weekly_demand")
    run_concurrently(
        lambda: store_table(detectors.detect_transactions(faulted), r.path("rule_alerts")),
        lambda: store_table(detectors.detect_demand(wk), r.path("demand_alerts")),
        lambda: store_table(iforest.detect_multivariate_outliers(faulted, seed=r.seed), r.path("outlier_candidates")),
    )
    rules = _read(spark, r, "rule_alerts")
    outliers = iforest.exclude_alerted(_read(spark, r, "outlier_candidates"), rules)
    alerts = detectors.route(rules.unionByName(_read(spark, r, "demand_alerts")).unionByName(outliers))
    # the stored table needs no order; presentation sorts when it reads
    store_table(alerts, r.path("anomaly_alerts"))
    alerts = _read(spark, r, "anomaly_alerts")
    card = scoring.detection_scorecard(alerts, _read(spark, r, "injection_manifest"))
    store_table(card, r.path("detection_scorecard"))
    return _read(spark, r, "detection_scorecard")


def _exports(spark: SparkSession, r: Refresh) -> dict[str, DataFrame | None]:
    """The dashboard tables by name; those of a forecast that was not made are None."""
    tx = _read(spark, r, "transactions")
    wk = _read(spark, r, "weekly_demand")
    backtest = _read_if_made(spark, r, "forecast_backtest")
    return {
        "monthly_otif": kpis.monthly_otif_export(tx),
        "category_performance": kpis.category_performance_export(tx),
        "kpi_summary": kpis.kpi_summary(tx, wk),
        "forecast_results": backtest and backtest.select("week", "actual", "predicted", "category_name"),
        "forecast_accuracy": _read_if_made(spark, r, "forecast_accuracy"),
        "anomaly_alerts": _read(spark, r, "anomaly_alerts"),
        "detection_scorecard": _read(spark, r, "detection_scorecard"),
    }


def bi_export(spark: SparkSession, r: Refresh) -> DataFrame:
    """Write the dashboard tables as header CSV folders; returns (export, path)."""
    written = export_bi_tables(_exports(spark, r), r.path("exports"))
    return spark.createDataFrame(written, "export string, path string")


def insight_generation(spark: SparkSession, r: Refresh) -> DataFrame:
    """Action items and the executive summary from alerts, KPIs and accuracy."""
    alerts = _read(spark, r, "anomaly_alerts")
    tx = _read(spark, r, "transactions")
    summary = insights.executive_summary(
        kpis.kpi_summary(tx, _read(spark, r, "weekly_demand")),
        kpis.monthly_otif_export(tx),
        alerts,
        _read_if_made(spark, r, "forecast_accuracy"),
    )
    run_concurrently(
        lambda: store_table(insights.action_items(alerts), r.path("action_items")),
        lambda: store_table(summary.coalesce(1), r.path("executive_summary")),
    )
    return _read(spark, r, "executive_summary").orderBy("position")


# Tables checked after a warehouse load, and view probes (name -> LIMIT or None).
WAREHOUSE_TABLES = ["stg_order_items", "fact_order_items", "dim_category", "dim_date", "weekly_demand", "alerts"]
WAREHOUSE_PROBES = {
    "v_executive_kpi_scorecard": None,
    "v_otif_by_region": 5,
    "v_plan_accuracy_by_month": 5,
    "v_alert_summary": 5,
}


def warehouse_load(spark: SparkSession, r: Refresh) -> DataFrame:
    """Typed staging, weekly demand and alert tables; fact and dimensions; views; verification."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {r.database}")
    named = lambda table: f"{r.database}.{table}"
    staging = warehouse.load_typed_table(
        spark, _read(spark, r, "transactions"), named("stg_order_items"), r.path("warehouse/stg_order_items"),
        warehouse.staging_schema(r.decimal_money),
    )
    fact = warehouse.promote_order_items(staging).withColumn("order_month", F.trunc("order_dt", "month"))
    warehouse.load_typed_table(
        spark, fact, named("fact_order_items"), r.path("warehouse/fact_order_items"),
        partition_by=["order_month"], sort_within=["category_name", "market"],
    )
    fact = spark.table(named("fact_order_items"))
    warehouse.load_typed_table(spark, warehouse.dim_category(fact), named("dim_category"), r.path("warehouse/dim_category"))
    bounds = fact.agg(F.min("order_dt"), F.max("order_dt")).first()
    start = bounds[0] or dt.date(2015, 1, 1)
    end = bounds[1] or start
    warehouse.load_typed_table(
        spark, warehouse.dim_date(spark, start.replace(month=1, day=1), end.replace(month=12, day=31)),
        named("dim_date"), r.path("warehouse/dim_date"),
    )
    warehouse.load_typed_table(
        spark, _read(spark, r, "weekly_demand"), named("weekly_demand"), r.path("warehouse/weekly_demand"),
        warehouse.WEEKLY_DEMAND_SCHEMA,
    )
    warehouse.load_typed_table(
        spark, _read(spark, r, "anomaly_alerts"), named("alerts"), r.path("warehouse/alerts"), warehouse.ALERTS_SCHEMA
    )
    warehouse.load_typed_table(
        spark, warehouse.alert_fact(spark.table(named("alerts")), r.run_ts), named("fact_alerts"), r.path("warehouse/fact_alerts")
    )
    warehouse.publish_views(spark, r.database, r.path("warehouse/views"))
    return warehouse.verify_warehouse(spark, r.database, WAREHOUSE_TABLES, WAREHOUSE_PROBES)


def governance_access_audit(spark: SparkSession, r: Refresh) -> DataFrame:
    """Decide every read request and append the decisions to the access audit log."""
    decided = governance.audit_access(
        read_table(spark, r.data_dir, "access_requests"),
        read_table(spark, r.data_dir, "role_grants"),
        read_table(spark, r.data_dir, "dataset_labels"),
    ).withColumn("run_ts", F.lit(r.run_ts).cast("timestamp_ntz"))
    append_log(decided, r.log("access_audit_log"))
    audit = read_stage_table(spark, r.log("access_audit_log"))
    audit = audit.where(F.col("run_ts") == F.lit(r.run_ts).cast("timestamp_ntz"))
    return governance.access_by_role(audit)


STAGES = {
    "ingest": ingest,
    "augment": augment,
    "quality_gates": quality_gates,
    "forecast": forecast_stage,
    "anomaly_detection": anomaly_detection,
    "bi_export": bi_export,
    "insight_generation": insight_generation,
    "warehouse_load": warehouse_load,
    "governance_access_audit": governance_access_audit,
}


STAGE_ORDER = list(STAGES)


class StageFailed(RuntimeError):
    """A refresh stage failed; the run log already records it."""


class RunLog:
    """The stage log of one refresh run: an entry is appended whenever a stage ends."""

    SCHEMA = "run_id string, stage string, status string, seconds double, error string, started_at timestamp_ntz"

    def __init__(self, spark: SparkSession, r: Refresh):
        self.spark, self.path = spark, r.log("refresh_runs")
        self.run_id = f"{r.run_ts:%Y%m%d_%H%M%S}_{os.getpid():06d}"

    @contextlib.contextmanager
    def stage(self, name: str):
        """Log what happens in the ``with`` block as stage ``name``; an error becomes StageFailed."""
        started, clock, failure = dt.datetime.now(), time.perf_counter(), None
        try:
            yield
        except Exception as exc:
            log.exception("stage %s failed", name)
            failure = exc
        text = f"{type(failure).__name__}: {failure}" if failure else None
        entry = (self.run_id, name, "FAILED" if failure else "SUCCESS", round(time.perf_counter() - clock, 1), text, started)
        append_log(self.spark.createDataFrame([entry], self.SCHEMA), self.path)
        if failure:
            raise StageFailed(f"{self.run_id}: {name} ended with {text}") from failure

    def entries(self) -> DataFrame:
        return read_stage_table(self.spark, self.path).where(F.col("run_id") == self.run_id).orderBy("started_at")


def refresh_all(spark: SparkSession, r: Refresh, skip_forecast: bool = False) -> DataFrame:
    """Make every stage's tables from the raw extract; returns this run's log.

    Without the forecast, the later stages export and summarize what there is.
    """
    run = RunLog(spark, r)
    for name, make in STAGES.items():
        if name != "forecast" or not skip_forecast:
            with run.stage(name):
                make(spark, r).collect()
    return run.entries()


# ------------------------------------------------------------------------ jobs over a data folder


def _upstream(spark: SparkSession, r: Refresh, *stages: str) -> None:
    for name in stages:
        STAGES[name](spark, r).collect()


def ingest_order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the extract and replace the current ``transactions`` table; returns that table.

    The load's profile is kept beside it as table ``load_profile``.
    """
    r = refresh_for(spark, data_dir)
    ingest(spark, r).collect()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database_of(data_dir)}")
    publish_table(spark, f"{database_of(data_dir)}.load_profile", r.path("load_profile"))
    return publish_table(spark, f"{database_of(data_dir)}.transactions", r.path("transactions"))


def augment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and augment; returns the fault manifest counts per issue."""
    r = refresh_for(spark, data_dir)
    _upstream(spark, r, "ingest")
    return augment(spark, r)


def demand_backtest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, augment and forecast (Holt-Winters tier); returns per-category accuracy."""
    r = refresh_for(spark, data_dir)
    _upstream(spark, r, "ingest", "augment")
    return forecast_stage(spark, r)


def anomaly_detection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, augment and detect; returns the detection scorecard."""
    r = refresh_for(spark, data_dir)
    _upstream(spark, r, "ingest", "augment")
    return anomaly_detection(spark, r)


def bi_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    r = refresh_for(spark, data_dir)
    _upstream(spark, r, "ingest", "augment", "forecast", "anomaly_detection")
    return bi_export(spark, r)


def insight_run(spark: SparkSession, data_dir: str) -> DataFrame:
    r = refresh_for(spark, data_dir)
    _upstream(spark, r, "ingest", "augment", "forecast", "anomaly_detection")
    return insight_generation(spark, r)


def warehouse_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    r = refresh_for(spark, data_dir)
    _upstream(spark, r, "ingest", "augment", "forecast", "anomaly_detection")
    return warehouse_load(spark, r)


def detect_multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest alerts over the faulted lines, excluding ids the rule detectors flagged."""
    r = refresh_for(spark, data_dir)
    _upstream(spark, r, "ingest", "augment")
    faulted = _read(spark, r, "transactions_faulted")
    return iforest.detect_multivariate_outliers(faulted, exclude=detectors.detect_transactions(faulted), seed=r.seed)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage in order from the raw extract; returns this run's stage log."""
    return refresh_all(spark, refresh_for(spark, data_dir))


def refresh_without_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage but the slow forecast; returns this run's stage log with each stage's ``position``.

    Forecast tables of an earlier run are exported and summarized as they are. A stage that fails is
    the last one in the log.
    """
    r = refresh_for(spark, data_dir)
    with contextlib.suppress(StageFailed):
        refresh_all(spark, r, skip_forecast=True)
    position = F.row_number().over(Window.partitionBy("run_id").orderBy("started_at"))
    log_of_run = RunLog(spark, r).entries().withColumn("position", position)
    return log_of_run.select("run_id", "position", "stage", "status", "seconds", "error")
