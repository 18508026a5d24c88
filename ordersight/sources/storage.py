"""Where jobs write, and the writers they use: stage tables, append-only logs and CSV exports.

Outputs go under one root folder. It is the session setting ``spark.ordersight.outputRoot`` when
given, else an ``ordersight`` folder in the session's warehouse directory, which on a cluster is
shared storage. Lineage is cut by writing stage tables and reading them back, or by
``DataFrame.checkpoint()`` into the cluster's ``spark.checkpoint.dir``.

Writers never delete: a table is written once into a folder of its own (named by the run or an
attempt token) and refuses to write over existing data; "replacing" a table means pointing readers
at the newer folder. Logs only ever append.
"""

from __future__ import annotations

import hashlib
import logging
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

OUTPUT_ROOT_SETTING = "spark.ordersight.outputRoot"


def output_root(spark: SparkSession) -> str:
    """The folder under which jobs write their tables and logs."""
    root = spark.conf.get(OUTPUT_ROOT_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ordersight"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session has none, a folder under the output root is used and set on the context, so
    ``DataFrame.checkpoint()`` writes to the same shared storage as the outputs.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    fallback = output_path(spark, "_checkpoints")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably (checkpoint to shared storage) and return it with a short plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_token() -> str:
    """A unique, time-ordered name for a run or write attempt (sorts by creation time as text)."""
    return f"{time.time_ns():019d}-{uuid.uuid4().hex[:8]}"


def store_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a stage table into ``path``, which must not hold data yet (nothing is overwritten).

    CSV is written with a header; Parquet keeps the schema.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def read_stage_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a stage table back: Parquet as written, or header CSV under an explicit schema."""
    if fmt == "csv":
        reader = spark.read.option("header", True)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    return spark.read.format(fmt).load(path)


def append_log(df: DataFrame, path: str) -> None:
    """Append rows to an append-only log table, keeping earlier runs."""
    df.write.mode("append").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system (via the Hadoop FileSystem API)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def newest_run(spark: SparkSession, path: str) -> str | None:
    """The latest completely written ``run=<token>`` folder under ``path``, if there is one."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/run=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((str(status.getPath().getParent()) for status in found or []), default=None)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of the data files directly under ``path`` (hidden and marker files skipped)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    names = []
    for status in p.getFileSystem(conf).listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")) and name.endswith(suffix):
            names.append(name)
    return sorted(names)


def run_concurrently(*jobs):
    """Run independent Spark actions from separate threads and return their results in order.

    Spark schedules jobs submitted from several threads side by side, so small independent writes
    share the cluster instead of queueing one behind another.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


def read_table_or_csv(
    spark: SparkSession, parquet_path: str, csv_path: str, schema: T.StructType
) -> DataFrame:
    """Read a stage table from Parquet when it exists, else from header CSV under ``schema``.

    CSV carries no types, so the schema (with its date and timestamp columns) is applied on read.
    """
    if path_exists(spark, parquet_path):
        return spark.read.parquet(parquet_path)
    return read_stage_table(spark, csv_path, schema=schema, fmt="csv")


# Exports that grow with the order lines; all others hold a row per month, category or KPI.
GROWING_EXPORTS = frozenset({"anomaly_alerts", "forecast_results"})


def export_bi_tables(tables: dict[str, DataFrame | None], out_dir: str) -> list[tuple[str, str]]:
    """Write each present table as a header CSV folder ``<out_dir>/<name>``; returns (name, path).

    Tables that are absent (None) are skipped. Marts are written as one file for dashboard tools,
    growing exports as one file per task. The writes run side by side.
    """
    present = {name: df for name, df in tables.items() if df is not None}

    def write(name: str, df: DataFrame) -> tuple[str, str]:
        target = f"{out_dir.rstrip('/')}/{name}"
        store_table(df if name in GROWING_EXPORTS else df.coalesce(1), target, fmt="csv")
        return name, target

    return run_concurrently(*[lambda n=n, d=d: write(n, d) for n, d in present.items()])


def publish_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> DataFrame:
    """Let catalog table ``name`` show the Parquet folder ``path`` from now on, and return it.

    An existing table of the same columns is switched over by its location. A partitioned table gets
    a name of its own for every load, and ``name`` is a view that is switched over to it once its
    partitions are known. Either way readers always find the table, and the folder that it showed
    before is left in place.
    """
    if partitioned:
        loaded = f"{name}_{hashlib.sha1(path.encode()).hexdigest()[:12]}"
        spark.catalog.createTable(loaded, path=path, source="parquet")
        spark.catalog.recoverPartitions(loaded)
        return publish_view(spark, name, f"SELECT * FROM {loaded}")
    found = spark.read.parquet(path)
    if spark.catalog.tableExists(name):
        same = [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in found.schema]
        if same:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or switch over the catalog view ``name``, which every session can read."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")  # a table of this name from before it became a view
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def replace_table(
    spark: SparkSession, df: DataFrame, name: str, data_dir: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` and make it the current content of catalog table ``name`` for ``data_dir``.

    Each input folder has a database of its own. Any session on the same catalog reads the table.
    """
    database = database_of(data_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    path = output_path(spark, "tables", database, name, f"load={new_token()}")
    store_table(df, path, partition_by=partition_by)
    return publish_table(spark, f"{database}.{name}", path, bool(partition_by))


def database_of(data_dir: str) -> str:
    """Name of the database that holds the current tables of an input folder."""
    folder = data_dir.rstrip("/")
    label = re.sub(r"[^a-z0-9]+", "_", folder.rsplit("/", 1)[-1].lower())
    return f"ordersight_{label}_{hashlib.sha1(folder.encode()).hexdigest()[:8]}"
