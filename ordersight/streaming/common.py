"""Shared pieces of the streaming jobs: the order-line file stream, kept state and appended rows.

Jobs read extract files from a landing folder in arrival order, in micro-batches of at most
``max_files`` files, process what has arrived and stop, so that a scheduler can repeat them. A job's
checkpoint under its state folder records the files it has read. What a job has to remember is the
state of its aggregation, which the checkpoint holds too: :func:`keep_state` updates it and
:func:`read_state` returns it as a table. Rows that never change are appended to Parquet tables by
the file sink, whose log makes a repeated micro-batch count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordersight.sources.order_extract import EXTRACT_COLUMNS, standardize
from ordersight.sources.storage import path_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on the executors' disks instead of in their memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def order_line_stream(spark: SparkSession, landing: str, schema: T.StructType, max_files: int = 200) -> DataFrame:
    """Standardized order lines from the Parquet files that arrive in folder ``landing``."""
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option("recursiveFileLookup", True)
    return standardize(files.parquet(landing), keep=EXTRACT_COLUMNS)


def _run(stream: DataFrame, sink: str, mode: str, state_dir: str, name: str, **options: str) -> None:
    conf = stream.sparkSession.conf
    writer = stream.writeStream.format(sink).outputMode(mode).options(**options)
    writer = writer.option("checkpointLocation", _checkpoint(state_dir, name)).trigger(availableNow=True)
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()  # takes a copy of the settings
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()


def _checkpoint(state_dir: str, name: str) -> str:
    return f"{state_dir.rstrip('/')}/_checkpoint/{name}"


def keep_state(totals: DataFrame, state_dir: str, name: str) -> None:
    """Bring the state of a streaming aggregation up to date with the input that has arrived."""
    _run(totals, "noop", "update", state_dir, name)


def read_state(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    """State of an aggregation by :func:`keep_state`: the grouping columns, then the aggregates' buffers.

    None before the first input.
    """
    checkpoint = _checkpoint(state_dir, name)
    if not path_exists(spark, f"{checkpoint}/state"):
        return None
    return spark.read.format("statestore").load(checkpoint).select("key.*", "value.*")


def append_rows(rows: DataFrame, state_dir: str, name: str) -> None:
    """Append the rows of a stream to Parquet table ``name``, each once."""
    _run(rows, "parquet", "append", state_dir, name, path=f"{state_dir.rstrip('/')}/{name}")


def read_rows(spark: SparkSession, state_dir: str, name: str, schema: T.StructType | str) -> DataFrame:
    """Table ``name`` as appended so far."""
    path = f"{state_dir.rstrip('/')}/{name}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
