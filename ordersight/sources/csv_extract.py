"""Reading raw order-line extracts delivered as header CSV files.

Extracts arrive as Latin-1 CSV files; when the primary folder holds none, a UTF-8 fallback folder
is read instead (with a warning); when neither holds files the read fails. Every column is read as
text exactly as decoded, with empty fields as NULL; typing happens in standardization. Quoted
fields may span lines, so each file is parsed whole by one task: the extract's daily files are the
unit of parallelism.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.sources.storage import path_exists

log = logging.getLogger(__name__)

PRIMARY_ENCODING = "ISO-8859-1"
FALLBACK_ENCODING = "UTF-8"


def _has_files(spark: SparkSession, path: str | None) -> bool:
    if not path or not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(conf).listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False


def _read(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def read_orders_csv(spark: SparkSession, primary: str, fallback: str | None = None) -> tuple[DataFrame, str]:
    """Read the extract CSV files; returns ``(rows with a 'source' column, source)``.

    ``source`` is ``primary`` or ``fallback``. Raises ``FileNotFoundError`` when neither path
    holds files.
    """
    if _has_files(spark, primary):
        source, df = "primary", _read(spark, primary, PRIMARY_ENCODING)
    elif _has_files(spark, fallback):
        log.warning("no extract files under %s; reading the UTF-8 fallback %s", primary, fallback)
        source, df = "fallback", _read(spark, fallback, FALLBACK_ENCODING)
    else:
        raise FileNotFoundError(f"no extract files under {primary} or {fallback}")
    return df.withColumn("source", F.lit(source)), source
