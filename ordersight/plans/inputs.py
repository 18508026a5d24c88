"""Locating input tables in a data folder and reading them in standardized form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.sources.order_extract import EXTRACT_COLUMNS, read_order_lines


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def standardized_lines(spark: SparkSession, data_dir: str, with_extract: bool = False) -> DataFrame:
    """The order-line extract of ``data_dir``, standardized (optionally with extraction columns)."""
    keep = EXTRACT_COLUMNS if with_extract else None
    return read_order_lines(spark, table_path(data_dir, "order_lines"), keep=keep)


def with_relations(select_sql: str, *relations: tuple[str, str]) -> str:
    """Compose expected-result SQL: ``WITH name AS (sql), ... <select_sql>``, in the order given."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in relations)
    return f"WITH {ctes}\nSELECT * FROM ({select_sql})"
