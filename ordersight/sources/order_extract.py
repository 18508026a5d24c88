"""The order-line extract: canonical columns, standardization and the load profile.

Standardization is one projection over the scan: no row is dropped, merged or reordered, so it
pipelines into whatever reads it and Catalyst prunes the columns a query does not use.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.columns import nan_to_null, parse_order_timestamp, strip_label

log = logging.getLogger(__name__)

# The 24 canonical columns of a standardized order line, in output order, with their types.
CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("shipping_date", T.TimestampNTZType()),
        T.StructField("ship_days_actual", T.LongType()),
        T.StructField("ship_days_scheduled", T.LongType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("late_delivery_risk", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("order_region", T.StringType()),
        T.StructField("order_country", T.StringType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("order_item_total", T.DoubleType()),
        T.StructField("order_profit", T.DoubleType()),
        T.StructField("benefit_per_order", T.DoubleType()),
    ]
)
CANONICAL_COLUMNS = [f.name for f in CANONICAL_SCHEMA.fields]

# Header names of the raw order-system export, mapped to the canonical names.
RAW_HEADER_MAP: dict[str, str] = {
    "Order Id": "order_id",
    "Order Item Id": "order_item_id",
    "order date (DateOrders)": "order_date",
    "shipping date (DateOrders)": "shipping_date",
    "Days for shipping (real)": "ship_days_actual",
    "Days for shipment (scheduled)": "ship_days_scheduled",
    "Delivery Status": "delivery_status",
    "Late_delivery_risk": "late_delivery_risk",
    "Order Status": "order_status",
    "Shipping Mode": "shipping_mode",
    "Customer Id": "customer_id",
    "Customer Segment": "customer_segment",
    "Market": "market",
    "Order Region": "order_region",
    "Order Country": "order_country",
    "Category Name": "category_name",
    "Product Name": "product_name",
    "Product Price": "product_price",
    "Order Item Quantity": "quantity",
    "Order Item Discount": "discount",
    "Sales": "sales",
    "Order Item Total": "order_item_total",
    "Order Profit Per Order": "order_profit",
    "Benefit per order": "benefit_per_order",
}

# Labels whose outer white space is removed.
LABEL_COLUMNS = [
    "delivery_status",
    "order_status",
    "customer_segment",
    "market",
    "order_region",
    "category_name",
]

# Extraction bookkeeping columns carried by the landed extract.
EXTRACT_COLUMNS = ["extracted_at", "extract_file"]


def map_columns(raw: DataFrame, mapping: dict[str, str] | None = None, keep: list[str] | None = None):
    """Keep and rename the canonical columns, in canonical order.

    A column is found under its canonical name or under a raw header that maps to it. Absent
    columns are reported (returned and logged), not fatal. ``keep`` names extra columns to carry
    through unchanged. Returns ``(df, missing)``.
    """
    mapping = RAW_HEADER_MAP if mapping is None else mapping
    present = set(raw.columns)
    by_canonical: dict[str, str] = {}
    for source, target in mapping.items():
        if source in present and target not in by_canonical:
            by_canonical[target] = source
    for name in CANONICAL_COLUMNS:
        if name in present:
            by_canonical[name] = name
    selected, missing = [], []
    for name in CANONICAL_COLUMNS:
        if name in by_canonical:
            selected.append(F.col(f"`{by_canonical[name]}`").alias(name))
        else:
            missing.append(name)
    for extra in keep or []:
        if extra in present:
            selected.append(F.col(f"`{extra}`"))
    if missing:
        log.warning("order extract lacks mapped columns: %s", ", ".join(missing))
    return raw.select(*selected), missing


def _typed(df: DataFrame, name: str, target: T.DataType):
    source = df.schema[name].dataType
    col = F.col(name)
    if isinstance(target, T.TimestampNTZType):
        if isinstance(source, T.StringType):
            return parse_order_timestamp(col)
        return col.cast("timestamp_ntz")
    if isinstance(target, T.StringType):
        out = col if isinstance(source, T.StringType) else col.cast("string")
        return strip_label(out) if name in LABEL_COLUMNS else out
    if isinstance(source, T.StringType):
        # text numbers such as '3.0' go through double so integral text still parses
        as_double = nan_to_null(col.try_cast("double"))
        return as_double if isinstance(target, T.DoubleType) else as_double.try_cast(target)
    if isinstance(target, T.DoubleType):
        return nan_to_null(col.cast("double"))
    if isinstance(source, (T.FloatType, T.DoubleType)):
        return nan_to_null(col).try_cast(target)
    return col.cast(target)


def coerce_types(df: DataFrame) -> DataFrame:
    """Type the canonical columns: parse the two timestamps, make numbers numeric, strip labels.

    Unparseable dates or numbers become NULL, and so does NaN. Extra columns pass unchanged.
    """
    types = {f.name: f.dataType for f in CANONICAL_SCHEMA.fields}
    cols = [
        _typed(df, c, types[c]).alias(c) if c in types else F.col(f"`{c}`")
        for c in df.columns
    ]
    return df.select(*cols)


def standardize(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Standardized order lines: the canonical columns, typed, with labels stripped."""
    mapped, _ = map_columns(raw, keep=keep)
    return coerce_types(mapped)


def read_order_lines(spark: SparkSession, path: str, keep: list[str] | None = None) -> DataFrame:
    """Scan a landed order-line extract (Parquet) and standardize it."""
    return standardize(spark.read.parquet(path), keep=keep)


def ingest_profile(tx: DataFrame) -> DataFrame:
    """One row: line count, canonical columns present, first and last order date."""
    n_cols = sum(1 for c in tx.columns if c in CANONICAL_COLUMNS)
    date_col = F.col("order_date") if "order_date" in tx.columns else F.lit(None).cast("timestamp_ntz")
    return tx.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(n_cols).cast("bigint").alias("columns"),
        F.min(date_col).alias("first_order_date"),
        F.max(date_col).alias("last_order_date"),
    )


def category_name_map(tx: DataFrame) -> DataFrame:
    """One agreed name for all spellings of a category that differ in capital letters only.

    It is the most frequent spelling, and of equally frequent ones the last by code point, which
    prefers small letters. Only the few distinct spellings are compared.
    """
    spellings = tx.where(F.col("category_name").isNotNull()).groupBy("category_name").agg(F.count("*").alias("lines"))
    group = Window.partitionBy(F.lower("category_name"))
    agreed = F.max(F.struct("lines", "category_name")).over(group)["category_name"]
    return spellings.select("category_name", agreed.alias("agreed_name"), "lines")


# Standardized order lines in DuckDB SQL over a view ``order_lines`` of the landed extract; tests
# use it as the starting point of every expected-result query.
STANDARDIZED_LINES_SQL = r"""
SELECT
  order_id, order_item_id,
  CASE WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
       THEN try_strptime(order_date, '%m/%d/%Y %H:%M') END AS order_date,
  CASE WHEN regexp_full_match(shipping_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
       THEN try_strptime(shipping_date, '%m/%d/%Y %H:%M') END AS shipping_date,
  ship_days_actual, ship_days_scheduled,
  regexp_replace(delivery_status, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS delivery_status,
  late_delivery_risk,
  regexp_replace(order_status, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS order_status,
  shipping_mode, customer_id,
  regexp_replace(customer_segment, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS customer_segment,
  regexp_replace(market, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS market,
  regexp_replace(order_region, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS order_region,
  order_country,
  regexp_replace(category_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS category_name,
  product_name,
  CASE WHEN NOT isnan(product_price) THEN product_price END AS product_price,
  CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity,
  CASE WHEN NOT isnan(discount) THEN discount END AS discount,
  CASE WHEN NOT isnan(sales) THEN sales END AS sales,
  CASE WHEN NOT isnan(order_item_total) THEN order_item_total END AS order_item_total,
  CASE WHEN NOT isnan(order_profit) THEN order_profit END AS order_profit,
  CASE WHEN NOT isnan(benefit_per_order) THEN benefit_per_order END AS benefit_per_order
FROM order_lines
"""

# The same with the extraction columns.
EXTRACTED_LINES_SQL = STANDARDIZED_LINES_SQL.replace("FROM order_lines", ", extracted_at, extract_file FROM order_lines")

# Expected result of ``category_name_map`` over standardized lines ``tx``.
CATEGORY_NAME_MAP_SQL = """
WITH s AS (SELECT category_name, count(*) AS lines FROM tx WHERE category_name IS NOT NULL GROUP BY 1)
SELECT category_name, first_value(category_name) OVER (PARTITION BY lower(category_name) ORDER BY lines DESC, category_name DESC) AS agreed_name, lines
FROM s
"""
