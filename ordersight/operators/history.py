"""Versions of order lines over time, and what past reports said.

An order line is extracted again when it is corrected. Its history holds every version with the span
of time in which it was the latest one, so the state of all lines at any past moment is a filter on
those spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.columns import money_sum, month_start, on_time
from ordersight.sources.order_extract import CANONICAL_COLUMNS

VERSION_COLUMNS = ["version", "valid_from", "valid_to", "is_current"]
# Days after a month's end at which its figures are reported.
REPORTING_DELAY_DAYS = 7


def order_line_history(lines: DataFrame) -> DataFrame:
    """Every version of each order line, from standardized lines with ``extracted_at``.

    A line extracted several times at one moment counts once, with its largest values, so neither
    repeated files nor the order in which they arrive matter. Extracts that change nothing extend the
    version before them. Lines without an id are left out. An id's rows meet in one task only after
    they are reduced to one per extraction.
    """
    values = F.struct(*CANONICAL_COLUMNS)
    extracted = (
        lines.where(F.col("order_item_id").isNotNull())
        .groupBy("order_item_id", F.col("extracted_at").cast("timestamp_ntz").alias("valid_from"))
        .agg(F.max(values).alias("line"))
    )
    by_time = Window.partitionBy("order_item_id").orderBy("valid_from")
    changed = extracted.withColumn("before", F.lag("line").over(by_time)).where(~F.col("line").eqNullSafe(F.col("before")))
    versions = changed.select(
        "line", "valid_from", F.row_number().over(by_time).alias("version"), F.lead("valid_from").over(by_time).alias("valid_to")
    )
    others = [f"line.{c}" for c in CANONICAL_COLUMNS if c != "order_item_id"]
    return versions.select(
        "line.order_item_id", "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *others
    )


def valid_at(moment: Column) -> Column:
    """Whether a version was the latest one of its line at ``moment``."""
    return (F.col("valid_from") <= moment) & F.coalesce(F.col("valid_to") > moment, F.lit(True))


def monthly_restatement(history: DataFrame) -> DataFrame:
    """Per order month: lines, revenue and on-time share as first reported and as known today.

    A month is reported a week after its end. A line belongs to the month that its order date named
    in the state in question, so every version knows by itself which figures it is part of.
    """
    month = month_start("order_date")
    reported_on = F.date_add(F.add_months(month, 1), REPORTING_DELAY_DAYS).cast("timestamp_ntz")
    versions = history.where(F.col("order_date").isNotNull()).select(
        month.alias("month"), "sales", on_time().alias("met"), valid_at(reported_on).alias("reported"), F.col("is_current").alias("current")
    )
    figures: dict[str, list[Column]] = {"lines": [], "revenue": [], "otif_pct": []}
    for state in ("reported", "current"):
        held = F.col(state)
        figures["lines"].append(F.count_if(held).alias(f"{state}_lines"))
        figures["revenue"].append(F.coalesce(money_sum(F.when(held, F.col("sales"))), F.lit(0.0)).alias(f"{state}_revenue"))
        figures["otif_pct"].append(F.try_divide(F.count_if(held & F.col("met")) * 100, F.count_if(held)).alias(f"{state}_otif_pct"))
    return versions.where("reported or current").groupBy("month").agg(*[c for pair in figures.values() for c in pair])


_LARGEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in CANONICAL_COLUMNS)
_VALUES = ", ".join(CANONICAL_COLUMNS)
_SAME_AS_BEFORE = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in CANONICAL_COLUMNS)

# Expected history in DuckDB SQL over standardized lines ``tx`` with ``extracted_at``.
ORDER_LINE_HISTORY_SQL = f"""
WITH one AS (
  SELECT {_VALUES}, CAST(extracted_at AS TIMESTAMP) AS valid_from FROM tx WHERE order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_item_id, extracted_at ORDER BY {_LARGEST_FIRST}) = 1),
changed AS (
  SELECT * FROM one WINDOW w AS (PARTITION BY order_item_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR NOT ({_SAME_AS_BEFORE}))
SELECT order_item_id, row_number() OVER w AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, {", ".join(c for c in CANONICAL_COLUMNS if c != "order_item_id")}
FROM changed WINDOW w AS (PARTITION BY order_item_id ORDER BY valid_from)
"""

# Expected restatement over ``tx``: the latest extract of each line up to a moment, month by month.
MONTHLY_RESTATEMENT_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM tx WHERE order_date IS NOT NULL),
states AS (
  SELECT month, 'reported' AS state, month + INTERVAL 1 MONTH + INTERVAL 7 DAY AS moment FROM months
  UNION ALL SELECT month, 'current', TIMESTAMP '9999-01-01' FROM months),
held AS (
  SELECT s.month, s.state, t.* FROM states s JOIN tx t ON t.extracted_at <= s.moment AND t.order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.month, s.state, order_item_id ORDER BY extracted_at DESC, {_LARGEST_FIRST}) = 1),
known AS (
  SELECT month, state, sales, coalesce(ship_days_actual <= ship_days_scheduled, false) AS met
  FROM held WHERE date_trunc('month', order_date) = month)
SELECT month, count_if(state = 'reported') AS reported_lines, count_if(state = 'current') AS current_lines,
       coalesce(sum(sales) FILTER (state = 'reported'), 0) AS reported_revenue,
       coalesce(sum(sales) FILTER (state = 'current'), 0) AS current_revenue,
       avg(CAST(met AS INT)) FILTER (state = 'reported') * 100 AS reported_otif_pct,
       avg(CAST(met AS INT)) FILTER (state = 'current') * 100 AS current_otif_pct
FROM known GROUP BY month
"""
