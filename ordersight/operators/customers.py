"""How much of a month's business the largest customers hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.columns import exact_sum, money_sum, month_start


def customer_concentration(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue of every order month and their shares of it.

    Lines without a customer count in the month's totals only. Lines are summed per customer before
    anything is ranked, and every task passes on no more than its own ``k`` best customers of a month.
    """
    revenue = F.coalesce(money_sum("sales"), F.lit(0.0))
    customers = tx.where(F.col("order_date").isNotNull()).groupBy(month_start("order_date").alias("month"), "customer_id")
    customers = customers.agg(revenue.alias("exact"), F.count("*").alias("lines"))
    totals = customers.groupBy("month").agg(exact_sum(F.col("exact")).alias("all_revenue"), F.sum("lines").alias("all_lines"))
    named = customers.where(F.col("customer_id").isNotNull()).withColumn("revenue", F.round("exact", 2))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("revenue"), "customer_id"))
    return (
        named.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .join(totals, "month")
        .select(
            "month", "rank", "customer_id", "revenue", "lines",
            F.try_divide("revenue", "all_revenue").alias("revenue_share"),
            (F.col("lines") / F.col("all_lines")).alias("lines_share"),
        )
    )


# Expected result in DuckDB SQL over standardized lines ``tx``.
CUSTOMER_CONCENTRATION_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id,
         round(coalesce(sum(CAST(sales AS DECIMAL(28, 6))), 0)::DOUBLE, 2) AS revenue, count(*) AS lines
  FROM tx WHERE order_date IS NOT NULL GROUP BY ALL),
t AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         coalesce(sum(CAST(sales AS DECIMAL(28, 6))), 0)::DOUBLE AS revenue, count(*) AS lines
  FROM tx WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT c.month, row_number() OVER (PARTITION BY c.month ORDER BY c.revenue DESC, customer_id) AS rank, customer_id,
       c.revenue, c.lines, c.revenue / nullif(t.revenue, 0) AS revenue_share, c.lines / t.lines AS lines_share
FROM c JOIN t USING (month) WHERE customer_id IS NOT NULL QUALIFY rank <= 10
"""
