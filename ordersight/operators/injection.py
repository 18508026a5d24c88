"""Labelled fault injection: corrupt a table of order lines so detectors can be scored against it.

Every draw is ``hash_uniform(salt, key)``, a pure function of the row's key. Injection is therefore
a narrow, shuffle-free projection whose result does not depend on partitioning or row order, and a
re-run (or a retried task) injects exactly the same faults. Repeated rows of one id are hit
together. Each operator marks its hits in a boolean column (``flag``) so the fault manifest can be
derived from the data instead of being collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.columns import hash_below, hash_uniform, round_half_even

ORDER_ITEM_LEVEL = "order_item"
CATEGORY_WEEK_LEVEL = "category_week"


def _item_key() -> Column:
    return F.col("order_item_id").cast("string")


def _hit(salt: str, rate: float, seed: int, key: Column | None = None) -> Column:
    key = _item_key() if key is None else key
    return F.col("order_item_id").isNotNull() & hash_below(salt, key, rate, seed)


def inject_sla_breaches(tx: DataFrame, rate: float = 0.010, seed: int = 42, flag: str = "injected") -> DataFrame:
    """Turn a seeded ``rate`` of lines into SLA breaches 4 to 10 days past schedule.

    A hit ships ``scheduled + 4 + floor(7 u)`` days, is marked ``Late delivery`` with late risk 1.
    ``shipping_date`` is left as it was.
    """
    hit = _hit("sla_breach", rate, seed)
    extra = F.floor(hash_uniform("sla_breach_days", _item_key(), seed) * 7).cast("bigint")
    return tx.withColumns(
        {
            "ship_days_actual": F.when(hit, F.col("ship_days_scheduled") + 4 + extra).otherwise(
                F.col("ship_days_actual")
            ),
            "delivery_status": F.when(hit, F.lit("Late delivery")).otherwise(F.col("delivery_status")),
            "late_delivery_risk": F.when(hit, F.lit(1).cast("bigint")).otherwise(F.col("late_delivery_risk")),
            flag: hit,
        }
    )


def inject_cost_spikes(tx: DataFrame, rate: float = 0.006, seed: int = 42, flag: str = "injected") -> DataFrame:
    """Multiply the billed total of a seeded ``rate`` of lines by 2.5 to 5 (2 decimals, half even)."""
    hit = _hit("cost_spike", rate, seed)
    factor = F.lit(2.5) + F.lit(2.5) * hash_uniform("cost_spike_factor", _item_key(), seed)
    return tx.withColumns(
        {
            "order_item_total": F.when(
                hit, round_half_even(F.col("order_item_total") * factor, 2)
            ).otherwise(F.col("order_item_total")),
            flag: hit,
        }
    )


def inject_duplicates(tx: DataFrame, rate: float = 0.004, seed: int = 42) -> DataFrame:
    """Append one exact copy of each line of a seeded ``rate`` of ids.

    Originals get ``copy = 0`` and copies ``copy = 1``. The copy is generated next to its original
    (an explode, not a union), so no second scan and no shuffle are needed.
    """
    hit = _hit("duplicate_transactions", rate, seed)
    copies = F.when(hit, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return tx.select("*", F.explode(copies).alias("copy"))


def inject_missing_values(tx: DataFrame, rate: float = 0.008, seed: int = 42, flag: str = "injected") -> DataFrame:
    """Blank ``sales`` or ``quantity`` on a seeded ``rate`` of rows, after duplication.

    The key is ``<order_item_id>|<copy>``, so a copy can lose a field its original keeps.
    """
    key = F.concat(_item_key(), F.lit("|"), F.col("copy").cast("string"))
    hit = _hit("missing_values", rate, seed, key)
    blank_sales = hash_below("missing_column", key, 0.5, seed)
    return tx.withColumns(
        {
            "sales": F.when(hit & blank_sales, F.lit(None).cast("double")).otherwise(F.col("sales")),
            "quantity": F.when(hit & ~blank_sales, F.lit(None).cast("double")).otherwise(F.col("quantity")),
            flag: hit,
        }
    )


# Flag columns used by the augment chain, one per injected transaction issue.
FAULT_FLAGS = {
    "sla_breach": "fault_sla_breach",
    "cost_spike": "fault_cost_spike",
    "missing_values": "fault_missing_values",
}


def inject_transaction_faults(tx: DataFrame, seed: int = 42) -> DataFrame:
    """The augment chain over order lines: SLA breaches, cost spikes, duplicates, missing values.

    Adds ``copy`` and one boolean flag per fault; copies inherit the flags of their original.
    """
    out = inject_sla_breaches(tx, seed=seed, flag=FAULT_FLAGS["sla_breach"])
    out = inject_cost_spikes(out, seed=seed, flag=FAULT_FLAGS["cost_spike"])
    out = inject_duplicates(out, seed=seed)
    return inject_missing_values(out, seed=seed, flag=FAULT_FLAGS["missing_values"])


def injection_manifest(faulted: DataFrame, weekly: DataFrame | None = None) -> DataFrame:
    """Ground truth of injected faults: one ``(issue, level, key)`` row per distinct fault.

    ``faulted`` carries the flags of :func:`inject_transaction_faults`; ``weekly`` carries the
    ``shocked`` flag of demand-shock injection. Only flagged rows reach the final distinct, so the
    shuffle is proportional to the faults, not to the table.
    """
    issues = [
        F.when(F.col(FAULT_FLAGS["sla_breach"]), F.lit("sla_breach")),
        F.when(F.col(FAULT_FLAGS["cost_spike"]), F.lit("cost_spike")),
        F.when(F.col("copy") == 1, F.lit("duplicate_transactions")),
        F.when(F.col(FAULT_FLAGS["missing_values"]), F.lit("missing_values")),
    ]
    any_fault = (
        F.col(FAULT_FLAGS["sla_breach"])
        | F.col(FAULT_FLAGS["cost_spike"])
        | (F.col("copy") == 1)
        | F.col(FAULT_FLAGS["missing_values"])
    )
    items = (
        faulted.where(any_fault)
        .select(F.explode(F.array_compact(F.array(*issues))).alias("issue"), _item_key().alias("key"))
        .select("issue", F.lit(ORDER_ITEM_LEVEL).alias("level"), "key")
    )
    if weekly is not None:
        from ordersight.functions.columns import iso_week_key

        weeks = weekly.where(F.col("shocked")).select(
            F.lit("demand_shock").alias("issue"),
            F.lit(CATEGORY_WEEK_LEVEL).alias("level"),
            iso_week_key(F.col("category_name"), F.col("week")).alias("key"),
        )
        items = items.unionByName(weeks)
    return items.distinct()


# Expected-result SQL (DuckDB) of the augment chain over a relation ``tx`` of standardized lines.
_ID = "CAST(order_item_id AS VARCHAR)"
_ID_COPY = "CAST(order_item_id AS VARCHAR) || '|' || CAST(copy AS VARCHAR)"


def _u(salt: str, key: str) -> str:
    from ordersight.functions.columns import hash_uniform_sql

    return hash_uniform_sql(salt, key)


SLA_BREACHED_SQL = f"""
SELECT * REPLACE (
         CASE WHEN _sla THEN ship_days_scheduled + 4 + CAST(floor(7 * {_u('sla_breach_days', _ID)}) AS BIGINT)
              ELSE ship_days_actual END AS ship_days_actual,
         CASE WHEN _sla THEN 'Late delivery' ELSE delivery_status END AS delivery_status,
         CASE WHEN _sla THEN 1 ELSE late_delivery_risk END AS late_delivery_risk)
FROM (SELECT *, coalesce(order_item_id IS NOT NULL AND {_u('sla_breach', _ID)} < 0.010, false) AS _sla FROM tx)
"""

COST_SPIKED_SQL = f"""
SELECT * REPLACE (
         CASE WHEN _cost THEN round_even(order_item_total * (2.5 + 2.5 * {_u('cost_spike_factor', _ID)}) * 100, 0) / 100
              ELSE order_item_total END AS order_item_total)
FROM (SELECT *, coalesce(order_item_id IS NOT NULL AND {_u('cost_spike', _ID)} < 0.006, false) AS _cost
      FROM ({SLA_BREACHED_SQL}))
"""

DUPLICATED_SQL = f"""
SELECT *, unnest(CASE WHEN order_item_id IS NOT NULL AND {_u('duplicate_transactions', _ID)} < 0.004
                      THEN [0, 1] ELSE [0] END) AS copy
FROM ({COST_SPIKED_SQL})
"""

FAULTED_LINES_SQL = f"""
SELECT * REPLACE (
         CASE WHEN _miss AND {_u('missing_column', _ID_COPY)} < 0.5 THEN NULL ELSE sales END AS sales,
         CASE WHEN _miss AND NOT ({_u('missing_column', _ID_COPY)} < 0.5) THEN NULL ELSE quantity END AS quantity)
FROM (SELECT *, coalesce(order_item_id IS NOT NULL AND {_u('missing_values', _ID_COPY)} < 0.008, false) AS _miss
      FROM ({DUPLICATED_SQL}))
"""

INJECT_SLA_BREACHES_SQL = f"""
SELECT order_item_id, ship_days_actual, delivery_status, late_delivery_risk, _sla AS injected
FROM ({SLA_BREACHED_SQL})
"""

INJECT_COST_SPIKES_SQL = f"SELECT order_item_id, order_item_total, _cost AS injected FROM ({COST_SPIKED_SQL})"

INJECT_DUPLICATES_SQL = f"SELECT order_item_id, CAST(copy AS INTEGER) AS copy FROM ({DUPLICATED_SQL})"

INJECT_MISSING_VALUES_SQL = f"""
SELECT order_item_id, CAST(copy AS INTEGER) AS copy, sales, quantity, _miss AS injected FROM ({FAULTED_LINES_SQL})
"""

# Manifest over ``faulted`` (FAULTED_LINES_SQL) and ``shocked`` weekly demand.
INJECTION_MANIFEST_SQL = """
SELECT DISTINCT issue, level, key FROM (
  SELECT 'sla_breach' AS issue, 'order_item' AS level, CAST(order_item_id AS VARCHAR) AS key FROM faulted WHERE _sla
  UNION ALL SELECT 'cost_spike', 'order_item', CAST(order_item_id AS VARCHAR) FROM faulted WHERE _cost
  UNION ALL SELECT 'duplicate_transactions', 'order_item', CAST(order_item_id AS VARCHAR) FROM faulted WHERE copy = 1
  UNION ALL SELECT 'missing_values', 'order_item', CAST(order_item_id AS VARCHAR) FROM faulted WHERE _miss
  UNION ALL SELECT 'demand_shock', 'category_week', category_name || '|' || strftime(week, '%Y-%m-%d')
            FROM shocked WHERE shocked)
"""
