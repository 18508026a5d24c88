"""Rule-based anomaly detectors, alert routing, and scoring against injected faults.

Every detector returns ``issue, key, detail``. The per-line rules (SLA breach, cost spike,
missing values) are fused into one projection that emits 0-3 alerts per row, so the order lines
are scanned once for all three. Duplicates are found with a partial aggregation by id rather than
a window, so a hot id (or the NULL id) never gathers its rows in one task: each map task ships one
count per id. Demand detectors run on the small weekly table, partitioned by series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.columns import expand_counts, iso_week_key, round_half_even, ship_delay
from ordersight.functions.quantiles import exact_quantiles
from ordersight.functions.routing import route_of, severity_of, severity_rank

ALERT_COLUMNS = ["issue", "key", "detail"]


def _item_key() -> Column:
    return F.col("order_item_id").cast("string")


def _alert(issue: str, key: Column, detail: Column) -> Column:
    return F.struct(F.lit(issue).alias("issue"), key.alias("key"), detail.alias("detail"))


def _sla_alert(days: int) -> Column:
    delay = ship_delay()
    detail = F.concat(F.lit("shipped "), delay.cast("string"), F.lit("d past schedule"))
    return F.when(delay >= days, _alert("sla_breach", _item_key(), detail))


def _cost_alert(ratio: float) -> Column:
    expected = F.col("product_price") * F.col("quantity") - F.coalesce(F.col("discount"), F.lit(0.0))
    value = F.when(expected != 0, F.col("order_item_total") / expected)
    detail = F.concat(
        F.lit("billed "), F.format_string("%.1f", round_half_even(value, 1)), F.lit("x catalog-expected amount")
    )
    return F.when(value > ratio, _alert("cost_spike", _item_key(), detail))


def _missing_alert() -> Column:
    missing = F.col("sales").isNull() | F.col("quantity").isNull()
    return F.when(missing, _alert("missing_values", _item_key(), F.lit("critical field null")))


def _explode_alerts(tx: DataFrame, alerts: list[Column]) -> DataFrame:
    return tx.select(F.explode(F.array_compact(F.array(*alerts))).alias("a")).select("a.*")


def detect_sla_breaches(tx: DataFrame, days: int = 4) -> DataFrame:
    """One alert per line shipped ``days`` or more past schedule; a NULL delay never alerts."""
    return _explode_alerts(tx, [_sla_alert(days)])


def detect_cost_spikes(tx: DataFrame, ratio: float = 1.5) -> DataFrame:
    """One alert per line billed more than ``ratio`` times price x quantity - discount.

    A zero or NULL expected amount, or a NULL total, never alerts.
    """
    return _explode_alerts(tx, [_cost_alert(ratio)])


def detect_missing_values(tx: DataFrame) -> DataFrame:
    """One alert per line whose sales or quantity is NULL."""
    return _explode_alerts(tx, [_missing_alert()])


def detect_duplicates(tx: DataFrame) -> DataFrame:
    """k - 1 alerts for an id seen k times; only the id is compared, NULL ids count as one value."""
    counts = tx.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    alerts = counts.select(
        F.lit("duplicate_transactions").alias("issue"),
        _item_key().alias("key"),
        F.lit("exact duplicate order item").alias("detail"),
        "_n",
    )
    # a hot id (the NULL id above all) is expanded in chunks spread over tasks
    return expand_counts(alerts, "_n", first=2).drop("_n")


def detect_line_rules(tx: DataFrame, days: int = 4, ratio: float = 1.5) -> DataFrame:
    """SLA-breach, cost-spike and missing-value alerts from a single pass over the lines."""
    return _explode_alerts(tx, [_sla_alert(days), _cost_alert(ratio), _missing_alert()])


def detect_transactions(tx: DataFrame, days: int = 4, ratio: float = 1.5) -> DataFrame:
    """The four transaction detectors: fused line rules plus duplicates."""
    return detect_line_rules(tx, days, ratio).unionByName(detect_duplicates(tx))


def _series_key(keys: tuple[str, ...]) -> Column:
    if keys == ("category_name",):
        return iso_week_key(F.col("category_name"), F.col("week"))
    parts = [F.col(k) for k in keys] + [F.date_format("week", "yyyy-MM-dd")]
    return F.concat_ws("|", *parts)


def demand_shocks(
    wk: DataFrame,
    window: int = 9,
    min_periods: int = 4,
    z: float = 3.5,
    keys: tuple[str, ...] = ("category_name",),
) -> DataFrame:
    """Weeks whose demand departs from the centred rolling median by a robust z above ``z``.

    Frames are ``window`` rows of the sparse weekly table (not gap-filled) and need
    ``min_periods`` values; the scale is the rolling median absolute residual, and a zero scale
    raises nothing. Returns the week with its score ``z``, the median and the frame's first and last week.
    """
    half = window // 2
    frame = Window.partitionBy(*keys).orderBy("week").rowsBetween(-half, half)
    d = F.col("demand_units")
    med = F.when(F.count(d).over(frame) >= min_periods, F.percentile(d, 0.5).over(frame))
    spans = [F.min("week").over(frame).alias("first_week"), F.max("week").over(frame).alias("last_week")]
    with_r = wk.select(*keys, "week", d, med.alias("median_units"), (d - med).alias("_r"), *spans)
    abs_r = F.abs(F.col("_r"))
    mad = F.when(F.count(F.col("_r")).over(frame) >= min_periods, F.percentile(abs_r, 0.5).over(frame))
    scored = with_r.withColumn("_m", mad)
    zscore = F.lit(0.6745) * F.col("_r") / F.col("_m")
    shocked = scored.where(F.col("_m").isNotNull() & (F.col("_m") > 0) & (F.abs(zscore) > z))
    return shocked.withColumn("z", zscore).drop("_r", "_m")


def detect_demand_shocks(
    wk: DataFrame,
    window: int = 9,
    min_periods: int = 4,
    z: float = 3.5,
    keys: tuple[str, ...] = ("category_name",),
) -> DataFrame:
    """One alert per week with a demand shock."""
    return demand_shocks(wk, window, min_periods, z, keys).select(
        F.lit("demand_shock").alias("issue"),
        _series_key(keys).alias("key"),
        F.concat(
            F.lit("robust z="), F.format_string("%+.1f", round_half_even(F.col("z"), 1)), F.lit(" vs rolling median")
        ).alias("detail"),
    )


def plan_drift_pct() -> Column:
    """How far demand misses the plan, in percent of it; NULL for a zero plan."""
    f = F.col("forecast_units")
    return F.when(f != 0, F.abs(F.col("demand_units") - f) / f * 100)


def detect_forecast_drift(wk: DataFrame, pct: float = 15.0, keys: tuple[str, ...] = ("category_name",)) -> DataFrame:
    """Category-weeks whose demand misses the plan by more than ``pct`` percent; a zero plan never alerts."""
    drift = plan_drift_pct()
    return wk.where(drift > pct).select(
        F.lit("forecast_drift").alias("issue"),
        _series_key(keys).alias("key"),
        F.concat(F.lit("drift "), F.format_string("%.0f", round_half_even(drift, 0)), F.lit("%")).alias("detail"),
    )


def detect_demand(wk: DataFrame) -> DataFrame:
    """Demand-shock and forecast-drift alerts over weekly demand with a plan."""
    return detect_demand_shocks(wk).unionByName(detect_forecast_drift(wk))


def route(alerts: DataFrame) -> DataFrame:
    """Attach ``severity`` and ``route_to`` by issue (a literal CASE, no join)."""
    issue = F.col("issue")
    return alerts.select(*ALERT_COLUMNS, severity_of(issue).alias("severity"), route_of(issue).alias("route_to"))


def routed_alerts(faulted: DataFrame, wk: DataFrame) -> DataFrame:
    """Bag union of the rule detectors with severity and team, in no order."""
    return route(detect_transactions(faulted).unionByName(detect_demand(wk)))


def route_alerts(faulted: DataFrame, wk: DataFrame, outliers: DataFrame | None = None) -> DataFrame:
    """Bag union of all detectors with severity and team; critical first, then high, then medium.

    The sort adds issue and key after the severity rank so its range partitions stay balanced
    (a sort on a three-valued rank alone would make three giant partitions).
    """
    alerts = detect_transactions(faulted).unionByName(detect_demand(wk))
    if outliers is not None:
        alerts = alerts.unionByName(outliers.select(*ALERT_COLUMNS))
    return present_by_severity(route(alerts))


def present_by_severity(routed: DataFrame) -> DataFrame:
    return routed.orderBy(severity_rank(F.col("severity")), "issue", "key", "detail")


def week_over_week_change(wk: DataFrame, keys: tuple[str, ...] = ("category_name",)) -> DataFrame:
    """Demand over the previous row's demand, minus 1, per series; NULL after a zero or at the start."""
    prev = F.lag("demand_units").over(Window.partitionBy(*keys).orderBy("week"))
    change = F.when(prev != 0, F.col("demand_units") / prev - 1)
    return wk.select(*keys, "week", "demand_units", change.alias("wow_change"))


def robust_zscore(tx: DataFrame, column: str = "order_item_total", approx: bool = False) -> DataFrame:
    """Robust z-score of a column against its median and median absolute deviation over all rows.

    A zero MAD becomes 1e-9. Only the median and the MAD come back to the driver, and they enter the
    scoring projection as literals. ``approx=True`` takes both from a sketch, in fewer passes.
    """
    x = F.col(column)

    def median(c: Column) -> float | None:
        return tx.agg(F.percentile_approx(c, 0.5, 100000)).first()[0] if approx else exact_quantiles(tx, [c], [0.5])[0][0]

    med = median(x)
    if med is None:
        return tx.select("order_item_id", x, F.lit(None).cast("double").alias("z"))
    mad = median(F.abs(x - F.lit(med)))
    scale = 1e-9 if not mad else float(mad)
    return tx.select("order_item_id", x, (F.lit(0.6745) * (x - F.lit(float(med))) / F.lit(scale)).alias("z"))


# Expected-result SQL (DuckDB) of the detectors: line detectors over ``lines``, demand detectors over
# ``wk``, routing over ``alerts_raw``.
DETECT_SLA_BREACHES_SQL = """
SELECT 'sla_breach' AS issue, CAST(order_item_id AS VARCHAR) AS key,
       'shipped ' || CAST(ship_days_actual - ship_days_scheduled AS VARCHAR) || 'd past schedule' AS detail
FROM lines WHERE ship_days_actual - ship_days_scheduled >= 4
"""

DETECT_COST_SPIKES_SQL = """
SELECT 'cost_spike' AS issue, CAST(order_item_id AS VARCHAR) AS key,
       'billed ' || printf('%.1f', round_even(r * 10, 0) / 10) || 'x catalog-expected amount' AS detail
FROM (SELECT *, CASE WHEN e <> 0 THEN order_item_total / e END AS r
      FROM (SELECT *, product_price * quantity - coalesce(discount, 0) AS e FROM lines))
WHERE r > 1.5
"""

DETECT_DUPLICATES_SQL = """
SELECT 'duplicate_transactions' AS issue, CAST(order_item_id AS VARCHAR) AS key,
       'exact duplicate order item' AS detail
FROM (SELECT order_item_id, row_number() OVER (PARTITION BY order_item_id) AS rn FROM lines)
WHERE rn > 1
"""

DETECT_MISSING_VALUES_SQL = """
SELECT 'missing_values' AS issue, CAST(order_item_id AS VARCHAR) AS key, 'critical field null' AS detail
FROM lines WHERE sales IS NULL OR quantity IS NULL
"""

DETECT_DEMAND_SHOCKS_SQL = """
WITH a AS (
  SELECT category_name, week, demand_units,
         CASE WHEN count(demand_units) OVER w >= 4 THEN quantile_cont(demand_units, 0.5) OVER w END AS med
  FROM wk WINDOW w AS (PARTITION BY category_name ORDER BY week ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING)),
b AS (SELECT *, demand_units - med AS r FROM a),
c AS (
  SELECT *, CASE WHEN count(r) OVER w >= 4 THEN quantile_cont(abs(r), 0.5) OVER w END AS m
  FROM b WINDOW w AS (PARTITION BY category_name ORDER BY week ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING))
SELECT 'demand_shock' AS issue, category_name || '|' || strftime(week, '%Y-%m-%d') AS key,
       'robust z=' || printf('%+.1f', round_even(0.6745 * r / m * 10, 0) / 10) || ' vs rolling median' AS detail
FROM c WHERE m IS NOT NULL AND m > 0 AND abs(0.6745 * r / m) > 3.5
"""

DETECT_FORECAST_DRIFT_SQL = """
SELECT 'forecast_drift' AS issue, category_name || '|' || strftime(week, '%Y-%m-%d') AS key,
       'drift ' || printf('%.0f', round_even(abs(demand_units - forecast_units) / forecast_units * 100, 0)) || '%' AS detail
FROM wk
WHERE forecast_units <> 0 AND abs(demand_units - forecast_units) / forecast_units * 100 > 15
"""

ROUTE_SQL = """
SELECT issue, key, detail,
       CASE issue WHEN 'cost_spike' THEN 'critical' WHEN 'sla_breach' THEN 'high'
                  WHEN 'duplicate_transactions' THEN 'high' WHEN 'demand_shock' THEN 'high'
                  WHEN 'missing_values' THEN 'medium' WHEN 'multivariate_outlier' THEN 'medium'
                  WHEN 'forecast_drift' THEN 'medium' END AS severity,
       CASE issue WHEN 'cost_spike' THEN 'Finance Ops' WHEN 'sla_breach' THEN 'Logistics'
                  WHEN 'duplicate_transactions' THEN 'Order Management' WHEN 'demand_shock' THEN 'Demand Planning'
                  WHEN 'missing_values' THEN 'Data Engineering' WHEN 'multivariate_outlier' THEN 'Analytics Review'
                  WHEN 'forecast_drift' THEN 'Demand Planning' END AS route_to
FROM alerts_raw
"""

WEEK_OVER_WEEK_CHANGE_SQL = """
SELECT category_name, week, demand_units,
       CASE WHEN lag(demand_units) OVER w <> 0 THEN demand_units / lag(demand_units) OVER w - 1 END AS wow_change
FROM wk WINDOW w AS (PARTITION BY category_name ORDER BY week)
"""

ROBUST_ZSCORE_SQL = """
WITH m AS (SELECT quantile_cont(order_item_total, 0.5) AS med FROM tx),
d AS (SELECT quantile_cont(abs(order_item_total - m.med), 0.5) AS mad FROM tx, m)
SELECT order_item_id, order_item_total,
       0.6745 * (order_item_total - m.med) / CASE WHEN d.mad = 0 THEN 1e-9 ELSE d.mad END AS z
FROM tx, m, d
"""
