"""Shared column expressions and DataFrame helpers used across the operators."""

from ordersight.functions.columns import (
    exact_mean,
    exact_sum,
    expand_counts,
    hash_uniform,
    iso_week_key,
    mean_money,
    money_sum,
    month_start,
    nan_to_null,
    on_time,
    parse_order_timestamp,
    round_half_away,
    round_half_even,
    ship_delay,
    strip_label,
    week_start,
)

__all__ = [
    "exact_mean",
    "exact_sum",
    "expand_counts",
    "hash_uniform",
    "iso_week_key",
    "mean_money",
    "money_sum",
    "month_start",
    "nan_to_null",
    "on_time",
    "parse_order_timestamp",
    "round_half_away",
    "round_half_even",
    "ship_delay",
    "strip_label",
    "week_start",
]
