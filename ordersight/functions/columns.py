"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps in the order extract are written month/day/year hour:minute with month, day and hour
# unpadded, minutes always two digits and no seconds.
ORDER_TIMESTAMP_FORMAT = "M/d/yyyy H:mm"
_ORDER_TIMESTAMP_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"

# Characters stripped from both ends of labels: ASCII white space and the no-break space.
OUTER_SPACE_CHARS = " \t\n\r\f\x0b\xa0"

_TWO_POW_32 = 4294967296.0


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, the way NumPy and pandas round.

    The value is scaled, rounded to an integer with ``rint`` and unscaled, so the result is the
    same as NumPy's ``round`` on the same double (``bround`` would round the shortest decimal
    text instead).
    """
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def round_half_away(col: Column, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals, the way SQL ``ROUND`` does."""
    scale = float(10**digits)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def hash_uniform(salt: str, key: Column, seed: int = 42) -> Column:
    """Seeded uniform draw in (0, 1) from a key: (first 8 hex digits of md5(seed|salt|key) + 0.5) / 2^32.

    The draw depends only on the key, never on partitioning or row order, so injected faults are
    reproducible at any scale and on any cluster layout.
    """
    text = F.concat(F.lit(f"{seed}|{salt}|"), key)
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long").cast("double") + F.lit(0.5)) / F.lit(
        _TWO_POW_32
    )


def hash_below(salt: str, key: Column, rate: float, seed: int = 42) -> Column:
    """Whether the draw of :func:`hash_uniform` is below ``rate``.

    The hex digits are compared as text, which takes half the time of making a number of them.
    """
    first_above = math.ceil(rate * _TWO_POW_32 - 0.5)
    # the digest is longer than the bound, so a digest that starts with the bound sorts after it
    bound = f"{max(first_above, 0):08x}" if first_above < _TWO_POW_32 else "g"
    return F.md5(F.concat(F.lit(f"{seed}|{salt}|"), key)) < F.lit(bound)


def iso_week_key(category: Column, week: Column) -> Column:
    """Key of a category-week: ``<category>|<yyyy-MM-dd>``."""
    return F.concat(category, F.lit("|"), F.date_format(week, "yyyy-MM-dd"))


def strip_label(col: Column) -> Column:
    """Remove leading and trailing spaces, tabs and no-break spaces; inner spaces stay."""
    return F.trim(col, F.lit(OUTER_SPACE_CHARS))


def parse_order_timestamp(col: Column) -> Column:
    """Parse extract text ``M/d/yyyy H:mm`` into a zone-less timestamp; anything else is NULL.

    The timestamp is put together from its parts, so the session's time zone has no say in it. They
    are cut out at plain characters, which costs far less on every line than splitting by a pattern.
    """
    date, clock = F.substring_index(col, " ", 1), F.substring_index(col, " ", -1)
    month, day_on = F.substring_index(date, "/", 1), F.substring_index(date, "/", -2)
    day, year = F.substring_index(day_on, "/", 1), F.substring_index(day_on, "/", -1)
    hour, minute = F.substring_index(clock, ":", 1), F.substring_index(clock, ":", -1)
    year, month, day, hour, minute = [part.try_cast("int") for part in (year, month, day, hour, minute)]
    parsed = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0).cast("decimal(8,6)"))
    return F.when(col.rlike(_ORDER_TIMESTAMP_SHAPE), parsed)


def nan_to_null(col: Column) -> Column:
    """NaN is not a value in this data model; it becomes NULL."""
    return F.when(~F.isnan(col), col)


def on_time(actual: Column | str = "ship_days_actual", scheduled: Column | str = "ship_days_scheduled") -> Column:
    """A line is on time when it shipped within its scheduled days; a NULL counts as late."""
    a = F.col(actual) if isinstance(actual, str) else actual
    s = F.col(scheduled) if isinstance(scheduled, str) else scheduled
    return F.coalesce(a <= s, F.lit(False))


def money_sum(col: Column | str) -> Column:
    """Sum money exactly as decimal(28,6) and cast back, so totals do not depend on row order.

    An infinite amount has no decimal form; it makes the total infinite instead of dropping out.
    """
    c = F.col(col) if isinstance(col, str) else col
    endless = F.abs(c.cast("double")) == float("inf")
    return F.coalesce(F.sum(F.when(endless, c.cast("double"))), F.sum(F.when(~endless, c).cast("decimal(28,6)")).cast("double"))


def mean_money(col: Column | str) -> Column:
    """Mean of money values: an exact decimal sum divided, as a double, by the count.

    NULL when there is no value. The sum does not depend on row order.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(money_sum(c), F.count(c).cast("double"))


def ship_delay() -> Column:
    """Days shipped past schedule: actual minus scheduled ship days (NULL if either is NULL)."""
    return F.col("ship_days_actual") - F.col("ship_days_scheduled")


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def week_start(col: Column | str) -> Column:
    """The Monday on or before the day of a date or timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")


def hash_uniform_sql(salt: str, key_sql: str, seed: int = 42) -> str:
    """The same seeded uniform as :func:`hash_uniform`, as a DuckDB SQL expression (for tests)."""
    return (
        f"((('0x' || substr(md5('{seed}|{salt}|' || ({key_sql})), 1, 8))::BIGINT + 0.5) / 4294967296.0)"
    )


# Largest number of rows one task generates when expanding a count.
EXPANSION_CHUNK = 1_000_000


def expand_counts(df, count_col: str, first: int = 1, chunk: int = EXPANSION_CHUNK, occurrence: str | None = None):
    """One row per unit of ``count_col``, numbered ``first``..count (into ``occurrence`` if given).

    A large count (a hot key: the NULL id, or a third of all rows) is first cut into chunks of at
    most ``chunk`` units and the chunks are spread over tasks, so no single task generates more
    than ``chunk`` rows. Small counts expand in place without a shuffle.
    """
    n = F.col(count_col).cast("long")
    units = n - first + 1
    small = df.where(units <= chunk)
    big = df.where(units > chunk)
    occ = occurrence or "_occurrence"
    small_rows = small.withColumn(occ, F.explode(F.sequence(F.lit(first).cast("long"), n)))
    pieces = big.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((units - 1) / chunk))))
    pieces = pieces.repartition("_chunk", *[c for c in df.columns if c != count_col])
    lo = F.lit(first) + F.col("_chunk") * chunk
    hi = F.least(lo + chunk - 1, n)
    big_rows = pieces.withColumn(occ, F.explode(F.sequence(lo, hi))).drop("_chunk")
    out = small_rows.unionByName(big_rows)
    return out if occurrence else out.drop(occ)


def exact_sum(col: Column) -> Column:
    """Sum of doubles through decimal(38,12): the total does not depend on row order or partitioning."""
    return F.sum(col.cast("decimal(38,12)")).cast("double")


def exact_mean(col: Column) -> Column:
    """Mean through :func:`exact_sum` (NULL when there is no value)."""
    return F.try_divide(exact_sum(col), F.count(col).cast("double"))
