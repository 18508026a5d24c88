"""Winnowing: a few positioned hashes that stand for a sequence of words.

Every ``gram`` consecutive words give one hash, and of every ``window`` consecutive hashes the
smallest is kept, the rightmost one on ties. Two texts that share a span of at least
``gram + window - 1`` words therefore share a kept hash inside that span.

A kept hash and its position are packed into one 64-bit number, hash bits above position bits, so
that the smallest packed number of a window is the rightmost smallest hash. All steps are built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION_BITS = 28
_POSITIONS = (1 << POSITION_BITS) - 1


def gram_hashes(hashes: Column, gram: int) -> Column:
    """Hash of every ``gram`` consecutive items; a shorter, non-empty sequence is one gram."""
    n = F.size(hashes)
    return F.when(
        n >= gram, F.transform(F.sequence(F.lit(1), n - gram + 1), lambda i: F.xxhash64(F.slice(hashes, i, gram)))
    ).otherwise(F.when(n > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<long>")))


def with_fingerprint(df: DataFrame, hashes: str, name: str, gram: int, window: int) -> DataFrame:
    """Add array column ``name``: the winnowed grams of the word hashes in column ``hashes``."""
    packed = F.transform(
        gram_hashes(F.col(hashes), gram),
        lambda h, i: h.bitwiseAND(F.lit(~_POSITIONS)).bitwiseOR(F.lit(_POSITIONS) - i),
    )
    grams, n = F.col(f"{name}__grams"), F.size(f"{name}__grams")
    smallest = F.transform(
        F.sequence(F.lit(1), F.greatest(n - window + 1, F.lit(1))), lambda i: F.array_min(F.slice(grams, i, window))
    )
    return (
        df.withColumn(f"{name}__grams", packed)
        .withColumn(name, F.when(n > 0, F.array_distinct(smallest)).otherwise(grams))
        .drop(f"{name}__grams")
    )


def kept_hash(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS)


def kept_position(packed: Column) -> Column:
    """Index of the gram's first word, from 0."""
    return (F.lit(_POSITIONS) - packed.bitwiseAND(F.lit(_POSITIONS))).cast("int")
