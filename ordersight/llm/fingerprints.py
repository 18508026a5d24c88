"""Document fingerprints by winnowing, and how alike two fingerprints are."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.tables import materialize
from ordersight.llm.winnowing import kept_hash, kept_position, with_fingerprint

GRAM = 5
WINDOW = 8


def add_fingerprint(df: DataFrame, text: str, name: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add column ``name``, the winnowed fingerprint of the whole text in column ``text``.

    Words are runs without white space. NULL and blank texts have an empty fingerprint; a text of
    fewer than ``gram`` words has one hash over all of them. Two texts that share a span of
    ``gram + window - 1`` words share a hash.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    hashes = f"{name}__words"
    df = df.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    return with_fingerprint(df, hashes, name, gram, window).drop(hashes)


def as_text(fingerprint: Column) -> Column:
    """``hash:position`` entries, hashes in hexadecimal, comma-joined in text order."""
    entry = lambda p: F.concat(F.lower(F.hex(kept_hash(p).bitwiseAND(F.lit((1 << 36) - 1)))), F.lit(":"), kept_position(p))
    return F.array_join(F.transform(fingerprint, entry), ",")


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two fingerprints' hashes, from 0 to 1; two empty ones are alike."""
    x, y = F.transform(a, kept_hash), F.transform(b, kept_hash)
    union = F.size(F.array_union(x, y))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(x, y)) / union)


def with_next(docs: DataFrame, derive: Callable[[DataFrame], DataFrame], ranges: int) -> DataFrame:
    """Documents (``doc_id``, ``text``) with their successors in descending id order.

    ``derive`` adds columns computed from the text; every column but the id gets a ``next_`` one with
    the successor's value. The last document is followed by the first; NULL ids come last and ties
    are ordered by text. Documents are dealt into ``ranges`` of ids, and each range receives a copy
    of the row that follows it, so texts are shuffled once and no task sees more than its range.
    """
    steps = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", steps, 10 * ranges).alias("c")).first().c if ranges > 1 else []
    bounds = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>")
    of_id = F.coalesce(F.size(F.filter(bounds, lambda c: c <= F.col("doc_id"))), F.lit(-1))
    dealt = docs.select(of_id.alias("range"), "doc_id", "text")
    order = [F.col("doc_id").desc_nulls_last(), F.col("text").desc_nulls_last()]

    # the first document of every range: at most one id per range, so these are broadcast
    top = materialize(dealt.groupBy("range").agg(F.max("doc_id").alias("top")))
    first = (
        dealt.join(F.broadcast(top), "range")
        .where(F.col("doc_id").eqNullSafe(F.col("top")))
        .groupBy("range", "doc_id")
        .agg(F.max("text").alias("text"))
    )
    around = Window.orderBy("range")
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    above = F.coalesce(F.lead("range").over(around), F.min("range").over(whole))
    edges = first.select(above.alias("range"), F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("edge"))

    rows = derive(dealt.withColumn("edge", F.lit(False)).unionByName(edges))
    within = Window.partitionBy("range").orderBy("edge", *order)
    columns = [c for c in rows.columns if c not in ("range", "doc_id", "edge")]
    following = rows.select("*", *[F.lead(c).over(within).alias(f"next_{c}") for c in columns])
    return following.where("not edge").drop("range", "edge")


def edited_fingerprints(docs: DataFrame, ranges: int) -> DataFrame:
    """Fingerprints of every document and of an edited copy, to show how they follow an edit.

    The edited text keeps the first half of the document; its last ``floor(n_chars / 2)`` code
    points are replaced by as many from the start of the next document (descending ``doc_id``).
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints as text, and the likeness
    of the document to its edited copy and to the next document. NULL texts count as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    paired = with_next(texts, lambda df: add_fingerprint(df, "text", "marks"), ranges)
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = paired.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"),
        "marks",
        "next_marks",
    )
    return add_fingerprint(edited, "edited", "edited_marks").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("marks")).alias("fingerprint"),
        as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness("marks", "edited_marks").alias("near_edited"),
        likeness("marks", "next_marks").alias("near_next"),
    )
