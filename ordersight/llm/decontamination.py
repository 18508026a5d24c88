"""Benchmark passages in documents, found by winnowing.

Documents and benchmark items are both winnowed to the smallest word-gram hash of every sliding
window. Any shared span as long as an item window has a kept hash in common, so joining the kept
hashes finds every place to look at; each hit is then extended to the windows around it, which are
compared with the benchmark's windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.tables import materialize
from ordersight.llm.winnowing import kept_hash, kept_position, with_fingerprint

SPAN = 13
GRAM = 5

# Letters A-Z are folded; a word is a run of digits, letters and characters beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(_WORD), F.lit(0))


def _word_hashes(text: str) -> Column:
    # lower() is much faster than translate() but would also fold letters beyond ASCII
    fold = lambda w: F.when(F.octet_length(w) == F.char_length(w), F.lower(w)).otherwise(F.translate(w, _UPPER, _LOWER))
    return F.transform(_words(text), lambda w: F.xxhash64(fold(w)))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _windows(items: DataFrame, span: int) -> DataFrame:
    """``window`` hash, ``length`` and ``item_id`` of every item window; short items are one window."""
    length = F.least(F.size("hashes"), F.lit(span))
    return (
        items.where(F.size("hashes") > 0)
        .withColumn("length", length)
        .select("item_id", "length", "hashes", F.explode(F.sequence(F.lit(1), F.size("hashes") - length + 1)).alias("at"))
        .select(F.xxhash64(F.slice("hashes", F.col("at"), F.col("length"))).alias("window"), "length", "item_id")
        .distinct()
    )


def _span_hits(hashed: DataFrame, items: DataFrame, windows: DataFrame, span: int, gram: int) -> DataFrame:
    """Document windows of ``span`` words that occur in the benchmark: ``key``, ``start``, ``length``, ``window``."""
    reach = span - gram
    marks = materialize(
        with_fingerprint(items.where(F.size("hashes") >= span), "hashes", "marks", gram, reach + 1)
        .select(F.explode("marks").alias("mark"))
        .select(kept_hash(F.col("mark")).alias("mark"))
        .distinct()
    )
    begin = F.greatest(F.col("position") - reach, F.lit(0))
    # explode() would have Spark filter on the array's size first and so compute all of it twice
    places = (
        with_fingerprint(hashed, "hashes", "marks", gram, reach + 1)
        .select("key", "hashes", F.explode_outer("marks").alias("packed"))
        .select("key", "hashes", kept_hash(F.col("packed")).alias("mark"), kept_position(F.col("packed")).alias("position"))
        .select("key", "mark", begin.alias("begin"), F.slice("hashes", begin + 1, span + reach).alias("around"))
    )
    starts = F.sequence(F.lit(0), F.size("around") - span)
    return (
        places.join(marks, "mark", "left_semi")
        .where(F.size("around") >= span)
        .select("key", "begin", "around", F.explode(starts).alias("step"))
        .select(
            "key",
            (F.col("begin") + F.col("step")).alias("start"),
            F.lit(span).alias("length"),
            F.xxhash64(F.slice("around", F.col("step") + 1, span)).alias("window"),
        )
        .join(windows.select("window", "length").distinct(), ["window", "length"], "left_semi")
    )


def _short_hits(hashed: DataFrame, items: DataFrame, windows: DataFrame, span: int) -> DataFrame:
    """Occurrences of items shorter than ``span``, looked for wherever their first word stands."""
    openings = items.where((F.size("hashes") > 0) & (F.size("hashes") < span)).select(
        F.element_at("hashes", 1).alias("word"), F.size("hashes").alias("length")
    )
    around = F.slice("hashes", F.col("start") + 1, span - 1)
    return (
        hashed.select("key", "hashes", F.posexplode_outer("hashes").alias("start", "word"))
        .select("key", "start", "word", around.alias("around"))
        .join(openings.distinct(), "word")
        .where(F.size("around") >= F.col("length"))
        .select("key", "start", "length", F.xxhash64(F.slice("around", F.lit(1), F.col("length"))).alias("window"))
        .join(windows.select("window", "length").distinct(), ["window", "length"], "left_semi")
    )


def _covered(spans: Column) -> Column:
    """Number of words in the union of ``(start, length)`` spans."""
    state = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("until"))

    def extend(s: Column, x: Column) -> Column:
        end = F.greatest(x.start + x.length, s.until)
        return F.struct((s.covered + end - F.greatest(x.start, s.until)).alias("covered"), end.alias("until"))

    return F.aggregate(F.sort_array(spans), state, extend, lambda s: s.covered.cast("long"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """How much of every document occurs in a benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. A window is ``span`` consecutive item words; an item of fewer words is one window.
    Returns per document ``n_words``, ``n_hit`` (words inside an occurrence of any window),
    ``n_items`` (items with an occurring window), ``items_sha256`` (of the sorted item ids) and
    ``contaminated`` (at least a twentieth of the words are hit). NULL texts have no words; an item
    without id counts under the empty id; repeated rows are judged alike.
    """
    items = materialize(
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), _word_hashes("text").alias("hashes"))
    )
    windows = materialize(_windows(items, span))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    hashed = texts.select(_row_key().alias("key"), _word_hashes("text").alias("hashes"))
    hits = _span_hits(hashed, items, windows, span, gram)
    if not windows.where(F.col("length") < span).isEmpty():
        hits = hits.unionByName(_short_hits(hashed, items, windows, span))
    hits = materialize(hits)

    covered = hits.groupBy("key").agg(_covered(F.collect_set(F.struct("start", "length"))).alias("n_hit"))
    found = (
        hits.select("key", "window", "length")
        .distinct()
        .join(windows, ["window", "length"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        texts.select("doc_id", _row_key().alias("key"), F.size(_words("text")).cast("long").alias("n_words"))
        .join(covered.join(found, "key"), "key", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
            ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; all columns are kept, and rows without id stay."""
    dropped = materialize(benchmark_overlap(docs, benchmark).where("contaminated").select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
