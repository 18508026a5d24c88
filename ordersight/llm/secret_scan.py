"""Secrets in text: known formats, and strings that look random to a pair of Markov models.

Three formats are matched by pattern: assignments to a secret-like name, access keys and long
hexadecimal runs. Beyond them, long unbroken strings are scored by two character Markov models, one
of random strings and one of ordinary words, and reported where the log-likelihood ratio is clearly
in favour of random. All steps are built-in column functions.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
PATTERNS = {
    ASSIGN: r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"AKIA[A-Z0-9]{16,}",
    HEX: r"[0-9a-f]{24,}",
    RANDOM: r"[A-Za-z0-9+/_=-]{20,}",
}
SAMPLE_SIZE = 20_000
MIN_RATIO = 12.0

# Symbols of a scored string lie between these two characters.
_FIRST, _LAST = ord("+"), ord("z")
_SYMBOLS = _LAST - _FIRST + 1


# Matches whose spans are gathered at a time; an array is copied whenever a span is added to it.
_SLICE = 256


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep inside it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, kind: str, keep=None) -> Column:
    """``(start, kind, end)`` of all matches, leftmost first, in code points.

    The pieces between matches and the matches themselves alternate, so their lengths add up to the
    positions: first over whole slices of matches, then within each slice. ``keep`` filters matches
    after they have consumed their text.
    """
    pieces = F.split(text, PATTERNS[kind], -1)
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    parts = F.arrays_zip(pieces.alias("piece"), found.alias("match"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.char_length(x["piece"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        kept = x["match"].isNotNull() if keep is None else x["match"].isNotNull() & keep(x["match"])
        return F.struct(end.alias("at"), F.when(kept, F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"))

    def length(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda n, x: n + F.char_length(x["piece"]) + F.coalesce(F.char_length(x["match"]), F.lit(0)))

    def positions(slices: Column) -> Column:
        return F.aggregate(slices, F.array(F.lit(0)), lambda ends, part: F.concat(ends, F.array(F.element_at(ends, -1) + length(part))))

    def gathered(slices: Column) -> Column:
        placed = F.arrays_zip(slices.alias("part"), F.slice(positions(slices), 1, F.size(slices)).alias("at"))
        begin = lambda x: F.struct(x["at"].alias("at"), none.alias("spans"))
        return F.flatten(F.transform(placed, lambda x: F.aggregate(x["part"], begin(x), step, lambda s: s["spans"])))

    sliced = lambda all_parts: F.transform(
        F.sequence(F.lit(1), F.size(all_parts), F.lit(_SLICE)), lambda i: F.slice(all_parts, i, _SLICE)
    )
    return F.when(text.rlike(PATTERNS[kind]), _bound(_bound(parts, sliced), gathered)).otherwise(none)


def known_formats(df: DataFrame, text: str = "text") -> DataFrame:
    """Add array column ``base``: spans of the three known formats, by start and then kind."""
    t = F.col(text)
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    named = F.lower(t)
    mentions = F.lit(False)
    for name in NAMES:
        mentions = mentions | named.contains(name)
    value = lambda m: F.char_length(F.regexp_extract(m, PATTERNS[ASSIGN], 2)) >= 6
    assign = F.when(mentions, _spans(t, ASSIGN, value)).otherwise(none)
    return df.withColumn("base", F.sort_array(F.concat(assign, _spans(t, ACCESS), _spans(t, HEX))))


def labelled_samples(texts: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """``(sample, secret)`` rows to train on: ordinary long words, and random strings.

    At most ``size`` distinct words of eight or more letters are taken, in hash order. Each is
    paired with strings that have the alphabets of real keys but the randomness of a digest.
    """
    words = (
        texts.select(F.explode_outer(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{8,40}(?![A-Za-z0-9+/_=-])"), F.lit(0))).alias("sample"))
        .where("sample is not null")
        .distinct()
        .orderBy(F.xxhash64("sample"), "sample")
        .limit(size)
    )
    digest = F.sha2("sample", 256)
    random = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)))
    return words.select("sample", F.lit(False).alias("secret")).unionByName(
        words.select(F.explode(random).alias("sample"), F.lit(True).alias("secret"))
    )


def train_ratio(samples: DataFrame, backing: float = 5.0) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every pair of neighbouring symbols.

    A symbol's chance after another one is backed by its overall chance, which weighs as much as
    ``backing`` observations, so digits and capitals are unlikely in words after any symbol. The
    table has a fixed size: one number for each pair of symbols.
    """
    at = F.explode(F.sequence(F.lit(1), F.char_length("sample") - 1)).alias("at")
    pairs = (
        samples.where(F.char_length("sample") > 1)
        .select("secret", "sample", at)
        .groupBy("secret", F.substring("sample", F.col("at"), F.lit(2)).alias("pair"))
        .count()
        .where(F.col("pair").rlike(r"^[+-z]{2}$"))
        .collect()
    )
    counts: dict[tuple[bool, str], float] = defaultdict(float)
    for row in pairs:
        a, b = row.pair
        for part in (a + b, a + "*", "*" + b, "**"):
            counts[row.secret, part] += row["count"]

    def log_probability(secret: bool, a: str, b: str) -> float:
        overall = (counts[secret, "*" + b] + 0.5) / (counts[secret, "**"] + 0.5 * _SYMBOLS)
        return math.log((counts[secret, a + b] + backing * overall) / (counts[secret, a + "*"] + backing))

    symbols = [chr(c) for c in range(_FIRST, _LAST + 1)]
    return [log_probability(True, a, b) - log_probability(False, a, b) for a in symbols for b in symbols]


def _ratio(string: Column, table: Column) -> Column:
    code = lambda i: F.ascii(F.substring(string, i, F.lit(1))) - _FIRST
    steps = F.sequence(F.lit(1), F.char_length(string) - 1)
    return F.aggregate(steps, F.lit(0.0), lambda s, i: s + F.element_at(table, code(i) * _SYMBOLS + code(i + 1) + 1))


def find_secrets(docs: DataFrame, ratio: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """Per document: ``doc_id``, ``base`` (spans of known formats) and ``spans`` (those and random strings).

    A span is ``(start, kind, end)`` in code points, end exclusive, ``kind`` an index into ``KINDS``.
    Random strings that touch a known format are not reported again. NULL texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratio)), ",").cast("array<double>")
    random = _spans(F.col("text"), RANDOM, lambda m: _ratio(m, table) >= min_ratio)
    apart = F.filter("random", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return (
        known_formats(texts)
        .withColumn("random", random)
        .select("doc_id", "base", F.sort_array(F.concat("base", apart)).alias("spans"))
    )


def span_text(spans: str) -> Column:
    """``kind:start:end`` entries, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every document as counts per format, a digest of the known formats, and all spans."""
    found = find_secrets(docs, train_ratio(labelled_samples(docs.select(F.col("text").cast("string")))))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        count(ASSIGN).alias("n_assign"),
        count(ACCESS).alias("n_access"),
        count(HEX).alias("n_hex"),
        F.sha2(span_text("base"), 256).alias("base_sha256"),
        span_text("spans").alias("spans"),
    )
