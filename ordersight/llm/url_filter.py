"""URL filters: host rules, and gradient-boosted trees on lexical features where no rule applies.

The trees are trained on labelled URLs. Features are the URL's length, depth, share of digits, number
of parameters, character entropy, and how often labelled URLs with the same host ending are blocked.
All steps are built-in functions and the JVM's own tree learner.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.tables import materialize

FEATURES = ("url_length", "depth", "digit_share", "parameters", "entropy", "host_labels", "blocked_share")
# Most labelled URLs that the trees are trained on.
SAMPLE_SIZE = 20_000
TREES = 10
DEPTH = 4


class Rule(NamedTuple):
    """``block`` or allow a host with its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    block: bool


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` (host and path of the longest rule that fits, else NULL) and ``rule_blocks``."""
    fitting = F.lit(None).cast("struct<rule:string,blocks:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        outcome = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.block).alias("blocks"))
        fitting = F.when(host & F.startswith("path", F.lit(rule.path)), outcome).otherwise(fitting)
    return pages.withColumn("fitting", fitting).select(
        *pages.columns, F.col("fitting.rule").alias("rule"), F.col("fitting.blocks").alias("rule_blocks")
    )


def _lexical(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    n = F.greatest(F.char_length(url), F.lit(1))
    count = lambda c: F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))
    share = lambda c: count(c) / n
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda s, c: s - F.when(c == "", 0.0).otherwise(share(c) * F.log2(F.greatest(share(c), F.lit(1e-9)))))
    return pages.select(
        "*",
        F.char_length(url).cast("double").alias("url_length"),
        F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double").alias("depth"),
        (F.char_length(F.regexp_replace(url, "[^0-9]", "")) / n).alias("digit_share"),
        F.regexp_count(url, F.lit("[?&][^?&#]")).cast("double").alias("parameters"),
        entropy.alias("entropy"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_labels"),
        F.element_at(F.split("host", r"\."), -1).alias("ending"),
    )


def _ending_statistics(labelled: DataFrame) -> DataFrame:
    """Per host ending its ``blocked_share``, the smoothed share of blocked URLs among the labelled ones."""
    urls = labelled.select("url", "ending", "blocked").distinct()
    share = (F.sum(F.col("blocked").cast("double")) + 1) / (F.count("*") + 2)
    return materialize(urls.groupBy("ending").agg(share.alias("blocked_share")))


def _with_ending_statistics(pages: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``blocked_share`` of each URL's host ending, 0.5 for an ending without labelled URLs."""
    return pages.join(known, "ending", "left").fillna({"blocked_share": 0.5})


def filter_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, the deciding ``rule``, ``verdict`` and ``score``.

    ``labelled`` (``url``, ``blocked``) trains the trees; by default it is the URLs that a rule
    decides. ``verdict`` is ``allow`` or ``block``: the rule's, else that of the trees, whose
    ``score`` is the chance of being blocked. Without labelled URLs of both kinds the trees have
    nothing to learn from, and what no rule decides is allowed with score 0.5.
    """

    def described(df: DataFrame, *others: str) -> DataFrame:
        host, path = split_url(F.col("url"))
        url = F.col("url").cast("string").alias("url")
        return _lexical(df.select(*others, url, host.alias("host"), path.alias("path")))

    judged = apply_rules(described(pages, "page_id"), rules)
    if labelled is None:
        samples = judged.where("rule is not null").withColumn("blocked", F.col("rule_blocks"))
    else:
        samples = described(labelled.where("blocked is not null"), "blocked")
    every = samples.select("url", "ending", *FEATURES[:-1], F.col("blocked").cast("boolean").alias("blocked"))
    samples = materialize(every.distinct().orderBy(F.xxhash64("url"), "url").limit(SAMPLE_SIZE))

    kinds = samples.select("blocked").distinct().count()
    if kinds == 2:
        known = _ending_statistics(every)
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        train = vectors.transform(_with_ending_statistics(samples, known)).select("features", F.col("blocked").cast("double").alias("label"))
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(train)
        scored = model.transform(vectors.transform(_with_ending_statistics(judged, known)))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    else:
        scored = judged.withColumn("score", F.lit(0.5))
    blocks = F.coalesce(F.col("rule_blocks"), F.col("score") > 0.5)
    verdict = F.when(blocks, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
