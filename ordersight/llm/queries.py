"""The operators applied to the tables of a data folder: functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import decontamination, fingerprints, language, lexical_search, line_dedup, mixing, ngram_join, personal_data, phrases, secret_scan, toxicity, url_filter
from ordersight.llm import near_duplicates as near


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document by its word pairs, and whether it is the one to keep."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited copy of it."""
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.edited_fingerprints(_table(spark, data_dir, "documents"), ranges)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that occur in benchmark passages."""
    return decontamination.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: known formats and random-looking strings."""
    return secret_scan.scan(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of every document in a mix of sources with limited repetition."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).drop("text")


def _fold(n: int) -> Column:
    """Evaluation fold of a document, 0 to n - 1, from a checksum of its id; NULL without id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned on the folds that are not held out."""
    docs = _table(spark, data_dir, "documents")
    found = language.detect(docs, language.train(docs.where(_fold(4) != 2)))
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned on the folds that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels"), _fold(3) != 1)
    found = toxicity.score(docs, model)
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.scan(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one, and where they were."""
    return line_dedup.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))


URL_RULES = (
    url_filter.Rule("org", "/", False),
    url_filter.Rule("example.org", "/es/", True),
    url_filter.Rule("example.org", "/en/1", True),
    url_filter.Rule("com", "/fr/", False),
    url_filter.Rule("com", "/de/", True),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every crawled URL; the URLs that the rules decide train the trees for the others."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match every benchmark item best, by the words they share."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share most of their five-word shingles."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"))
