"""Toxicity scores by non-negative positive-unlabelled learning.

Only toxic examples are confirmed; everything else is unlabelled and holds toxic texts as well. The
classifier is a logistic model on hashed words and word beginnings. It minimises the risk estimated
from positives and unlabelled texts with the class prior, where the part that stands for the
negatives is kept from falling below zero.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm import tokens
from ordersight.llm.tables import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 21
BEGINNINGS = (4, 5, 6, 7, 8)
MAX_FEATURES = 3000
# Documents of either kind in the training sample, about.
SAMPLE_POSITIVE = 3000
SAMPLE_UNLABELLED = 6000


@dataclass
class Model:
    """Weight per feature bucket, and the bias with its correction for the number of words."""

    weights: np.ndarray
    bias: float
    length_weight: float


def word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of texts: a feature bucket per word and kind of feature, and each text's first word.

    The features of a word are itself and its first bytes, where it goes on after them; those that
    do not apply are bucket 0.
    """
    table = tokens.folded_codes()
    for _, _, data, offsets in tokens.text_chunks(texts):
        starts, ends, first = tokens.runs(data, offsets, tokens.LETTERS[data])
        if not len(starts):
            yield np.zeros((0, 1 + len(BEGINNINGS)), dtype=np.int64), first
            continue
        stops = [ends] + [np.minimum(starts + n, ends) for n in BEGINNINGS]
        features = np.stack(tokens.prefix_hashes(data, starts, stops, table), axis=1)
        features = (features % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
        features[:, 1:][np.stack([stop == ends for stop in stops[1:]], axis=1)] = 0
        yield features, first


def _log_length(n_words: np.ndarray) -> np.ndarray:
    return np.log1p(n_words / 100)


def _feature_counts(texts: DataFrame) -> DataFrame:
    """Per row of ``text, positive``: number of words, and its feature buckets with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for features, first in word_features(batch.column(0)):
                words = np.diff(first)
                cells = np.repeat(np.arange(len(words)), words)[:, None] * BUCKETS + features
                cells, counts = np.unique(cells[features > 0], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(words) + 1) * BUCKETS), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).slice(row, len(words)),
                        pa.array(words, pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(cells % BUCKETS, pa.int32())),
                        pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                    ],
                    names=["positive", "words", "buckets", "counts"],
                )
                row += len(words)

    return texts.select("text", "positive").mapInArrow(count, "positive boolean, words long, buckets array<int>, counts array<int>")


def _telling_features(sample: DataFrame, n_positive: int, n_unlabelled: int) -> DataFrame:
    """Buckets clearly more frequent in confirmed texts, by the z-score of the two shares."""
    p, q = F.col("seen") / n_positive, F.col("elsewhere") / n_unlabelled
    both = (F.col("seen") + F.col("elsewhere") + 1) / (n_positive + n_unlabelled)
    z = (p - q) / F.sqrt(both * (1 - F.least(both, F.lit(0.999))) * (1 / n_positive + 1 / n_unlabelled))
    counted = sample.select(F.col("positive").cast("int").alias("p"), F.explode("buckets").alias("bucket")).groupBy("bucket")
    return (
        counted.agg(F.sum("p").alias("seen"), F.sum(1 - F.col("p")).alias("elsewhere"))
        .where((z > 3) & (p > 2 * q))
        .orderBy(F.desc(z), "bucket")
        .limit(MAX_FEATURES)
        .select("bucket")
    )


def fit(
    chosen: np.ndarray, row: np.ndarray, col: np.ndarray, times: np.ndarray, words: np.ndarray, positive: np.ndarray,
    prior: float, steps: int = 400,
) -> Model:
    """Train on texts of which ``positive`` marks the confirmed ones; the others are unlabelled.

    Text ``row`` holds feature ``chosen[col]`` as often as ``times`` says.
    """
    n, size = len(words), _log_length(words)
    n_positive, n_unlabelled = int(positive.sum()), int((~positive).sum())
    w, b, a = np.zeros(len(chosen)), -2.0, 0.0
    moments = [np.zeros(len(chosen) + 2), np.zeros(len(chosen) + 2)]
    for step in range(1, steps + 1):
        score = np.bincount(row, weights=w[col] * times, minlength=n) + b + a * size
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        loss_negative = np.logaddexp(0, score)
        negative_risk = loss_negative[~positive].mean() - prior * loss_negative[positive].mean()
        slope = np.zeros(n)
        if negative_risk >= 0:
            slope[positive] = prior * (chance[positive] - 1) / n_positive - prior * chance[positive] / n_positive
            slope[~positive] = chance[~positive] / n_unlabelled
        else:  # the estimate went below zero: step back on that part instead of fitting it further
            slope[positive] = prior * chance[positive] / n_positive
            slope[~positive] = -chance[~positive] / n_unlabelled
        gradient = np.concatenate(
            [np.bincount(col, weights=slope[row] * times, minlength=len(w)) + 1e-4 * w, [slope.sum(), (slope * size).sum()]]
        )
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        w, b, a = w - move[:-2], b - move[-2], a - move[-1]
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[chosen] = w
    return Model(weights, float(b), float(a))


def predict(texts: pa.Array, model: Model) -> np.ndarray:
    """Chance of being toxic for every text."""
    scores = []
    for features, first in word_features(texts):
        total = np.concatenate([[0.0], np.cumsum(model.weights[features].sum(axis=1, dtype=np.float64))])
        words = np.diff(first)
        score = total[first[1:]] - total[first[:-1]] + model.bias + model.length_weight * _log_length(words)
        scores.append(1 / (1 + np.exp(-np.clip(score, -30, 30))))
    return np.concatenate(scores) if scores else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame, learn: Column) -> Model:
    """Fit a model on documents for which ``learn``, a condition on ``doc_id``, holds.

    Confirmed texts are those that ``labels`` (``doc_id``, ``toxic``) marks 1; the unlabelled ones
    are drawn from all documents. Both are samples by a hash of the id, of about ``SAMPLE_POSITIVE``
    and ``SAMPLE_UNLABELLED`` whole texts. Their features are counted and chosen by Spark; the driver
    fits on the chosen ones. The class prior is the share of confirmed texts among the labelled.
    """
    marked = labels.where(learn & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marked.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.01
    texts = docs.where(learn & F.col("text").isNotNull()).select("doc_id", F.col("text").cast("string"))
    confirmed = texts.select("doc_id").join(marked.where("toxic = 1"), "doc_id", "left_semi")
    drawn = _drawn(confirmed, SAMPLE_POSITIVE).withColumn("positive", F.lit(True))
    drawn = drawn.unionByName(_drawn(texts.select("doc_id"), SAMPLE_UNLABELLED).withColumn("positive", F.lit(False)))
    sample = materialize(_feature_counts(texts.join(drawn, "doc_id")).withColumn("id", F.monotonically_increasing_id()))
    rows = sample.select("id", "positive", "words").toArrow().sort_by("id")
    positive = rows["positive"].to_numpy().astype(bool)
    if not positive.any() or positive.all():
        return Model(np.zeros(BUCKETS, dtype=np.float32), float(np.log(prior / (1 - min(prior, 0.99)))), 0.0)
    chosen = [r.bucket for r in _telling_features(sample, int(positive.sum()), int((~positive).sum())).collect()]
    held = sample.select("id", F.explode(F.arrays_zip("buckets", "counts")).alias("held")).select("id", "held.*")
    held = held.where(F.col("buckets").isin(chosen)).toArrow()
    chosen = np.array(chosen, dtype=np.int64)
    column = np.zeros(BUCKETS, dtype=np.int64)
    column[chosen] = np.arange(len(chosen))
    row = np.searchsorted(rows["id"].to_numpy(), held["id"].to_numpy())
    return fit(chosen, row, column[held["buckets"].to_numpy()], held["counts"].to_numpy(), rows["words"].to_numpy(), positive, min(prior, 0.9))


def _drawn(ids: DataFrame, n: int) -> DataFrame:
    """About ``n`` of the distinct ids, always the same ones."""
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    return ids.where(chance * max(ids.count(), 1) < n).distinct()


def score(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Only the text is looked at. NULL and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias, model.length_weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = Model(*shared.value)
        for batch in batches:
            scores = predict(batch.column(1), learned)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, predicted int"
    )
