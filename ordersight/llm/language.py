"""Language of whole texts and of their parts.

The scripts of a word's letters narrow the candidate languages. Every word is scored for each
candidate by its letter trigrams, and a Viterbi pass over the words, with a penalty for switching,
labels the spans of mixed-language text. A document's language is the one that holds most letters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm import tokens
from ordersight.llm.tables import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 15
# Documents per language in the training sample, on average.
SAMPLE_PER_LANGUAGE = 5000
SWITCH_PENALTY = 12.0
UNKNOWN = "und"

# First code points of ranges and the script of their letters: 0 none, then Latin, Greek, Cyrillic,
# Armenian, Hebrew, Arabic, Indic, Thai and Lao, Georgian, Hangul, Kana, Han, other.
_RANGES = (
    (0x0000, 0), (0x00AA, 1), (0x00AB, 0), (0x00B5, 1), (0x00B6, 0), (0x00BA, 1), (0x00BB, 0), (0x00C0, 1),
    (0x00D7, 0), (0x00D8, 1), (0x00F7, 0), (0x00F8, 1), (0x02B0, 0), (0x0370, 2), (0x0400, 3), (0x0530, 4),
    (0x0590, 5), (0x0600, 6), (0x0780, 13), (0x0900, 7), (0x0E00, 8), (0x0F00, 13), (0x10A0, 9), (0x1100, 10),
    (0x1200, 13), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x2C00, 13), (0x2E00, 0), (0x3040, 11), (0x3100, 13),
    (0x3200, 0), (0x3400, 12), (0xA000, 13), (0xAC00, 10), (0xD7B0, 13), (0xF900, 12), (0xFB00, 13), (0xFE00, 0),
    (0xFE70, 6), (0xFF00, 0), (0x10000, 13), (0x1F000, 0), (0x20000, 12),
)
SCRIPTS = 14


@dataclass
class Model:
    """Languages, log-probability of each letter trigram, and the languages written in each script."""

    languages: list[str]
    trigrams: np.ndarray
    written: np.ndarray


def letter_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Per chunk: trigram bucket and byte position of every letter byte, first letter byte of every
    word, script and letters of every word, first and last code point of every word, first word of
    every text."""
    fold = np.arange(256, dtype=np.uint64)
    fold[65:91] += 32
    starts_of, script_of = np.array([r[0] for r in _RANGES]), np.array([r[1] for r in _RANGES])
    a, b, c = tokens.codes(3, 23)
    for _, _, data, offsets in tokens.text_chunks(texts):
        n = len(data)
        padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
        leads = np.flatnonzero(data >= 0xC0)
        b0, b1, b2, b3 = (padded[leads + i] for i in range(4))
        point = np.where(
            b0 < 0xE0,
            (b0 & 31) << 6 | b1 & 63,
            np.where(b0 < 0xF0, (b0 & 15) << 12 | (b1 & 63) << 6 | b2 & 63, (b0 & 7) << 18 | (b1 & 63) << 12 | (b2 & 63) << 6 | b3 & 63),
        )
        script = np.zeros(n + 3, dtype=np.int8)
        script[:n][tokens.byte_class((65, 90), (97, 122))[data]] = 1
        own = script_of[np.searchsorted(starts_of, point, side="right") - 1]
        script[leads] = own
        for i in range(1, 4):
            longer = b0 >= (0xC0, 0xE0, 0xF0)[i - 1]
            script[leads[longer] + i] = own[longer]
        script = script[:n]
        starts, ends, first = tokens.runs(data, offsets, script > 0)
        # a word ends where the script changes, as in text without spaces
        turns = np.flatnonzero((script[1:] != script[:-1]) & (script[1:] > 0) & (script[:-1] > 0)) + 1
        turns = np.setdiff1d(turns, starts, assume_unique=True)
        if len(turns):
            starts, ends = np.sort(np.append(starts, turns)), np.sort(np.append(ends, turns))
            first = np.searchsorted(starts, offsets)
        inside = np.flatnonzero(script > 0)
        begin = np.searchsorted(inside, starts)
        left = np.concatenate([[0], fold[data[:-1]]]).astype(np.uint64) if n else fold[data]
        right = np.concatenate([fold[data[1:]], [0]]).astype(np.uint64) if n else fold[data]
        left[starts], right[ends - 1] = 0, 0
        gram = tokens.mix(left[inside] * a + fold[data[inside]] * b + right[inside] * c) % np.uint64(BUCKETS)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        point_start = points[offsets[:-1]]
        doc = np.searchsorted(offsets, starts, side="right") - 1
        yield (
            gram.astype(np.int64), begin, script[starts], points[ends] - points[starts],
            points[starts] - point_start[doc], points[ends] - point_start[doc], first,
        )


def count_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram counts and letters per script of a column of texts."""
    grams, scripts = np.zeros(BUCKETS, dtype=np.int64), np.zeros(SCRIPTS, dtype=np.int64)
    for gram, _, script, letters, _, _, _ in letter_words(texts):
        grams += np.bincount(gram, minlength=BUCKETS)
        scripts += np.bincount(script, weights=letters, minlength=SCRIPTS).astype(np.int64)
    return grams, scripts


def build(languages: list[str], grams: np.ndarray, scripts: np.ndarray) -> Model:
    """Model from counts, a row per language; a language is written in scripts with 1 % of its letters."""
    grams = grams + 0.5
    logs = np.log(grams / grams.sum(axis=1, keepdims=True)).T
    written = (scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)).T
    return Model(languages, np.ascontiguousarray(logs, dtype=np.float32), written)


def word_scores(gram: np.ndarray, begin: np.ndarray, script: np.ndarray, model: Model) -> np.ndarray:
    """Score of every word for every language; languages not written in its script are ruled out.

    A script that no language uses says nothing.
    """
    scores = np.add.reduceat(model.trigrams[gram], begin, axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    known = model.written[script]
    return np.where(known.any(axis=1, keepdims=True), np.where(known, np.maximum(scores, -50), -100), 0).astype(np.float32)


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word, all texts in step: texts are ordered by length and drop out."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right")
    label = np.min_scalar_type(scores.shape[1])
    came_from = np.zeros(scores.shape, dtype=label)
    languages = np.arange(scores.shape[1], dtype=label)
    labels = np.zeros(len(scores), dtype=label)
    if not longest:
        return labels
    best = scores[begin[: active[0]]]
    for t in range(1, longest):
        n = active[t]
        if n < len(best):
            labels[begin[n : len(best)] + t - 1] = best[n:].argmax(axis=1)
            best = best[:n]
        top = best.argmax(axis=1)
        switched = best[np.arange(n), top][:, None] - penalty
        at = begin[:n] + t
        came_from[at] = np.where(best >= switched, languages, top[:, None])
        best = np.maximum(best, switched) + scores[at]
    labels[begin[: len(best)] + longest - 1] = best.argmax(axis=1)
    for t in range(longest - 1, 0, -1):
        at = begin[: active[t]] + t
        labels[at - 1] = came_from[at, labels[at]]
    return labels


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify(texts: pa.Array, model: Model, penalty: float) -> tuple[list[str], np.ndarray, list[list[dict]]]:
    """Language, its share of all letters of the text, and the language spans of every text."""
    n_languages = len(model.languages)
    if not len(texts) or not n_languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), [[] for _ in range(len(texts))]
    scored, parts = [np.zeros((0, n_languages), np.float32)], []
    for gram, begin, *part in letter_words(texts):  # the arrays per letter are dropped chunk by chunk
        if len(begin):
            scored.append(word_scores(gram, begin, part[0], model))
        parts.append(part)
    scores = np.concatenate(scored)
    script, letters, start, end = (np.concatenate([p[i] for p in parts]) for i in range(4))
    known_letters = np.where(model.written[script].any(axis=1), letters, 0)
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[4]) for p in parts]))])
    labels = viterbi(scores, first, penalty)

    n = len(first) - 1
    doc = np.repeat(np.arange(n), np.diff(first))
    share = np.bincount(doc * n_languages + labels, weights=known_letters, minlength=n * n_languages).reshape(n, n_languages)
    total = np.bincount(doc, weights=letters, minlength=n)
    top = share.argmax(axis=1)
    score = share[np.arange(n), top] / np.maximum(total, 1)
    languages = [model.languages[i] for i in top]
    # the ranges of other scripts hold digits and marks as well
    letterless = [int(i) for i in np.flatnonzero(np.bincount(doc, weights=script == 1, minlength=n) == 0) if not _has_letter(texts[int(i)].as_py())]
    for i in letterless:
        languages[i], score[i] = UNKNOWN, 0

    change = np.ones(len(labels), dtype=bool)
    change[1:] = (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])
    opens = np.flatnonzero(change)
    closes = np.append(opens[1:], len(labels)) - 1 if len(opens) else opens
    spans: list[list[dict]] = [[] for _ in range(n)]
    for d, s, e, label in zip(doc[opens].tolist(), start[opens].tolist(), end[closes].tolist(), labels[opens].tolist()):
        spans[d].append({"start": s, "end": e, "lang": model.languages[label]})
    for i in letterless:
        spans[i] = []
    return languages, score, spans


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from ``text`` and non-NULL ``lang``, on about ``per_language`` documents of each language.

    Documents are drawn by a hash of their text; counts are summed by Spark, and the driver receives
    one fixed-size row per language.
    """
    labelled = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    sizes = materialize(labelled.groupBy("lang").count())
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(1e6 * per_language) / F.col("count")
    sample = labelled.join(sizes, "lang").where(draw).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            names = batch.column(0)
            for name in names.unique().to_pylist():
                own = count_letters(batch.column(1).filter(pc.equal(names, name)))
                totals[name] = [x + y for x, y in zip(totals[name], own)] if name in totals else list(own)
        for name, (grams, scripts) in totals.items():
            used = np.flatnonzero(grams)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name] * (len(used) + SCRIPTS)),
                    pa.array(np.concatenate([used, BUCKETS + np.arange(SCRIPTS)]), pa.int32()),
                    pa.array(np.concatenate([grams[used], scripts])),
                ],
                names=["lang", "bucket", "n"],
            )

    rows = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    table = np.zeros((len(languages), BUCKETS + SCRIPTS))
    index = {name: i for i, name in enumerate(languages)}
    table[[index[x] for x in rows["lang"].to_pylist()], rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return build(languages, table[:, :BUCKETS], table[:, BUCKETS:])


def detect(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred``, ``score`` (its share of the letters) and ``spans``.

    Only the text is looked at. ``lang_pred`` is ``und`` with score 0 for a text that is NULL or has
    no letter. Letters in scripts that no learned language uses belong to no language, but they count
    among the text's letters. Spans are ``(start, end, lang)`` in code points.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.trigrams, model.written))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = Model(*shared.value)
        for batch in (part for whole in batches for part in tokens.smaller_batches(whole, 1)):
            languages, scores, spans = identify(batch.column(1), learned, penalty)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, span)],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"
    )


def keep_identified(docs: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``docs`` whose letters are mostly of one known language, learned from the table's own labels.

    Texts without letters, in unknown scripts, or without a language that holds ``min_share`` of the
    letters are left out. All columns are kept.
    """
    key = F.xxhash64("doc_id", "text")
    found = detect(docs.select(key.alias("doc_id"), "text"), train(docs))
    rejected = materialize(
        found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < min_share)).select(F.col("doc_id").alias("rejected"))
    )
    return docs.join(rejected, key == rejected["rejected"], "left_anti")
