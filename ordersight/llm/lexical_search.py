"""Ranked search by words: the best documents of a whole collection for every query.

Documents are searched in segments. In each segment the documents are clustered by similarity, and
every term's posting list is cut into blocks of documents of one cluster. A block's summary holds for
every term that is asked for together with the list's own the largest part that it adds to a score in any of
the block's documents. For a query the
lists are read from its rarest term on; a block is skipped only if its summary proves that none of
its documents can reach the query's best ones so far, so the result is exact. A partition of
documents keeps its best ones per query while it reads its segments, and only these are merged.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm import tokens
from ordersight.llm.tables import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Queries that are ranked in one pass over the documents; more take further passes.
QUERIES_PER_PASS = 1000
# Documents times query terms of a segment, which bound its memory.
SEGMENT_CELLS = 12_000_000
CLUSTERS = 48

_TERM = ~tokens.byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_NO_ID = np.iinfo(np.int64).max


def term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of texts: a hash of every term, in order, and each text's first term."""
    for _, _, data, offsets in tokens.text_chunks(texts):
        starts, ends, first = tokens.runs(data, offsets, _TERM[data])
        yield tokens.run_hashes(data, starts, ends, tokens.folded_codes()), first


@dataclass
class Queries:
    """Some queries: their ids, all their distinct terms, and the terms of each by index."""

    ids: np.ndarray
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def read(cls, table: pa.Table) -> Queries:
        found: dict[int, list[np.ndarray]] = {}
        ids = iter(table["item_id"].fill_null(_NO_ID).to_pylist())
        for hashes, first in term_hashes(table["text"]):
            for begin, end in zip(first[:-1], first[1:]):
                found.setdefault(next(ids), []).append(hashes[begin:end])
        terms = [np.unique(np.concatenate(parts)) for parts in found.values()]
        vocabulary = np.unique(np.concatenate(terms)) if terms else np.zeros(0, dtype=np.uint64)
        return cls(np.array(list(found), dtype=np.int64), vocabulary, [np.searchsorted(vocabulary, t) for t in terms])

    def asked_with(self) -> list[np.ndarray]:
        """For every term all terms of the queries that hold it."""
        together: list[list[np.ndarray]] = [[] for _ in self.vocabulary]
        for terms in self.terms:
            for term in terms:
                together[term].append(terms)
        return [np.unique(np.concatenate(lists)) for lists in together]


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with terms: ``doc_id``, its ``length``, and which query terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            row = 0
            for hashes, first in term_hashes(batch.column(1)):
                lengths = np.diff(first)
                doc = np.repeat(np.arange(len(lengths)), lengths)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                held = known[at] == hashes
                cells, counts = np.unique(doc[held] * len(known) + at[held], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(lengths) + 1) * len(known)).astype(np.int32))
                table = pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(lengths)),
                        pa.array(lengths.astype(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array((cells % len(known)).astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
                    ],
                    names=["doc_id", "length", "terms", "counts"],
                )
                row += len(lengths)
                yield table.filter(pa.array(lengths > 0))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, length long, terms array<int>, counts array<int>"
    )


class Segment:
    """Some documents with posting lists in blocks, one per cluster of similar documents."""

    def __init__(self, ids: np.ndarray, parts: np.ndarray, asked_with: list[np.ndarray]):
        """``parts``: what every term (column) adds to the score of every document, before its weight."""
        pivots = parts[np.linspace(0, len(ids) - 1, min(CLUSTERS, len(ids))).astype(int)]
        lengths = np.maximum(np.sqrt((pivots * pivots).sum(axis=1)), 1)
        cluster = np.argmax(parts @ (pivots / lengths[:, None]).T, axis=1)
        order = np.argsort(cluster, kind="stable")
        self.ids, self.parts, self.cluster = ids[order], parts[order], cluster[order]
        terms, self.docs = np.nonzero(self.parts.T)
        self.begin = np.searchsorted(terms, np.arange(parts.shape[1] + 1))
        self.largest = parts.max(axis=0).astype(np.float64)
        self.asked_with = asked_with
        self._blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents, the sizes of its blocks, and their summaries over the terms asked with it."""
        if term not in self._blocks:
            docs = self.docs[self.begin[term] : self.begin[term + 1]]
            cuts = np.flatnonzero(np.diff(self.cluster[docs], prepend=-1))
            parts = self.parts[np.ix_(docs, self.asked_with[term])]
            summaries = np.maximum.reduceat(parts, cuts, axis=0) if len(docs) else parts
            self._blocks[term] = docs, np.diff(cuts, append=len(docs)), summaries
        return self._blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add to ``best`` what belongs to it; ``terms`` are ordered by falling weight."""
        possible = np.cumsum((weights * self.largest[terms])[::-1])[::-1]
        seen = np.zeros(len(self.ids), dtype=bool)
        for i, term in enumerate(terms):
            if possible[i] < best.least:
                break  # documents with none of the terms before cannot get there
            docs, sizes, summaries = self.blocks(term)
            # documents that hold an earlier term were scored or ruled out in that term's list
            columns = np.searchsorted(self.asked_with[term], terms[i:])
            open_blocks = summaries[:, columns].astype(np.float64) @ weights[i:] >= best.least
            docs = docs[np.repeat(open_blocks, sizes)]
            docs = docs[~seen[docs]]
            if len(docs):
                seen[docs] = True
                best.add(self.ids[docs], self.parts[np.ix_(docs, terms)].astype(np.float64) @ weights)


class Best:
    """The ``k`` highest scores above 0, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1.0
        self.ids, self.scores = np.zeros(0, dtype=np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least
        ids, scores = np.concatenate([self.ids, ids[enough]]), np.concatenate([self.scores, scores[enough]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = self.scores[-1]


def _parts(batch: pa.RecordBatch, n_terms: int, n_docs: int, all_terms: int) -> np.ndarray:
    """What every term adds to every document's score: whole numbers below 2**24, exact in 32 bits."""
    terms = batch.column(2)
    lengths = np.diff(terms.offsets.to_numpy())
    counts = batch.column(3).flatten().to_numpy().astype(np.int64)
    damping = 10 + 90 * batch.column(1).to_numpy() * n_docs // all_terms
    parts = np.zeros((len(batch), n_terms), dtype=np.float32)
    doc = np.repeat(np.arange(len(batch)), lengths)
    parts[doc, terms.flatten().to_numpy()] = 1_000_000_000 * counts // (1000 * counts + 8 * damping[doc])
    return parts


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The best documents of every partition for some queries."""
    schema = "item_id long, doc_id long, score long"
    n_terms = len(queries.vocabulary)
    if not n_terms:
        return docs.sparkSession.createDataFrame([], schema)
    vectors = materialize(_vectors(docs, queries.vocabulary))
    n_docs, all_terms = vectors.agg(F.count("*"), F.sum("length")).first()
    holding = np.zeros(n_terms)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding], dtype=np.float64)
    by_weight = [terms[np.argsort(-weights[terms], kind="stable")] for terms in queries.terms]
    shared = docs.sparkSession.sparkContext.broadcast((queries.ids, by_weight, weights, queries.asked_with()))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, term_lists, weight, asked_with = shared.value
        best = [Best(k) for _ in items]
        size = max(SEGMENT_CELLS // n_terms, 1)
        for batch in batches:
            for start in range(0, len(batch), size):
                rows = batch.slice(start, size)
                ids = rows.column(0).fill_null(_NO_ID).to_numpy()
                segment = Segment(ids, _parts(rows, n_terms, n_docs, all_terms), asked_with)
                for terms, found in zip(term_lists, best):
                    segment.search(terms, weight[terms], found)
        ids = np.concatenate([found.ids for found in best])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(items, [len(found.ids) for found in best])),
                pa.array(ids, mask=ids == _NO_ID),
                pa.array(np.concatenate([found.scores for found in best]).astype(np.int64)),
            ],
            names=["item_id", "doc_id", "score"],
        )

    found = vectors.select("doc_id", "length", "terms", "counts").mapInArrow(rank, schema)
    return found.withColumn("item_id", F.when(F.col("item_id") != _NO_ID, F.col("item_id")))


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for every query (``item_id``, ``text``).

    A term's weight falls with the share of documents that hold it; a document's score grows with
    its terms' counts, less so the higher they are and the longer the document is. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores rank by ``doc_id``.

    Documents without any common term are not returned, so queries without terms, or with NULL as
    text, have no rows. Rows that repeat an ``item_id`` are one query; rows that repeat a ``doc_id``
    are ranked each. A NULL id is kept and ranks last among equals. Other columns are ignored.
    """
    queries = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    passes = -(-queries.select("item_id").distinct().count() // QUERIES_PER_PASS) or 1
    results = [
        _search(docs, Queries.read(queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow()), k)
        for i in range(passes)
    ]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
