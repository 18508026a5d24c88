"""Near-duplicate documents by min-max hashing.

A document's set is its distinct shingles, runs of a few words. Each random permutation of the hash space gives
two signature values, the minimum and the maximum over the set: both agree between two sets with a
probability equal to their Jaccard similarity, so half the hash evaluations of plain MinHash give
the same number of unbiased values. Values are grouped into bands; documents that share a band are
candidates, and every link is confirmed on the full sets.

Groups are never expanded into all pairs. Equal sets are folded into one representative first.
Then each bucket compares its members with one centre, components are formed, and further centres
are tried only where a bucket still spans several components. For what is left, members outside
their bucket's main component, an exact prefix filter on the full sets finds all possible partners,
so no link that the bands propose is lost.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm import tokens
from ordersight.llm.tables import connected_components, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words per shingle.
SHINGLE_WORDS = 5
BANDS = 34
ROWS = 6
CENTRE_ROUNDS = 2


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text, in order, a chunk of texts at a time.

    A text with fewer words than a shingle is one shingle.
    """
    table = tokens.folded_codes()
    factors = tokens.codes(shingle_words, 37)
    for row, end, data, offsets in tokens.text_chunks(texts):
        starts, ends, first = tokens.runs(data, offsets, tokens.NON_SPACE[data])
        words = tokens.run_hashes(data, starts, ends, table)
        n = max(len(words) - shingle_words + 1, 0)
        shingles = tokens.mix(sum(words[i : i + n] * factor for i, factor in enumerate(factors)))
        sets = []
        for begin, stop in zip(first[:-1], first[1:]):
            if 0 < stop - begin < shingle_words:
                own = words[begin:stop] * factors[: stop - begin]
                sets.append(tokens.mix(own.sum(keepdims=True)))
            else:
                sets.append(np.unique(shingles[begin : max(stop - shingle_words + 1, begin)]))
        yield sets


def min_max_bands(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Band keys of non-empty sets, one row per set; a key hashes ``rows`` signature values."""
    if not sets:
        return np.zeros((0, bands), dtype=np.int64)
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begin = np.cumsum([0] + [len(s) for s in sets[:-1]])
    n = bands * rows // 2
    signature = np.empty((2 * n, len(sets)), dtype=np.uint64)
    for i, (factor, shift) in enumerate(zip(tokens.codes(n, 11), tokens.codes(n, 13))):
        values = shingles * np.uint32(factor & np.uint64(0xFFFFFFFF)) + np.uint32(shift >> np.uint64(32))
        signature[i] = np.minimum.reduceat(values, begin)
        signature[n + i] = np.maximum.reduceat(values, begin)
    weighted = tokens.mix(signature).reshape(bands, rows, -1) * tokens.codes(rows, 17)[None, :, None]
    return tokens.mix(weighted.sum(axis=1, dtype=np.uint64).T + np.arange(bands, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame, bands: int = BANDS, rows: int = ROWS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``digest`` of the whole set and its band keys."""
    if bands * rows % 2:
        raise ValueError("bands * rows must be even: every permutation gives two values")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for sets in shingle_sets(batch.column(1), shingle_words):
                signed = iter(min_max_bands([s for s in sets if len(s)], bands, rows))
                for s in sets:
                    sizes.append(len(s))
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                    keys.append(next(signed) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def full_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: ``doc_id`` and all its shingle hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for chunk in shingle_sets(batch.column(1), shingle_words) for s in chunk]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        collect, "doc_id long, shingles array<long>"
    )


def confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach ``min_percent`` Jaccard similarity.

    A set is far larger than a pair, so those that no pair names are left out before the shuffle.
    """
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")).join(pairs.select("b"), "b", "left_semi")
    shared = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .select("a", "b", shared.alias("shared"), (F.size("sa") + F.size("sb")).alias("total"))
        .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * min_percent)
        .select("a", "b")
    )


def _with_components(buckets: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return buckets.withColumn("component", F.col("node"))
    return buckets.join(components, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )


def _centre_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Each bucket member with its bucket's centre, where the two are in different components.

    The centre is the member first in one of four random orders, so that the buckets of one large
    group agree on a few centres and a badly chosen one does no harm.
    """
    order = F.xxhash64("node", F.pmod("bucket", F.lit(4)), F.lit(turn))
    centres = (
        members.groupBy("bucket")
        .agg(F.min(F.struct(order.alias("o"), "node", "component")).alias("c"))
        .select("bucket", F.col("c.node").alias("centre"), F.col("c.component").alias("centre_component"))
    )
    return members.join(centres, "bucket").where("component <> centre_component").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")
    )


def _remaining_pairs(members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of different components that may still reach the similarity, in unsettled buckets.

    Only members outside their bucket's main component need a partner. With shingles ordered from
    rare to frequent, two sets that are similar enough share one of their first ``n - needed + 1``
    shingles, where ``needed`` is the part of the set that must be shared; and what follows their
    first common shingle must be long enough to hold the rest. A member with many edits of its own
    fails both and costs no comparison. Buckets of two members were settled by their centre.
    """
    counted = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = counted.groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("m"), F.count("*").alias("components"), F.sum("n").alias("size")
    )
    open_buckets = main.where("components > 1 and size > 2").select("bucket", F.col("m.component").alias("main"))
    nodes = materialize(
        members.join(open_buckets, "bucket")
        .groupBy("node", "component")
        .agg(F.max(F.col("component") != F.col("main")).alias("outside"))
    )
    rows = sets.join(nodes, sets.doc_id == nodes.node).select(
        "node", "component", "outside", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    frequency = rows.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("frequency", "shingle"))
    needed = F.ceil(F.col("n") * min_percent / 100)
    prefixes = materialize(
        rows.join(frequency, "shingle")
        .withColumn("rank", rank)
        .where((F.col("rank") <= F.col("n") - needed + 1) & (F.col("frequency") > 1))
        .select("shingle", "node", "component", "outside", "n", "rank")
    )
    outsiders = prefixes.where("outside").select(
        "shingle",
        F.col("node").alias("outsider"),
        F.col("component").alias("other"),
        F.col("n").alias("m"),
        F.col("rank").alias("at"),
    )
    most_shared = F.least(F.col("n") - F.col("rank"), F.col("m") - F.col("at")) + 1
    return (
        outsiders.join(prefixes, "shingle")
        .where("component <> other and (not outside or node < outsider)")
        .where(most_shared * (100 + min_percent) >= (F.col("n") + F.col("m")) * min_percent)
        .select(F.least("node", "outsider").alias("a"), F.greatest("node", "outsider").alias("b"))
    )


def _repeated_id_links(linkable: DataFrame, folded: DataFrame) -> DataFrame:
    """Links between the representatives of different texts that carry the same id."""
    mark = F.xxhash64("digest")
    several = linkable.groupBy("doc_id").agg(F.min(mark).alias("x"), F.max(mark).alias("y")).where("x <> y")
    named = linkable.join(several.select("doc_id"), "doc_id", "left_semi").join(folded, "digest")
    first = named.groupBy("doc_id").agg(F.min("representative").alias("a"))
    return named.join(first, "doc_id").select("a", F.col("representative").alias("b")).where("a <> b").distinct()


def near_duplicates(
    docs: DataFrame,
    min_percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
    centre_rounds: int = CENTRE_ROUNDS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Near-duplicate components over ``doc_id`` and ``text``; other columns are ignored.

    Returns per input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest
    ``doc_id`` reachable over links of at least ``min_percent`` similarity, itself included) and
    ``kept`` (it is that smallest one). NULL, empty and blank texts have empty sets, are linked with
    nothing and kept. Rows that repeat an id are one node of the graph. A row without id keeps a
    NULL component and is kept.
    """
    signed = materialize(signatures(docs, bands, rows, shingle_words))
    linkable = signed.where("doc_id is not null and digest is not null")
    folded = materialize(linkable.groupBy("digest").agg(F.min("doc_id").alias("representative")))
    candidates = (
        linkable.join(folded.select(F.col("representative").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
        .select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"))
    )
    shared = candidates.groupBy("bucket").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x <> y")
    buckets = materialize(candidates.join(shared.select("bucket"), "bucket", "left_semi"))
    nodes = materialize(buckets.select(F.col("node").alias("doc_id")).distinct())
    sets = materialize(full_sets(docs.select("doc_id", "text").join(nodes, "doc_id", "left_semi"), shingle_words))

    links, tried = materialize(_repeated_id_links(linkable, folded)), None
    components = None if links.isEmpty() else connected_components(links)
    for turn in range(centre_rounds + 1):
        members = _with_components(buckets, components)
        pairs = (_centre_pairs(members, turn) if turn < centre_rounds else _remaining_pairs(members, sets, min_percent)).distinct()
        pairs = materialize(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        if pairs.isEmpty() and turn:
            continue
        found = materialize(confirmed(pairs, sets, min_percent))
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = links.unionByName(found)
        if not found.isEmpty():
            components = connected_components(links)

    labelled = signed.join(folded, "digest", "left")
    if components is None:
        labelled = labelled.withColumn("component", F.lit(None).cast("long"))
    else:
        labelled = labelled.join(components.withColumnRenamed("node", "representative"), "representative", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "representative", "doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def keep_one_of_each_group(docs: DataFrame, min_percent: int = 80, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without the documents that near-duplicate one with a smaller ``doc_id``.

    All columns are kept. Of rows that repeat an id one stays; rows without id or without words stay.
    """
    labels = materialize(near_duplicates(docs, min_percent, shingle_words=shingle_words))
    dropped = labels.where("not kept").select("doc_id").distinct()
    repeated = materialize(labels.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    remaining = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return remaining
    once = remaining.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return remaining.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)
