"""Documents that share most of their word n-grams, by a blocked sparse matrix product.

Documents are the rows and n-grams the columns of an incidence matrix; the matrix times its transpose
holds the overlap of every two documents. Only parts of that product can reach the wanted similarity,
and sizes tell which:

* a document with too few n-grams that also occur elsewhere has no partner and leaves the matrix;
* with n-grams ordered from rare to frequent, similar documents share one of their first ones, so the
  product falls apart into areas without such an n-gram in common;
* within a large area, blocks whose documents differ too much in size are not multiplied.

Overlaps are accumulated block by block and never leave a task as pairs: it returns which documents
belong together. In areas beyond one block, every document is first compared with a few random ones.
That joins groups of copies in time linear in their size, and only what is still apart is multiplied
in full. Documents with equal sets are one row throughout.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.near_duplicates import shingle_sets
from ordersight.llm.tables import connected_components, materialize, temporary_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# N-grams in a block. A document counts as SMALLEST at least, which also bounds the documents.
BLOCK = 1 << 17
SMALLEST = 64
PIVOTS = 32
PIVOT_ROUNDS = 2


def _needed(n: Column | np.ndarray, min_percent: int):
    """The least overlap that a set of ``n`` has with a similar one."""
    return (n * min_percent + 99) // 100 if isinstance(n, np.ndarray) else F.ceil(n * min_percent / 100)


def _sets(docs: DataFrame, words: int, min_percent: int, whole: bool) -> DataFrame:
    """Per row its ``doc_id``, number of n-grams, their ``digest`` and the n-grams as sorted hashes.

    Without ``whole`` only the smallest hashes are kept: 1.5 times as many as may lack a partner.
    ``kept`` is their number, so that joins which only need it leave the hashes where they are.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in shingle_sets(batch.column(1), words):
                sizes = np.array([len(s) for s in sets])
                kept = sizes if whole else np.minimum(sizes, 3 * (sizes - _needed(sizes, min_percent)) // 2 + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(sets)),
                        pa.array(sizes, pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array(np.minimum(sizes, kept), pa.int64()),
                        pa.array([s[:k].view(np.int64) for s, k in zip(sets, kept)], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n", "digest", "kept", "grams"],
                )
                row += len(sets)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, n long, digest binary, kept long, grams array<long>"
    )


def _repeated(sets: DataFrame) -> DataFrame:
    """The n-grams that several rows hold: ``node``, ``gram`` and the number ``f`` of those rows.

    Counting over a window moves every n-gram once, where a join with the counts would move it twice.
    """
    entries = sets.select("node", F.explode("grams").alias("gram"))
    return entries.withColumn("f", F.count("*").over(Window.partitionBy("gram"))).where("f > 1")


def _matrix(docs: DataFrame, sets: DataFrame, nodes: DataFrame, words: int, min_percent: int) -> DataFrame:
    """Rows that may have a similar one: ``node``, ``n`` and the shared n-grams from rare to frequent."""
    # an n-gram that only the copies of a set hold is not shared
    shared = (
        _repeated(sets)
        .groupBy("node", "f")
        .count()
        .join(nodes.select("node", "copies"), "node")
        .where("f > copies")
        .groupBy("node")
        .agg(F.sum("count").alias("count"))
    )
    possible = materialize(
        sets.drop("grams")
        .join(shared, "node")
        .where(F.col("count") >= F.col("kept") - F.col("n") + _needed(F.col("n"), min_percent))
        .select("node", "doc_id", "digest")
    )
    chosen = docs.select("doc_id", "text").join(
        possible.select(F.col("doc_id").alias("id")).distinct(), F.col("doc_id").cast("long").eqNullSafe(F.col("id")), "left_semi"
    )
    whole = materialize(_sets(chosen, words, min_percent, whole=True).withColumn("node", F.monotonically_increasing_id()))
    # the sets have new numbers here, so that only short rows are joined to find their nodes; of rows that repeat an id one counts
    known = (
        whole.select("digest", "n", F.col("node").alias("row"))
        .join(possible.select("digest", "node"), "digest")
        .groupBy("node", "n")
        .agg(F.min("row").alias("row"))
    )
    rows = _repeated(whole).groupBy(F.col("node").alias("row")).agg(F.sort_array(F.collect_list(F.struct("f", "gram"))).alias("grams"))
    rows = rows.join(known, "row").select("node", "n", F.col("grams.gram").alias("grams"))
    return materialize(rows.where(F.size("grams") >= _needed(F.col("n"), min_percent)), keep=True)


def _overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """How many n-grams every row of ``left`` shares with every row of ``right``.

    Columns that many rows of both hold are multiplied as dense matrices, the others entry by entry.
    """
    shape = len(left), len(right)
    columns, right_column = np.unique(right.flatten().to_numpy(), return_inverse=True)
    right_row = np.repeat(np.arange(shape[1]), np.diff(right.offsets.to_numpy()))
    grams = left.flatten().to_numpy()
    left_row = np.repeat(np.arange(shape[0]), np.diff(left.offsets.to_numpy()))
    left_column = np.minimum(np.searchsorted(columns, grams), len(columns) - 1)
    known = columns[left_column] == grams
    left_row, left_column = left_row[known], left_column[known]

    in_left, in_right = (np.bincount(c, minlength=len(columns)) for c in (left_column, right_column))
    dense = in_left * in_right > shape[0] * shape[1] / 32
    place = np.cumsum(dense) - 1
    a, b = (np.zeros((n, int(dense.sum())), dtype=np.float32) for n in shape)
    for matrix, row, column in ((a, left_row, left_column), (b, right_row, right_column)):
        matrix[row[dense[column]], place[column[dense[column]]]] = 1
    total = a @ b.T

    order = np.argsort(right_column, kind="stable")
    begin = np.cumsum(in_right) - in_right
    left_row, left_column = left_row[~dense[left_column]], left_column[~dense[left_column]]
    times = in_right[left_column]
    ends = np.cumsum(times)
    at = 0
    while at < len(times):
        stop = max(int(np.searchsorted(ends, ends[at] - times[at] + (1 << 22), side="right")), at + 1)
        n = times[at:stop]
        first = np.repeat(begin[left_column[at:stop]] - (np.cumsum(n) - n), n)
        partner = right_row[order[first + np.arange(n.sum())]]
        np.add.at(total.reshape(-1), np.repeat(left_row[at:stop], n) * shape[1] + partner, np.float32(1))
        at = stop
    return total


def _joined(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a link matrix the first row reachable over links; itself or -1 without any."""
    rows = np.arange(linked.shape[0])
    while True:
        columns = np.where(linked, rows[:, None], len(rows)).min(axis=0)
        reached = np.minimum(rows, np.where(linked, columns[None, :], len(rows)).min(axis=1, initial=len(rows)))
        if (reached == rows).all():
            return rows, np.where(columns < len(rows), columns, -1)
        rows = reached


def _multiply(min_percent: int):
    """Links among the rows of one pair of blocks, reduced to one for every row that has any."""

    def multiply(table: pa.Table) -> pa.Table:
        first = table["first"].to_numpy()
        left = table.filter(pa.array(first)).combine_chunks()
        right = left if first.all() else table.filter(pa.array(~first)).combine_chunks()
        none = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        if not len(left):
            return none
        (n, node, part), (m, other, other_part) = (
            [side[name].to_numpy() for name in ("n", "node", "component")] for side in (left, right)
        )
        shared = _overlaps(*(side["grams"].combine_chunks() for side in (left, right)))
        linked = shared * (100 + min_percent) >= (n[:, None] + m[None, :]) * min_percent
        linked &= part[:, None] != other_part[None, :]
        if not linked.any():
            return none
        rows, columns = _joined(linked)
        a = np.concatenate([node, other[columns >= 0]])
        b = np.concatenate([node[rows], node[columns[columns >= 0]]])
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return multiply


def _weight() -> Column:
    """What the rows of a group count against ``BLOCK``."""
    return F.sum(F.greatest(F.col("n"), F.lit(SMALLEST)))


def _in_blocks(rows: DataFrame, areas: DataFrame, min_percent: int) -> DataFrame:
    """``rows`` of the given areas once for every pair of blocks that they are multiplied in.

    Small areas share a block. Areas beyond one block are cut by size, as two similar sets are of the
    same or of neighbouring size classes, and then at random.
    """
    small = F.col("weight") <= BLOCK // 8
    shared = int((areas.where(small).agg(F.sum("weight")).first()[0] or 0) // (BLOCK // 2)) + 1
    level = F.floor(F.log("n") / math.log(100 / min_percent))
    placed = rows.join(areas, "area").select(
        F.when(small, -1 - F.pmod(F.xxhash64("area"), F.lit(shared))).otherwise(F.col("area")).alias("area"),
        F.when(F.col("weight") <= BLOCK, 0).otherwise(level).alias("level"),
        *[c for c in rows.columns if c != "area"],
    )
    blocks = placed.groupBy("area", "level").agg(F.ceil(_weight() / BLOCK).alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("area") < 0, 1).otherwise(F.col("blocks")))
    placed = materialize(placed.join(blocks, ["area", "level"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).drop("blocks"))
    one = placed.select("area", "level", "block").distinct()
    two = one.select("area", F.col("level").alias("level2"), F.col("block").alias("block2"))
    task = F.struct(F.lit(-1).cast("long").alias("area"), F.monotonically_increasing_id().alias("task"))
    pairs = materialize(
        one.join(two, "area").where("level2 = level + 1 or (level2 = level and block2 >= block)").withColumn("task", task)
    )
    kept = ["task", "node", "component", "n"]
    first = placed.join(pairs, ["area", "level", "block"]).select(*kept, F.lit(True).alias("first"))
    apart = pairs.where("level2 <> level or block2 <> block").select("area", F.col("level2").alias("level"), F.col("block2").alias("block"), "task")
    return first.unionByName(placed.join(apart, ["area", "level", "block"]).select(*kept, F.lit(False).alias("first")))


def _with_pivots(rows: DataFrame, areas: DataFrame, turn: int) -> DataFrame:
    """``rows`` of the given large areas in blocks, each together with the area's few random rows."""
    sized = rows.join(areas.select("area", "size", F.ceil(F.col("weight") / BLOCK).alias("blocks")), "area")
    kept = ["area", "task", "node", "component", "n"]
    chance = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 40)) / float(1 << 40)
    pivots = sized.where(chance * F.col("size") < PIVOTS).withColumn("task", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = sized.withColumn("task", F.pmod(F.xxhash64("node"), "blocks"))
    return (
        pivots.select(*kept, F.lit(True).alias("first"))
        .unionByName(others.select(*kept, F.lit(False).alias("first")))
        .withColumn("task", F.struct("area", "task"))
        .drop("area")
    )


def _areas(postings: DataFrame, components: DataFrame | None) -> DataFrame:
    """Areas of the product: documents connected by rare n-grams that lie in several components."""
    members = postings.withColumn("component", F.col("node"))
    if components is not None:
        known = components.withColumnRenamed("component", "root")
        members = postings.join(known, "node", "left").select("gram", "node", F.coalesce("root", "node").alias("component"))
    open_grams = members.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.min("node").alias("hub")).where("x <> y")
    star = materialize(members.join(open_grams.select("gram", "hub"), "gram").select("node", "component", "hub").distinct())
    areas = connected_components(star.select(F.col("node").alias("a"), F.col("hub").alias("b"))).withColumnRenamed("component", "area")
    return (
        star.select("node", "component").distinct().join(areas, "node", "left").select("node", "component", F.coalesce("area", "node").alias("area"))
    )


def _links(matrix: DataFrame, min_percent: int) -> DataFrame | None:
    """Components of the rows over all links; None without any candidates."""
    rare = F.slice("grams", 1, F.size("grams") - _needed(F.col("n"), min_percent).cast("int") + 1)
    postings = materialize(matrix.select("node", F.explode(rare).alias("gram")))
    links = components = None
    for turn in range(PIVOT_ROUNDS + 1):
        with temporary_tables(matrix.sparkSession):
            areas = materialize(_areas(postings, components), keep=True)
        if areas.isEmpty():
            break
        rows = areas.join(matrix.select("node", "n"), "node")
        weights = materialize(rows.groupBy("area").agg(_weight().alias("weight"), F.count("*").alias("size")))
        large = weights.where((F.col("weight") > BLOCK) & F.lit(turn < PIVOT_ROUNDS))
        with temporary_tables(matrix.sparkSession):
            blocks = _in_blocks(rows, weights.join(large.select("area"), "area", "left_anti"), min_percent)
            if any_large := not large.isEmpty():
                blocks = blocks.unionByName(_with_pivots(rows, large, turn))
            # only now do the n-grams move, and for few rows only those that are needed
            blocks = materialize(blocks).join(matrix.select("node", "grams"), "node")
            found = materialize(blocks.groupBy("task").applyInArrow(_multiply(min_percent), "a long, b long"), keep=True)
        links = found if links is None else links.unionByName(found)
        components = connected_components(links)
        if not any_large:
            break
        postings = postings.join(areas.join(large, "area", "left_semi"), "node", "left_semi")
    return None if components is None else materialize(components, keep=True)


def similar_documents(docs: DataFrame, min_percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Components of documents (``doc_id``, ``text``) that share at least ``min_percent`` of their word n-grams.

    Returns per input row ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest ``doc_id`` reachable over links, itself included. No link is left out.

    NULL, empty and blank texts have empty sets and are linked with nothing; a text with fewer words
    than an n-gram is one n-gram. Every row is a document of its own, also if it repeats an id, and
    takes the component of its text. A row without id links like others, but its ``component_id`` is
    NULL if no document in its component has an id. Other columns are ignored.
    """
    sets = materialize(_sets(docs, shingle_words, min_percent, whole=False).withColumn("node", F.monotonically_increasing_id()))
    nodes = materialize(
        sets.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), F.min("doc_id").alias("smallest"), F.count("*").alias("copies"))
    )
    with temporary_tables(docs.sparkSession):
        with temporary_tables(docs.sparkSession):
            matrix = _matrix(docs, sets, nodes, shingle_words, min_percent)
        components = _links(matrix, min_percent)
    if components is not None:
        grouped = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        lowest = grouped.groupBy("component").agg(F.min("smallest").alias("lowest"))
        nodes = grouped.join(lowest, "component").select("digest", F.col("lowest").alias("smallest"))
    return sets.join(nodes.select("digest", "smallest"), "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )
