"""Removal of passages that repeat across documents, found by windows of whole lines.

A passage is a run of whole lines with a least number of words. From every line, and back from every
line, the shortest such run is hashed. Its bounds depend only on its own lines, so a passage that
occurs twice holds the same windows in both places, whatever stands around it, and these windows
cover it to its first and last line. Long lines are windows of their own, so a passage put together
from several earlier ones is found as well. Windows that occur more than once are compared by a
cryptographic digest, and all but the first occurrence are removed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm import tokens
from ordersight.llm.tables import broadcast_if_small, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words from which a line is a window of its own.
LONG_LINE = 12
# Words from which a repeated passage is removed.
MIN_WORDS = 25

_WINDOW = pa.struct(
    [("hash", pa.int64())] + [(name, pa.int32()) for name in ("line", "last", "start", "end", "words_before", "words_until")]
)


def line_windows(docs: DataFrame, min_words: int = MIN_WORDS, long_line: int = LONG_LINE) -> DataFrame:
    """Long lines and shortest runs of ``min_words`` words: ``row_key``, ``doc_id`` and ``windows``.

    A window has the ``hash`` of its lines, its first ``line`` and its ``last``, its code points from
    ``start`` to ``end`` (exclusive), and the text's words before it and up to its end. Lines without words do not count and are not hashed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokens.codes(256, 29)
        for batch in batches:
            done = 0
            for row, end, data, offsets in tokens.text_chunks(batch.column(2)):
                starts, ends, _ = tokens.runs(data, offsets, tokens.NON_NEWLINE[data])
                word_starts, _, _ = tokens.runs(data, offsets, tokens.NON_SPACE[data])
                filled = np.diff(np.searchsorted(word_starts, np.append(starts, len(data)))) > 0
                starts, ends = starts[filled], ends[filled]
                first = np.searchsorted(starts, offsets)
                words_until = np.searchsorted(word_starts, np.append(starts, len(data)))

                # the shortest window from each line on, and the shortest up to each line
                lines = np.arange(len(starts))
                text_of = np.repeat(np.arange(end - row), np.diff(first))
                to = np.searchsorted(words_until, words_until[:-1] + min_words) - 1
                since = np.searchsorted(words_until, words_until[1:] - min_words, side="right") - 1
                onward, back = to < first[1:][text_of], since >= first[:-1][text_of]
                alone = np.diff(words_until) >= long_line
                begin = np.concatenate([lines[onward], since[back], lines[alone]])
                last = np.concatenate([to[onward], lines[back], lines[alone]])
                begin, last = np.divmod(np.unique(begin * len(lines) + last), max(len(lines), 1))
                list_offsets = np.searchsorted(begin, first)

                # hashes are taken over the lines with one line break between them
                hashed = np.zeros(len(data) + 1, dtype=np.int8)
                hashed[starts] += 1
                hashed[ends] -= 1
                hashed = np.cumsum(hashed, dtype=np.int8) > 0
                hashed[ends] = True
                hashed = hashed[:-1]
                at = np.concatenate([[0], np.cumsum(hashed)])
                hashes = tokens.run_hashes(data[hashed], at[starts[begin]], at[ends[last]], table)

                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                text = text_of[begin]
                origin = points[offsets[:-1]][text]
                columns = [
                    hashes.view(np.int64),
                    begin - first[:-1][text],
                    last - first[:-1][text],
                    points[starts[begin]] - origin,
                    points[ends[last]] - origin,
                    words_until[begin] - words_until[first[:-1][text]],
                    words_until[last + 1] - words_until[first[:-1][text]],
                ]
                windows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _WINDOW)], fields=list(_WINDOW))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, end - row),
                        batch.column(1).slice(done, end - row),
                        pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), windows),
                    ],
                    names=["row_key", "doc_id", "windows"],
                )
                done = end

    return docs.select(_row_key(), F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut,
        "row_key long, doc_id long, "
        "windows array<struct<hash:long,line:int,last:int,start:int,end:int,words_before:int,words_until:int>>",
    )


def _row_key():
    return F.xxhash64("doc_id", "text").alias("row_key")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: ``row_key`` and ``ranges``, sorted ``(start, end)`` code points.

    The occurrence that stays is the first in the document with the smallest ``doc_id``; documents
    without id come last. Of a line that is repeated over and over, one stays.
    """
    rank = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("rank")
    occurrences = materialize(line_windows(docs, min_words)).select("row_key", rank, F.inline("windows"))
    place = F.struct("rank", "row_key", "line", "start", "end")
    repeated = materialize(
        occurrences.groupBy("hash").agg(F.min(place).alias("stays"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    found = materialize(
        occurrences.join(repeated, "hash")
        .where("row_key <> stays.row_key or line > stays.line")
        .dropDuplicates(["row_key", "line", "last"])
    )
    differing = _differing(docs, found)
    if not differing.isEmpty():
        found = found.join(differing, "hash", "left_anti")

    # windows that overlap or follow one another are one passage
    in_order = Window.partitionBy("row_key").orderBy("line", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    passages = (
        found.withColumn("opens", F.coalesce(F.col("line") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("opens").over(in_order))
        .groupBy("row_key", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("words_until") - F.min("words_before")).alias("words"),
        )
        .where(F.col("words") >= min_words)
    )
    return materialize(passages.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")))


def _differing(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Hashes under which the windows to remove and the one that stays are not the same lines."""
    staying = found.select("stays.row_key", "hash", "stays.start", "stays.end").distinct()
    spans = found.select("row_key", "hash", "start", "end").unionByName(staying)
    spans = materialize(spans.groupBy("row_key").agg(F.collect_list(F.struct("hash", "start", "end")).alias("spans")))
    lines = F.regexp_replace(F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")), r"\n\s*\n", "\n")
    digests = (
        docs.select(_row_key(), F.col("text").cast("string").alias("text"))
        .join(broadcast_if_small(spans, "spans"), "row_key")
        .select("text", F.inline("spans"))
        .select("hash", F.sha2(lines, 256).alias("digest"))
        .distinct()
    )
    return materialize(digests.groupBy("hash").count().where("count > 1").select("hash"))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all other columns stay as they are.

    Adds array column ``removed`` with the cut ``(start, end)`` code points of the original text
    (replacing a column of that name). A passage goes together with the line break after it. NULL
    texts stay NULL; rows that repeat id and text are treated alike and keep what they share.
    """
    ranges = repeated_passages(docs.select("doc_id", "text"), min_words)
    keyed = docs.select(F.struct(*[c for c in docs.columns if c != "removed"]).alias("doc"), _row_key())
    text = F.col("doc.text").cast("string")
    before = F.transform(
        "ranges",
        lambda r, i: F.substring(
            text,
            F.when(i == 0, 1).otherwise(F.get("ranges", i - 1)["end"] + 2),
            r["start"] - F.when(i == 0, 0).otherwise(F.get("ranges", i - 1)["end"] + 1),
        ),
    )
    rest = F.substring(text, F.element_at("ranges", -1)["end"] + 2, F.char_length(text))
    cut = F.when(F.col("ranges").isNull(), text).otherwise(F.concat(F.array_join(before, ""), rest))
    return keyed.join(broadcast_if_small(ranges, "ranges"), "row_key", "left").select(
        F.col("doc").withField("text", cut).alias("doc"),
        F.coalesce("ranges", F.array().cast("array<struct<start:int,end:int>>")).alias("removed"),
    ).select("doc.*", "removed")


def deduplicate_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated passages, and without documents of which nothing else is left.

    Keeps the columns of ``docs``; ``n_chars``, where present, is set to the new length.
    """
    cleaned = remove_repeated_passages(docs, min_words).where("size(removed) = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        length = F.when(F.size("removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)
