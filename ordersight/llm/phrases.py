"""Phrases that occur more often than their parts suggest, per language.

The counts come from a suffix tree over words that is cut off below ``MAX_WORDS`` levels and is never
held as a whole. The suffixes are parted by their first words: a prefix whose suffixes exceed a
memory budget is extended by one more word until they fit, and prefixes are then gathered into
groups of about that budget. Every group builds its own subtrees by sorting, and a phrase's count is
the sum over the leaves below its node.

Before suffixes are shuffled, a table of fixed size counts hashed words and word pairs. A suffix ends
where its next word or pair falls into a slot that all rows together fill less than ``min_count``
times, because no longer phrase can reach that count. The slots decide only how much is shuffled; all
counts are exact. In a corpus of many billions of words most slots are filled, and less is cut.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm import tokens
from ordersight.llm.tables import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_WORDS = 4
# Suffix rows whose subtrees one task builds at a time.
GROUP_ROWS = 1_000_000
# Most prefixes of one length that are extended by a word; it bounds what is broadcast.
EXTENDED_PREFIXES = 1_000_000
SLOTS = 1 << 24
_SLICES = 256
# Text whose suffixes are gathered before equal ones become one row; it takes some twenty times as much memory.
GATHERED_BYTES = 8 << 20

_WORD = ~tokens.byte_class((0x20, 0x20), (0x09, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_BREAK = tokens.byte_class((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_LEVELS = [f"w{i + 1}" for i in range(MAX_WORDS)]
_PATHS = ", ".join(f"{level} long" for level in _LEVELS) + ", lang string, word string, count long"


class Words:
    """The words of a chunk of texts: ids that are distinct per language, and which continue a piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, lang_codes: np.ndarray):
        self.data = data
        self.starts, self.ends, first = tokens.runs(data, offsets, _WORD[data])
        self.lang = np.repeat(langs, np.diff(first))
        self.ids = tokens.mix(tokens.run_hashes(data, self.starts, self.ends, tokens.folded_codes()) + lang_codes[self.lang])
        breaks = np.cumsum(_BREAK[data], dtype=np.int32)[self.starts] if len(self.starts) else self.starts
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.joined = np.zeros(len(self.ids), dtype=bool)
        self.joined[:-1] = (breaks[1:] == breaks[:-1]) & (text[1:] == text[:-1])

    def pairs(self) -> np.ndarray:
        """Hash of every word with the one after it."""
        return tokens.mix(self.ids * np.uint64(3) + np.roll(self.ids, -1))

    def texts(self, words: np.ndarray) -> pa.Array:
        """The lower-cased words at the given indexes."""
        sizes = self.ends[words] - self.starts[words]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        letters = self.data[np.repeat(self.starts[words] - offsets[:-1], sizes) + np.arange(offsets[-1])]
        letters = letters + np.uint8(32) * ((letters >= 65) & (letters <= 90))
        return pa.Array.from_buffers(
            pa.large_string(), len(words), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters.astype(np.uint8))]
        ).cast(pa.string())


def _read(batch: pa.RecordBatch) -> tuple[list[str], Iterator[Words]]:
    """The languages of a batch of ``lang, text``, and its words by chunks of texts."""
    coded = batch.column(0).dictionary_encode()
    names = coded.dictionary.to_pylist()
    langs = coded.indices.to_numpy(zero_copy_only=False)
    as_bytes = [np.frombuffer(name.encode(), dtype=np.uint8) for name in names]
    lang_codes = np.array(
        [tokens.run_hashes(b, np.array([0]), np.array([len(b)]), tokens.codes(256, 41))[0] for b in as_bytes], dtype=np.uint64
    )
    chunks = tokens.text_chunks(batch.column(1))
    return names, (Words(data, offsets, langs[row:end], lang_codes) for row, end, data, offsets in chunks)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _filled_slots(texts: DataFrame, min_count: int) -> np.ndarray:
    """For every slot whether words and pairs fall into it at least ``min_count`` times."""
    size = SLOTS // _SLICES
    kind = np.min_scalar_type(min_count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SLOTS, dtype=kind)
        for batch in batches:
            for words in _read(batch)[1]:
                for hashes in (words.ids, words.pairs()[words.joined]):
                    slots, counts = np.unique(_slots(hashes), return_counts=True)
                    totals[slots] = np.minimum(totals[slots] + counts, min_count)
        for i in range(_SLICES):
            part = totals[i * size : (i + 1) * size]
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "slots": pa.array([zlib.compress(part, 1)])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(zlib.decompress(part), dtype=kind).astype(np.int64)
                totals[i] = np.minimum(counts + totals.get(i, 0), min_count).astype(kind)
        for i, counts in totals.items():
            bits = np.packbits(counts >= min_count).tobytes()
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "slots": pa.array([bits])})

    schema = "slice int, slots binary"
    filled = np.zeros((_SLICES, size // 8), dtype=np.uint8)
    for row in texts.mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        filled[row["slice"]] = np.frombuffer(row["slots"], dtype=np.uint8)
    return filled.ravel()


def _suffixes(texts: DataFrame, filled: np.ndarray) -> DataFrame:
    """Suffixes with their counts per batch; also words with their text, and word totals per language.

    Rows of words have only ``w1``, and rows of totals no word at all.
    """
    shared = texts.sparkSession.sparkContext.broadcast(filled)

    def in_filled(hashes: np.ndarray) -> np.ndarray:
        slots = _slots(hashes)
        return (shared.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 > 0

    def rows(paths, langs, words, counts) -> pa.RecordBatch:
        columns = [pa.array(path.view(np.int64)) for path in paths] + [langs, words, pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=[*_LEVELS, "lang", "word", "count"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in tokens.smaller_batches(whole, 1, GATHERED_BYTES)):
            names, chunks = _read(batch)
            paths, totals = [], np.zeros(len(names), dtype=np.int64)
            seen, texts_seen = [], []
            for words in chunks:
                totals += np.bincount(words.lang, minlength=len(names))
                frequent = in_filled(words.ids)
                _, index, counts = np.unique(words.ids, return_index=True, return_counts=True)
                known = frequent[index]
                index, counts = index[known], counts[known]
                seen.append((words.ids[index], words.lang[index], counts))
                texts_seen.append(words.texts(index))
                goes_on = words.joined & frequent & in_filled(words.pairs())
                goes_on[:-1] &= frequent[1:]
                path, valid = [words.ids], np.ones(len(words.ids), dtype=bool)
                for depth in range(1, MAX_WORDS):
                    valid = valid & np.concatenate([goes_on[depth - 1 :], np.zeros(min(depth - 1, len(valid)), dtype=bool)])
                    path.append(np.where(valid, np.roll(words.ids, -depth), np.uint64(0)))
                paths.append(np.stack(path)[:, path[1] > 0])
            if seen:
                ids, langs, counts = (np.concatenate(column) for column in zip(*seen))
                first, inverse = np.unique(ids, return_index=True, return_inverse=True)[1:]
                word = pa.chunked_array(texts_seen).combine_chunks().take(pa.array(first))
                empty = [np.zeros(len(first), dtype=np.uint64)] * (MAX_WORDS - 1)
                lang = pa.array(names, pa.string()).take(pa.array(langs[first]))
                yield rows([ids[first], *empty], lang, word, np.bincount(inverse, weights=counts, minlength=len(first)))
                factors = tokens.codes(MAX_WORDS, 43)[:, None]
                keys = np.concatenate([tokens.mix((path * factors).sum(axis=0, dtype=np.uint64)) for path in paths])
                _, index, counts = np.unique(keys, return_index=True, return_counts=True)
                path = np.concatenate(paths, axis=1)
                paths.clear()
                # neighbours with equal first words take less room in files and shuffles
                order = np.lexsort((path[1, index], path[0, index]))
                index, counts = index[order], counts[order]
                none = pa.nulls(len(index), pa.string())
                yield rows(path[:, index], none, none, counts)
            yield rows([np.zeros(len(names), dtype=np.uint64)] * MAX_WORDS, pa.array(names, pa.string()), pa.nulls(len(names), pa.string()), totals)

    return texts.mapInArrow(cut, _PATHS)


def _subtrees(min_count: int):
    """Counts of all phrases of one group of prefixes, from the leaves of their sorted suffixes."""

    def build(table: pa.Table) -> pa.Table:
        levels = [table[level].to_numpy() for level in _LEVELS]
        order = np.lexsort(levels[::-1])
        levels = [level[order] for level in levels]
        counts, fixed = table["count"].to_numpy()[order], table["fixed"].to_numpy()[order]
        differs = np.zeros(len(order), dtype=bool)
        differs[0] = True
        found = []
        for depth, level in enumerate(levels, 1):
            differs[1:] |= level[1:] != level[:-1]
            node = np.flatnonzero(differs)
            total = np.add.reduceat(counts, node)
            wanted = (total >= min_count) & (level[node] != 0) & (depth >= np.maximum(fixed[node], 2))
            node, total = node[wanted], total[wanted]
            path = [above[node] if i < depth else np.zeros(len(node), dtype=np.int64) for i, above in enumerate(levels)]
            found.append(pa.table([*path, total], names=[*_LEVELS, "f"]))
        return pa.concat_tables(found)

    return build


def _path(depth: int | None = None) -> Column:
    """The word ids of a row as an array, without the empty levels."""
    return F.filter(F.array(*_LEVELS[:depth]), lambda w: w != 0)


def phrase_counts(suffixes: DataFrame, min_count: int) -> DataFrame:
    """``path`` (word ids) and ``f`` of every phrase of two words or more that occurs ``min_count`` times."""
    budget = max(GROUP_ROWS, suffixes.count() // EXTENDED_PREFIXES)
    rows, n_groups = suffixes.withColumn("fixed", F.lit(1)), suffixes.count() // budget + 1
    counted = []
    for depth in range(1, MAX_WORDS):
        prefix = _LEVELS[:depth]
        large = materialize(
            rows.where(F.col("fixed") == depth)
            .groupBy(*prefix)
            .agg(F.count("*").alias("n"), F.sum("count").alias("f"))
            .where(F.col("n") > budget)
        )
        if depth > 1:
            counted.append(large.where(F.col("f") >= min_count).select(_path(depth).alias("path"), "f"))
        rows = (
            rows.join(F.broadcast(large.select(*prefix, F.lit(True).alias("large"))), prefix, "left")
            .withColumn("fixed", F.when(F.col("large"), depth + 1).otherwise(F.col("fixed")).cast("int"))
            .drop("large")
        )
    own = F.array(*[F.when(F.col("fixed") > i, F.col(level)) for i, level in enumerate(_LEVELS)])
    trees = (
        rows.withColumn("part", F.pmod(F.xxhash64(own), F.lit(n_groups)))
        .groupBy("part")
        .applyInArrow(_subtrees(min_count), ", ".join(f"{level} long" for level in _LEVELS) + ", f long")
    )
    found = trees.select(_path().alias("path"), "f")
    for more in counted:
        found = found.unionByName(more)
    return found


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, cover_percent: int = 80) -> DataFrame:
    """The strongest phrases of two to four words of every language in ``lang`` and ``text``.

    A phrase stays within a piece of text between punctuation marks or line breaks. It qualifies with
    ``min_count`` occurrences (``a``). Cutting it in two, with ``l`` and ``r`` occurrences of the
    parts, scores 2,000,000 * a / (l + r); its weakest cut counts. A phrase is dropped if a longer
    one around it has ``cover_percent`` of its occurrences. Returns per language the ``top`` phrases:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.

    Rows without ``lang`` count as language ``und``, NULL texts are empty, repeated rows count each
    time, and other columns are ignored. A language without such phrases has no row.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    read = materialize(_suffixes(texts, _filled_slots(texts, min_count)))
    totals = read.where("w1 = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    words = materialize(
        read.where("word is not null").groupBy(F.col("w1").alias("id"), "lang", "word").agg(F.sum("count").alias("f")).where(F.col("f") >= min_count)
    )
    phrases = materialize(phrase_counts(read.where("word is null and w1 <> 0").drop("lang", "word"), min_count))
    counts = phrases.unionByName(words.select(F.array("id").alias("path"), "f"))

    size = F.size("path")
    cuts = phrases.select("path", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("path", "a", "k", F.slice("path", 1, F.col("k")).alias("head"), F.slice("path", F.col("k") + 1, size).alias("tail"))
    cuts = cuts.join(counts.select(F.col("path").alias("head"), F.col("f").alias("l")), "head")
    cuts = cuts.join(counts.select(F.col("path").alias("tail"), F.col("f").alias("r")), "tail")
    score = F.expr("cast(cast(2000000 as decimal(10,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r) as long)")
    scored = cuts.groupBy("path", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda start: F.slice("path", start, n)),
        )
    )
    covered = phrases.where(size > 2).select(F.explode(inner).alias("path"), "f").groupBy("path").agg(F.max("f").alias("around"))
    kept = scored.join(covered, "path", "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * cover_percent)
    )
    named = (
        kept.select("path", "a", "cut", F.posexplode("path").alias("at", "id"))
        .join(words.select("id", "lang", "word"), "id")
        .groupBy("path", "lang", "a", "cut")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
        .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
