"""Line dedup and source mixing."""

import math
from collections import Counter

import pytest

from ordersight.llm import line_dedup, mixing
from tests.llm.conftest import words


def _lines(seed, n, size=8):
    return [" ".join(words(1000 * seed + i, size)) for i in range(n)]


def test_a_repeated_passage_stays_only_once(table):
    passage = _lines(77, 12)
    long_line = " ".join(words(5, 60))
    texts = ["\n".join(_lines(i, 6) + passage + _lines(i + 50, 5) + ([long_line] if i % 2 else [])) for i in range(8)]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table(texts)).collect()}
    for i, text in enumerate(texts):
        rebuilt, at = "", 0
        for start, end in rows[i].removed:
            rebuilt, at = rebuilt + text[at:start], end + 1
        assert rows[i].text == rebuilt + text[at:]
        assert set(_lines(i, 5)) <= set(rows[i].text.split("\n"))  # a document's own lines stay
    left = Counter(line for r in rows.values() for line in r.text.split("\n"))
    assert rows[0].removed == [] and left[long_line] == 1
    assert all(left[line] == 1 for line in passage)


def test_repeated_passages_of_short_lines_are_removed_to_their_edges(table):
    texts, passages = [], []
    for i in range(40):  # passages of 25 to 60 words in lines of 1 to 11 words
        size = i % 11 + 1
        passages.append(_lines(200 + i, -(-(25 + i % 4 * 10) // size), size))
        texts += ["\n".join(_lines(300 + 2 * i + j, 3) + passages[-1] + _lines(400 + 2 * i + j, 3)) for j in range(2)]
    rows = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_repeated_passages(table(texts)).collect()}
    for i in range(40):
        assert rows[2 * i] == texts[2 * i].split("\n")
        assert rows[2 * i + 1] == _lines(301 + 2 * i, 3) + _lines(401 + 2 * i, 3)


def test_shorter_repeats_blank_lines_and_repeats_within_a_text(table):
    short, passage = _lines(1, 3), _lines(2, 4)
    refrain = ["la la la la la la la la la la"] * 9
    texts = ["\n".join(x) for x in (short + passage, short + _lines(3, 1) + passage[:2] + ["", " "] + passage[2:], refrain)]
    rows = {r.doc_id: r.text.split("\n") for r in line_dedup.remove_repeated_passages(table(texts)).collect()}
    assert rows[0] == short + passage and rows[1] == short + _lines(3, 1) + [""]
    assert rows[2] == refrain[:1] + [""]


def test_line_dedup_of_odd_rows(odd):
    kept = line_dedup.deduplicate_lines(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 5, 7]
    assert line_dedup.deduplicate_lines(odd.limit(0)).count() == 0


def _sources(spark):
    rows = [(i, "w " * 100, None if i % 10 == 0 else "small" if i % 10 == 1 else "large") for i in range(2000)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def test_mix_meets_the_repetition_limit_and_uses_every_document(spark):
    mixed = mixing.mix_sources(_sources(spark), max_repetition=1.5, block_tokens=1000).collect()
    uses = Counter(r.source for r in mixed)
    assert uses["large"] == 1600 and len({r.doc_id for r in mixed}) == 2000
    assert abs(uses["small"] - 300) <= 2 and abs(uses[None] - 300) <= 2
    half = Counter(r.source for r in mixed if r.mix_position < 0.5)
    assert abs(half["small"] / sum(half.values()) - uses["small"] / len(mixed)) < 0.03


def test_mix_meets_a_target_entropy_within_a_budget(spark, odd):
    mixed = mixing.mix_sources(_sources(spark), max_repetition=None, target_entropy=0.9, budget=60_000, block_tokens=1000).collect()
    weights = {r.source: r.mix_weight for r in mixed}
    assert -sum(w * math.log(w) for w in weights.values()) / math.log(3) == pytest.approx(0.9, abs=1e-3)
    for source, n in Counter(r.source for r in mixed).items():
        assert abs(n - 600 * weights[source]) <= 2
    assert mixing.mix_sources(odd).count() >= 10 and mixing.mix_sources(odd.limit(0)).count() == 0
