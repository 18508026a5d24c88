import random

import pytest

from ordersight.llm import ngram_join
from tests.llm.conftest import words
from tests.llm.test_near_duplicates import brute_force


@pytest.mark.parametrize("block", [ngram_join.BLOCK, 1500])
def test_components_equal_a_brute_force_comparison(table, monkeypatch, block):
    """Also with blocks so small that areas need random rows and pairs of blocks."""
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    draw = random.Random(8)
    common = words(99, 40)
    texts = {}
    for group, length in enumerate((30, 60, 120, 121, 400)):
        base = words(group % 4, length)
        for _ in range(18):  # copies with edits, so many pairs lie around the threshold
            copy = list(base)
            for _ in range(draw.randint(0, length // 25)):
                copy[draw.randrange(len(copy))] = "edit" + str(draw.randrange(10**6))
            texts[len(texts)] = " ".join(copy + common[: draw.choice([0, 0, length // 10])])
    got = ngram_join.similar_documents(table(list(texts.items()))).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(texts, 5)


def test_odd_rows(odd):
    got = sorted((r.n_shingles, r.doc_id or 0, r.component_id) for r in ngram_join.similar_documents(odd).collect())
    assert got[:5] == [(0, 0, None), (0, 1, 1), (0, 2, 2), (0, 3, 3), (1, 4, 4)]
    assert got[5:9] == [(76, 0, 5), (76, 5, 5), (76, 5, 5), (76, 6, 5)] and got[9][1:] == (7, 7)
    assert ngram_join.similar_documents(odd.limit(0)).count() == 0


def test_short_texts_are_one_shingle(table):
    got = ngram_join.similar_documents(table(["one two", "One  two", "one two three", "one"])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 3)}


def test_repeated_ngrams_are_found_in_one_shuffle(spark):
    sets = spark.createDataFrame([(1, [5, 6, 7]), (2, [6, 7]), (3, [7, 8]), (4, [])], "node long, grams array<long>")
    found = ngram_join._repeated(sets)
    assert {tuple(r) for r in found.collect()} == {(1, 6, 2), (2, 6, 2), (1, 7, 3), (2, 7, 3), (3, 7, 3)}
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1
