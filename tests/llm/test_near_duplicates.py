import random

import pytest

from ordersight.llm import near_duplicates as near
from ordersight.llm.tables import connected_components
from tests.llm.conftest import words


def brute_force(texts: dict, size: int) -> dict:
    sets = {}
    for i, text in texts.items():
        w = text.lower().split()
        sets[i] = {tuple(w[j : j + size]) for j in range(max(len(w) - size, 0) + 1)}
    component = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return component


@pytest.mark.parametrize("size", [2, 5])
def test_components_equal_a_brute_force_comparison(table, size):
    draw = random.Random(5)
    texts = {}
    for group in range(6):
        base = words(group, 120)
        for _ in range(25):  # copies with up to a fifth of edits, so many pairs lie around the threshold
            copy = list(base)
            for _ in range(draw.randint(0, 9)):
                copy[draw.randrange(len(copy))] = "edit" + str(draw.randrange(10**6))
            texts[len(texts)] = " ".join(copy)
    got = near.near_duplicates(table(list(texts.items())), shingle_words=size).collect()
    assert {r.doc_id: r.component_id for r in got} == brute_force(texts, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows_and_one_document_of_each_group(odd):
    got = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in near.near_duplicates(odd, shingle_words=2).collect()}
    assert got[1, 0] == (1, True) and got[2, 0] == (2, True) and got[3, 0] == (3, True)
    assert got[4, 1] == (4, True) and got[5, 79] == (5, True) and got[6, 79] == (5, False)
    assert got[None, 79] == (None, True)
    kept = near.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 2, 3, 4, 5, 7]
    assert near.near_duplicates(odd.limit(0)).count() == 0


def test_documents_that_share_word_pairs_but_few_longer_runs_are_both_kept(table):
    text = words(3, 120)
    edited = [f"edit{i}" if i % 20 == 10 else word for i, word in enumerate(text)]
    docs = table([" ".join(text), " ".join(edited), "one two three", "One two  three", "one two four"])
    assert sorted(r.doc_id for r in near.keep_one_of_each_group(docs).collect()) == [0, 1, 2, 4]
    assert sorted(r.doc_id for r in near.keep_one_of_each_group(docs, shingle_words=2).collect()) == [0, 2, 4]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100} or found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_components_take_few_jobs(spark):
    """Chains of 40 nodes in mixed order; every job costs time, however small the graph."""
    draw = random.Random(5)
    nodes = draw.sample(range(10_000), 400)
    links = [(a, b) for i, (a, b) in enumerate(zip(nodes, nodes[1:])) if i % 40 != 39]
    spark.sparkContext.setJobGroup("components", "")
    try:
        found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert {n: found.get(n, n) for n in nodes} == {n: min(nodes[i : i + 40]) for i in range(0, 400, 40) for n in nodes[i : i + 40]}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("components")) <= 68


def test_only_sets_named_by_a_pair_are_shuffled(spark, capsys):
    sets = spark.range(6).selectExpr("id as doc_id", "array(id div 2, 7L) as shingles")
    pairs = spark.createDataFrame([(0, 1), (1, 2)], "a long, b long")
    found = near.confirmed(pairs, sets, 80)
    assert [tuple(r) for r in found.collect()] == [(0, 1)]
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
