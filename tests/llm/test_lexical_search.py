import math
import random
import re
from collections import Counter

from ordersight.llm import lexical_search
from tests.llm.conftest import words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(docs, queries, k):
    held = [(i, Counter(TERM.findall(text.lower()))) for i, text in docs if text and TERM.search(text)]
    n_docs, all_terms = len(held), sum(sum(c.values()) for _, c in held)
    holding = Counter(term for _, c in held for term in c)
    result = set()
    for item, text in queries:
        terms = set(TERM.findall((text or "").lower()))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in terms}
        scores = []
        for i, c in held:
            damping = 10 + 90 * sum(c.values()) * n_docs // all_terms
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * damping)) for t in terms if t in c), i))
        result |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return result


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(4)
    pool = words(1, 150, "abcd")
    chance = [1 / (i + 1) for i in range(len(pool))]
    docs = [(i, " ".join(draw.choices(pool, chance, k=draw.randint(1, 80)))) for i in range(400)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "- _ -"), (2003, "Éa éa x-1_y")]
    queries = [(i, " ".join(draw.choices(pool, k=12))) for i in range(30)]
    queries += [(50, None), (51, "?"), (52, "nowhere"), (53, docs[3][1].upper()), (54, "y, 1")]
    tables = (
        spark.createDataFrame([(*row, 5) for row in docs], "doc_id long, text string, rank int").repartition(3),
        spark.createDataFrame([(*row, 5) for row in queries], "item_id long, text string, doc_id int"),
    )
    want = brute_force(docs, queries, 5)
    assert {tuple(r) for r in lexical_search.search(*tables, k=5).collect()} == want
    # several segments per partition and several passes
    monkeypatch.setattr(lexical_search, "SEGMENT_CELLS", 3000)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 12)
    assert {tuple(r) for r in lexical_search.search(*tables, k=5).collect()} == want


def test_odd_rows(odd, spark):
    queries = spark.createDataFrame([(1, "abc"), (None, None)], "item_id long, text string")
    assert lexical_search.search(odd, queries.limit(0)).count() == 0
    assert lexical_search.search(odd.limit(0), queries).count() == 0
    repeated = odd.where("doc_id = 5 or doc_id is null").select("doc_id", "text")
    query = repeated.where("doc_id = 5").select("doc_id", "text").toDF("item_id", "text")
    got = [(r.rank, r.doc_id) for r in lexical_search.search(repeated.union(odd.select("doc_id", "text").where("doc_id = 7")), query).orderBy("rank").collect()]
    assert got[:3] == [(1, 5), (2, 5), (3, None)]
