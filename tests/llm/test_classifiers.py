"""Language, toxicity and URL classifiers on made-up texts, judged on texts they were not trained on."""

import random

import numpy as np
from pyspark.sql import functions as F

from ordersight.llm import language, toxicity, url_filter
from tests.llm.conftest import words

ALPHABETS = {"aa": "abcdefgh", "bb": "lmnopqrs"}


def test_language_of_documents_and_spans(spark, table, odd):
    train = table([" ".join(words(i, 60, ALPHABETS["aa"])) for i in range(30)], lang="aa").union(
        table([" ".join(words(i, 60, ALPHABETS["bb"])) for i in range(30)], lang="bb")
    )
    model = language.train(train)
    first, second = (" ".join(words(99, n, ALPHABETS[name])) for name, n in (("aa", 80), ("bb", 30)))
    rows = {r.doc_id: r for r in language.detect(table([first, second, f"{first} {second}", "12 € !", None, "мир"]), model).collect()}
    assert [rows[i].lang_pred for i in range(5)] == ["aa", "bb", "aa", "und", "und"]
    assert [(s.lang, s.start) for s in rows[2].spans] == [("aa", 0), ("bb", len(first) + 1)]
    assert rows[5].lang_pred in ALPHABETS and rows[5].score == 0
    kept = language.keep_identified(odd)
    assert kept.columns == odd.columns and kept.count() == 5
    assert language.keep_identified(odd.limit(0)).count() == 0


def test_digits_of_a_learned_script_are_no_letters(spark, table):
    model = language.train(table(["كتاب جديد في المكتبة"] * 3, lang="ar").union(table(["a new book"] * 3)))
    rows = {r.doc_id: r for r in language.detect(table(["٣٤٥ ٦٧", "كتاب ٣", "34", "!؟"]), model).collect()}
    assert [rows[i].lang_pred for i in range(4)] == ["und", "ar", "und", "und"] and rows[0].score == 0 and rows[0].spans == []


def test_a_text_in_an_unknown_script_is_left_out_despite_a_known_word(table):
    english = [" ".join(words(i, 60)) for i in range(20)]
    foreign = [(50, "компания выпустила новый телефон apple в продажу"), (51, "apple公司今天发布了新款手机并开始销售")]
    kept = language.keep_identified(table([*english, f"{english[0]} мир"]).union(table(foreign, lang=None)))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(21))


def test_labels_of_more_than_256_languages():
    best = np.array([299, 299, 3, 257, 257])
    scores = np.where(np.arange(300) == best[:, None], 0, -50).astype(np.float32)
    assert language.viterbi(scores, np.array([0, 3, 5]), penalty=12.0).tolist() == best.tolist()


def test_toxicity_on_held_out_texts(spark, table, odd):
    draw = random.Random(3)
    texts, toxic = [], []
    for i in range(600):
        w = words(i, 60)
        toxic.append(i % 5 == 0)
        if toxic[-1]:
            for _ in range(4):
                w.insert(draw.randrange(len(w)), draw.choice(["xvile", "xnasty", "xawful"]))
        texts.append(" ".join(w))
    docs, learn = table(texts), F.col("doc_id") < 400
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i % 3], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels, learn)
    held_out = [r for r in toxicity.score(docs, model).collect() if r.doc_id >= 400]
    assert sum(r.predicted == toxic[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd, model).collect())
    unlabelled = toxicity.train(docs, labels.limit(0), learn)
    assert toxicity.score(odd, unlabelled).where("predicted = 1").count() == 0


def test_url_rules_and_trees(spark):
    rules = [url_filter.Rule("org", "/", False), url_filter.Rule("bad.org", "/x", True)]
    urls = ["HTTP://A.Bad.ORG/x?q=1", "https://bad.org/y", "http://notbad.org/x", "bad.org/x", None, "http://bad.org", "ftp://q.net/é#a?b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labelled = spark.createDataFrame(
        [(f"http://s{i}.net/{'9' * 12}{i}?a={i}&b=2&c=3", True) for i in range(60)] + [(f"http://s{i}.net/about", False) for i in range(60)],
        "url string, blocked boolean",
    )
    rows = {r.page_id: r for r in url_filter.filter_urls(pages, rules, labelled).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(3)] == [
        ("a.bad.org", "/x", "bad.org/x", "block"), ("bad.org", "/y", "org/", "allow"), ("notbad.org", "/x", "org/", "allow"),
    ]
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(3, 7)] == [("", "", None), ("", "", None), ("bad.org", "", None), ("q.net", "/é", None)]
    new = spark.createDataFrame([(0, "http://new.net/999999999999123?a=5&b=2&c=3"), (1, "http://new.net/contact")], "page_id bigint, url string")
    assert [r.verdict for r in url_filter.filter_urls(new, [], labelled).orderBy("page_id").collect()] == ["block", "allow"]
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_host_endings_outside_the_training_sample_are_known(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SAMPLE_SIZE", 60)
    endings = ["".join(words(i, 2))[:4] for i in range(120)]
    endings = sorted({e for e in endings if len(e) == 4})
    labelled = [(f"http://site{j}.{e}/page", i % 2 == 0) for i, e in enumerate(endings) for j in range(5)]
    pages = spark.createDataFrame([(i, f"http://site7.{e}/page") for i, e in enumerate(endings)], "page_id bigint, url string")
    found = url_filter.filter_urls(pages, [], spark.createDataFrame(labelled, "url string, blocked boolean")).collect()
    assert len(found) > 60 and all(r.verdict == ("allow" if r.page_id % 2 else "block") for r in found)
