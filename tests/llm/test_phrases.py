import random
import re
from collections import Counter

from ordersight.llm import phrases

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, min_count, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i : i + n]) for i in range(len(words)) for n in range(1, 5) if i + n <= len(words))
    result = set()
    for lang, found in counts.items():
        likely = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for p, a in likely.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i : i + n]] = max(around[p[i : i + n]], a)
        ranked = []
        for p, a in likely.items():
            if around[p] * 100 < 80 * a:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.add((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return result


def _rows():
    draw = random.Random(3)
    names = ["Ab", "ab", "cd", "éf", "gh", "ij", "kl"]
    rows = []
    for i in range(60):
        tokens = [draw.choice(names) + draw.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(90)]
        rows.append((["en", "fr", None][i % 3], " ".join(tokens) + " new york city hall"))
    return rows + [("de", None), ("de", ""), (None, " ;;\n"), rows[0], rows[0]]


def test_phrases_equal_a_brute_force_count(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, rank int, phrase string")
    want = brute_force(rows, 12, 50)
    assert any(row[2] == "new york city hall" for row in want) and len(want) > 100
    assert {tuple(r) for r in phrases.collocations(docs, 12, 50).collect()} == want
    # prefixes longer than one word, and many groups
    monkeypatch.setattr(phrases, "GROUP_ROWS", 20)
    assert {tuple(r) for r in phrases.collocations(docs, 12, 50).collect()} == want


def test_without_frequent_phrases_there_are_no_rows(odd):
    assert phrases.collocations(odd.limit(3)).count() == 0
    assert phrases.collocations(odd.limit(0)).count() == 0
