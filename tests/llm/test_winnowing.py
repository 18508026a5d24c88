import hashlib
import re

from ordersight.llm import decontamination, fingerprints
from tests.llm.conftest import words

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _folded(text):
    return _WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_a_long_enough_shared_span_shares_a_hash(table):
    span = words(50, fingerprints.GRAM + fingerprints.WINDOW - 1)
    docs = table([" ".join(words(i, 5 * i) + span + words(90 + i, 30)) for i in range(12)])
    rows = fingerprints.add_fingerprint(docs, "text", "marks").select("marks").collect()
    hashes = [{m >> 28 for m in r.marks} for r in rows]
    assert all(a & b for a in hashes for b in hashes)


def test_edited_copies_follow_the_next_document(odd, table):
    texts = {i: " ".join(words(i, 40 + i)) + "é" for i in range(30)} | {30: "", 31: None}
    for ranges in (1, 7):
        rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(table(list(texts.items())), ranges).collect()}
        order = sorted(texts, reverse=True)
        for k, i in enumerate(order):
            text, following = texts[i] or "", texts[order[(k + 1) % len(order)]] or ""
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
            assert not text or rows[i].near_edited > rows[i].near_next
    found = fingerprints.edited_fingerprints(odd, 3).collect()
    assert len(found) == 10
    assert len({r.fingerprint for r in found if r.doc_id in (5, 6)}) == 1
    assert fingerprints.edited_fingerprints(odd.limit(0), 3).count() == 0


def test_benchmark_overlap_equals_a_brute_force_search(spark, table, odd):
    items = [("a", " ".join(words(200, 30))), ("b", " ".join(words(201, 13)).upper()), ("c", "Short item here"), ("d", None), ("e", "one")]
    long, exact = items[0][1].split(), items[1][1]
    texts = [
        " ".join(words(1, 50) + long[3:20] + words(2, 9)),
        " ".join(words(3, 50) + long[3:15] + words(4, 9)),  # one word too few
        "x, " + exact.lower().replace(" ", "; ") + "! short ITEM here, short item",
        " ".join(long + words(5, 2000)),
        "one",
        None,
    ]
    bench = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        w = _folded(text)
        n = min(13, len(w))
        for s in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[s : s + n]), set()).add(item)
    for row in decontamination.benchmark_overlap(table(texts), bench).collect():
        w, hit, found = _folded(texts[row.doc_id]), set(), set()
        for window, names in windows.items():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s : s + len(window)]) == window:
                    hit |= set(range(s, s + len(window)))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(row)[1:] == (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    assert decontamination.drop_contaminated(odd, bench).count() == 10
    assert decontamination.benchmark_overlap(odd, bench.limit(0)).where("contaminated").count() == 0
