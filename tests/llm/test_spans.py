"""Secrets and personal data; every credential, number and address here is made up for the tests."""

import re

import pyarrow as pa

from ordersight.llm import personal_data, secret_scan

KEY = "Zk3vQ9xT7bLw2RmN8cYp5HdJ"
TEXTS = [
    f"token = abc password: 'hunter22' x AKIA{'Q7' * 9} and {'0a1b' * 7}",
    "TOKEN=token: abcdefg secret = \"wörd\" api_key=a.b.c.d.e",
    f"üü the key {KEY} was left here, next to incomprehensibilities-of-things",
    "token=short" * 40,
    None,
    "",
]


def _expected(text):
    found = []
    for kind, (name, pattern, keep) in enumerate((
        ("assign", r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    )):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if keep(m)]
    return sorted(found)


def test_known_formats_and_random_strings(spark, table, odd):
    stems, endings = ["incomp", "under", "inter", "config", "respons", "character"], ["able", "ation", "istics", "ibilities", "ness", "ings"]
    ordinary = [a + b + c + d for a in stems for b in endings for c in ("-of-", "_to_", "") for d in stems]
    ratio = secret_scan.train_ratio(secret_scan.labelled_samples(table([" ".join(ordinary)])))
    rows = {r.doc_id: r for r in secret_scan.find_secrets(table(TEXTS), ratio).collect()}
    for i, text in enumerate(TEXTS):
        assert [tuple(s) for s in rows[i].base] == _expected(text)
        assert set(map(tuple, rows[i].base)) <= set(map(tuple, rows[i].spans))
    start = TEXTS[2].index(KEY)
    assert [tuple(s) for s in rows[2].spans] == [(start, secret_scan.KINDS.index("random"), start + len(KEY))]
    assert secret_scan.scan(odd).count() == 10 and secret_scan.scan(odd.limit(0)).count() == 0


def test_base_spans_equal_plain_patterns():
    text = (
        "a@b.c x@y @z.de a@b@c.org 1.2.3.4.5 999.1.1.1, 4111 1111 1111 1111, 4111-1111-1111-1112 "
        "+1 (017) 555-7713 +12 +1.2.3 é.e@mail-1.example.com."
    )
    plain = [
        (0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (2, r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m[0])) <= 19 and personal_data.passes_luhn(re.sub(r"\D", "", m[0]))),
        (3, r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m[0])) <= 15),
    ]
    expected = sorted((m.start(), kind, m.end()) for kind, p, keep in plain for m in re.finditer(p, text) if keep(m))
    assert personal_data.base_spans(text) == expected and {s[1] for s in expected} == {0, 1, 2, 3}
    assert personal_data.base_spans("1" * 300_000 + "a" * 300_000 + "@") == []


def test_votes_decide_on_loose_candidates(table, odd):
    good = [f"Please call our office, phone 202-555-0{i:03d} before noon." for i in range(40)]
    bad = [f"see order item/12-{100 + i}-{4000 + i}-x of version 7" for i in range(40)]
    rows = {r.doc_id: r.spans for r in personal_data.scan(table(good + bad)).collect()}
    assert all(rows[i].startswith("local_phone:") for i in range(40)) and not any(rows[i] for i in range(40, 80))
    assert personal_data.scan(odd).count() == 10 and personal_data.scan(odd.limit(0)).count() == 0


def test_tokens_are_found_in_sliced_arrow_columns():
    from ordersight.llm import tokens

    column = pa.array(["skip", "one two", None, "", "three"])[1:]
    ((row, end, data, offsets),) = tokens.text_chunks(column)
    starts, ends, first = tokens.runs(data, offsets, tokens.NON_SPACE[data])
    assert [bytes(data[s:e]) for s, e in zip(starts, ends)] == [b"one", b"two", b"three"]
    assert (row, end, first.tolist()) == (0, 4, [0, 2, 2, 2, 3])
