"""Small document tables, all made up for the tests."""

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, component string, rejected int"


def words(seed: int, n: int, alphabet: str = "abcdefghij") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(alphabet) for _ in range(draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def table(spark):
    """Build a documents table from texts or (id, text) pairs; it has columns that operators use inside."""

    def build(texts, lang="en", source="web"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        full = [(i, t, lang, source, None if t is None else len(t), "x", 7) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd(table):
    """NULL ids and texts, empty, blank and symbol-only texts, repeated rows and a very long text."""
    long = " ".join(words(1, 60_000))
    plain = " ".join(words(2, 80))
    return table([(None, plain), (1, None), (2, ""), (3, " \n\t "), (4, "!?!"), (5, plain), (5, plain), (6, plain), (7, long), (None, None)])
