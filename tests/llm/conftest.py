"""Small document tables that the tests make up themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def some_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(n)]


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: plain, empty, blank, null, repeated, near copies, odd white space, one very long."""
    rng = random.Random(5)
    texts = [" ".join(some_words(rng, rng.randint(1, 300))) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " more", texts[2].replace(" ", "\n", 7), texts[3].upper() + "!!"]
    texts += ["", None, " \t\n ", "one", "two\x0bwords here", "a\n\na\n a\na b\r\n", "x y z " * 40, "#|# %$ *&<> word"]
    texts += [" ".join(some_words(rng, 30_000)), "<|endoftext|> 12 it's İstanbul ǅ 漢字 é \x00 ok", "日本語 ﬁ ½ ² don't."]
    rows = [
        (i * 7 % 1000, t, [None, "en", "de"][i % 3], [None, "web", "web", "books", "Éa"][i % 5], None)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df) -> list[dict]:
    return [row.asDict() for row in df.collect()]
