"""Repeated lines against edit distances computed for all pairs."""

from __future__ import annotations

import random

from tests.llm.conftest import SCHEMA, rows_of, some_words
from usagelens.llm.lines import drop_repeated_lines


def distance(a: list | str, b: list | str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def near(a: list[str], b: list[str]) -> bool:
    """Whether one word at most differs, and that by one character at most."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1:
        return False
    if len(a) > len(b):
        return any(len(a[i]) == 1 and a[:i] + a[i + 1 :] == b for i in range(len(a)))
    other = [(x, y) for x, y in zip(a, b) if x != y]
    return not other or len(other) == 1 and distance(*other[0]) < 2


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, str]]:
    seen, out = [], {}
    for doc_id in sorted(texts):
        left, lines = [], (texts[doc_id] or "").split("\n")
        for line in lines:
            words = [word.decode() for word in line.encode().split()]
            alike = (lambda s: near(words, s)) if len(words) >= 5 else words.__eq__
            if not words or not any(alike(s) for s in seen if len(s) >= 5 or len(words) < 5):
                left.append(line)
            seen.append(words)
        out[doc_id] = len(lines) - len(left), "\n".join(left)
    return out


def changed(rng: random.Random, line: list[str]) -> list[str]:
    line = list(line)
    for _ in range(rng.choice([0, 1, 1, 2])):
        at = rng.randrange(len(line))
        letter = rng.randrange(len(line[at]) + 1)
        spelt = line[at][:letter] + rng.choice(["", "n", "é"]) + line[at][letter + rng.randint(0, 1) :]
        line[at : at + rng.randint(0, 1)] = rng.choice([["new"], ["n"], [], [spelt or "n"], [spelt or "n"]])
    return line


def test_lines_alike_an_earlier_one_go(spark):
    rng = random.Random(4)
    base = [some_words(rng, rng.randint(3, 12)) for _ in range(12)] + [["a", "a", "a", "a", "a", "b"], ["x"] * 7]
    texts = {
        7 * i % 101: "\n".join(rng.choice([" ", "  "]).join(changed(rng, rng.choice(base))) for _ in range(rng.randint(0, 6)))
        for i in range(60)
    }
    texts |= {500: None, 501: "", 502: "\n\n", 503: "\n".join(["one two three four five six"] * 50) + "\n"}
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], SCHEMA).withColumnRenamed("n_chars", "places")
    got = rows_of(drop_repeated_lines(docs))
    assert {r["doc_id"]: (r["n_removed"], r["text"]) for r in got} == expected(texts)


def test_short_lines_go_only_as_exact_copies(spark):
    texts = {1: "Read more\n\nHome\none two three four", 2: "Read  more\n\nRead less\nHome\none two three five", 3: "Home"}
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in texts.items()], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in rows_of(drop_repeated_lines(docs))}
    assert got == {1: texts[1], 2: "\nRead less\none two three five", 3: ""}


def test_lines_that_name_another_thing_stay(spark):
    lines = ["The shop opens on Friday", "The shop opens on Monday", "The shop opens on Mondays", "The shop opens on Mnday", "The shop opens a on Friday"]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(lines)], SCHEMA)
    assert [r["n_removed"] for r in sorted(rows_of(drop_repeated_lines(docs)), key=lambda r: r["doc_id"])] == [0, 0, 1, 1, 1]


def test_empty_table(spark, no_documents):
    assert drop_repeated_lines(no_documents).count() == 0
