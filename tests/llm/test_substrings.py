"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.conftest import SCHEMA, rows_of, some_words
from usagelens.llm import substrings
from usagelens.llm.substrings import remove_repeats, squeeze, unsqueeze


def left_over(texts: dict[int, str | None], width: int) -> dict[int, tuple[int, str]]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[doc_id] = len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return out


@pytest.mark.parametrize("group_bytes", [2_000, 8 << 20])
def test_passages_and_copies(spark, documents, monkeypatch, group_bytes):
    """Also with many small groups, so that equal windows meet across them."""
    monkeypatch.setattr(substrings, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(substrings, "SHARE_BYTES", 3 * group_bytes)
    rng = random.Random(2)
    passage = some_words(rng, 60)
    extra = []
    for i in range(25):
        own = some_words(rng, rng.randint(0, 40))
        at = rng.randint(0, len(own))
        own[at:at] = passage[rng.randint(0, 50) :]
        extra.append((3000 + i, rng.choice([" ", "\n", " \t "]).join(own), None, None, 0))
    docs = documents.unionByName(spark.createDataFrame(extra, SCHEMA))
    texts = {r.doc_id: r.text for r in docs.collect()}
    expected = left_over(texts, 20)
    got = rows_of(remove_repeats(spark, docs))
    assert {r["doc_id"]: (r["n_removed"], r["text"]) for r in got} == expected
    assert {r["doc_id"]: r["n_words"] for r in got} == {d: len((t or "").encode().split()) for d, t in texts.items()}


@pytest.mark.parametrize("group_bytes", [500, 8 << 20])
def test_repeated_and_missing_ids(spark, monkeypatch, group_bytes):
    """Of rows that share an id, or have none, the first copy of a passage stays; a row with an id goes before one without."""
    monkeypatch.setattr(substrings, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(substrings, "SHARE_BYTES", group_bytes)
    rng = random.Random(4)
    a, b, c, d = (" ".join(some_words(rng, 30)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (2, b + " " + c), (None, d), (None, d), (None, a), (None, None), (3, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in rows_of(remove_repeats(spark, docs)))
    assert got == [(0, 0, 0), (0, 30, 0), (0, 30, 30), (0, 30, 30), (1, 30, 0), (1, 30, 30), (2, 30, 0), (2, 60, 30), (3, 30, 30)]


def test_numbers_survive_squeezing():
    for dtype in ("u8", "i8", "u4"):
        values = np.random.default_rng(1).integers(0, 1 << 31, 1000).astype(dtype)
        assert (unsqueeze(squeeze(values), dtype) == values).all()
        assert len(unsqueeze(squeeze(values[:0]), dtype)) == 0


def test_empty_table(spark, no_documents):
    assert remove_repeats(spark, no_documents).count() == 0
