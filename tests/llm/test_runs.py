"""Runs against a search of every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import SCHEMA, rows_of
from usagelens.llm.runs import SquareCatcher, collapse, collapse_runs, runs_of, strongest_run


def every_run(words, exponent=4, least=6):
    """Maximal stretches by trying each period; the smallest one of a stretch counts."""
    found, n = {}, len(words)
    for period in range(1, n // exponent + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, exponent * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


bits = st.lists(st.integers(0, 2), max_size=40)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), max_size=9), st.integers(1, 9)), max_size=6), st.integers(1, 50))
def test_all_runs_at_any_cuts(parts, cut):
    words = [w for part, times in parts for w in part * times]
    expected = every_run(words)
    assert runs_of(words) == expected
    catcher = SquareCatcher()
    for at in range(0, len(words), cut):
        catcher.append(np.array(words[at : at + cut], "i8"))
    assert catcher.runs() == expected


def test_long_texts():
    rng = random.Random(3)
    assert runs_of(["a"] * 300_000) == [(0, 300_000, 1)]
    tail = [str(rng.random()) for _ in range(70_001)]
    words = ["x", *tail * 4, "y", *(["u"] * 6 + ["v"]) * 1000]
    runs = runs_of(words)
    assert (1, 280_004, 70_001) in runs and (280_006, 7000, 7) in runs and len(runs) == 1002
    assert collapse(words, runs) == ["x", *tail, "y", "u", "v"]


def test_fewer_than_four_periods_are_refused():
    with pytest.raises(ValueError):
        SquareCatcher(exponent=3)


def test_documents(spark, documents, no_documents):
    got = rows_of(collapse_runs(documents).withColumn("strongest", strongest_run()))
    texts = documents.collect()
    assert len(got) == len(texts)
    for row, doc in zip(sorted(got, key=lambda r: r["doc_id"]), sorted(texts, key=lambda r: r.doc_id)):
        words = (doc.text or "").encode().split()
        runs = every_run(words) if len(words) < 1000 else []
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row["doc_id"] == doc.doc_id and row["n_words"] == len(words)
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["text"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row["strongest"] and tuple(row["strongest"])) == best
    assert collapse_runs(no_documents).count() == 0


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "a b " * 9, None, None, None), (None, "a b " * 9, None, None, None), (None, None, None, None, None)]
    got = rows_of(collapse_runs(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(r["text"] for r in got) == ["", "a b", "a b"]
