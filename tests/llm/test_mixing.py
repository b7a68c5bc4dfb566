"""The mix against a plain-Python version of the same shares."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.llm.conftest import rows_of
from usagelens.llm.mixing import apply_mix, mix_sources


def expected_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = float(sum(sizes.values())), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = float(most * sizes[s])
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("piece_rows", [3, 50_000])
def test_sources_get_their_budgets(spark, documents, piece_rows):
    rows = rows_of(mix_sources(spark, documents, piece_rows=piece_rows))
    sizes, taken = defaultdict(int), Counter()
    size_of = {r.doc_id: len((r.text or "").encode().split()) for r in documents.collect()}
    assert {r["doc_id"]: r["size"] for r in rows} == size_of
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["rounds"] * r["size"] + r["part"]
        assert 0 <= r["rounds"] * r["size"] + r["part"] <= 3 * r["size"]
    expected = expected_targets(sizes)
    for r in rows:
        assert r["target"] == pytest.approx(expected[r["source"]])
        assert r["source_size"] == sizes[r["source"]]
        assert abs(taken[r["source"]] - r["target"]) <= 1
    again = rows_of(mix_sources(spark, documents.repartition(5), piece_rows=piece_rows))
    key = lambda r: r["doc_id"]
    assert sorted(again, key=key) == sorted(rows, key=key)


def test_many_caps_at_once(spark):
    rows = [(i, "w " * n, "en", s, 0) for i, (s, n) in enumerate([("a", 1), ("b", 2), ("c", 4), ("d", 500), ("e", 40), (None, 9)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["source"]: r["target"] for r in rows_of(mix_sources(spark, docs))}
    assert got == pytest.approx(expected_targets({"a": 1, "b": 2, "c": 4, "d": 500, "e": 40, None: 9}))


def test_taken_documents_keep_their_columns(spark, documents):
    mix = mix_sources(spark, documents)
    copies = {r["doc_id"]: r["rounds"] + (2 * r["part"] >= max(1, r["size"])) for r in rows_of(mix)}
    got = apply_mix(documents, mix)
    assert got.columns == documents.columns
    assert Counter(r.doc_id for r in got.collect()) == Counter({d: n for d, n in copies.items() if n})


def test_empty_table(spark, no_documents):
    assert mix_sources(spark, no_documents).count() == 0
