"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.conftest import rows_of
from usagelens.llm import neighbours as module
from usagelens.llm.neighbours import chi_square_limit, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def by_brute_force(rows, every, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], "f4").astype("f8")
    nearest = {}
    for n in np.flatnonzero(ids % every == 0):
        products = vectors @ vectors[n]
        order = [m for m in np.lexsort((ids, -products.round(9))) if ids[m] != ids[n]][:k]
        nearest[int(ids[n])] = [(int(ids[m]), products[m]) for m in order]
    return nearest


def answers(df):
    found = {}
    for r in sorted(rows_of(df), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_chi_square_limit():
    assert chi_square_limit(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_limit(0.5, 2) == pytest.approx(2 * np.log(2))


def test_a_full_search_finds_all(spark, monkeypatch):
    """Made-up vectors of different norms, with many copies of one of them."""
    for name, value in (("CELL", 100), ("LEAF", 16), ("QUERIES", 20), ("MOST_CELLS", 4)):
        monkeypatch.setattr(module, name, value)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (900, 12)) / 4 + 0.125
    vectors[500:800] = vectors[7]
    rows = [(i * 7, v.tolist()) for i, v in enumerate(vectors)]
    got = answers(nearest_vectors(spark, spark.createDataFrame([(*r, None) for r in rows], SCHEMA), every=10, k=15, chance=1 - 1e-12))
    expected = by_brute_force(rows, 10, 15)
    assert got.keys() == expected.keys()
    for query, near in expected.items():
        assert got[query] == [(i, pytest.approx(s)) for i, s in near]


def test_recall_of_evenly_spread_vectors(spark, monkeypatch):
    """Directions without any grouping are the hardest to search."""
    monkeypatch.setattr(module, "CELL", 1000)
    vectors = np.random.default_rng(5).standard_normal((6000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = list(enumerate(vectors.tolist()))
    got = answers(nearest_vectors(spark, spark.createDataFrame([(*r, None) for r in rows], SCHEMA)))
    expected = by_brute_force(rows, 20, 20)
    recall = np.mean([len({i for i, _ in near} & {i for i, _ in got[q]}) / 20 for q, near in expected.items()])
    assert recall >= 0.94


def test_odd_rows(spark):
    """Unusable vectors take no part; two rows are each other's only neighbours; a short vector is filled up."""
    odd = [None, [], [0.0] * 3, [1.0, None], [1.0, float("nan")], [float("inf")] * 3]
    rows = [(20 * i, v, None) for i, v in enumerate(odd)] + [(None, [1.0, 2.0, 3.0], None)]
    assert nearest_vectors(spark, spark.createDataFrame(rows, SCHEMA)).count() == 0
    rows += [(200, [1.0, 2.0, 2.0], None), (200, [1.0, 2.0, 2.0], "again"), (220, [3.0], None), (7, [-1.0, 0.0, 0.0], None)]
    got = answers(nearest_vectors(spark, spark.createDataFrame(rows, SCHEMA)))
    assert got == {200: [(220, 3.0), (7, -1.0)], 220: [(200, 3.0), (7, -3.0)]}
    assert nearest_vectors(spark, spark.createDataFrame([], SCHEMA)).count() == 0
