"""Near vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.conftest import rows_of
from tests.llm.test_simhash import groups
from usagelens.llm import vectors as module
from usagelens.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, copies string"


@pytest.mark.parametrize("block", [64, 2048])
def test_links_and_groups(spark, monkeypatch, block):
    """Made-up vectors: pairs, one group larger than the compared stretch, copies, and unusable ones."""
    monkeypatch.setattr(module, "BLOCK", block)
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(16)
    rows = [v for v in rng.standard_normal((300, 16))]
    rows += [r + 0.04 * rng.standard_normal(16) for r in rows[:80]] + [centre + 0.1 * rng.standard_normal(16) for _ in range(200)]
    rows += [rows[0]] * 5 + [3 * rows[1]]
    rows = [(i * 37 % 1009, [float(np.float32(x)) for x in r], i % 2 if i < 300 else (i - 300) % 2) for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0]]
    rows += [(2000 + i, v, 0) for i, v in enumerate(odd)] + [(3000 + i, rows[0][1], None) for i in range(2)]
    got = {r["vec_id"]: r for r in rows_of(near_vectors(spark, spark.createDataFrame([(*r, None) for r in rows], SCHEMA)))}
    assert got.keys() == {r[0] for r in rows}
    good = [r for r in rows if r[2] is not None and r[1] and len(r[1]) == 16 and None not in r[1] and 0 < np.linalg.norm(r[1]) < np.inf]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    ids = [r[0] for r in good]
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near)) if a < b] + [(2006, 2007)]
    of = groups({r[0] for r in rows}, links)
    assert {i: r["component_id"] for i, r in got.items()} == of
    degree = dict.fromkeys(got, 0) | dict(zip(ids, near.sum(1).tolist())) | {2006: 1, 2007: 1}
    assert {i: r["n_links"] for i, r in got.items()} == degree


def test_a_dense_label_gets_the_passes_it_needs(spark):
    """All vectors are alike, and only the nearest few are compared, so that one round of passes misses many pairs."""
    rng = np.random.default_rng(8)
    n, size, unit = 12_000, 32, lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    centre = unit(rng.standard_normal((1, size)))
    rows = unit(3 * centre + unit(rng.standard_normal((n, size))))  # cosines of about 0.9 among them
    near = unit(rows[: n // 4] + 0.17 * unit(rng.standard_normal((n // 4, size))))
    data = [(i, v.tolist(), 1, None) for i, v in enumerate(np.concatenate([rows, near]))]
    table = spark.createDataFrame(data, SCHEMA)
    got = {r["vec_id"]: r["n_links"] for r in rows_of(near_vectors(spark, table, passes=4, reach=4))}
    every = np.concatenate([rows, near]).astype("f4").astype("f8")
    every = unit(every)
    probes = np.arange(0, len(every), 10)
    links = (every[probes] @ every.T >= 0.98).sum(axis=1) - 1
    assert sum(got[i] for i in probes.tolist()) >= 0.98 * links.sum() > 200


def test_empty_table(spark):
    assert near_vectors(spark, spark.createDataFrame([], SCHEMA)).count() == 0
