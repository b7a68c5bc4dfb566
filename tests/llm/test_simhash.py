"""Fingerprints, pairs and groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash

from tests.llm.conftest import rows_of
from usagelens.llm.components import connected_components
from usagelens.llm.simhash import close_pairs, covering_positions, fingerprint, keep_first, near_duplicates


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def groups(nodes: set[int], links) -> dict[int, int]:
    of = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
        if not changed:
            break
    return of


def test_any_five_bytes_hold_a_posted_choice():
    chosen = covering_positions(5)
    assert len(chosen) < 30
    assert all(any(set(c) <= set(s) for c in chosen) for s in combinations(range(8), 5))


def test_no_close_pair_is_missed(spark):
    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    marks = set(seeds)
    for seed in seeds:
        for bits in (1, 2, 3, 3, 4, 5):
            other = seed
            for b in rng.sample(range(64), bits):
                other ^= 1 << b
            marks.add(other)
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    got = {(r.a, r.b) for r in close_pairs(spark.createDataFrame([(m,) for m in signed], "fingerprint long")).collect()}
    near = {(a, b) for a, b in combinations(sorted(signed), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert got == near


def test_groups_of_documents(spark, documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    marks = {d: slow_fingerprint(t) for d, t in texts.items()}
    assert all(fingerprint(texts[d]) == m for d, m in marks.items())
    links = [(a, b) for a, b in combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 3]
    expected = groups(set(marks), links)
    found = near_duplicates(spark, documents)
    assert {r["doc_id"]: r["component_id"] for r in rows_of(found)} == expected
    assert {r.doc_id for r in keep_first(documents, found).collect()} == {d for d, c in expected.items() if d == c}


def test_long_chains_and_stars_connect(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 150)] + [(7, 7), (300, 200), (300, None)]
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 150)} | {200: 200, 300: 200}


def test_empty_table(spark, no_documents):
    assert near_duplicates(spark, no_documents).count() == 0
