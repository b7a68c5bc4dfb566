"""Ranked documents against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.conftest import SCHEMA, rows_of, some_words
from usagelens.llm import ranking as module
from usagelens.llm.ranking import rank_documents

ITEMS = "item_id long, text string, score int"


def terms(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def by_brute_force(docs, items, top):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    spread = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counted:
            if doc is None or not c:
                continue
            damp = 75 + 25 * sum(c.values()) * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * damp))
                for t in terms(text)
                if t in c
            )
            scores += [(-score, doc)] if score > 0 else []
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("texts", [1000, 7])
def test_scores_and_order(spark, documents, monkeypatch, texts):
    """Made-up documents: few words each, so that many scores are equal; one stands there very often."""
    for name, value in (("TEXTS", texts), ("TREE", 150), ("LEAF", 8)):
        monkeypatch.setattr(module, name, value)
    rng = random.Random(6)
    vocabulary = some_words(rng, 60) + ["İ", "ß", "x1", "9"]
    made = [(2000 + i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(400)]
    made += [(5000 - i, "Common words stand here") for i in range(200)] + [(None, "common words"), (2001, made[1][1])]
    docs = documents.unionByName(spark.createDataFrame([(*r, None, None, None) for r in made], SCHEMA))
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 9)))) for i in range(25)]
    items += [(30, None), (31, " .,! "), (32, "unheard-of"), (33, "COMMON, common words"), (None, items[0][1]), (0, "9 x1")]
    got = rank_documents(spark, docs, spark.createDataFrame([(*i, 1) for i in items] + [(3, items[3][1], 2)], ITEMS), top=10)
    rows = [tuple(r.values()) for r in rows_of(got)]
    assert len(rows) == len(set(rows))
    assert set(rows) == by_brute_force([(r.doc_id, r.text) for r in docs.collect()], items, 10)


def test_empty_tables(spark, documents, no_documents):
    items = spark.createDataFrame([(1, "word", 0)], ITEMS)
    assert rank_documents(spark, no_documents, items).count() == 0
    assert rank_documents(spark, documents, items.limit(0)).count() == 0
