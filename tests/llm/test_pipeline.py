"""The whole pipeline over made-up documents: each stage's decisions show in its output."""

from __future__ import annotations

import random

import pytest

from tests.llm.conftest import SCHEMA, some_words

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_one_by_one(spark):
    rng = random.Random(9)
    prose = [[" ".join(some_words(rng, 25)) for _ in range(5)] for _ in range(30)]
    texts = ["\n".join(p) for p in prose]
    texts += ["too short", "# $ % & " * 30, texts[0], "\n".join([prose[1][0], *(" ".join(some_words(rng, 25)) for _ in range(4))]), None]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    outputs = []
    for _, step in pipeline.STAGES[:-1]:
        docs = step(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        outputs.append({r.doc_id: r for r in docs.collect()})
    good, lines, groups, mixed = outputs
    assert set(good) == {*range(30), 32, 33}
    assert set(lines) == {*range(30), 33}
    assert lines[33].text == texts[33].split("\n", 1)[1] and lines[33].n_chars == len(lines[33].text)
    assert set(groups) == set(lines)
    assert set(mixed) <= set(groups) and mixed
    assert {"doc_id", "tokens", "sequence_id", "offset"} <= set(pipeline.STAGES[-1][1](spark, docs, "").columns)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
