"""Quality counts against plain Python, and limits that follow the group."""

from __future__ import annotations

from collections import Counter

from tests.llm.conftest import SCHEMA, rows_of, some_words
from usagelens.llm.quality import judge_quality, keep_good


def counts(text: str | None) -> dict:
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return {
        "n_words": len(words),
        "word_chars": sum(len(w.decode()) for w in words),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 50 or 100 * len(covered) > 50 * len(words),
    }


def test_counts_of_all_kinds_of_texts(spark, documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    got = rows_of(judge_quality(spark, documents))
    assert len(got) == len(texts)
    for row in got:
        assert {k: row[k] for k in counts("")} == counts(texts[row["doc_id"]]), row["doc_id"]
        assert not (row["base_failed"] and row["kept"])


def test_limits_follow_the_group(spark):
    import random

    rng = random.Random(3)
    prose = [" ".join(some_words(rng, 80)) for _ in range(40)]
    table = ["| ".join(some_words(rng, 80)) for _ in range(40)]
    texts = [*[("web", t) for t in prose], ("web", table[0]), *[("tables", t) for t in table]]
    docs = spark.createDataFrame([(i, t, None, s, 0) for i, (s, t) in enumerate(texts)], SCHEMA)
    verdicts = judge_quality(spark, docs)
    kept = {r["doc_id"] for r in rows_of(verdicts) if r["kept"]}
    assert kept == set(range(81)) - {40}
    assert {r.doc_id for r in keep_good(docs, verdicts).collect()} == kept


def test_unlike_sources_get_unlike_limits(spark):
    """A share of symbols that is usual in code is junk among prose; code has its own junk further up."""
    import random

    rng = random.Random(4)

    def text(symbols):
        found = some_words(rng, 80)
        return " ".join(w + "#" * (len(w) * symbols // 10) for w in found)

    texts = [*[("prose", 0)] * 95, *[("prose", 4)] * 5, *[("code", 4)] * 95, *[("code", 40)] * 5]
    docs = spark.createDataFrame([(i, text(n), "en", s, 0) for i, (s, n) in enumerate(texts)], SCHEMA)
    rejected = {r["doc_id"] for r in rows_of(judge_quality(spark, docs)) if not r["kept"]}
    assert rejected == {*range(95, 100), *range(195, 200)}


def test_a_small_group_does_not_set_its_own_limits(spark):
    import random

    rng = random.Random(8)
    texts = [("en", "web", " ".join(some_words(rng, 80))) for _ in range(40)]
    # Made-up junk, alone in its source, its language or both.
    texts += [(lang, source, "|& ".join(some_words(rng, 80))) for lang, source in [("en", "new"), ("de", "web"), (None, None)]]
    docs = spark.createDataFrame([(i, t, lang, s, 0) for i, (lang, s, t) in enumerate(texts)], SCHEMA)
    reasons = {r["doc_id"]: r["reason"] for r in rows_of(judge_quality(spark, docs))}
    assert reasons == dict.fromkeys(range(40)) | dict.fromkeys(range(40, 43), "symbol_share")


def test_empty_table(spark, no_documents):
    assert judge_quality(spark, no_documents).count() == 0
