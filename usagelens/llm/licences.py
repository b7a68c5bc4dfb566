"""Find licence notices by where their rare words stand.

The words of known notices are indexed with their positions.  In each document the
rarest words of every notice, by document frequency over the whole corpus, are looked
up; hits of one notice that agree on where it would start add up, and a notice
whose key phrase stands at that place is reported.  The text itself is read once
and never shuffled: only the few notice words of a document travel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.session import stage

#: Phrases that earn a label wherever they stand.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening words of common notices: label, notice, and the phrase that must be there word for word.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "binary forms"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
]

#: Words of notices that are too common in any text to look up.
_FUNCTION_WORDS = {"a", "and", "any", "in", "is", "of", "or", "the", "to", "under", "with", "without"}

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def licence_words(text: Column) -> Column:
    """Words for licence matching: A-Z lower-cased, split at ASCII characters that are no letter or digit."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), _BREAK), "")


def _indexed(notice: str) -> list[tuple[int, str]]:
    """The places and words of `notice` worth looking up."""
    return [(at, word) for at, word in enumerate(notice.split()) if word not in _FUNCTION_WORDS]


def _vocabulary() -> list[str]:
    words = {word for phrase in PHRASES for word in phrase.split()}
    return sorted(words.union(word for _, notice, _ in NOTICES for _, word in _indexed(notice)))


def _starts(hits: Column, phrase: str) -> Column:
    """Where `phrase` starts, given the sorted `hits` (at, word) of all its words."""
    parts = phrase.split()

    def here(hit: Column, k: Column) -> Column:
        rest = [
            F.coalesce(F.get(hits, k + j) == F.struct((hit["at"] + j).alias("at"), F.lit(w).alias("word")), F.lit(False))
            for j, w in enumerate(parts) if j
        ]
        return reduce(lambda a, b: a & b, rest, hit["word"] == parts[0])

    return F.transform(F.filter(hits, here), lambda hit: hit["at"])


def scan_licences(
    spark: SparkSession,
    docs: DataFrame,
    *,
    rarest: int = 8,
    min_share: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with the licences it names.

    Returns `doc_id`, `n_words`, `starts` (word positions of all `PHRASES` found,
    ascending), `phrase_labels`, `labels` (with those of `NOTICES`; both distinct and
    sorted) and `score`: the largest share of a notice's looked-up words that stand
    in place, 1 for a bare phrase, 0 without any label.

    Of each notice the `rarest` words by document frequency are looked up, whatever
    other notices the document holds.  A notice counts when at least `min_share` of
    them agree on one start, and its key phrase stands there.  Documents without notice
    words, empty and null ones included, have empty arrays and score 0.  `doc_id`
    must be unique and not null.
    """
    vocabulary = _vocabulary()
    hits = F.filter(
        F.transform("_words", lambda w, k: F.struct(k.alias("at"), w.alias("word"))),
        lambda hit: hit["word"].isin(vocabulary),
    )
    found = stage(
        spark,
        docs.select(F.col(id_col).alias("doc_id"), licence_words(F.col(text_col)).alias("_words")).select(
            "doc_id", F.size("_words").cast("long").alias("n_words"), hits.alias("hits")
        ),
        "licence_words",
    )
    spots = found.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.at", "hit.word")
    # One row per word of the notices, at any size of the corpus.
    frequency = stage(
        spark, spots.groupBy("word").agg(F.approx_count_distinct("doc_id").alias("n_docs")), "licence_word_frequency"
    )
    postings = spark.createDataFrame(
        [(n, word, at) for n, (_, notice, _) in enumerate(NOTICES) for at, word in _indexed(notice)],
        "notice int, word string, place int",
    )
    rarity = F.dense_rank().over(Window.partitionBy("notice").orderBy(F.coalesce("n_docs", F.lit(0)), "word"))
    looked_up = (
        postings.join(frequency, "word", "left")
        .withColumn("rarity", rarity)
        .where(F.col("rarity") <= rarest)
        .select("notice", "word", "place", F.count(F.lit(1)).over(Window.partitionBy("notice")).alias("n_places"))
    )
    votes = (
        spots.join(F.broadcast(looked_up), "word")
        .groupBy("doc_id", "notice", "n_places", (F.col("at") - F.col("place")).alias("start"))
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    key_phrase, label = F.lit(False), F.lit(None).cast("string")
    for n, (name, notice, phrase) in enumerate(NOTICES):
        this = F.col("notice") == n
        lead = len(notice[: notice.index(phrase)].split())
        key_phrase = F.when(
            this, F.array_contains(_starts(F.col("hits"), phrase), F.col("start") + lead)
        ).otherwise(key_phrase)
        label = F.when(this, name).otherwise(label)
    verified = (
        votes.withColumn("share", F.col("votes") / F.col("n_places"))
        .where(F.col("share") >= min_share)
        .join(found.select("doc_id", "hits"), "doc_id")
        .where(key_phrase)
        .groupBy("doc_id")
        .agg(F.collect_set(label).alias("notices"), F.max("share").alias("share"))
    )
    phrases = {phrase: _starts(F.col("hits"), phrase) for phrase in PHRASES}
    named = F.array_compact(
        F.array(*[F.when(F.size(at) > 0, PHRASES[phrase]) for phrase, at in phrases.items()])
    )
    none = F.array().cast("array<string>")
    return (
        found.withColumn("starts", F.sort_array(F.concat(*phrases.values())))
        .withColumn("phrase_labels", F.sort_array(F.array_distinct(named)))
        .drop("hits")
        .join(verified, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            "starts",
            "phrase_labels",
            F.sort_array(F.array_union("phrase_labels", F.coalesce("notices", none))).alias("labels"),
            F.when(F.size("phrase_labels") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )
