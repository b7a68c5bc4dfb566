"""Remove lines that repeat an earlier line of the corpus, up to one changed character.

Two lines are alike when they differ in one word at most, and the two words by an edit
distance of at most one character; a word that only one line has is compared with an
empty one.  So a misspelt line goes, and one that names another day or place stays.

Every such pair shares a variant: both lines with one word left out at the same place,
or one with a word left out where the other has none.  So all variants are written
down as hashed keys.  Where keys meet, the words left out are compared in the same
way, by their variants with one character left out, and only the earliest position
counts.  No pair of lines is ever formed, and a line that fills a third of the corpus
costs as much as any other.

Equal lines are put together first, and few lines have another partner.  One changed
word leaves the first or the last half of a line as it was, so only lines that share
a half with a different line write variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.words import words
from usagelens.session import stage


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _first(line: Column, n: Column) -> Column:
    return F.xxhash64(n, F.slice(line, F.lit(1), n))


def _last(line: Column, n: Column) -> Column:
    return F.xxhash64(-n, F.slice(line, F.size(line) - n + 1, n))


def _line_keys(docs: DataFrame, min_words: int) -> DataFrame:
    """Position `at`, `whole` key and keys of the `halves` of every line that has a word.

    The halves are also taken as a line of one word less has them.  A line of fewer than
    `min_words` words has none, as only equal lines are looked for.
    """
    front, back = (lambda key, side=side: F.struct(F.lit(side).alias("front"), key.alias("key")) for side in (True, False))
    line, half = F.col("line"), F.floor(F.size("line") / 2).cast("int")
    less = F.floor((F.size("line") - 1) / 2).cast("int")
    return (
        docs.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("place", "line"))
        .select(F.struct("doc_id", "place").alias("at"), words(line).alias("line"))
        .where(F.size("line") > 0)
        .select(
            "at",
            F.struct(_first(line, half).alias("a"), _last(line, F.size(line) - half).alias("b")).alias("whole"),
            F.when(
                F.size("line") >= min_words,
                F.array_distinct(
                    F.array(front(_first(line, half)), back(_last(line, half)), front(_first(line, less)), back(_last(line, less)))
                ),
            ).alias("halves"),
        )
    )


def _running_keys(line: Column) -> Column:
    """Keys of the first 0, 1, 2, ... words of `line`."""
    start = F.array(F.lit(0).cast("long"))
    return F.aggregate(line, start, lambda keys, word: F.array_append(keys, F.xxhash64(F.element_at(keys, -1), word)))


def _variants(lines: DataFrame) -> DataFrame:
    """The variants of `lines`: what stands before and after a `place` at which a word, or none, is left out.

    `lines` has `at`, `line` and whether its `front` half is shared; the place then lies behind it, else before the last half.
    `word` is what was left out, empty for none.
    """
    before, after, n = F.col("before"), F.col("after"), F.size("line")
    variant = lambda k, cut: F.struct(
        k.alias("place"), F.get(before, k).alias("before"), F.get(after, n - k - cut).alias("after"),
        (F.get("line", k) if cut else F.lit("")).alias("word"),
    )
    less = F.floor((n - 1) / 2).cast("int")
    places = lambda last: F.sequence(F.when(F.col("front"), less).otherwise(0), F.when(F.col("front"), last).otherwise(last - less))
    return (
        lines.withColumn("before", _running_keys(F.col("line")))
        .withColumn("after", _running_keys(F.reverse("line")))
        .select(
            "at",
            F.explode(
                F.concat(
                    F.transform(places(n - 1), lambda k: variant(k, 1)),
                    F.transform(places(n), lambda k: variant(k, 0)),
                )
            ).alias("variant"),
        )
        .select("at", "variant.*")
    )


def _spellings(word: Column) -> Column:
    """Keys of `word` with one character, or none, left out at each place.

    Two words share one exactly if their edit distance is at most one.
    """
    n = F.char_length(word)
    key = lambda k, cut: F.xxhash64(k, F.substring(word, F.lit(1), k), F.substring(word, k + 1 + cut, n))
    return F.concat(
        F.transform(F.sequence(F.lit(0), n), lambda k: key(k, 0)),
        F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda k: key(k, 1))).otherwise(F.array().cast("array<long>")),
    )


def find_repeats(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """`doc_id` and `places` (ascending line numbers from 0) of all lines to remove, given `doc_id` and `text`."""
    keyed = stage(docs.sparkSession, _line_keys(docs, min_words), "line_keys")
    distinct = keyed.groupBy("whole").agg(
        F.min("at").alias("first"), F.any_value("halves").alias("halves"), F.count(F.lit(1)).alias("n")
    )
    copies = (
        keyed.select("at", "whole")
        .join(distinct.where("n > 1").select("whole", "first"), "whole")
        .where(F.col("at") > F.col("first"))
        .select("at")
    )
    halves = distinct.select(F.col("first").alias("at"), F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    partnered = halves.join(shared, "half").groupBy("at.doc_id").agg(F.collect_set(F.struct("at.place", "half.front")).alias("places"))
    suspects = (
        docs.join(partnered, "doc_id")
        .select("doc_id", "places", _lines(F.col("text")).alias("lines"))
        .select(
            "doc_id",
            F.explode(F.transform("places", lambda k: F.struct(k["place"], k["front"], F.get("lines", k["place"]).alias("line")))).alias("found"),
        )
        .select(F.struct("doc_id", "found.place").alias("at"), words(F.col("found.line")).alias("line"), "found.front")
    )
    variants = stage(docs.sparkSession, _variants(suspects), "line_variants")
    variant = ["place", "before", "after"]
    met = variants.groupBy(*variant).agg(F.min("word").alias("low"), F.max("word").alias("high")).where("low <> high")
    spelt = (
        variants.join(met.select(*variant), variant)
        .select("at", *variant, F.explode(_spellings(F.col("word"))).alias("spelling"))
        .select("at", F.xxhash64("place", "before", "spelling").alias("a"), F.xxhash64("spelling", "after").alias("b"))
    )
    spelt = stage(docs.sparkSession, spelt, "line_spellings")
    earliest = spelt.groupBy("a", "b").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    changed = spelt.join(earliest.select("a", "b", "first"), ["a", "b"]).where(F.col("at") > F.col("first")).select("at")
    return copies.unionByName(changed).groupBy("at.doc_id").agg(F.sort_array(F.collect_set("at.place")).alias("places"))


def drop_repeated_lines(
    docs: DataFrame, *, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the lines that are alike an earlier line.

    Returns `doc_id`, `n_lines`, `n_removed` and `text` with the other lines as they
    were, joined by line feeds.  Earlier means in a document with a smaller `doc_id`,
    or above in the same one; lines are judged on the input, so a line also goes when
    the earlier one does.  Words are compared, not the space between them.  Lines of
    fewer than `min_words` words go only if they equal an earlier one, and lines without
    a word always stay.  A null text counts as one empty line
    and comes back as an empty text.  `doc_id` must be unique and not null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    repeats = find_repeats(texts, min_words)
    removed = F.coalesce("places", F.array().cast("array<int>"))
    left = F.filter(_lines(F.col("text")), lambda line, k: ~F.array_contains(removed, k))
    return texts.join(repeats, "doc_id", "left").select(
        "doc_id",
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed"),
        F.array_join(left, "\n").alias("text"),
    )


def with_lines_left(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """`docs` with the texts of `drop_repeated_lines`; documents that lost every word are left out.

    All columns of `docs` stay; `n_chars`, if there, is counted anew.
    """
    left = lines.where((F.col("n_removed") == 0) | (F.size(words(F.col("text"))) > 0)).select(
        F.col("doc_id").alias("_left_id"), F.col("text").alias("_left_text")
    )
    new = {"text": F.col("_left_text"), "n_chars": F.length("_left_text").cast("long")}
    return (
        docs.drop("text")
        .join(left, F.col("doc_id") == F.col("_left_id"))
        .select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])
    )
