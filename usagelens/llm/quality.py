"""Quality rules whose thresholds follow the corpus.

Per document a few counts are taken in one pass over the text.  Quantile
summaries of the resulting shares are merged per language and source.  Junk shows in
them as a gap: most documents of a group lie close together, and the junk lies apart,
further up.  The limit is the middle of that gap.  A source of tables or code thus gets
other limits than one of prose, and a measure without a gap rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.words import GAP, words
from usagelens.session import stage

#: Shares judged against their group: what is counted, and out of how many.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
}
#: Junk is looked for above the median of a group, or the lower quartile of a whole language, where whole sources
#: may lie beyond the gap.  It has to take up at least the last hundredths.
_MEDIAN, _QUARTILE, _LAST = 50, 25, 97


def _repeat_words(found: Column) -> Column:
    """Words covered by the 3-word windows starting at the positions `found` (ascending)."""
    steps = F.transform(found, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(found, k + 1) - at, F.lit(3))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with the counts the rules need, all from one pass over each whole text.

    `n_words`, `word_chars`, `n_symbols`, `n_capitals`, `n_lines` (lines that hold a
    word), `n_dup_lines` (those equal to an earlier one) and `n_repeat_words` (words
    in 3-word windows that occur at least twice in the text).  A text without words
    has zeros throughout, except for symbols and lines it cannot have either.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, GAP, "")) > 0)
    window = lambda w, k: F.struct(
        F.xxhash64(w, F.get(F.col("_words"), k + 1), F.get(F.col("_words"), k + 2)).alias("hash"), k.alias("at")
    )
    sorted_windows = F.sort_array(
        F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))), window)
    )
    near = lambda k: F.get(F.col("_windows"), k)["hash"]
    repeated = F.filter(
        "_windows", lambda w, k: F.coalesce(w["hash"] == near(k + 1), F.lit(False))
        | F.coalesce((k > 0) & (w["hash"] == near(k - 1)), F.lit(False))
    )
    counted = docs.select(
        *[c for c in docs.columns if c != text_col],
        F.length(F.regexp_replace(text, GAP, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
        words(text).alias("_words"),
        lines.alias("_lines"),
    )
    return (
        counted.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_windows", sorted_windows)
        .withColumn("_found", F.sort_array(F.transform(repeated, lambda w: w["at"])))
        .withColumn("n_repeat_words", _repeat_words(F.col("_found")))
        .drop("_words", "_lines", "_windows", "_found")
    )


def _sure_share(count: str, of: str) -> Column:
    """The share that is left after what chance may add: a single repeated line in a short text says nothing."""
    n = F.col(count)
    return F.greatest(F.lit(0.0), n - 2 * F.sqrt(n)) / F.greatest(F.col(of), F.lit(1))


def _gap_limit(quantiles: Column, first: int, least_gap: float, spread: float) -> Column:
    """The middle of the first gap above the hundredth `first`, given all hundredths of a group; NULL without one.

    A gap is at least a share `least_gap` of the group's whole width, and `spread` times as
    wide as all that lies below it.
    """
    at = lambda k: F.get(quantiles, k)
    steps = F.transform(F.sequence(F.lit(first), F.lit(_LAST)), lambda k: F.struct(at(k).alias("low"), at(k + 1).alias("high")))
    lowest, width = at(F.lit(0)), at(F.lit(100)) - at(F.lit(0))
    wide = lambda step: (
        (step["high"] > step["low"])
        & (step["high"] - step["low"] >= least_gap * width)
        & (step["high"] - step["low"] > spread * (step["low"] - lowest))
    )
    gap = F.get(F.filter(steps, wide), F.lit(0))
    return (gap["low"] + gap["high"]) / 2


def usual_limits(
    measures: DataFrame, least_gap: float = 0.1, spread: float = 2.0, accuracy: int = 1000, enough: int = 30
) -> DataFrame:
    """Per `lang` and `source` the largest share of each kind that still counts as usual, NULL for no limit.

    A measure tells junk only if it does so in the whole language.  The limit is then
    that of the group itself.  A group without a gap has the language's limit, unless
    most of its documents lie beyond it.

    A group of fewer than `enough` documents says little about what is usual, so it has
    the limits of its language, and those of the whole corpus if the language is as small.
    """
    hundredths = [F.percentile_approx(s, [k / 100 for k in range(101)], accuracy).alias(s) for s in SHARES]

    def limits(of: str, first: int, *keys: str) -> DataFrame:
        found = measures.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *hundredths)
        return found.select(
            *keys,
            (F.col("n") >= enough).alias(f"{of}_counts"),
            F.struct(*[_gap_limit(F.col(s), first, least_gap, spread).alias(s) for s in SHARES]).alias(of),
            F.struct(*[F.get(s, F.lit(_MEDIAN)).alias(s) for s in SHARES]).alias(f"{of}_median"),
        )

    def limit(share: str) -> Column:
        wider = F.when(F.col("language_counts"), F.col("language")[share]).otherwise(F.col("corpus")[share])
        own = F.coalesce(F.col("group")[share], F.when(F.col("group_median")[share] <= wider, wider))
        return F.when(wider.isNotNull() & F.col("group_counts"), own).otherwise(wider)

    language = limits("language", _QUARTILE, "lang").withColumnRenamed("lang", "_lang")
    return (
        limits("group", _MEDIAN, "lang", "source")
        .join(F.broadcast(language), F.col("lang").eqNullSafe(F.col("_lang")))
        .crossJoin(F.broadcast(limits("corpus", _QUARTILE)))
        .select("lang", "source", *[limit(s).alias(f"{s}_limit") for s in SHARES])
    )


def judge_quality(
    spark: SparkSession,
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    least_gap: float = 0.1,
    spread: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """One row per document with its counts, `base_failed`, `kept` and the first `reason` against it.

    `base_failed` marks texts of fewer than `min_words` words, or with more than
    `max_repeat_percent` % of words in repeated 3-word windows.  The limits of a
    group are learnt from its documents that pass these two rules.  A null language
    or source forms a group like any other value; repeated rows are judged alike.
    """
    measured = text_measures(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(lang_col).alias("lang"),
            F.col(source_col).alias("source"),
            F.col(text_col).alias("text"),
        )
    )
    measures = stage(
        spark,
        measured.select(
            "*",
            *[_sure_share(*counts).alias(share) for share, counts in SHARES.items()],
            ((F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
            .alias("base_failed"),
        ),
        "quality_measures",
    )
    group = F.struct(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")), F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    )
    limits = usual_limits(measures.where(~F.col("base_failed")), least_gap, spread)
    judged = measures.withColumn("_group", group).join(
        limits.withColumn("_group", group).drop("lang", "source"), "_group", "left"
    )
    reason = F.when(F.col("base_failed"), "base")
    for share in SHARES:
        reason = reason.when(F.col(share) > F.col(f"{share}_limit"), share)
    return judged.withColumn("reason", reason).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("reason").isNull().alias("kept"), "reason",
    )


def keep_good(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that `judge_quality` keeps, with their own columns."""
    kept = verdicts.where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, F.col("doc_id") == F.col("_kept_id"), "left_semi")
