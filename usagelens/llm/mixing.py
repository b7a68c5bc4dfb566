"""Mix sources to target weights without sampling error.

Every source gets a share of the words to hand out.  Its documents are put in a
random but repeatable order, a running total of words is taken along that order,
and the mix takes documents up to exactly the source's budget: some whole rounds
over the source when the budget exceeds it, then the documents at the front.

The order is range-split into pieces of about `piece_rows` documents.  The total
of each piece is summed first, so the running total needs no task that holds a
whole source, however large the source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.words import count_words
from usagelens.session import stage

_LAST = Window.unboundedPreceding, Window.currentRow


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_rounds: int = 3) -> DataFrame:
    """One row per source: `source`, `source_size`, `n_docs` and `target` words.

    `sizes` has `source` and `size`.  Sources in code-point order, null last, take
    the weights in turn and share the total of all sizes.  No source gets more than
    `max_rounds` times its own size; what is left over goes to the others by weight.

    Sources are capped from the smallest size per weight upwards, so the level at
    which the rest is shared follows from running totals over the sources.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")
    )
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("turn", turn % len(weights)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1)
    )
    most = F.col("source_size") * F.lit(float(max_rounds))
    everything = Window.partitionBy()
    ratio = most / F.col("weight")
    by_ratio = Window.orderBy(ratio, F.col("source").asc_nulls_last()).rowsBetween(*_LAST)
    level = (F.sum("source_size").over(everything) - (F.sum(most).over(by_ratio) - most)) / (
        F.sum("weight").over(everything) - (F.sum("weight").over(by_ratio) - F.col("weight"))
    )
    levelled = weighted.withColumn("level", level).withColumn("capped", most <= F.col("weight") * F.col("level"))
    # The first source that is not capped sets the level for itself and all after it.
    shared = F.min(F.when(~F.col("capped"), F.struct(ratio.alias("ratio"), -F.col("level")))).over(everything)
    shared = -shared["col2"]
    return levelled.select(
        "source",
        "source_size",
        "n_docs",
        F.when(F.col("capped"), most).otherwise(F.least(most, F.col("weight") * shared)).alias("target"),
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    *,
    weights: Sequence[float] = (1, 2, 3),
    max_rounds: int = 3,
    seed: int = 17,
    piece_rows: int = 50_000,
    size: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """What the mix takes of each document.

    Returns one row per input row: `doc_id`, `source`, `size`, `source_size`,
    `target` (the source's words in the mix), `rounds` (whole copies taken) and
    `part` (words of one more copy; above 0 and below `size` only for the one
    document on which the source's budget ends).  The words taken of a source add
    up to its target, rounded.

    `size` defaults to the number of words.  Documents without words have size 0
    and are taken in whole rounds only.  Repeated rows count each on its own.  The
    order depends on `doc_id` and `seed` alone, so reruns agree.
    """
    counted = size if size is not None else count_words(F.col(text_col))
    sizes = stage(
        spark,
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), counted.cast("long").alias("size")
        ),
        "mix_sizes",
    )
    targets = source_targets(sizes, weights, max_rounds)
    # A null source needs a key of its own to meet its target in a plain equality join.
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    keyed = sizes.withColumn("source_key", source_key).join(
        targets.withColumn("source_key", source_key).drop("source"), "source_key"
    )
    order = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    pieces = F.ceil(F.col("n_docs") / piece_rows)
    placed = keyed.withColumn("order", order).withColumn(
        "piece", F.least(pieces - 1, F.floor(F.col("order") / F.lit(2.0**63) * pieces))
    )
    before = Window.partitionBy("source_key").orderBy("piece").rowsBetween(*_LAST)
    earlier = (
        placed.groupBy("source_key", "piece")
        .agg(F.sum("size").alias("piece_size"))
        .select("source_key", "piece", (F.sum("piece_size").over(before) - F.col("piece_size")).alias("earlier"))
    )
    within = Window.partitionBy("source_key", "piece").orderBy("order", "doc_id", "size").rowsBetween(*_LAST)
    start = F.col("earlier") + F.sum("size").over(within) - F.col("size")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long")
    return (
        placed.join(earlier, ["source_key", "piece"])
        .withColumn("start", start)
        .withColumn("rounds", rounds.cast("long"))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "rounds",
            F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start"))).alias("part"),
        )
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """`docs` as the mix takes them: each row as often as it is taken, with its own columns.

    Documents are never cut: the one on which a source's budget ends is taken once
    more when at least half of it lies inside.  `doc_id` must be unique and not null.
    """
    copies = F.col("rounds") + F.when(F.col("part") * 2 >= F.greatest("size", F.lit(1)), 1).otherwise(0)
    taken = mix.select(F.col("doc_id").alias("_taken_id"), copies.cast("int").alias("_copies")).where("_copies > 0")
    return (
        docs.join(taken, F.col("doc_id") == F.col("_taken_id"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )
