"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most 3 bits differ in at most 3 of their 8
bytes, so they share at least 5 bytes in place.  An inverted index over bytes and
their positions therefore finds every such pair.  Single bytes would make postings
of a 256th of the corpus; the index posts four bytes at a time, in the 20 ways that
hit every choice of 5 positions.  The shared bytes of a pair found are tallied, and
those that reach the minimum are checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.components import connected_components
from usagelens.session import stage

_BYTES = 8
_SLICE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the lower-cased (A-Z) words of `text`, 0 without words.

    A bit is set when more than half of the shingles' XXH64 values have it.  Every
    occurrence of a shingle counts.  A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), ">u8", len(words) - size + 1)
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), _SLICE):
        ones += np.unpackbits(hashes[at : at + _SLICE].view("u1").reshape(-1, _BYTES), axis=1).sum(0, dtype="i8")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(
    docs: DataFrame, shingle: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`doc_id` and `fingerprint` (as a signed long) of every row."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)), "u8", batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(marks.view("i8"))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def covering_positions(shared: int, posted: int = 4, positions: int = _BYTES) -> list[tuple[int, ...]]:
    """Few choices of `posted` positions such that any `shared` positions contain one of them.

    Splitting the positions into two halves and posting the choices that lie unevenly
    in them is a Turán cover for 4 out of 5; for other numbers all choices are posted.
    """
    every = list(combinations(range(positions), posted))
    if (shared, posted, positions) != (5, 4, 8):
        return every
    chosen: list[tuple[int, ...]] = []
    open_sets = {frozenset(c) for c in combinations(range(positions), shared)}
    while open_sets:
        best = max(every, key=lambda c: sum(s.issuperset(c) for s in open_sets))
        chosen.append(best)
        open_sets = {s for s in open_sets if not s.issuperset(best)}
    return chosen


def _byte(mark: Column, position: int) -> Column:
    return F.shiftrightunsigned(mark, 8 * position).bitwiseAND(F.lit(255))


def close_pairs(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs `a` < `b` of the distinct longs `fingerprint` in `marks` that differ in at most `max_bits` bits."""
    shared = _BYTES - max_bits
    choices = covering_positions(shared, min(4, shared))
    keys = [
        F.struct(
            F.lit(n).alias("choice"),
            reduce(lambda key, p: F.shiftleft(key, 8).bitwiseOR(_byte(F.col("fingerprint"), p)), choice, F.lit(0).cast("long"))
            .alias("bytes"),
        )
        for n, choice in enumerate(choices)
    ]
    postings = marks.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    left = postings.select("choice", "bytes", F.col("fingerprint").alias("a"))
    right = postings.select("choice", "bytes", F.col("fingerprint").alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    tally = reduce(lambda n, p: n + (_byte(differ, p) == 0).cast("int"), range(_BYTES), F.lit(0))
    return (
        left.join(right, ["choice", "bytes"])
        .where(F.col("a") < F.col("b"))
        .where(tally >= shared)
        .where(F.bit_count(differ) <= max_bits)
        .select("a", "b")
        .distinct()
    )


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    *,
    shingle: int = 3,
    max_bits: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """`doc_id`, `fingerprint` (long) and `component_id` of every row.

    Documents are linked when their fingerprints differ in at most `max_bits` bits,
    and `component_id` is the smallest `doc_id` that links lead to.  Equal
    fingerprints are one node of the graph, however many documents share one, so
    large groups of copies cost no more than single documents.  Texts without words
    have fingerprint 0 and are linked like any other.
    """
    marked = stage(spark, fingerprints(docs, shingle, seed, id_col, text_col), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    pairs = close_pairs(nodes, max_bits)
    first_of = lambda end: nodes.select(F.col("fingerprint").alias(end), F.col("first_id").alias(f"{end}_id"))
    links = pairs.join(first_of("a"), "a").join(first_of("b"), "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    reached = connected_components(spark, links)
    groups = nodes.join(reached, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The document with the smallest `doc_id` of every group, with its own columns."""
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped_id"), "left_anti")
