"""The best documents for each of many search texts, ranked by weighted terms.

Documents and search texts are sparse vectors over terms, and a document's score is
their inner product.  Each task keeps the vectors of its documents in ball trees: a
node knows how the search texts score its centre, and how far its documents lie from
there.  The two bound the score of everything below the node, so a search that goes
from the most promising node on can stop as soon as no bound reaches the scores it
has.  Bounds are rounded up.  Scores themselves are computed in whole numbers, at the
leaves.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.session import stage

#: Search texts that are looked up in one pass over the documents, about.
TEXTS = 1000
#: Documents of a tree and of a leaf, at most; more of them in a leaf only if they are equal.
TREE = 8192
LEAF = 64

#: Letters, digits and all bytes beyond ASCII stay, A-Z in lower case; the rest separates terms.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_VECTORS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])
_SCORES = pa.schema([("text_no", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a text in order: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """`doc_id`, `n` (all its terms), and `terms` with their `counts` for those in `numbers`, of every document."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1).to_pylist():
                words = terms_of(text)
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms += found.keys()
                counts += found.values()
                ends.append(len(terms))
            lists = (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, t)) for x, t in ((terms, pa.int32()), (counts, pa.int64())))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *lists], schema=_VECTORS)

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


@dataclass
class Rows:
    """Sparse rows: the entries of row `i` stand from `edges[i]` to `edges[i + 1]`; none is empty."""

    ids: np.ndarray
    edges: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.edges)[rows]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.arange(edges[-1]) + np.repeat(self.edges[rows] - edges[:-1], sizes)
        return Rows(self.ids[rows], edges, self.terms[entries], self.values[entries])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of every row with a vector; exact when both are whole numbers."""
        return np.add.reduceat(self.values * dense[self.terms], self.edges[:-1])

    def squares(self) -> np.ndarray:
        return np.add.reduceat(self.values.astype("f8") ** 2, self.edges[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        out, own = np.zeros(width), slice(self.edges[row], self.edges[row + 1])
        out[self.terms[own]] = self.values[own]
        return out


class Searches:
    """Search texts as sparse vectors of whole numbers, with the best documents of each so far."""

    def __init__(self, rows: Rows, width: int, top: int) -> None:
        self.rows, self.width, self.top = rows, width, top
        self.norms = np.sqrt(rows.squares())
        self.best = [(np.empty(0, "i8"), np.empty(0, "i8"))] * len(rows.ids)

    def least(self, number: int) -> int:
        """The score that a document has to reach to be among the best; zero never does."""
        scores = self.best[number][0]
        return int(scores[-1]) if len(scores) == self.top else 1

    def weights(self, number: int) -> np.ndarray:
        out, own = np.zeros(self.width, "i8"), slice(self.rows.edges[number], self.rows.edges[number + 1])
        out[self.rows.terms[own]] = self.rows.values[own]
        return out

    def offer(self, number: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least(number)
        if good.any():
            scores, ids = (np.concatenate(x) for x in zip(self.best[number], (scores[good], ids[good])))
            order = np.lexsort((ids, -scores))[: self.top]
            self.best[number] = scores[order], ids[order]


class BallTree:
    """Documents split into ever closer groups, with bounds for the scores of each group."""

    def __init__(self, rows: Rows, searches: Searches) -> None:
        self.searches = searches
        self.bounds: list[np.ndarray] = []
        self.below: list[tuple[int, int] | Rows] = []
        self._add(rows)

    def _add(self, rows: Rows) -> int:
        width, squares, n = self.searches.width, rows.squares(), len(rows.ids)
        centre = np.bincount(rows.terms, rows.values, width) / n
        apart = np.maximum(0, squares - 2 * rows.dot(centre) + centre @ centre)
        # Rounding errors grow with the squares, not with their difference.
        radius = math.sqrt(apart.max() + 1e-9 * squares.max())
        bound = (self.searches.rows.dot(centre) + self.searches.norms * radius) * (1 + 1e-9) + 1
        number = len(self.bounds)
        self.bounds.append(bound)
        self.below.append(rows)
        if n > LEAF:
            far = rows.dense(int(apart.argmax()), width)
            distance = squares - 2 * rows.dot(far) + far @ far
            other = rows.dense(int(distance.argmax()), width)
            lean = distance - (squares - 2 * rows.dot(other) + other @ other)
            if np.ptp(lean) > 1e-9 * squares.max():
                nearer = lean <= (lean.min() + lean.max()) / 2
                self.below[number] = self._add(rows.take(np.flatnonzero(nearer))), self._add(rows.take(np.flatnonzero(~nearer)))
        return number

    def search(self, number: int) -> None:
        """Offer the documents that may be among the best for one search text, most promising groups first."""
        weights = self.searches.weights(number)
        open_nodes = [(-self.bounds[0][number], 0)]
        while open_nodes and -open_nodes[0][0] >= self.searches.least(number):
            node = self.below[heapq.heappop(open_nodes)[1]]
            if isinstance(node, Rows):
                self.searches.offer(number, node.dot(weights), node.ids)
            else:
                for child in node:
                    heapq.heappush(open_nodes, (-self.bounds[child][number], child))


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pa.concat_arrays([c.flatten() for c in lists.chunks]).to_numpy() if lists.num_chunks else np.empty(0, "i8")


def _rank_slice(spark: SparkSession, docs: DataFrame, texts: dict[int, bytes], top: int) -> DataFrame:
    """The best documents for a few search texts, given by number: `text_no`, `doc_id`, `score`."""
    wanted = {number: Counter(terms_of(text)) for number, text in texts.items()}
    wanted = {number: terms for number, terms in wanted.items() if terms}
    numbers = {term: n for n, term in enumerate(sorted(set().union(*wanted.values())))}
    vectors = stage(spark, term_vectors(docs, numbers), "term_vectors")
    holding, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    spread = {r.term: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = [math.floor(1000 * math.log((2 * holding + 2) / (2 * spread.get(n, 0) + 1))) for n in range(len(numbers))]
    sizes = [len(terms) for terms in wanted.values()]
    searched = Rows(
        np.array(list(wanted), "i4"),
        np.cumsum([0, *sizes]),
        np.array([numbers[t] for terms in wanted.values() for t in terms], "i8"),
        np.array([weight[numbers[t]] * n for terms in wanted.values() for t, n in terms.items()], "i8"),
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, waiting, held = Searches(searched, len(numbers), top), [], 0

        def look() -> None:
            table = pa.Table.from_batches(waiting)
            counts, sizes = _flat(table.column("counts")), np.array(table.column("size"))
            damp = 75 + 25 * table.column("n").to_numpy() * holding // length
            values = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(damp, sizes))
            edges = np.concatenate([[0], np.cumsum(sizes)])
            tree = BallTree(Rows(table.column("doc_id").to_numpy(), edges, _flat(table.column("terms")), values), searches)
            for number in range(len(searched.ids)):
                tree.search(number)

        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                waiting.append(batch.slice(at, TREE))
                held += waiting[-1].num_rows
                if held >= TREE:
                    look()
                    waiting, held = [], 0
        if held:
            look()
        for text_no, (scores, ids) in zip(searched.ids.tolist(), searches.best):
            yield pa.record_batch([pa.array(np.full(len(ids), text_no, "i4")), pa.array(ids), pa.array(scores)], schema=_SCORES)

    # Documents without any of the terms score nothing.
    some = vectors.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return some.select("doc_id", "n", "terms", "counts", F.size("terms").alias("size")).mapInArrow(
        search, "text_no int, doc_id long, score long"
    )


def rank_documents(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    *,
    top: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """`item_id`, `rank` (from 1), `doc_id` and `score` of the `top` documents for every item.

    A term counts the more the fewer documents hold it, and the less the longer the
    document is against the average; repeating it in a document adds less each time.
    Scores are whole numbers, exact at any size.  Equal ones go by `doc_id`, and
    documents that share no term with an item are not ranked for it.

    Null and blank texts have no terms, on either side.  Documents without id count in
    the statistics but are not ranked.  Repeated documents are ranked each on its own;
    an item that repeats id and text is answered once.
    """
    wanted = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("binary").alias("text"))
    wanted = stage(spark, wanted.where("text is not null").distinct(), "search_texts")
    texts = stage(
        spark,
        wanted.select("text").distinct().select("text", F.monotonically_increasing_id().alias("key")),
        "distinct_texts",
    )
    slices = math.ceil(texts.count() / TEXTS)
    corpus = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    ranked = spark.createDataFrame([], "key long, doc_id long, score long")
    for number in range(slices):
        keys, own = zip(*texts.where(F.pmod(F.xxhash64("key"), F.lit(slices)) == number).select("key", "text").collect() or [(0, b"")])
        found = _rank_slice(spark, corpus, dict(enumerate(map(bytes, own))), top)
        named = spark.createDataFrame(list(enumerate(keys)), "text_no int, key long")
        ranked = ranked.unionByName(found.join(F.broadcast(named), "text_no").select("key", "doc_id", "score"))
    order = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")
    best = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(texts, "key").join(wanted, "text").select("item_id", "rank", "doc_id", "score")
