"""Nearest neighbours by inner product, found through a few random projections.

One more component makes all vectors equally long, so that the largest inner product
belongs to the smallest distance.  Normally distributed directions then map every
vector to a point of a few dimensions.  The squared distance of two points, divided by
that of their vectors, follows a chi-square distribution.  This tells when a search can
stop: once points as near as the next one would be too far off, with the wanted
chance, to belong to a vector nearer than those found.

The points are dealt into cells by a kd-tree, and each cell is indexed by a kd-tree of
its own.  A query first searches the cell it lies in.  What it finds there bounds the
search, and the same stopping test leaves out whole cells before the query is sent to
the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.session import stage

#: Vectors of a cell, on average, and the most cells that the vectors are dealt into.
CELL = 8192
MOST_CELLS = 4096
#: Vectors that the cells are fitted on, at most.
SAMPLE = 16_384
#: Vectors of a leaf, at most.
LEAF = 128
#: Queries that meet a cell in one task, on average.
QUERIES = 32_768

_FOUND = "query long, node long, score double"


def chi_square_limit(chance: float, dims: int) -> float:
    """The value that a chi-square variable of `dims` (an even number) stays below with this chance."""
    low, high = 0.0, 1e4
    for _ in range(100):
        half = (low + high) / 4
        above = math.exp(-half) * sum(half**k / math.factorial(k) for k in range(dims // 2))
        low, high = (low, (low + high) / 2) if above < 1 - chance else ((low + high) / 2, high)
    return high


def split(points: np.ndarray, largest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Leaves of a kd-tree over `points`: the rows of each, and the corners of the box around them."""
    waiting = [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        low, high = points[rows].min(0), points[rows].max(0)
        if len(rows) <= largest:
            yield rows, low, high
            continue
        order = np.argpartition(points[rows, (high - low).argmax()], len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    total = np.zeros((len(points), len(low)))
    for k in range(points.shape[1]):
        total += np.maximum(0, np.maximum(low[:, k] - points[:, k, None], points[:, k, None] - high[:, k])) ** 2
    return total


@dataclass(frozen=True)
class Projection:
    """Random directions for vectors of up to `length` components and norms of up to `longest`."""

    length: int
    longest: float
    dims: int
    limit: float
    seed: int

    def matrix(self, rows: list) -> np.ndarray:
        """Vectors as rows, filled up with zeros."""
        if all(len(row) == self.length for row in rows):
            return np.array(rows, "f8").reshape(len(rows), self.length)
        return np.array([[*row, *[0.0] * (self.length - len(row))] for row in rows], "f8").reshape(len(rows), self.length)

    def points(self, vectors: np.ndarray, data: bool) -> np.ndarray:
        """Where vectors of the data, or those searched for, lie in the few dimensions."""
        directions = np.random.default_rng(self.seed).standard_normal((self.length + 1, self.dims))
        norms = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.sqrt(np.maximum(0, self.longest**2 - norms)) if data else np.zeros(len(vectors))
        return vectors @ directions[:-1] + rest[:, None] * directions[-1]

    def radius(self, vectors: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Squared distance of points beyond which inner products above `worst` are too unlikely."""
        norms = np.einsum("ij,ij->i", vectors, vectors)
        return self.limit * np.maximum(0, norms + self.longest**2 - 2 * worst)


@dataclass(frozen=True)
class Cells:
    """A kd-tree that deals all points into `2 ** depth` cells, fitted on a sample of them."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Cells:
        axes, cuts, of = np.zeros(1 << depth, "i4"), np.zeros(1 << depth), np.ones(len(points), "i8")
        for node in range(1, 1 << depth):
            own = points[of == node]
            if len(own):
                axes[node] = np.ptp(own, axis=0).argmax()
                cuts[node] = np.median(own[:, axes[node]])
                of[of == node] = 2 * node + (own[:, axes[node]] > cuts[node])
        return cls(depth, axes, cuts)

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), "i8")
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
        return node - (1 << self.depth)

    def boxes(self, dims: int) -> tuple[np.ndarray, np.ndarray]:
        """Corners of the cells; outer ones are open."""
        low, high = np.full((2 << self.depth, dims), -np.inf), np.full((2 << self.depth, dims), np.inf)
        for node in range(1, 1 << self.depth):
            for child in (2 * node, 2 * node + 1):
                low[child], high[child] = low[node], high[node]
            high[2 * node, self.axes[node]] = low[2 * node + 1, self.axes[node]] = self.cuts[node]
        return low[1 << self.depth :], high[1 << self.depth :]


def search_cell(
    projection: Projection, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, worst: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, ids and inner products of up to `k` vectors for each query, none below its `worst`.

    Every query goes through the leaves of the cell's kd-tree from the nearest one on,
    and stops by the chi-square test on its `k` best vectors so far.
    """
    leaves = list(split(projection.points(vectors, data=True), LEAF))
    rows = [leaf[0] for leaf in leaves]
    gaps = box_distance(projection.points(queries, data=False), *(np.array([leaf[n] for leaf in leaves]) for n in (1, 2)))
    order = np.argsort(gaps, axis=1)
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo("i8").max)
    active, worst = np.arange(len(queries)), worst.copy()
    for turn in range(len(leaves)):
        near = gaps[active, order[active, turn]] <= projection.radius(queries[active], worst[active])
        active = active[near]
        if not len(active):
            break
        leaf_of = order[active, turn]
        for leaf in np.unique(leaf_of):
            asking = active[leaf_of == leaf]
            products = queries[asking] @ vectors[rows[leaf]].T
            better = (products >= worst[asking, None]).any(axis=1)
            asking, products = asking[better], products[better]
            merged = np.hstack([scores[asking], np.where(products >= worst[asking, None], products, -np.inf)])
            names = np.hstack([found[asking], np.broadcast_to(ids[rows[leaf]], products.shape)])
            best = np.lexsort((names, -merged), axis=1)[:, :k]
            scores[asking] = np.take_along_axis(merged, best, 1)
            found[asking] = np.take_along_axis(names, best, 1)
            worst[asking] = np.maximum(worst[asking], scores[asking, -1])
    query, place = np.nonzero(scores > -np.inf)
    return query, found[query, place], scores[query, place]


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector of finite components that are not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    # Adding zero turns a negative zero into a plain one, so that equal vectors group.
    return (
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
        .withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
        .distinct()
    )


def nearest_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    *,
    every: int = 20,
    k: int = 20,
    dims: int = 8,
    chance: float = 0.95,
    seed: int = 12,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of the `k` nearest rows found for each query.

    Queries are the rows whose id is divisible by `every`; all rows but a query's own
    are searched.  Nearness is the inner product in double precision, equal ones go by
    `vec_id`.  A vector as near as the last one found is missed with a chance of
    `1 - chance` at most; nearer ones are missed less often.

    Vectors that are null, empty or zero, or that hold a null or non-finite component,
    take no part, nor do rows without id.  Rows that repeat id and vector count once.
    Vectors of several lengths are filled up with zeros.  Equal vectors are searched as
    one, however many there are.
    """
    rows = stage(spark, _usable(vectors, id_col, vector_col), "usable_vectors")
    asks = F.col("vec_id") % every == 0
    first = Window.partitionBy("vector", "asks").orderBy("vec_id")
    # A query may find its own row, so one more of a vector's copies can be wanted.
    nodes = (
        rows.withColumn("asks", asks)
        .withColumn("copy", F.row_number().over(first))
        .where(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.max("asks").alias("asks"), F.slice(F.sort_array(F.collect_list("vec_id")), 1, k + 1).alias("ids"))
        .select(F.col("ids")[0].alias("node"), "vector", "asks", "ids")
    )
    nodes = stage(spark, nodes, "distinct_vectors")
    norm = F.sqrt(F.reduce("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, asked, length, longest = nodes.agg(
        F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector")), F.max(norm)
    ).first()
    projection = Projection(length or 0, longest or 0.0, dims, chi_square_limit(chance, dims), seed)
    depth = max(0, min(int(math.log2(MOST_CELLS)), math.ceil(math.log2(max(n, 1) / CELL))))
    sample = nodes.select("vector").sample(min(1.0, SAMPLE / max(n, 1)), seed).limit(SAMPLE).toArrow()
    cells = Cells.fit(projection.points(projection.matrix(sample.column(0).to_pylist()), data=True), depth)
    # Cells beyond the largest number are shared out, and so are the queries that meet them.
    parts, shares = math.ceil(n / (MOST_CELLS * CELL * 2)) or 1, math.ceil(asked / QUERIES) or 1

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = projection.points(projection.matrix(batch.column(1).to_pylist()), data=True)
            yield pa.record_batch([*batch.columns, pa.array(cells.of(points).astype("i4"))], names=["node", "vector", "cell"])

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries packed by the cell they go to: their own without `worst`, else all others that may hold better vectors."""
        low, high = cells.boxes(dims)
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes, worst = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            vectors = projection.matrix(batch.column(1).to_pylist())
            points = projection.points(vectors, data=False)
            home = cells.of(points)[:, None] == np.arange(len(low))
            goes = home
            if not np.isnan(worst).all():
                goes = ~home & (box_distance(points, low, high) <= projection.radius(vectors, worst)[:, None])
            for cell in np.flatnonzero(goes.any(axis=0)).tolist():
                own = goes[:, cell]
                packed = [np.ascontiguousarray(x[own]).tobytes() for x in (nodes, vectors, worst)]
                columns = [pa.array([cell], pa.int32()), pa.array([int(nodes[0]) % shares], pa.int32())]
                yield pa.record_batch(
                    [*columns, *(pa.array([x], pa.binary()) for x in packed)], names=["cell", "share", "nodes", "vectors", "worst"]
                )

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        query = node = np.empty(0, "i8")
        score = np.empty(0)
        if held.num_rows and asking.num_rows:
            names, wanted, worst = (
                np.frombuffer(b"".join(asking.column(c).to_pylist()), t) for c, t in (("nodes", "i8"), ("vectors", "f8"), ("worst", "f8"))
            )
            vectors = projection.matrix(held.column("vector").to_pylist())
            worst = np.where(np.isnan(worst), -np.inf, worst)
            ids = held.column("node").to_numpy()
            query, node, score = search_cell(projection, ids, vectors, wanted.reshape(len(names), -1), worst, k + 1)
            query = names[query]
        return pa.table({"query": query, "node": node, "score": score})

    dealt = nodes.select("node", "vector").mapInArrow(deal, "node long, vector array<double>, cell int")
    share = F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    dealt = stage(spark, dealt.select("*", F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int").alias("part"), share), "vector_cells")
    keys = ["cell", "part", "share"]
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")

    def ask(queries: DataFrame) -> DataFrame:
        sent = queries.select("node", "vector", "worst").mapInArrow(
            send, "cell int, share int, nodes binary, vectors binary, worst binary"
        )
        return dealt.groupBy(*keys).cogroup(sent.select("*", part).groupBy(*keys)).applyInArrow(search, _FOUND)

    asking = nodes.where("asks").select("node", "vector")
    at_home = stage(spark, ask(asking.withColumn("worst", F.lit(float("nan")))), "neighbours")
    # Without enough neighbours at home, a query has no bound yet and goes to all other cells.
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    bound = (
        at_home.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k + 1).select("query", F.col("score").alias("worst"))
    )
    bounded = asking.join(bound, F.col("node") == F.col("query"), "left").withColumn(
        "worst", F.coalesce("worst", F.lit(float("-inf")))
    )
    best = at_home.unionByName(ask(bounded)).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k + 1)

    copies = best.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("found"))
    nearest = copies.groupBy("query").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "found"))), 1, k + 1).alias("nearest")
    )
    own = nodes.select(F.col("node").alias("query"), "vector").join(nearest, "query").select("vector", "nearest")
    others = F.slice(F.filter("nearest", lambda x: x["found"] != F.col("vec_id")), 1, k)
    return (
        rows.where(asks)
        .join(own, "vector")
        .select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("place", "near"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("near.found").alias("vec_id"), (-F.col("near.far")).alias("score"))
    )
