"""Near-duplicate vectors by sorted passes over random projections.

In each pass a vector gets one bit per random direction, by the side it lies on, and
the vectors of a label are ordered by these bits.  Near vectors share most bits and
so tend to stand close together; each is compared with the few after it.  What one
pass misses another finds, and the links of all passes together connect the groups.

How many passes that takes depends on how many vectors a label has and how alike they
are.  So passes run in rounds.  Each round finds about the same share of the joins still
missing, which tells from the last two rounds how many are left.

Links inside a group are then counted exactly, tile by tile, so that a group larger
than the compared stretch still gets all of its links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.components import connected_components
from usagelens.session import stage

_BITS = 60
#: Vectors of one comparing task.
BLOCK = 2048


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors as rows of unit length, in double precision."""
    rows = np.array(column.to_pylist(), "f8").reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares then neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One row per distinct vector of a label: `vec_id` (the smallest), `copies`, `label`, `vector`.

    Null and empty vectors, those of zeros only and those with a null or non-finite
    component are left out, as are rows without label.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    usable = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    # Adding zero turns a negative zero into a plain one, so that equal vectors group.
    plain = vectors.where("label is not null").where(usable).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    return plain.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))


def _ranked(rows: DataFrame, order: list[str], spark: SparkSession) -> DataFrame:
    """`rows` with their `rank` (from 0) in the order of the columns `order`, without gathering them."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place")
    )
    placed = stage(spark, placed, "ranked_vectors")
    sizes = placed.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("piece", (F.sum("n").over(Window.orderBy("piece")) - F.col("n")).alias("before"))
    return placed.join(before, "piece").withColumn("rank", F.col("before") + F.col("place")).drop("piece", "place", "before")


def _joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link per node: all nodes that the links `a` to `b` reach, each with the smallest one it is connected to."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    least = np.arange(len(nodes))
    while (least[a] != least[b]).any():
        both = np.minimum(least[a], least[b])
        # Not only the ends but also what they were hung on moves down, which shortens long chains.
        for end in (a, b):
            np.minimum.at(least, least[end], both)
            np.minimum.at(least, end, both)
        least = least[least]
    least = least[least]
    return nodes, nodes[least]


def find_links(
    spark: SparkSession, vectors: DataFrame, *, min_cosine: float, turns: range, reach: int, seed: int
) -> DataFrame:
    """Links `a`, `b` between different components of `vectors` that hold near vectors, as the passes `turns` find them.

    `vectors` are `usable_vectors` with the `component` that earlier passes gave them.
    """

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, lengths = batch.column(0), batch.column(1), np.array([len(v) for v in batch.column(2)])
            for length in np.unique(lengths):
                at = pa.array(np.flatnonzero(lengths == length))
                units = _matrix(batch.column(2).take(at))
                for turn in turns:
                    directions = np.random.default_rng([seed, turn, int(length)]).standard_normal((int(length), _BITS))
                    code = (units @ directions > 0) @ (1 << np.arange(_BITS, dtype="i8"))
                    columns = [ids.take(at), labels.take(at), pa.array(np.full(len(at), turn, "i4")), pa.array(code)]
                    columns.append(pa.array(np.full(len(at), length, "i4")))
                    yield pa.record_batch(columns, names=["vec_id", "label", "turn", "code", "size"])

    def compare(table: pa.Table) -> pa.Table:
        """Links between vectors at most `reach` ranks apart, each from the block of the first one."""
        table = table.sort_by("rank")
        ids, ranks = table.column("vec_id").to_numpy(), table.column("rank").to_numpy()
        units = _matrix(table.column("vector"))
        components = table.column("component").to_numpy()
        groups = np.array([hash(g) for g in zip(*(table.column(c).to_pylist() for c in ("turn", "label")))])
        a, b = [], []
        for step in range(1, min(reach, len(ids) - 1) + 1):
            same = (groups[step:] == groups[:-step]) & (components[step:] != components[:-step])
            same &= np.einsum("ij,ij->i", units[step:], units[:-step]) >= min_cosine
            found = np.flatnonzero(same & (ranks[:-step] // BLOCK == table.column("block")[0].as_py()))
            a.append(components[found])
            b.append(components[found + step])
        nodes, least = _joined(*(np.concatenate([np.empty(0, "i8"), *x]) for x in (a, b)))
        return pa.table({"a": least[nodes != least], "b": nodes[nodes != least]})

    codes = vectors.select("vec_id", "label", "vector").mapInArrow(
        project, f"vec_id long, label {dict(vectors.dtypes)['label']}, turn int, code long, size int"
    )
    ranked = _ranked(codes, ["size", "turn", "label", "code", "vec_id"], spark)
    own = F.floor(F.col("rank") / BLOCK)
    blocks = F.array_distinct(F.array(own, F.floor(F.greatest(F.lit(0), F.col("rank") - reach) / BLOCK)))
    spread = ranked.select("vec_id", "size", "turn", "rank", F.explode(blocks).alias("block"))
    return (
        spread.join(vectors.select("vec_id", "label", "vector", "component"), "vec_id")
        .groupBy("block", "size")
        .applyInArrow(compare, "a long, b long")
        .distinct()
    )


def group_vectors(
    spark: SparkSession, vectors: DataFrame, *, min_cosine: float, passes: int, missed: float, reach: int, seed: int
) -> DataFrame:
    """`vectors` with their `component`, after as many rounds of passes as it takes.

    Ends when the joins still missing are estimated at no more than a share `missed` of all.
    """
    grouped = vectors.withColumn("component", F.col("vec_id"))
    joins: list[int] = []
    while True:
        turns = range(len(joins) * passes, (len(joins) + 1) * passes)
        links = find_links(spark, grouped, min_cosine=min_cosine, turns=turns, reach=reach, seed=seed)
        reached = stage(spark, connected_components(spark, links), "joined_components")
        joins.append(reached.where("node != component").count())
        if joins[-1]:
            moved = reached.select(F.col("node").alias("component"), F.col("component").alias("joined"))
            grouped = grouped.join(moved, "component", "left").withColumn("component", F.coalesce("joined", "component"))
            grouped = stage(spark, grouped.drop("joined"), "grouped_vectors")
        if not joins[-1]:
            return grouped
        if len(joins) > 1 and joins[-1] < joins[-2]:
            left = joins[-1] ** 2 / (joins[-2] - joins[-1])
            if left <= missed * sum(joins):
                return grouped


def count_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """`vec_id`, `n_links` of all `members` (`vec_id`, `copies`, `vector`, `component`), within their component.

    A component is cut into tiles of at most about `BLOCK` vectors, and every two of
    its tiles are compared in a task of their own that returns one count per vector.
    """

    def count(table: pa.Table) -> pa.Table:
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        tiles, pair = table.column("tile").to_numpy(), (table.column("low")[0].as_py(), table.column("high")[0].as_py())
        units = _matrix(table.column("vector"))
        rows, columns = (np.flatnonzero(tiles == t) for t in pair)
        near = units[rows] @ units[columns].T >= min_cosine
        if pair[0] == pair[1]:
            np.fill_diagonal(near, True)
            return pa.table({"vec_id": ids[rows], "n": near @ copies[columns]})
        return pa.table(
            {"vec_id": np.concatenate([ids[rows], ids[columns]]), "n": np.concatenate([near @ copies[columns], copies[rows] @ near])}
        )

    tiles = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("tiles"))
    tiled = members.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (
        tiled.withColumn("other", other)
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
        .drop("other", "tiles", "label")
        .groupBy("component", "low", "high")
        .applyInArrow(count, "vec_id long, n long")
        .groupBy("vec_id")
        .agg((F.sum("n") - 1).alias("n_links"))
    )


def near_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    *,
    min_cosine: float = 0.98,
    passes: int = 8,
    missed: float = 0.005,
    reach: int = 48,
    seed: int = 11,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """`vec_id`, `n_links` and `component_id` of every row.

    Vectors of one label are linked when their cosine, in double precision, is at
    least `min_cosine`.  `n_links` counts the others a vector is linked to and
    `component_id` is the smallest `vec_id` that links lead to.  Vectors that are
    null, empty or zero, that hold a null or non-finite component, or that have no
    label are linked to none, not even to their copies; neither are vectors of
    different length.  `vec_id` must be unique and not null.

    Rounds of `passes` passes run until an estimated share `missed` of all joins is left.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    distinct = stage(spark, usable_vectors(rows), "distinct_vectors")
    grouped = group_vectors(spark, distinct, min_cosine=min_cosine, passes=passes, missed=missed, reach=reach, seed=seed)
    joined = grouped.where("vec_id != component").select("component").distinct()
    linked = grouped.join(joined, "component", "left_semi")
    counts = grouped.join(count_links(linked, min_cosine), "vec_id", "left").select(
        F.struct("label", "vector").alias("same"),
        F.coalesce("n_links", F.col("copies") - 1).alias("n_links"),
        "component",
    )
    plain = F.transform("vector", lambda x: x + F.lit(0.0))
    return (
        rows.withColumn("same", F.struct("label", plain.alias("vector")))
        .join(counts, "same", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
