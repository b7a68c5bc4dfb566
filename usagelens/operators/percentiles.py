"""Exact lower-rank percentiles that stay parallel on skewed groups.

The value at zero-based rank r of a group's sorted values is found in two
steps, neither of which gathers a group's rows in one task:

1. values are counted per (group, value), so repeated values collapse before
   any shuffle;
2. those counts are rolled up per (group, coarse bucket of 4,096 values), and
   a running sum over the buckets finds the bucket holding rank r;
3. only that bucket's distinct values are ordered to find the exact value.

Each window therefore sees at most one row per coarse bucket or 4,096
distinct values, whatever the group size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

COARSE_BITS = 12


def _rank(percent: int, n: Column, fractional: bool) -> Column:
    if fractional:
        # floor(p * (n - 1)) with p a double, as a floating-point report computes it.
        return F.floor(F.lit(percent / 100.0) * (n - 1).cast("double")).cast("long")
    return ((F.lit(percent) * (n - 1)) / F.lit(100)).cast("long")


def rank_percentiles(df: DataFrame, keys: list[str], value: str, ps: tuple[int, ...] = (50, 95),
                     fractional: bool = False, times: str | None = None) -> DataFrame:
    """Per group of `keys`: `n`, `total`, `max` and `p<P>` for each percent P.

    p<P> is the sorted value at index (P * (n - 1)) div 100, or at
    floor(P/100 * (n - 1)) in double arithmetic when `fractional`.  Repeated
    values count each time; NULL values are ignored.  Groups keep NULL keys.
    With `times`, a row stands for as many values as that column says.
    """
    keys = list(keys)
    often = F.col(times) if times else F.lit(1)
    v = df.select(*keys, F.col(value).cast("long").alias("_v"), often.alias("_n")).where(F.col("_v").isNotNull())
    counts = v.groupBy(*keys, "_v").agg(F.sum("_n").alias("_c"))
    buckets = counts.groupBy(*keys, F.shiftright("_v", COARSE_BITS).alias("_k")).agg(
        F.sum("_c").alias("_bc"),
        F.sum(F.col("_v") * F.col("_c")).alias("_bs"),
        F.max("_v").alias("_bm"),
    )
    group = Window.partitionBy(*keys)
    running = group.orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.sum("_bc").over(running)
    placed = buckets.select(
        *keys, "_k", "_bc",
        (cum - F.col("_bc")).alias("_before"),
        cum.alias("_through"),
        F.sum("_bc").over(group).alias("n"),
        F.sum("_bs").over(group).alias("total"),
        F.max("_bm").over(group).alias("max"),
    )
    wanted = F.array(*[
        F.struct(F.lit(p).alias("p"), _rank(p, F.col("n"), fractional).alias("r")) for p in ps
    ])
    targets = placed.select(
        *keys, "_k", "_before", "_through", "n", "total", "max", F.inline(wanted)
    ).where((F.col("_before") <= F.col("r")) & (F.col("r") < F.col("_through"))).select(
        *keys, "_k", "n", "total", "max", "p", (F.col("r") - F.col("_before")).alias("_offset")
    )

    fine = counts.withColumn("_k", F.shiftright("_v", COARSE_BITS)).alias("c").join(
        targets.alias("t"),
        reduce(lambda a, b: a & b, [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys + ["_k"]]),
    ).select(*[F.col(f"t.{k}").alias(k) for k in keys], "t._k", "p", "_offset", "n", "total", "max",
             "_v", "_c")
    in_bucket = Window.partitionBy(*keys, "_k", "p").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    upto = F.sum("_c").over(in_bucket)
    hit = fine.select("*", upto.alias("_upto")).where(
        (F.col("_upto") - F.col("_c") <= F.col("_offset")) & (F.col("_offset") < F.col("_upto"))
    )
    return hit.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.first("total").alias("total"),
        F.first("max").alias("max"),
        *[F.max(F.when(F.col("p") == p, F.col("_v"))).alias(f"p{p}") for p in ps],
    )
