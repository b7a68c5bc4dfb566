"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.session import stage


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("near").alias("least"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """`node`, `component` for every node of `links` (columns `a`, `b`, both long).

    `component` is the smallest node that can be reached.  Self-links, repeated links
    and either direction are fine; links with a null end are ignored.

    Each round hangs a node's larger neighbours on the smallest one (including
    itself), then its smaller neighbours likewise, which halves long chains.  Rounds
    are written as tables, so a lost executor costs one round at most, and end when
    a round changes nothing.  Only minima are taken per node, so a node with very
    many links is combined before it is shuffled.
    """
    down = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    down = stage(spark, down, "component_links")
    before = None
    while True:
        both = down.unionByName(down.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = _smallest_neighbour(both).withColumn("least", F.least("least", "node"))
        large = (
            both.join(least, "node")
            .where("near > node")
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .distinct()
        )
        large = stage(spark, large, "component_links")
        least = _smallest_neighbour(large)
        small = (
            large.join(least, "node")
            .select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near"))
            .where("node != near")
            .distinct()
        )
        down = stage(spark, small, "component_links")
        now = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return down.select("node", F.col("near").alias("component")).unionByName(
        down.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    )
