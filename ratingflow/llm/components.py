"""Connected components of a graph held as a table of links, by alternating star contractions.

Every step is a join and an aggregate, so no component is gathered in one task. A node's smallest
neighbour is found by partial minima before the shuffle, and AQE splits the join partitions of a node
that many links share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_state_path


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node that links lead to.

    Ids are integers. Links may be repeated, point either way or lead from a node to itself; a node
    that has only links to itself, or none, is left out.
    """
    spark = links.sparkSession
    folder = fresh_state_path(spark, "components")

    def written(table: DataFrame, step: int) -> DataFrame:
        # a written table cuts the lineage, and outlives the executors that made it
        table.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first())

    # a link points from the larger node to the smaller
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), 0)
    before, now, step = None, state(edges), 0
    while now[0] and before != now:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.join(least, "a").where("b > a and b <> root")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")))
        # a node with no smaller neighbour keeps its larger ones through them
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("root").alias("b"))))
            .alias("e")).select("e.*").where("a <> b").distinct()
        step += 1
        edges = written(small, step)
        before, now = now, state(edges)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
