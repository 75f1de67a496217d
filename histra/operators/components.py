"""Connected components by alternating large-star and small-star steps.

Every step hangs a node's neighbours on the smallest of them. Minima are
combined map-side, so a node with very many neighbours costs one row per
task, and the join that follows is one that adaptive execution can split.
The number of rounds grows with the logarithm of the longest path. Every
round is checkpointed: a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histra.sources.tables import shared_work_root


def _hang_on_smallest(neighbours: DataFrame) -> DataFrame:
    """(u, v, m) with m the smallest of u and its neighbours v."""
    least = neighbours.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return neighbours.join(least, "u")


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest
    node of its component. Loops and repeated edges are allowed."""
    shared_work_root(edges.sparkSession)
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _hang_on_smallest(large)
        pairs = (
            small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u <> v")
            .distinct()
            .checkpoint()
        )
        now = pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(pmod(xxhash64(v, u), 1000003))")).first()
        if now == seen:
            break
        seen = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
