"""Exact deduplication with a heavy-hitter split.

A few texts may have so many copies that one task could not take them all.
A frequent-items sketch (Misra-Gries counters, merged map-side) proposes the
digests that may be frequent; one exact pass over only those digests finds
their true sizes and winners. The winners, at most ``MAX_WINNERS`` rows, are
broadcast, so heavy groups are settled inside the map tasks. All other
digests are shuffled the ordinary way, in groups that the sketch's error
bound keeps small.

Of equal texts the row with the largest ``doc_id`` stays. A null text counts
as empty. An empty table gives an empty result. Columns other than
``doc_id`` and ``text`` are passed through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histra.sources.tables import shared_work_root

#: Counters of each sketch: a digest with more than about 1/3000 of all rows is never missed.
SKETCH_ITEMS = 4096
#: Most digests whose winners are broadcast (about 100 bytes each).
MAX_WINNERS = 1000
#: Sketches are merged in this many tasks before the last one.
MERGE_TASKS = 64


def text_digest() -> F.Column:
    return F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)


def heavy_winners(rows: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of the most frequent digests in
    ``rows`` (doc_id, digest), exact and at most ``MAX_WINNERS``."""
    sketches = rows.groupBy((F.spark_partition_id() % MERGE_TASKS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(digest, {SKETCH_ITEMS})").alias("sketch")
    )
    frequent = (
        sketches.groupBy(F.lit(0).alias("all"))  # grouped, since the sketch of a task without rows can't be merged
        .agg(F.expr(f"approx_top_k_combine(sketch, {SKETCH_ITEMS})").alias("sketch"))
        .select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {MAX_WINNERS})")).alias("x"))
        .where("x.count > 1")
        .select(F.col("x.item").alias("digest"))
    )
    return (
        rows.join(F.broadcast(frequent), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .checkpoint()
    )


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (the row of the same text
    that stays), group_size, kept and text_sha256. Rows that repeat both the
    winning doc_id and its text all report ``kept``."""
    shared_work_root(docs.sparkSession)
    rows = docs.select("doc_id", text_digest().alias("digest")).checkpoint()
    winners = heavy_winners(rows)
    heavy = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    light = rows.join(F.broadcast(winners), "digest", "left_anti").select(
        "digest", "doc_id", F.max("doc_id").over(group).alias("keep_id"), F.count(F.lit(1)).over(group).alias("group_size")
    )
    return heavy.select(light.columns).unionAll(light).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, its columns unchanged.

    Losers of heavy groups are dropped before the shuffle. For the rest,
    ``row_number() = 1`` is applied in every map task first, so copies that
    meet in a task are not shuffled either. Rows repeated in full also leave
    one row.
    """
    shared_work_root(docs.sparkSession)
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"), text_digest().alias("digest"))
    winners = heavy_winners(docs.select("doc_id", text_digest().alias("digest")).checkpoint())
    first = Window.partitionBy("digest").orderBy(F.col("doc_id").desc_nulls_last())
    return (
        packed.join(F.broadcast(winners), "digest", "left")
        .where(F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .withColumn("place", F.row_number().over(first))
        .where("place = 1")
        .select("row.*")
    )
