"""Seeded sampling without replacement.

A draw orders the pool by a 64-bit hash of (value, seed) and keeps the
first n: every ordering of the pool is equally likely for a random seed,
the same seed gives the same draw, and the work is a top-k (per-partition
heaps merged at the end) or a row-number limit per stratum, which Spark
applies before the shuffle, so a huge stratum ships only its k best rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histra.operators.explore import conviction_counts

# Persons drawn per conviction count by default.
STRATUM_SIZES = {2: 6, 3: 3, 4: 4, 6: 1}


class SampleTooLarge(ValueError):
    """More values were requested than the pool holds."""


def _draw_key(c: str, seed: int):
    return F.xxhash64(F.col(c), F.lit(seed))


def sample_values(df: DataFrame, column: str, n: int, show_all: bool = False, seed: int = 0) -> DataFrame:
    """``n`` distinct non-null values of ``column``, or the whole pool.

    Fails when the pool is smaller than ``n``. The drawn rows (at most
    ``n``, a parameter) are checkpointed so the size check and the returned
    frame see the same rows.
    """
    pool = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    if show_all:
        return pool
    drawn = pool.orderBy(_draw_key("value", seed), F.col("value")).limit(n).checkpoint(eager=True)
    got = drawn.count()
    if got < n:
        raise SampleTooLarge(f"asked for {n} values of {column}, pool holds {got}")
    return drawn


def strata_draw(keyed: DataFrame, sizes: dict[int, int], seed: int = 0) -> DataFrame:
    """The lazy draw of :func:`sample_strata` (not size-checked)."""
    counts = conviction_counts(keyed).where(
        F.col("person_id").isNotNull() & F.col("n_convictions").isin(list(sizes))
    )
    quota = F.create_map(*[x for k, v in sizes.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy("n_convictions").orderBy(_draw_key("person_id", seed), F.col("person_id"))
    # the constant bound lets Spark keep only the best rows of each stratum
    # in every map task before the shuffle (a window group limit), so a
    # stratum holding most persons ships at most that many rows per task
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where((F.col("_rank") <= F.lit(max(sizes.values()))) & (F.col("_rank") <= quota[F.col("n_convictions")]))
        .select("person_id", "n_convictions")
    )


def sample_strata(keyed: DataFrame, sizes: dict[int, int] | None = None, seed: int = 0) -> DataFrame:
    """Persons drawn per conviction-count stratum, ``sizes[n]`` from stratum n.

    Missing persons are not drawn. Fails when a stratum holds fewer persons
    than asked for.
    """
    sizes = dict(STRATUM_SIZES if sizes is None else sizes)
    drawn = strata_draw(keyed, sizes, seed).checkpoint(eager=True)
    got = {r["n_convictions"]: r["count"] for r in drawn.groupBy("n_convictions").count().collect()}
    short = {k: (got.get(k, 0), v) for k, v in sizes.items() if got.get(k, 0) < v}
    if short:
        detail = ", ".join(f"{k} convictions: {g} of {v}" for k, (g, v) in sorted(short.items()))
        raise SampleTooLarge(f"strata too small ({detail})")
    return drawn


def sample_rows(keyed: DataFrame, drawn: DataFrame) -> DataFrame:
    """All records of the drawn persons. The drawn set is bounded by the
    stratum sizes, so it is broadcast into a semi-join."""
    return keyed.join(F.broadcast(drawn.select("person_id")), "person_id", "left_semi")
