"""Exact order statistics per group without sending a group to one task.

Equal values are counted first, combined map-side, so a value that holds most
of the rows is one row from then on. The distinct values are range-partitioned
on (group, value): every partition holds a contiguous slice of the global
order, and a large group spreads over many partitions. The rows of a group up
to and including a value are then

    rows of the group in earlier slices + rows up to the value in its slice

and the value at a rank is the smallest one that reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histra.sources.tables import shared_work_root


def ranked(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value, up_to, n) per distinct non-null value of a group: how
    many of its rows have this value or a smaller one, and how many it has."""
    spark = df.sparkSession
    shared_work_root(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows"))
    # written once: a repeated task could otherwise draw other slice bounds
    sliced = counted.repartitionByRange(slices, group, value).withColumn("_slice", F.spark_partition_id()).checkpoint()
    of_group = Window.partitionBy("_group")
    earlier = of_group.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_of"))
        .agg(F.sum("_rows").alias("_sum"))
        .withColumns({"_before": F.coalesce(F.sum("_sum").over(earlier), F.lit(0)), "n": F.sum("_sum").over(of_group)})
    )
    in_slice = Window.partitionBy("_slice", group).orderBy(value)
    return (
        sliced.withColumn("_up_to", F.sum("_rows").over(in_slice))
        .join(sums, (F.col("_slice") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
        .select(group, value, (F.col("_before") + F.col("_up_to")).alias("up_to"), "n")
    )


def quantile(value: str, p: float, rule: str = "linear") -> Column:
    """Aggregate over the rows of :func:`ranked`: quantile ``p`` of the ``n``
    values of a group, interpolated between the two ranks around h.

    rule 'half' : h = n*p + 0.5 (clamped to 1..n)
    rule 'linear': h = (n-1)*p + 1
    """
    n = F.col("n").cast("double")
    h = F.greatest(F.lit(1.0), F.least(n, n * p + 0.5 if rule == "half" else (n - 1) * p + 1))
    low = F.floor(h)
    at = lambda rank: F.min(F.when(F.col("up_to") >= rank, F.col(value)))
    weight = F.max(h - low)  # the same in all rows of a group
    return at(low) + weight * (at(F.least(low + 1, F.col("n"))) - at(low))


def quantiles(df: DataFrame, group: str, value: str, probs: list[float], rule: str = "linear") -> DataFrame:
    """Exact quantiles per group: (group, q_<i> for each prob, n)."""
    found = [quantile(value, p, rule).alias(f"q_{i}") for i, p in enumerate(probs)]
    return ranked(df, group, value).groupBy(group).agg(*found, F.max("n").alias("n"))
