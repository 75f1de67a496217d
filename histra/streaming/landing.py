"""An existing table as a stream: its records land slice by slice.

Slices follow the order of a time column. Their bounds come from a mergeable
quantile sketch, so they are about equal in size, and each is written by many
tasks. After every slice the given step runs, usually a streaming query that
resumes where it stopped and ends when all that has landed is done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_in_order(rows: DataFrame, time_column: str, landing: str, step: Callable[[], None], slices: int = 4) -> None:
    """Write ``rows`` below ``landing`` in ``slices`` parts by ``time_column``
    (a timestamp), earliest first, and call ``step`` after each."""
    at = F.unix_micros(time_column)
    inner = rows.select(at.cast("double").alias("at")).approxQuantile("at", [i / slices for i in range(1, slices)], 0.01)
    bounds = [None, *(int(b) for b in inner), None]
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        # records without a time land first
        part = rows.where((at > low) if low is not None else F.lit(True)).where((at <= high) | (at.isNull() & F.lit(i == 0)) if high is not None else at.isNotNull() | F.lit(i == 0))
        part.repartitionByRange(time_column).write.mode("overwrite").parquet(f"{landing}/slice={i:04d}")
        step()
