"""Aggregates and expressions with explicit null semantics.

Spark's ``sum`` skips nulls and ``count(DISTINCT x)`` ignores them; the
analyses here need the opposite in places: a total is unknown as soon as one
term is unknown, and a missing key is a value of its own when counting
distinct members. These helpers make those rules explicit and keep them in
JVM-side expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def poison_sum(c: str | Column) -> Column:
    """Sum that is null when any input value of the group is null.

    It composes: re-aggregating poisoned partial sums with ``poison_sum``
    gives the same result as one pass over the rows.
    """
    x = _col(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))


def poison_count_if(flag: str | Column) -> Column:
    """Number of true values, null when any value of the group is null."""
    x = _col(flag)
    return F.when(F.count(x) == F.count(F.lit(1)), F.count_if(x))


def distinct_with_null(c: str | Column) -> Column:
    """Distinct count in which a null counts as one more value when present."""
    x = _col(c)
    return F.count_distinct(x) + F.max(x.isNull().cast("int"))


def distinct_tuples(*cols: str | Column) -> Column:
    """Distinct count of column tuples; tuples holding nulls are counted too."""
    return F.count_distinct(F.struct(*[_col(c) for c in cols]))


def flag_product(a: str | Column, b: str | Column) -> Column:
    """0/1 product of two booleans; null as soon as either factor is null.

    ``a AND b`` is not the same thing: ``NULL AND FALSE`` is false, while an
    unknown factor times zero stays unknown here.
    """
    return _col(a).cast("int") * _col(b).cast("int")


def approx_distinct(value: Column, precision: int = 13) -> Column:
    """Approximate number of distinct non-null values, 0 if there are none.

    Values enter the sketch as 64-bit hashes, since it takes few types and
    skips empty text. Its 2**precision registers keep small sets exactly.
    """
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, precision)), F.lit(0))
