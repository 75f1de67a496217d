"""Set sizes and overlaps of id sets.

Membership of every region comes from one tagged union and one group-by on
the member value (one shuffle), instead of a join per pair of sets. Group-by
treats a missing value as a member like any other, which is the counting
rule used throughout.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histra.operators.history import CUTOFF, FLAG_GROUP, after_flag, drug_flag


def membership(sets: dict[str, DataFrame], value: str = "value") -> DataFrame:
    """One row per distinct member with a boolean column per set.

    Each input is a one-column frame (any column name). Rows are tagged
    with their set before one shared aggregation.
    """
    tagged = None
    for name, df in sets.items():
        flags = [F.lit(n == name).alias(f"in_{n}") for n in sets]
        part = df.select(F.col(df.columns[0]).alias(value), *flags)
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy(value).agg(*[F.bool_or(f"in_{n}").alias(f"in_{n}") for n in sets])


def venn_two(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sizes of two sets, their overlap and union, and region percentages."""
    m = membership({"a": a, "b": b})
    counts = m.agg(
        F.count_if("in_a").alias("n_a"),
        F.count_if("in_b").alias("n_b"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("n_both"),
        F.count(F.lit(1)).alias("n_total"),
    )

    def pct(x):
        return F.try_divide(F.lit(100.0) * x, F.col("n_total")).cast("double")  # null for two empty sets

    return counts.select(
        "n_a",
        "n_b",
        "n_both",
        "n_total",
        pct(F.col("n_a") - F.col("n_both")).alias("pct_a_only"),
        pct(F.col("n_b") - F.col("n_both")).alias("pct_b_only"),
        pct(F.col("n_both")).alias("pct_both"),
    )


def person_sets(keyed: DataFrame, flag_group: str = FLAG_GROUP, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Per person: in A (a flagged-group record), in B (a record after the
    cut-off), in C (two or more records). One aggregation over the rows."""
    d = drug_flag(F.col("offense_arrest_cd"), flag_group)
    a = after_flag(F.col("begin_date"), cutoff)
    return keyed.groupBy("person_id").agg(
        F.coalesce(F.bool_or(d), F.lit(False)).alias("in_a"),
        F.coalesce(F.bool_or(a), F.lit(False)).alias("in_b"),
        (F.count(F.lit(1)) >= 2).alias("in_c"),
    )


def venn_three(members: DataFrame) -> DataFrame:
    """All region sizes of three sets from a membership table."""
    a, b, c = F.col("in_a"), F.col("in_b"), F.col("in_c")
    return members.agg(
        F.count_if(a).alias("n_a"),
        F.count_if(b).alias("n_b"),
        F.count_if(c).alias("n_c"),
        F.count_if(a & b).alias("n_ab"),
        F.count_if(a & c).alias("n_ac"),
        F.count_if(b & c).alias("n_bc"),
        F.count_if(a & b & c).alias("n_abc"),
    )


def only_third(members: DataFrame) -> DataFrame:
    """Members of the third set that are in neither of the other two."""
    return members.where(F.col("in_c") & ~F.col("in_a") & ~F.col("in_b")).select("person_id")


def id_union(a: DataFrame, b: DataFrame, name_a: str = "in_sentences", name_b: str = "in_roster") -> DataFrame:
    """Every distinct id of either set and where it occurs."""
    m = membership({"a": a, "b": b}, value="id_number")
    return m.select("id_number", F.col("in_a").alias(name_a), F.col("in_b").alias(name_b))


# Reference SQL (DuckDB) of the set queries.
VENN_TWO_SQL = """
WITH a AS (SELECT DISTINCT id_number FROM sentence_rows),
     b AS (SELECT DISTINCT id_number FROM inmate_roster),
     c AS (
       SELECT (SELECT count(*) FROM a) AS n_a, (SELECT count(*) FROM b) AS n_b,
              (SELECT count(*) FROM (SELECT id_number FROM a INTERSECT SELECT id_number FROM b)) AS n_both,
              (SELECT count(*) FROM (SELECT id_number FROM a UNION SELECT id_number FROM b)) AS n_total)
SELECT n_a, n_b, n_both, n_total,
  100.0 * (n_a - n_both) / n_total AS pct_a_only,
  100.0 * (n_b - n_both) / n_total AS pct_b_only,
  100.0 * n_both / n_total AS pct_both
FROM c
"""


def _person_sets_sql() -> str:
    from histra.operators.groom import KEYED_SENTENCES

    return KEYED_SENTENCES + """
, m AS (
  SELECT person_id,
    coalesce(bool_or(substr(offense_arrest_cd, 1, 1) = 'C'), false) AS in_a,
    coalesce(bool_or(bdate > DATE '1996-01-01'), false) AS in_b,
    count(*) >= 2 AS in_c
  FROM s GROUP BY person_id
)
"""


VENN_THREE_SQL = _person_sets_sql() + """
SELECT count(*) FILTER (WHERE in_a) AS n_a, count(*) FILTER (WHERE in_b) AS n_b,
  count(*) FILTER (WHERE in_c) AS n_c, count(*) FILTER (WHERE in_a AND in_b) AS n_ab,
  count(*) FILTER (WHERE in_a AND in_c) AS n_ac, count(*) FILTER (WHERE in_b AND in_c) AS n_bc,
  count(*) FILTER (WHERE in_a AND in_b AND in_c) AS n_abc
FROM m
"""

SET_DIFFERENCE_SQL = _person_sets_sql() + """
SELECT person_id FROM m WHERE in_c AND NOT in_a AND NOT in_b
"""

SET_UNION_SQL = """
SELECT id_number, bool_or(src = 'a') AS in_sentences, bool_or(src = 'b') AS in_roster
FROM (SELECT id_number, 'a' AS src FROM sentence_rows UNION ALL SELECT id_number, 'b' FROM inmate_roster)
GROUP BY id_number
"""
