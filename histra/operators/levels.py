"""Conviction measures at four grain levels.

The five measures are distributive: every level can be computed from the
rows with one partial-plus-final hash aggregation, or from a finer level by
re-aggregating, since the poisoned sum composes and counts add up. Partial
aggregation runs before the shuffle, so a person holding a large share of
the rows costs one pre-aggregated row per map task, not a hot partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histra.functions.nullsafe import poison_sum
from histra.operators.history import CUTOFF, FLAG_GROUP, after_flag, drug_flag

MEASURES = [
    "n_offense_counts",
    "n_convictions",
    "n_drug_related",
    "n_after_1996",
    "n_drug_related_after_1996",
]

# Grain of each level, finest first.
LEVEL_KEYS: dict[int, list[str]] = {
    1: ["person_id", "begin_date", "offense_group"],
    2: ["person_id", "begin_date"],
    3: ["person_id", "offense_group"],
    4: ["person_id"],
}


def with_flags(keyed: DataFrame, flag_group: str = FLAG_GROUP, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Row-level drug and after flags on keyed sentence rows."""
    return keyed.withColumns(
        {
            "drug_related": drug_flag(F.col("offense_arrest_cd"), flag_group),
            "after_1996": after_flag(F.col("begin_date"), cutoff),
        }
    )


def row_measures() -> list[Column]:
    """The five measures over flagged rows; unknown flags count as not true."""
    d, a = F.col("drug_related"), F.col("after_1996")
    return [
        poison_sum("offense_count").alias("n_offense_counts"),
        F.count(F.lit(1)).alias("n_convictions"),
        F.count_if(d).alias("n_drug_related"),
        F.count_if(a).alias("n_after_1996"),
        F.count_if(d & a).alias("n_drug_related_after_1996"),
    ]


def rollup_measures() -> list[Column]:
    """The five measures over a finer level's rows."""
    return [
        poison_sum("n_offense_counts").alias("n_offense_counts"),
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES[1:]],
    ]


def aggregate_level(flagged: DataFrame, level: int) -> DataFrame:
    """One level straight from flagged rows."""
    keys = LEVEL_KEYS[level]
    return flagged.groupBy(*keys).agg(*row_measures())


def reaggregate(finer: DataFrame, level: int) -> DataFrame:
    """A coarser level from a finer one (measures are distributive)."""
    keys = LEVEL_KEYS[level]
    return finer.groupBy(*keys).agg(*rollup_measures())


def all_levels(flagged: DataFrame) -> DataFrame:
    """All four levels in one pass with GROUPING SETS.

    ``grouping_id`` separates a real null key inside a level from a key the
    level leaves out; it is mapped to the level number.
    """
    p, d, g = "person_id", "begin_date", "offense_group"
    gid = F.grouping_id(p, d, g)
    agg = flagged.groupingSets([[p, d, g], [p, d], [p, g], [p]], p, d, g).agg(
        *row_measures(), gid.alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 1)
        .when(F.col("_gid") == 1, 2)
        .when(F.col("_gid") == 2, 3)
        .otherwise(4)
    )
    return agg.select(level.cast("int").alias("level"), p, d, g, *MEASURES)


# Reference SQL (DuckDB) of the four levels and their union.
def _level_sql(keys: list[str], level: int | None = None) -> str:
    from histra.operators.groom import KEYED_SENTENCES

    cols = {"person_id": "person_id", "begin_date": "bdate", "offense_group": "grp"}
    sel = ", ".join(f"{cols[k]} AS {k}" for k in keys)
    grp = ", ".join(cols[k] for k in keys)
    return KEYED_SENTENCES + f"""
, f AS (SELECT *, substr(offense_arrest_cd, 1, 1) = 'C' AS drug, bdate > DATE '1996-01-01' AS aft FROM s)
SELECT {sel},
  CASE WHEN count(offense_count) = count(*) THEN CAST(sum(offense_count) AS BIGINT) END AS n_offense_counts,
  count(*) AS n_convictions,
  count(*) FILTER (WHERE drug) AS n_drug_related,
  count(*) FILTER (WHERE aft) AS n_after_1996,
  count(*) FILTER (WHERE drug AND aft) AS n_drug_related_after_1996
FROM f GROUP BY {grp}
"""


AGG_PERSON_DATE_GROUP_SQL = _level_sql(LEVEL_KEYS[1])
AGG_PERSON_DATE_SQL = _level_sql(LEVEL_KEYS[2])
AGG_PERSON_GROUP_SQL = _level_sql(LEVEL_KEYS[3])
AGG_PERSON_SQL = _level_sql(LEVEL_KEYS[4])

AGG_ALL_LEVELS_SQL = "\nUNION ALL\n".join(
    f"""SELECT {lvl} AS level, person_id,
  {"begin_date" if "begin_date" in LEVEL_KEYS[lvl] else "CAST(NULL AS DATE) AS begin_date"},
  {"offense_group" if "offense_group" in LEVEL_KEYS[lvl] else "CAST(NULL AS VARCHAR) AS offense_group"},
  n_offense_counts, n_convictions, n_drug_related, n_after_1996, n_drug_related_after_1996
FROM ({_level_sql(LEVEL_KEYS[lvl])})"""
    for lvl in (1, 2, 3, 4)
)
