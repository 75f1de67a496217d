"""Drug-history cohorts around a cut-off date, and the roll-ups over them.

Per record: d = flagged group, a = dated after the cut-off; before = d*(1-a)
and after = d*a as 0/1 products, unknown when either factor is unknown (so
an unknown date makes even a non-drug record unknown). Per person: B = sum
of before, A = number of records with after > 0, each unknown as soon as
one term is. B and A decide the label; persons with an unknown B or A get
no label and drop out of every cohort result.

Person labels are a partial aggregation (one row per person) joined back to
the records with a null-safe key: a missing person id is a person too.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histra.functions.nullsafe import (
    distinct_tuples,
    distinct_with_null,
    flag_product,
    poison_count_if,
    poison_sum,
)
from histra.operators.history import CUTOFF, FLAG_GROUP, after_flag, day_gaps, drug_flag
from histra.operators.ranks import quantiles

LABELS = ["before_1996", "after_1996", "before_after", "never"]
YEARS = (1970, 2014)


def person_sums(keyed: DataFrame, flag_group: str = FLAG_GROUP, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Per person: B (drug records before) and A (drug records after)."""
    d = drug_flag(F.col("offense_arrest_cd"), flag_group)
    a = after_flag(F.col("begin_date"), cutoff)
    rows = keyed.select(
        "person_id",
        flag_product(d, ~a).alias("_before"),
        flag_product(d, a).alias("_after"),
    )
    return rows.groupBy("person_id").agg(
        poison_sum("_before").alias("B"),
        poison_count_if(F.col("_after") > 0).alias("A"),
    )


def flag_columns(b: Column, a: Column) -> dict[str, Column]:
    """The four mutually exclusive flags; null when B or A is null."""
    return {
        "before_1996": (b > 0) & (a == 0),
        "after_1996": (b == 0) & (a > 0),
        "before_after": (b > 0) & (a > 0),
        "never": (b == 0) & (a == 0),
    }


def label_expr(b: Column, a: Column) -> Column:
    """One label per person; null when B or A is null."""
    flags = flag_columns(b, a)
    expr = None
    for name in LABELS:
        expr = F.when(flags[name], F.lit(name)) if expr is None else expr.when(flags[name], F.lit(name))
    return expr


def person_labels(keyed: DataFrame, flag_group: str = FLAG_GROUP, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """One row per labelled person: person_id, drug_conviction_history."""
    sums = person_sums(keyed, flag_group, cutoff)
    return sums.select(
        "person_id", label_expr(F.col("B"), F.col("A")).alias("drug_conviction_history")
    ).where(F.col("drug_conviction_history").isNotNull())


def _join_person(rows: DataFrame, persons: DataFrame, how: str = "inner") -> DataFrame:
    right = persons.withColumnRenamed("person_id", "_p")
    return rows.join(right, rows["person_id"].eqNullSafe(right["_p"]), how).drop("_p")


def history_rows(keyed: DataFrame, flag_group: str = FLAG_GROUP, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Every record of a labelled person with the person's label."""
    return _join_person(keyed, person_labels(keyed, flag_group, cutoff))


def labelled_rows(keyed: DataFrame) -> DataFrame:
    """Every record with its person's label, null where the person has none."""
    return _join_person(keyed, person_labels(keyed), "left")


def history_unpivot(keyed: DataFrame, flag_group: str = FLAG_GROUP, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Four rows per record: the person's flags, unpivoted to (label, value).
    Records of persons with unknown flags keep their null values."""
    sums = person_sums(keyed, flag_group, cutoff)
    flags = sums.select("person_id", *[c.alias(n) for n, c in flag_columns(F.col("B"), F.col("A")).items()])
    wide = _join_person(keyed.select("source_row", "person_id"), flags)
    return wide.unpivot(["source_row"], LABELS, "drug_conviction_history", "value")


def history_year(labelled: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Convictions, offenses and person-days per (label, year, group, code,
    description). The year filter is on a grouping key and runs first."""
    return (
        labelled.withColumn("year", F.year("begin_date"))
        .where(F.col("year").between(*years))
        .groupBy("drug_conviction_history", "year", "offense_group", "offense_arrest_cd", "offense_arrest")
        .agg(
            F.count(F.lit(1)).alias("n_convictions"),
            poison_sum("offense_count").alias("n_offense_counts"),
            distinct_tuples("person_id", "begin_date").alias("n_people"),
        )
    )


def history_year_persons(labelled: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """True distinct persons next to person-days and rows per (label, year)."""
    return (
        labelled.withColumn("year", F.year("begin_date"))
        .where(F.col("year").between(*years))
        .groupBy("drug_conviction_history", "year")
        .agg(
            distinct_with_null("person_id").alias("n_persons"),
            distinct_tuples("person_id", "begin_date").alias("n_person_dates"),
            F.count(F.lit(1)).alias("n_convictions"),
        )
    )


def pivot_group_year(by_year: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Offense groups as rows, one column y<YEAR> per year, plus a total.

    The pivot values are given explicitly, which saves the extra job Spark
    would otherwise run to find them.
    """
    ys = list(range(years[0], years[1] + 1))
    wide = by_year.groupBy("offense_group").pivot("year", ys).agg(F.sum("n_convictions"))
    cells = [F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(f"y{y}") for y in ys]
    out = wide.select("offense_group", *cells)
    total = sum((F.col(f"y{y}") for y in ys[1:]), F.col(f"y{ys[0]}"))
    return out.withColumn("total", total.cast("bigint"))


def cohort_flags_check(keyed: DataFrame, flag_group: str = FLAG_GROUP, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Per person: number of true flags and 'ok' / 'missing' / 'violation'."""
    sums = person_sums(keyed, flag_group, cutoff)
    flags = flag_columns(F.col("B"), F.col("A"))
    n_true = sum((c.cast("int") for c in list(flags.values())[1:]), list(flags.values())[0].cast("int"))
    return sums.select("person_id", n_true.cast("int").alias("n_true")).withColumn(
        "status",
        F.when(F.col("n_true").isNull(), "missing").when(F.col("n_true") == 1, "ok").otherwise("violation"),
    )


def person_year_flags(keyed: DataFrame, flag_group: str = FLAG_GROUP, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Per (person, year, group) present: drug ever / after / only before.
    Unknown code or date counts as not drug and not after."""
    d = F.coalesce(drug_flag(F.col("offense_arrest_cd"), flag_group), F.lit(False))
    a = F.coalesce(after_flag(F.col("begin_date"), cutoff), F.lit(False))
    per_person = keyed.groupBy("person_id").agg(
        F.bool_or(d).alias("drug_ever"), F.bool_or(d & a).alias("drug_after")
    )
    keys = keyed.select("person_id", F.year("begin_date").alias("year"), "offense_group").distinct()
    out = _join_person(keys, per_person)
    return out.withColumn("drug_before", F.col("drug_ever") & ~F.col("drug_after"))


def category_cohort_counts(keyed: DataFrame, cohort: str | None = None, **flag_args) -> DataFrame:
    """Convictions and distinct persons per (county, group), optionally for
    the persons of one cohort only (a semi-join on the labels)."""
    rows = keyed
    if cohort is not None:
        chosen = person_labels(keyed, **flag_args).where(F.col("drug_conviction_history") == cohort)
        chosen = chosen.select(F.col("person_id").alias("_p"))
        rows = keyed.join(chosen, keyed["person_id"].eqNullSafe(chosen["_p"]), "left_semi")
    return rows.groupBy("county", "offense_group").agg(
        F.count(F.lit(1)).alias("n_convictions"),
        distinct_with_null("person_id").alias("n_persons"),
    )


def county_cohort_share(keyed: DataFrame, **flag_args) -> DataFrame:
    """Per county of commitment and drug-history label: labelled persons
    with a record in the county, all labelled persons of the county, and
    the label's share of them. A person with records in several counties
    counts in each; a null county is one county, a null person one person.

    Distinct (county, person) pairs are a partial aggregation, and the
    county totals a window over the small (county, label) table.
    """
    pairs = (
        history_rows(keyed, **flag_args)
        .select("county", "person_id", "drug_conviction_history")
        .distinct()
    )
    counts = pairs.groupBy("county", "drug_conviction_history").agg(F.count(F.lit(1)).alias("n_persons"))
    county = Window.partitionBy("county")
    return counts.withColumn("county_persons", F.sum("n_persons").over(county)).withColumn(
        "share", F.col("n_persons") / F.col("county_persons")
    )


def cohort_transition_years(
    keyed: DataFrame, flag_group: str = FLAG_GROUP, cutoff: _dt.date = CUTOFF
) -> DataFrame:
    """For persons with drug convictions both before and after the cut-off,
    the year of their first drug conviction after it, counted per year.

    The first such day is a per-person minimum (a partial aggregation), so
    a person with many records adds one row per map task to the shuffle.
    """
    both = history_rows(keyed, flag_group, cutoff).where(
        F.col("drug_conviction_history") == "before_after"
    )
    after = both.where(
        drug_flag(F.col("offense_arrest_cd"), flag_group) & after_flag(F.col("begin_date"), cutoff)
    )
    first = after.groupBy("person_id").agg(F.min("begin_date").alias("_first"))
    return (
        first.groupBy(F.year("_first").alias("first_after_year"))
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )


def cohort_gap_profile(keyed: DataFrame, flag_group: str = FLAG_GROUP, cutoff: _dt.date = CUTOFF) -> DataFrame:
    """Per drug-history label: number of gaps between consecutive distinct
    sentence days of its persons, and their quartiles (linear
    interpolation between order statistics).

    The quartiles are exact order statistics from a range-partitioned sort,
    so a label holding most persons still spreads over all tasks.
    """
    gaps = day_gaps(keyed).where(F.col("gap").isNotNull())
    labelled = _join_person(gaps, person_labels(keyed, flag_group, cutoff))
    values = labelled.select("drug_conviction_history", F.col("gap").cast("double").alias("gap"))
    q = quantiles(values, "drug_conviction_history", "gap", [0.25, 0.5, 0.75], rule="linear")
    return q.select(
        "drug_conviction_history",
        F.col("n").alias("n_gaps"),
        F.col("q_0").alias("q1"),
        F.col("q_1").alias("median"),
        F.col("q_2").alias("q3"),
    )


def cohort_sizes(keyed: DataFrame, **flag_args) -> DataFrame:
    """Persons per label (labels without persons are absent)."""
    return (
        person_labels(keyed, **flag_args)
        .groupBy("drug_conviction_history")
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )


# Reference SQL (DuckDB) of the cohort queries. The person sums follow the
# reference rule literally: 0/1 products that are null when a factor is.
def _labels_sql() -> str:
    from histra.operators.groom import KEYED_SENTENCES

    return KEYED_SENTENCES + """
, f AS (
  SELECT *,
    CAST(substr(offense_arrest_cd, 1, 1) = 'C' AS INTEGER) AS d,
    CAST(bdate > DATE '1996-01-01' AS INTEGER) AS a
  FROM s
)
, p AS (
  SELECT person_id,
    CASE WHEN count(d * (1 - a)) = count(*) THEN sum(d * (1 - a)) END AS b_sum,
    CASE WHEN count(d * a) = count(*) THEN count(*) FILTER (WHERE d * a > 0) END AS a_sum
  FROM f GROUP BY person_id
)
, lab AS (
  SELECT person_id, b_sum, a_sum,
    CASE WHEN b_sum > 0 AND a_sum = 0 THEN 'before_1996'
         WHEN b_sum = 0 AND a_sum > 0 THEN 'after_1996'
         WHEN b_sum > 0 AND a_sum > 0 THEN 'before_after'
         WHEN b_sum = 0 AND a_sum = 0 THEN 'never' END AS label
  FROM p
)
, hr AS (
  SELECT f.*, lab.label AS drug_conviction_history
  FROM f JOIN lab ON f.person_id IS NOT DISTINCT FROM lab.person_id
  WHERE lab.label IS NOT NULL
)
"""


HISTORY_ROWS_SQL = _labels_sql() + """
SELECT source_row, person_id, drug_conviction_history FROM hr
"""

HISTORY_YEAR_SQL = _labels_sql() + """
SELECT drug_conviction_history, CAST(year(bdate) AS INTEGER) AS year, grp AS offense_group,
  offense_arrest_cd, offense_arrest,
  count(*) AS n_convictions,
  CASE WHEN count(offense_count) = count(*) THEN CAST(sum(offense_count) AS BIGINT) END AS n_offense_counts,
  count(DISTINCT (person_id, bdate)) AS n_people
FROM hr WHERE year(bdate) BETWEEN 1970 AND 2014
GROUP BY drug_conviction_history, year(bdate), grp, offense_arrest_cd, offense_arrest
"""

PIVOT_GROUP_YEAR_SQL = _labels_sql() + """
SELECT grp AS offense_group,
""" + "".join(
    f"  CAST(count(*) FILTER (WHERE year(bdate) = {y}) AS BIGINT) AS y{y},\n" for y in range(YEARS[0], YEARS[1] + 1)
) + """  CAST(count(*) AS BIGINT) AS total
FROM hr WHERE year(bdate) BETWEEN 1970 AND 2014
GROUP BY grp
"""

HISTORY_YEAR_PERSONS_SQL = _labels_sql() + """
SELECT drug_conviction_history, CAST(year(bdate) AS INTEGER) AS year,
  count(DISTINCT person_id) + max(CASE WHEN person_id IS NULL THEN 1 ELSE 0 END) AS n_persons,
  count(DISTINCT (person_id, bdate)) AS n_person_dates,
  count(*) AS n_convictions
FROM hr WHERE year(bdate) BETWEEN 1970 AND 2014
GROUP BY drug_conviction_history, year(bdate)
"""

HISTORY_UNPIVOT_SQL = _labels_sql() + """
SELECT f.source_row, u.drug_conviction_history, u.value
FROM f JOIN lab ON f.person_id IS NOT DISTINCT FROM lab.person_id,
  (SELECT 'before_1996' AS drug_conviction_history, lab.b_sum > 0 AND lab.a_sum = 0 AS value
   UNION ALL SELECT 'after_1996', lab.b_sum = 0 AND lab.a_sum > 0
   UNION ALL SELECT 'before_after', lab.b_sum > 0 AND lab.a_sum > 0
   UNION ALL SELECT 'never', lab.b_sum = 0 AND lab.a_sum = 0) AS u
"""

COHORT_FLAGS_CHECK_SQL = _labels_sql() + """
SELECT person_id,
  CAST(CAST(b_sum > 0 AND a_sum = 0 AS INTEGER) + CAST(b_sum = 0 AND a_sum > 0 AS INTEGER)
     + CAST(b_sum > 0 AND a_sum > 0 AS INTEGER) + CAST(b_sum = 0 AND a_sum = 0 AS INTEGER) AS INTEGER) AS n_true,
  CASE WHEN b_sum IS NULL OR a_sum IS NULL THEN 'missing'
       WHEN (b_sum > 0) OR (a_sum > 0) OR (b_sum = 0 AND a_sum = 0) THEN 'ok' ELSE 'violation' END AS status
FROM lab
"""

PERSON_YEAR_FLAGS_SQL = _labels_sql() + """
, pp AS (
  SELECT person_id,
    coalesce(bool_or(coalesce(d = 1, false)), false) AS drug_ever,
    coalesce(bool_or(coalesce(d = 1 AND a = 1, false)), false) AS drug_after
  FROM f GROUP BY person_id
)
, k AS (SELECT DISTINCT person_id, CAST(year(bdate) AS INTEGER) AS year, grp AS offense_group FROM f)
SELECT k.person_id, k.year, k.offense_group, pp.drug_ever, pp.drug_after,
  pp.drug_ever AND NOT pp.drug_after AS drug_before
FROM k JOIN pp ON k.person_id IS NOT DISTINCT FROM pp.person_id
"""

COUNTY_COHORT_SHARE_SQL = _labels_sql() + """
, cp AS (SELECT DISTINCT county, person_id, drug_conviction_history FROM hr)
SELECT county, drug_conviction_history, count(*) AS n_persons,
  CAST(sum(count(*)) OVER (PARTITION BY county) AS BIGINT) AS county_persons,
  count(*) / sum(count(*)) OVER (PARTITION BY county) AS share
FROM cp GROUP BY county, drug_conviction_history
"""

COHORT_TRANSITION_YEARS_SQL = _labels_sql() + """
, fa AS (
  SELECT person_id, min(bdate) AS first_after FROM hr
  WHERE drug_conviction_history = 'before_after' AND d = 1 AND a = 1
  GROUP BY person_id
)
SELECT CAST(year(first_after) AS INTEGER) AS first_after_year, count(*) AS n_persons FROM fa GROUP BY 1
"""

COHORT_GAP_PROFILE_SQL = _labels_sql() + """
, dd AS (SELECT DISTINCT person_id, bdate FROM s WHERE bdate IS NOT NULL)
, g AS (
  SELECT person_id, CAST(bdate - lag(bdate) OVER (PARTITION BY person_id ORDER BY bdate) AS DOUBLE) AS gap FROM dd
)
SELECT lab.label AS drug_conviction_history, count(*) AS n_gaps,
  quantile_cont(gap, 0.25) AS q1, quantile_cont(gap, 0.5) AS median, quantile_cont(gap, 0.75) AS q3
FROM g JOIN lab ON g.person_id IS NOT DISTINCT FROM lab.person_id
WHERE g.gap IS NOT NULL AND lab.label IS NOT NULL
GROUP BY lab.label
"""

CATEGORY_COHORT_COUNTS_SQL = _labels_sql() + """
SELECT county, grp AS offense_group, count(*) AS n_convictions,
  count(DISTINCT person_id) + max(CASE WHEN person_id IS NULL THEN 1 ELSE 0 END) AS n_persons
FROM f GROUP BY county, grp
"""

FLOW_BY_FILL_SQL = _labels_sql() + """
, k AS (SELECT grp AS axis1, felony_msdmnr_cd AS axis2, lab.label AS fill, docket_count AS m FROM s LEFT JOIN lab ON s.person_id IS NOT DISTINCT FROM lab.person_id)
SELECT 'flow' AS kind, axis1, axis2, fill, CASE WHEN count(m) = count(*) THEN CAST(sum(m) AS BIGINT) END AS weight FROM k GROUP BY axis1, axis2, fill
UNION ALL
SELECT 'axis1', axis1, NULL, NULL, CASE WHEN count(m) = count(*) THEN CAST(sum(m) AS BIGINT) END FROM k GROUP BY axis1
UNION ALL
SELECT 'axis2', NULL, axis2, NULL, CASE WHEN count(m) = count(*) THEN CAST(sum(m) AS BIGINT) END FROM k GROUP BY axis2
"""
