"""Exploratory counts over persons: frequency tables and per-group people.

"Distinct persons" always counts a missing person id as one person, the way
the original analysis counts unique values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histra.functions.nullsafe import approx_distinct, distinct_with_null, poison_sum
from histra.operators.history import day_gaps
from histra.operators.ranks import quantile

MAIN_GROUPS = ["A", "B", "C", "D"]
MAIN_YEARS = (1970, 2014)


def conviction_counts(keyed: DataFrame) -> DataFrame:
    """Rows per person: one row per person, null person included."""
    return keyed.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_convictions"))


def conviction_frequency(keyed: DataFrame) -> DataFrame:
    """Persons per conviction count. Each person is one row of
    :func:`conviction_counts`, so counting rows counts persons."""
    return (
        conviction_counts(keyed)
        .groupBy("n_convictions")
        .agg(F.count(F.lit(1)).alias("n_people"))
    )


def single_record_persons(keyed: DataFrame) -> DataFrame:
    """Persons with exactly one record, with that record's values.

    With one row per group, max() returns the row's value (null included).
    """
    return (
        keyed.groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("offense_count").alias("offense_count"),
            F.max("offense_group").alias("offense_group"),
        )
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def offense_freq_single(keyed: DataFrame) -> DataFrame:
    """Single-record persons per offense count (null is its own bucket)."""
    return (
        single_record_persons(keyed)
        .groupBy(F.col("offense_count").alias("n_offense_counts"))
        .agg(F.count(F.lit(1)).alias("n_people"))
    )


def offense_freq_single_multi(keyed: DataFrame) -> DataFrame:
    """:func:`offense_freq_single` without the one-offense and unknown buckets."""
    return offense_freq_single(keyed).where(F.col("n_offense_counts") != 1)


def group_people_single(keyed: DataFrame) -> DataFrame:
    """Per offense group, single-record persons and their offense total."""
    return (
        single_record_persons(keyed)
        .groupBy("offense_group")
        .agg(
            distinct_with_null("person_id").alias("n_people"),
            poison_sum("offense_count").alias("n_offenses"),
        )
    )


def group_year_people(
    keyed: DataFrame, groups: list[str] = MAIN_GROUPS, years: tuple[int, int] = MAIN_YEARS
) -> DataFrame:
    """Distinct persons per (group, year) for the main groups and years.

    The year and group filters are on grouping keys, so Catalyst applies
    them before the aggregation.
    """
    year = F.year("begin_date")
    return (
        keyed.withColumn("year", year)
        .where(F.col("year").between(*years) & F.col("offense_group").isin(groups))
        .groupBy("offense_group", "year")
        .agg(distinct_with_null("person_id").alias("n_people"))
    )


def approx_group_year_people(keyed: DataFrame) -> DataFrame:
    """Approximate distinct non-null persons per (group, year), all groups
    and years: one mergeable sketch each, exact for small groups and within
    about 2 % for large ones."""
    return keyed.groupBy("offense_group", F.year("begin_date").alias("year")).agg(
        approx_distinct(F.col("person_id")).alias("approx_people")
    )


def person_distinct_dates(keyed: DataFrame) -> DataFrame:
    """Per person, distinct sentence days (null day is one value) and rows."""
    return keyed.groupBy("person_id").agg(
        distinct_with_null("begin_date").alias("n_convictions"),
        F.count(F.lit(1)).alias("n_offenses"),
    )


def head_pairs(keyed: DataFrame, n: int = 6) -> DataFrame:
    """First ``n`` (person, conviction count) pairs by person id; the pair
    with a missing person is left out. A top-k, not a full sort."""
    return (
        conviction_counts(keyed)
        .where(F.col("person_id").isNotNull())
        .orderBy("person_id")
        .limit(n)
    )


def county_year_persons(keyed: DataFrame) -> DataFrame:
    """Distinct non-null persons and records per county of commitment and
    sentence year; the county as stored (the out-of-state code is a county
    of its own) and a null county or year are keys. The distinct step is a
    two-phase aggregation, so a county holding most records still spreads.
    """
    return keyed.groupBy("county", F.year("begin_date").alias("year")).agg(
        F.count_distinct("person_id").alias("n_persons"),
        F.count(F.lit(1)).alias("n_records"),
    )


PERSON_COUNTY_MOVES_SQL = """
SELECT idnumbercomb AS person_id, count(DISTINCT county_cd) AS n_counties
FROM sentence_rows WHERE idnumbercomb IS NOT NULL GROUP BY 1
"""


def person_county_moves(raw: DataFrame) -> DataFrame:
    """Distinct known counties of commitment per person, dated or not.

    Codes count as stored, the out-of-state code as one county; a person
    whose counties are all null has 0. Records without a person are left
    out, since they may belong to different people.
    """
    known = raw.where(F.col("idnumbercomb").isNotNull())
    return known.groupBy(F.col("idnumbercomb").alias("person_id")).agg(F.count_distinct("county_cd").alias("n_counties"))


def person_gap_profile(keyed: DataFrame) -> DataFrame:
    """Per person, days between consecutive distinct sentence days: how many
    gaps, and their minimum, median (mean of the two middle gaps when their
    number is even) and maximum; n_dates counts the distinct known days.

    Records without a known day carry no gap and are left out; a person
    with one known day has n_gaps 0 and null gap measures. The window runs
    over distinct (person, day) pairs -- at most one row per calendar day
    of a person -- so a person with many records on few days stays small.
    """
    return day_gaps(keyed).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count("gap").alias("n_gaps"),
        F.min("gap").alias("min_gap"),
        F.median("gap").alias("median_gap"),
        F.max("gap").alias("max_gap"),
    )


def day_steps(keyed: DataFrame) -> DataFrame:
    """(person_id, groups, next_groups, gap): every sentence day of a known
    person that has a later one, with the distinct offense groups of both
    days and the days between them.

    A day's groups are a set of single characters, null included, combined
    map-side; the window sees one row per calendar day of a person.
    """
    known = keyed.where(F.col("person_id").isNotNull() & F.col("begin_date").isNotNull())
    days = known.groupBy("person_id", "begin_date").agg(F.collect_set(F.struct("offense_group")).alias("groups"))
    w = Window.partitionBy("person_id").orderBy("begin_date")
    steps = days.select(
        "person_id",
        "groups",
        F.lead("groups").over(w).alias("next_groups"),
        F.datediff(F.lead("begin_date").over(w), "begin_date").alias("gap"),
    )
    return steps.where(F.col("gap").isNotNull())


def next_sentence_gap_by_group(keyed: DataFrame) -> DataFrame:
    """Quartiles of the days to a person's next sentence day, by offense
    group of the earlier day; a gap counts once for each group of that day.

    Equal gaps are counted before they are ranked, so a group has at most
    one row per possible number of days, however many people it holds.
    """
    gaps = day_steps(keyed).select(F.inline("groups"), "gap")
    counted = gaps.groupBy("offense_group", "gap").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("offense_group")
    placed = counted.select(
        "offense_group", "gap", F.sum("n").over(group.orderBy("gap")).alias("up_to"), F.sum("n").over(group).alias("n")
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return placed.groupBy("offense_group").agg(
        F.max("n").alias("n_gaps"), *(quantile("gap", p, "half").alias(name) for name, p in quartiles.items())
    )


def offense_transitions(keyed: DataFrame) -> DataFrame:
    """Which offense group follows which from one sentence day of a person to
    the next: steps, distinct persons and the share of all steps that leave
    the earlier group. A step counts once for every pair of groups."""
    leaving = day_steps(keyed).select("person_id", "next_groups", F.inline("groups").alias("from_group"))
    totals = leaving.groupBy(F.col("from_group").alias("_from")).agg(F.count(F.lit(1)).alias("_steps"))
    pairs = leaving.select("person_id", "from_group", F.inline("next_groups").alias("to_group"))
    counts = pairs.groupBy("from_group", "to_group").agg(
        F.count(F.lit(1)).alias("n_steps"), F.count_distinct("person_id").alias("n_persons")
    )
    return counts.join(totals, F.col("from_group").eqNullSafe(F.col("_from"))).select(
        "from_group", "to_group", "n_steps", "n_persons", (F.col("n_steps") / F.col("_steps")).alias("share")
    )


def flows(rows: DataFrame, metric: str, axis1: str, axis2: str, fill: str | None) -> DataFrame:
    """(kind, axis1, axis2, fill, weight): weights per pair of axis values and
    fill, and per value of each axis; null is a value, and a weight is null
    as soon as one term is. All three kinds come from one pass."""
    text = lambda c, name: (F.lit(None) if c is None else F.col(c)).cast("string").alias(name)
    named = rows.select(text(axis1, "axis1"), text(axis2, "axis2"), text(fill, "fill"), F.col(metric).alias("metric"))
    sets = [["axis1", "axis2", "fill"], ["axis1"], ["axis2"]]
    summed = named.groupingSets(sets, "axis1", "axis2", "fill").agg(
        poison_sum("metric").cast("bigint").alias("weight"), F.grouping("axis1").alias("_no1"), F.grouping("axis2").alias("_no2")
    )
    kind = F.when(F.col("_no2") == 1, "axis1").when(F.col("_no1") == 1, "axis2").otherwise("flow")
    return summed.select(kind.alias("kind"), "axis1", "axis2", "fill", "weight")


# Reference SQL (DuckDB) of the frequency tables.
def _keyed_sql() -> str:
    from histra.operators.groom import KEYED_SENTENCES

    return KEYED_SENTENCES


CONVICTION_FREQUENCY_SQL = """
SELECT n_convictions, count(*) AS n_people
FROM (SELECT idnumbercomb, count(*) AS n_convictions FROM sentence_rows GROUP BY idnumbercomb)
GROUP BY n_convictions
"""

_SINGLE = _keyed_sql() + """
, one AS (
  SELECT person_id, max(offense_count) AS offense_count, max(grp) AS grp
  FROM s GROUP BY person_id HAVING count(*) = 1
)
"""

OFFENSE_FREQ_SINGLE_SQL = _SINGLE + """
SELECT offense_count AS n_offense_counts, count(*) AS n_people FROM one GROUP BY offense_count
"""

OFFENSE_FREQ_SINGLE_MULTI_SQL = _SINGLE + """
SELECT offense_count AS n_offense_counts, count(*) AS n_people FROM one
WHERE offense_count <> 1 GROUP BY offense_count
"""

GROUP_PEOPLE_SINGLE_SQL = _SINGLE + """
SELECT grp AS offense_group,
  count(DISTINCT person_id) + max(CASE WHEN person_id IS NULL THEN 1 ELSE 0 END) AS n_people,
  CASE WHEN count(offense_count) = count(*) THEN CAST(sum(offense_count) AS BIGINT) END AS n_offenses
FROM one GROUP BY grp
"""

GROUP_YEAR_PEOPLE_SQL = _keyed_sql() + """
SELECT grp AS offense_group, CAST(year(bdate) AS INTEGER) AS year,
  count(DISTINCT person_id) + max(CASE WHEN person_id IS NULL THEN 1 ELSE 0 END) AS n_people
FROM s
WHERE year(bdate) BETWEEN 1970 AND 2014 AND grp IN ('A', 'B', 'C', 'D')
GROUP BY grp, year(bdate)
"""

PERSON_DISTINCT_DATES_SQL = _keyed_sql() + """
SELECT person_id,
  count(DISTINCT bdate) + max(CASE WHEN bdate IS NULL THEN 1 ELSE 0 END) AS n_convictions,
  count(*) AS n_offenses
FROM s GROUP BY person_id
"""

COUNTY_YEAR_PERSONS_SQL = _keyed_sql() + """
SELECT county, CAST(year(bdate) AS INTEGER) AS year, count(DISTINCT person_id) AS n_persons, count(*) AS n_records
FROM s GROUP BY county, year(bdate)
"""

PERSON_GAP_PROFILE_SQL = _keyed_sql() + """
, d AS (SELECT DISTINCT person_id, bdate FROM s WHERE bdate IS NOT NULL)
, g AS (
  SELECT person_id, CAST(bdate - lag(bdate) OVER (PARTITION BY person_id ORDER BY bdate) AS INTEGER) AS gap FROM d
)
SELECT person_id, count(*) AS n_dates, count(gap) AS n_gaps, min(gap) AS min_gap,
  CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_gap, max(gap) AS max_gap
FROM g GROUP BY person_id
"""

_STEPS = _keyed_sql() + """
, g AS (SELECT DISTINCT person_id, bdate, grp FROM s WHERE person_id IS NOT NULL AND bdate IS NOT NULL)
, d AS (SELECT DISTINCT person_id, bdate FROM g)
, n AS (SELECT person_id, bdate, lead(bdate) OVER (PARTITION BY person_id ORDER BY bdate) AS next_day FROM d)
, f AS (SELECT n.*, g.grp AS from_group FROM n JOIN g USING (person_id, bdate) WHERE next_day IS NOT NULL)
"""

NEXT_SENTENCE_GAP_BY_GROUP_SQL = _STEPS + """
, x AS (
  SELECT from_group, list(CAST(next_day - bdate AS DOUBLE) ORDER BY next_day - bdate) AS v, count(*) AS n
  FROM f GROUP BY from_group
)
, h AS (
  SELECT *, p, greatest(1, least(n, CAST(n * p + 0.5 AS DOUBLE))) AS h
  FROM x, (VALUES (0.25), (0.5), (0.75)) AS ps(p)
)
, q AS (
  SELECT from_group, n, p,
    v[CAST(floor(h) AS BIGINT)] + (h - floor(h)) * (v[least(n, CAST(floor(h) AS BIGINT) + 1)] - v[CAST(floor(h) AS BIGINT)]) AS q
  FROM h
)
SELECT from_group AS offense_group, n AS n_gaps,
  max(q) FILTER (WHERE p = 0.25) AS q1, max(q) FILTER (WHERE p = 0.5) AS median, max(q) FILTER (WHERE p = 0.75) AS q3
FROM q GROUP BY from_group, n
"""

OFFENSE_TRANSITIONS_SQL = _STEPS + """
, t AS (SELECT from_group, count(*) AS steps FROM f GROUP BY from_group)
, c AS (
  SELECT f.from_group, g.grp AS to_group, count(*) AS n_steps, count(DISTINCT f.person_id) AS n_persons
  FROM f JOIN g ON g.person_id = f.person_id AND g.bdate = f.next_day GROUP BY f.from_group, g.grp
)
SELECT c.*, n_steps / steps AS share FROM c JOIN t ON c.from_group IS NOT DISTINCT FROM t.from_group
"""

HEAD_PAIRS_SQL = """
SELECT idnumbercomb AS person_id, count(*) AS n_convictions
FROM sentence_rows WHERE idnumbercomb IS NOT NULL
GROUP BY idnumbercomb ORDER BY idnumbercomb LIMIT 6
"""
