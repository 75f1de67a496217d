"""One row per person: first sentence, return, cohort and demographics.

The analysis file of the study. Sentence days are combined per person and day
in the map tasks, so a person with very many records is one row for each
calendar day from then on. Repeated records change nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histra.operators.cohort import _labels_sql, person_labels
from histra.operators.groom import SENTINEL
from histra.operators.history import after_flag, drug_flag

DAYS_A_YEAR = 365.25


def sentence_days(keyed: DataFrame) -> DataFrame:
    """(person_id, day, drug): each known person's distinct sentence days, and
    whether a record of the day has a code of the flagged group."""
    known = keyed.where(F.col("person_id").isNotNull() & F.col("begin_date").isNotNull())
    drug = F.coalesce(F.bool_or(drug_flag(F.col("offense_arrest_cd"))), F.lit(False))
    return known.groupBy("person_id", F.col("begin_date").alias("day")).agg(drug.alias("drug"))


def last_sentence_day(keyed: DataFrame) -> _dt.date | None:
    """Latest sentence day on any record, also of unknown persons: the end of observation."""
    return keyed.agg(F.max("begin_date")).first()[0]


def first_returns(keyed: DataFrame) -> DataFrame:
    """Per person with a sentence day: first_day, first_drug, first_after_1996,
    returned, and follow_days to the next sentence day or the end of observation."""
    in_order = Window.partitionBy("person_id").orderBy("day")
    first = sentence_days(keyed).withColumns({"place": F.row_number().over(in_order), "next": F.lead("day").over(in_order)}).where("place = 1")
    end = F.lit(last_sentence_day(keyed)).cast("date")
    return first.select(
        "person_id",
        F.col("day").alias("first_day"),
        F.col("drug").alias("first_drug"),
        after_flag(F.col("day")).alias("first_after_1996"),
        F.col("next").isNotNull().alias("returned"),
        F.datediff(F.coalesce("next", end), "day").alias("follow_days"),
    )


def _usable_text(c: str) -> Column:
    text = F.trim(F.col(c))
    return F.when(text != "", F.upper(text)).alias(c)


def demographics(keyed: DataFrame, roster: DataFrame) -> DataFrame:
    """(person_id, date_of_birth, gender, race_desc), each from the person's
    smallest commitment id whose roster record has a usable value."""
    values = ["date_of_birth", "gender", "race_desc"]
    born = F.when(F.col("date_of_birth") != F.lit(SENTINEL), F.col("date_of_birth")).alias("date_of_birth")
    known = roster.select(F.col("id_number").alias("_id"), born, _usable_text("gender"), _usable_text("race_desc"))
    known = known.groupBy("_id").agg(*[F.max(v).alias(v) for v in values])
    commitments = keyed.where("person_id IS NOT NULL").select("person_id", "id_number").distinct()
    first = lambda v: F.min(F.when(F.col(v).isNotNull(), F.struct("_id", v)))[v].alias(v)
    return commitments.join(known, F.col("id_number") == F.col("_id")).groupBy("person_id").agg(*map(first, values))


def study_persons(keyed: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per known person; what is unknown is null."""
    persons = keyed.where("person_id IS NOT NULL").select("person_id").distinct()
    return (
        persons.join(first_returns(keyed), "person_id", "left")
        .join(person_labels(keyed).where("person_id IS NOT NULL"), "person_id", "left")
        .join(demographics(keyed, roster), "person_id", "left")
        .select(
            "person_id", "first_day", "first_drug", "first_after_1996", "returned", "follow_days",
            "drug_conviction_history", "date_of_birth", "gender", "race_desc",
        )
    )


#: Terms of the return models: the cut-off's effect on people first sentenced for drugs is the product.
RETURN_TERMS = ["first_drug", "first_after_1996", "first_drug:first_after_1996", "age", "male"]


def return_model_rows(persons: DataFrame) -> DataFrame:
    """People with a first sentence day, a birth date not after it and a known
    gender, with ``RETURN_TERMS`` as numbers."""
    known = persons.where((F.col("date_of_birth") <= F.col("first_day")) & F.col("gender").isin("MALE", "FEMALE"))
    number = lambda c: c.cast("double")
    terms = {
        "first_drug": number(F.col("first_drug")),
        "first_after_1996": number(F.col("first_after_1996")),
        "first_drug:first_after_1996": number(F.col("first_drug") & F.col("first_after_1996")),
        "age": F.datediff("first_day", "date_of_birth") / DAYS_A_YEAR,
        "male": number(F.col("gender") == "MALE"),
    }
    return known.select("first_day", "returned", "follow_days", *[c.alias(n) for n, c in terms.items()])


# Reference SQL (DuckDB): the first and second sentence day of each person, and what the roster knows of them.
FIRST_RETURNS = _labels_sql() + """
, days AS (
  SELECT person_id, bdate, coalesce(bool_or(starts_with(offense_arrest_cd, 'C')), false) AS drug,
    row_number() OVER (PARTITION BY person_id ORDER BY bdate) AS place, lead(bdate) OVER (PARTITION BY person_id ORDER BY bdate) AS next_day
  FROM s WHERE person_id IS NOT NULL AND bdate IS NOT NULL GROUP BY person_id, bdate)
, fr AS (
  SELECT person_id, bdate AS first_day, drug AS first_drug, bdate > DATE '1996-01-01' AS first_after_1996, next_day IS NOT NULL AS returned,
    CAST(date_diff('day', bdate, coalesce(next_day, (SELECT max(bdate) FROM s))) AS INT) AS follow_days
  FROM days WHERE place = 1)
"""

STUDY_PERSONS_SQL = FIRST_RETURNS + """
, r AS (
  SELECT DISTINCT s.person_id, i.id_number, nullif(i.date_of_birth, DATE '1800-01-01') AS born,
    nullif(upper(trim(i.gender, ' ')), '') AS gender, nullif(upper(trim(i.race_desc, ' ')), '') AS race
  FROM s JOIN inmate_roster i USING (id_number) WHERE s.person_id IS NOT NULL)
, d AS (
  SELECT person_id, arg_min(born, id_number) FILTER (WHERE born IS NOT NULL) AS date_of_birth,
    arg_min(gender, id_number) FILTER (WHERE gender IS NOT NULL) AS gender, arg_min(race, id_number) FILTER (WHERE race IS NOT NULL) AS race_desc
  FROM r GROUP BY person_id)
SELECT p.person_id, first_day, first_drug, first_after_1996, returned, follow_days, lab.label AS drug_conviction_history, date_of_birth, gender, race_desc
FROM (SELECT DISTINCT person_id FROM s WHERE person_id IS NOT NULL) p
LEFT JOIN fr USING (person_id) LEFT JOIN lab USING (person_id) LEFT JOIN d USING (person_id)
"""

RETURN_SURVIVAL_SQL = FIRST_RETURNS + """
, t AS (SELECT DISTINCT first_drug, first_after_1996, follow_days AS day FROM fr WHERE returned)
, c AS (
  SELECT t.*, count(*) FILTER (WHERE follow_days >= day) AS n_at_risk, count(*) FILTER (WHERE returned AND follow_days = day) AS n_returned
  FROM t JOIN fr USING (first_drug, first_after_1996) GROUP BY ALL)
SELECT *, product(1 - n_returned / n_at_risk) OVER (PARTITION BY first_drug, first_after_1996 ORDER BY day) AS survival FROM c
"""
