"""Offense groups recovered from descriptions, and an extract that may be shared."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histra.operators.cohort import _labels_sql, person_labels
from histra.operators.groom import offense_group
from histra.operators.history import after_flag
from histra.operators.persons import sentence_days
from histra.sources.tables import shared_work_root

#: Descriptions that are broadcast; any other is on less than 1/FREQUENT of the records without a code.
FREQUENT = 1000


def _plain(text: Column) -> Column:
    """Text without outer blanks and case; null for a blank one."""
    return F.nullif(F.upper(F.trim(text)), F.lit(""))


def with_recovered_group(keyed: DataFrame) -> DataFrame:
    """``keyed`` with ``recovered_group`` for records without a code: the first
    character, as a capital, on which all codes of the same description agree.

    The ``FREQUENT`` descriptions that most such records have are broadcast, so
    only records with a rarer one are shuffled: no task gathers the records of
    one description, or those that have a code."""
    shared_work_root(keyed.sparkSession)
    code, text = F.col("offense_arrest_cd"), _plain(F.col("offense_arrest"))
    first = F.when(code != "", F.upper(F.substring(code, 1, 1)))
    known = (
        keyed.where(text.isNotNull())
        .groupBy(text.alias("_description"))
        .agg(F.min(first).alias("_least"), F.max(first).alias("_most"), F.count_if(code.isNull()).alias("_lacking"))
        .where("_lacking > 0")
        .select("_description", "_lacking", F.when(F.col("_least") == F.col("_most"), F.col("_least")).alias("recovered_group"))
        .checkpoint()
    )
    frequent = known.orderBy(F.desc("_lacking"), "_description").limit(FREQUENT).drop("_lacking")
    same = F.when(code.isNull(), text) == F.col("_description")
    tried = keyed.join(F.broadcast(frequent), same, "left")
    rare = code.isNull() & text.isNotNull() & F.col("_description").isNull()
    rest = tried.where(rare).drop("_description", "recovered_group").join(known.drop("_lacking"), same, "left")
    return tried.where(~rare).unionByName(rest.select(tried.columns)).drop("_description")


def recovered_labels(rows: DataFrame) -> DataFrame:
    """Per known person with a missing code in ``rows`` (of
    :func:`with_recovered_group`): how many were missing and recovered, and the
    drug-history label that follows."""
    missing = F.col("offense_arrest_cd").isNull()
    persons = (
        rows.where("person_id IS NOT NULL")
        .groupBy("person_id")
        .agg(F.count_if(missing).alias("n_missing"), F.count_if(missing & F.col("recovered_group").isNotNull()).alias("n_recovered"))
        .where("n_missing > 0")
    )
    labels = person_labels(rows.withColumn("offense_arrest_cd", F.coalesce("offense_arrest_cd", "recovered_group")))
    return persons.join(labels, "person_id", "left")


def filled_groups(rows: DataFrame) -> DataFrame:
    """All records with their offense group, recovered where there is no code."""
    return rows.withColumn("offense_group", F.coalesce(offense_group(F.col("offense_arrest_cd")), "recovered_group")).drop("recovered_group")


def shareable(keyed: DataFrame, secret: str | None) -> DataFrame:
    """Records without anything that names a person, place, day or position.

    ``person_key`` is a keyed hash (HMAC-SHA256) of the person id: without the
    secret nobody can compute it, so trying all ids does not help. It is
    computed in Python, since a literal in a query plan would show the secret
    in logs. Rows are sorted by a keyed hash of their number, so their order
    tells nothing either."""
    if not secret:
        raise ValueError("an extract needs a secret; without one its pseudonyms could be undone")
    key = secret.encode()

    def keyed_hash(values: pa.Array, kind: pa.Array) -> pa.Array:
        found: dict = {}
        for pair in zip(values.to_pylist(), kind.to_pylist()):
            if pair not in found:
                found[pair] = None if pair[0] is None else hmac.new(key, f"{pair[1]}:{pair[0]}".encode(), hashlib.sha256).hexdigest()
        return pa.array([found[pair] for pair in zip(values.to_pylist(), kind.to_pylist())], pa.string())

    keyed_hash.__annotations__ = {"values": pa.Array, "kind": pa.Array, "return": pa.Array}
    pseudonym = F.arrow_udf(keyed_hash, "string")
    order = sentence_days(keyed).select(
        F.col("person_id").alias("_person"), F.col("day").alias("_day"), F.row_number().over(Window.partitionBy("person_id").orderBy("day")).alias("sentence_order")
    )
    same_day = (F.col("person_id") == F.col("_person")) & (F.col("begin_date") == F.col("_day"))
    return (
        keyed.join(order, same_day, "left")
        .select(
            pseudonym("person_id", F.lit("person")).alias("person_key"),
            F.year("begin_date").alias("year"),
            after_flag(F.col("begin_date")).alias("after_1996"),
            "sentence_order",
            "offense_arrest_cd",
            "offense_arrest",
            "offense_count",
            pseudonym("source_row", F.lit("row")).alias("_place"),
        )
        .orderBy("_place")
        .drop("_place")
    )


# Reference SQL (DuckDB): labels once more, with recovered groups in place of missing codes.
RECOVER_COHORT_LABELS_SQL = (
    """
WITH k AS (
  SELECT nullif(upper(trim(offense_arrest, ' ')), '') AS words, min(upper(substr(offense_arrest_cd, 1, 1))) AS grp
  FROM sentence_rows WHERE offense_arrest_cd <> '' GROUP BY 1
  HAVING count(DISTINCT upper(substr(offense_arrest_cd, 1, 1))) = 1 AND words IS NOT NULL)
, m AS (
  SELECT r.* REPLACE (coalesce(offense_arrest_cd, k.grp) AS offense_arrest_cd), offense_arrest_cd IS NULL AS lacking, offense_arrest_cd IS NULL AND k.grp IS NOT NULL AS found
  FROM sentence_rows r LEFT JOIN k ON nullif(upper(trim(r.offense_arrest, ' ')), '') = k.words)
,"""
    + _labels_sql().replace("FROM sentence_rows", "FROM m").strip().removeprefix("WITH")
    + """
SELECT idnumbercomb AS person_id, count(*) FILTER (WHERE lacking) AS n_missing, count(*) FILTER (WHERE found) AS n_recovered, any_value(lab.label) AS drug_conviction_history
FROM m LEFT JOIN lab ON lab.person_id = idnumbercomb WHERE idnumbercomb IS NOT NULL GROUP BY idnumbercomb HAVING n_missing > 0
"""
)
