"""Grooming: conversion-error sentinels, column names and derived keys.

Everything here is a single projection over the input, so Catalyst folds it
into the scan's code-generated stage; no operator here shuffles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histra.functions import dates, text

# The export writes this day when a date could not be converted.
SENTINEL = _dt.date(1800, 1, 1)


def null_sentinels(df: DataFrame, sentinel: _dt.date = SENTINEL) -> DataFrame:
    """Null every cell equal to the conversion-error day, in every column.

    TIMESTAMP cells equal to midnight UTC of that day, DATE cells equal to
    that day and text cells equal to its 'YYYY-MM-DD' text (no trimming)
    become null; numeric columns pass through unchanged.
    """
    iso = sentinel.isoformat()
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.when(~dates.is_utc_midnight_of(c, sentinel), c)
        elif isinstance(f.dataType, T.DateType):
            c = F.when(c != F.lit(sentinel), c)
        elif isinstance(f.dataType, T.StringType):
            c = F.nullif(c, F.lit(iso))
        out.append(c.alias(f.name))
    return df.select(*out)


def rename_columns(df: DataFrame, rule=text.snake_name) -> DataFrame:
    """Apply a naming rule to every column name (one projection)."""
    return df.toDF(*[rule(c) for c in df.columns])


def clean_codebook(codebook: DataFrame) -> DataFrame:
    """Codebook with field names in column-name form (blank to '_', lower
    case, one pass of '__' to '_'); description and sample kept as stored."""
    return codebook.select(
        text.snake_name_col(F.col("field_name")).alias("field_name"),
        "description",
        "sample_data",
    )


def match_names(codebook: DataFrame, export_columns: list[str]) -> DataFrame:
    """Cleaned header per codebook row and whether the export has it."""
    clean = text.export_name_col(F.col("field_name"))
    return codebook.select(
        "field_name",
        clean.alias("clean_name"),
        clean.isin(list(export_columns)).alias("in_export"),
    )


def offense_group(code: Column) -> Column:
    """First character of the code as stored; null for a null or empty code."""
    return F.when(F.length(code) > 0, F.substring(code, 1, 1))


def person_day(ts: Column, sentinel: _dt.date = SENTINEL) -> Column:
    """UTC calendar day of a timestamp, the sentinel day read as null."""
    return F.when(~dates.is_utc_midnight_of(ts, sentinel), dates.utc_day(ts))


def conviction_id(person: Column, code: Column) -> Column:
    """'<person>-<code>' with 'NA' for a missing part; ids as plain digits."""
    return F.concat(
        F.coalesce(person.cast("string"), F.lit("NA")),
        F.lit("-"),
        F.coalesce(code, F.lit("NA")),
    )


def sentence_keys(raw: DataFrame, sentinel: _dt.date = SENTINEL) -> DataFrame:
    """Key columns every sentence job starts from.

    person_id is the combined person id, begin_date the UTC day of the
    aggregate sentence start (sentinel -> null), offense_group the first
    character of the code. Other raw columns are kept.
    """
    return raw.withColumns(
        {
            "person_id": F.col("idnumbercomb"),
            "begin_date": person_day(F.col("begin_date"), sentinel),
        }
    ).withColumn("offense_group", offense_group(F.col("offense_arrest_cd")))


def derive_keys(keyed: DataFrame) -> DataFrame:
    """conviction_id, year, month next to the keyed sentence columns."""
    d = F.col("begin_date")
    return keyed.withColumns(
        {
            "conviction_id": conviction_id(F.col("person_id"), F.col("offense_arrest_cd")),
            "year": F.year(d),
            "month": F.month(d),
        }
    )


def groom_sentences(raw: DataFrame, sentinel: _dt.date = SENTINEL) -> DataFrame:
    """Stage-one sentence table: sentinels nulled in every column, person id
    renamed, sentence and offense start dates as DATE, derived keys added.
    All source columns are kept (idnumbercomb as person_id)."""
    clean = null_sentinels(raw, sentinel)
    keyed = clean.withColumns(
        {
            "person_id": F.col("idnumbercomb"),
            "begin_date": dates.utc_day(F.col("begin_date")),
            "offense_begin_date": dates.parse_iso_date(F.col("offense_begin_date")),
        }
    ).drop("idnumbercomb")
    keyed = keyed.withColumn("offense_group", offense_group(F.col("offense_arrest_cd")))
    derived = derive_keys(keyed)
    front = ["source_row", "person_id"]
    return derived.select(*front, *[c for c in derived.columns if c not in front])


def groom_roster(roster: DataFrame, sentinel: _dt.date = SENTINEL) -> DataFrame:
    """Roster with sentinel dates as null and names in column-name form."""
    return rename_columns(null_sentinels(roster, sentinel))


def discharge_dates(raw: DataFrame) -> DataFrame:
    """Spreadsheet day numbers of the discharge column as dates."""
    return raw.select("source_row", dates.serial_to_date(F.col("actual_dschrg_dt")).alias("discharge_date"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an
# independent statement of each result. KEYED_SENTENCES is the shared
# preamble: UTC day of begin_date with the sentinel as null, first character
# of the code as group.
KEYED_SENTENCES = """
WITH s AS (
  SELECT *,
    idnumbercomb AS person_id,
    CASE WHEN epoch_us(begin_date) = -5364662400000000 THEN NULL
         ELSE DATE '1970-01-01' + CAST(floor(epoch_us(begin_date) / 86400000000.0) AS INTEGER)
    END AS bdate,
    CASE WHEN length(offense_arrest_cd) > 0 THEN substr(offense_arrest_cd, 1, 1) END AS grp
  FROM sentence_rows
)
"""

DERIVE_KEYS_SQL = KEYED_SENTENCES + """
SELECT source_row,
  coalesce(CAST(person_id AS VARCHAR), 'NA') || '-' || coalesce(offense_arrest_cd, 'NA') AS conviction_id,
  CAST(year(bdate) AS INTEGER) AS year,
  CAST(month(bdate) AS INTEGER) AS month,
  grp AS offense_group
FROM s
"""

SERIAL_DATES_SQL = """
SELECT source_row, DATE '1899-12-30' + actual_dschrg_dt AS discharge_date FROM sentence_rows
"""

GROOM_SENTINEL_SQL = """
SELECT source_row,
  CASE WHEN epoch_us(begin_date) = -5364662400000000 THEN NULL ELSE begin_date END AS begin_date,
  nullif(offense_begin_date, '1800-01-01') AS offense_begin_date,
  CASE WHEN epoch_us(parole_eligibility_date) = -5364662400000000 THEN NULL
       ELSE parole_eligibility_date END AS parole_eligibility_date,
  CASE WHEN epoch_us(tentative_release_date) = -5364662400000000 THEN NULL
       ELSE tentative_release_date END AS tentative_release_date,
  actual_dschrg_dt
FROM sentence_rows
"""
