"""Declared schemas of the raw extracts. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _I, _TS, _D, _DB = (
    T.LongType(),
    T.StringType(),
    T.IntegerType(),
    T.TimestampType(),
    T.DateType(),
    T.DoubleType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SENTENCE_ROWS = _schema(
    ("source_row", _L),
    ("idnumbercomb", _L),
    ("id_number", _L),
    ("previous_id_number", _L),
    ("inmate_name", _S),
    ("begin_date", _TS),
    ("offense_begin_date", _S),
    ("offense_arrest_cd", _S),
    ("offense_arrest", _S),
    ("offense_count", _L),
    ("docket_count", _L),
    ("county", _S),
    ("county_cd", _S),
    ("offense_attmpt_cd", _S),
    ("offense_run_cd", _S),
    ("felony_msdmnr_cd", _S),
    ("habitual_criminal", _S),
    ("cnvct_desc", _S),
    ("good_time_law", _S),
    ("min_year", _I),
    ("min_month", _I),
    ("min_day", _I),
    ("max_year", _I),
    ("max_month", _I),
    ("max_day", _I),
    ("offense_jail_time_days", _I),
    ("sentence_jail_credit", _I),
    ("parole_eligibility_date", _TS),
    ("tentative_release_date", _TS),
    ("actual_dschrg_dt", _I),
    ("recorded_at", _TS),
)

INMATE_ROSTER = _schema(
    ("id_number", _L),
    ("committed_last_name", _S),
    ("date_of_birth", _D),
    ("race_desc", _S),
    ("gender", _S),
    ("sentence_begin_date", _D),
)

FIELD_CODEBOOK = _schema(
    ("field_name", _S),
    ("description", _S),
    ("sample_data", _S),
)

STUDY_SUBJECTS = _schema(
    ("subject_id", _L),
    ("study_name", _S),
    ("iq", _DB),
    ("ses", _DB),
    ("parent_edu", _I),
    ("house_cost", _DB),
    ("outcome", _I),
)

VISIT_WAVES = _schema(
    ("subject_id", _L),
    ("study_name", _S),
    ("wave", _I),
    ("date_at_visit", _D),
    ("age_at_visit", _DB),
    ("fu_year", _DB),
    ("metric", _DB),
)

SUBJECT_BIRTHS = _schema(("subject_id", _L), ("date_of_birth", _D))

RAW_TABLES: dict[str, T.StructType] = {
    "sentence_rows": SENTENCE_ROWS,
    "inmate_roster": INMATE_ROSTER,
    "field_codebook": FIELD_CODEBOOK,
    "study_subjects": STUDY_SUBJECTS,
    "visit_waves": VISIT_WAVES,
    "subject_births": SUBJECT_BIRTHS,
}

# Columns the sentence pipeline cannot run without.
SENTENCE_REQUIRED = (
    "source_row",
    "idnumbercomb",
    "begin_date",
    "offense_arrest_cd",
    "offense_count",
    "recorded_at",
)
