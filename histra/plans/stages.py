"""The three-stage pipeline: groom -> aggregate -> cohort report.

Each stage reads only the tables the previous stage wrote and writes its
own with overwrite semantics. ``run_stages`` marks a stage finished only
after all its tables are written, by a note next to them that names the
parameters they depend on. On restart a stage finished under the same
parameters is skipped; any other is redone from scratch.
Writing each stage's output also cuts the lineage between stages, so a lost
executor never replays earlier stages.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession

from histra.operators import cohort, explore, groom, history, levels
from histra.sources import schemas, tables

STAGE_DONE = "_STAGE_DONE"


def greet_sentences(
    spark: SparkSession, raw_root: str, out_root: str, sentinel: _dt.date = groom.SENTINEL
) -> list[tuple[str, int, int]]:
    """Stage one: groom the sentence export, codebook and roster.

    Writes ``sentence``, ``codebook`` and ``inmate`` tables and the
    codebook as CSV (nulls as NA). Returns (table, rows, columns) of each
    written table, which the table ``greet_report`` keeps.
    """
    sentence = groom.groom_sentences(tables.read_raw(spark, raw_root, "sentence_rows"), sentinel)
    codebook = groom.clean_codebook(tables.read_raw(spark, raw_root, "field_codebook"))
    roster = groom.groom_roster(tables.read_raw(spark, raw_root, "inmate_roster"), sentinel)
    report = tables.write_tables({"sentence": sentence, "codebook": codebook, "inmate": roster}, out_root)
    tables.write_csv_with_na(tables.read_table(spark, out_root, "codebook"), f"{out_root}/codebook.csv")
    tables.write_table(spark.createDataFrame(report, "table_name string, n_rows long, n_columns int"), out_root, "greet_report")
    return report


CONVICTION_LEVEL = "conviction"
LEVEL_TABLES = {1: "person_date_offense", 2: "person_date", 3: "person_offense", 4: "person"}


def aggregate_levels(
    spark: SparkSession,
    bundle_root: str,
    out_root: str,
    flag_group: str = history.FLAG_GROUP,
    cutoff: _dt.date = history.CUTOFF,
) -> None:
    """Stage two: conviction-level history rows and the four levels.

    Level 1 is aggregated from the conviction rows; levels 2 and 3 are
    re-aggregated from the written level 1 and level 4 from level 3 (the
    measures are distributive), so the rows are scanned once.
    """
    sentence = tables.read_table(spark, bundle_root, "sentence")
    timeline = history.conviction_timeline(sentence, flag_group, cutoff)
    conv = history.timeline_columns(
        timeline, extra=["offense_group", "offense_count", "offense_arrest"]
    )
    tables.write_table(conv, out_root, CONVICTION_LEVEL)
    flagged = tables.read_table(spark, out_root, CONVICTION_LEVEL)
    tables.write_table(levels.aggregate_level(flagged, 1), out_root, LEVEL_TABLES[1])
    l1 = tables.read_table(spark, out_root, LEVEL_TABLES[1])
    tables.write_tables({LEVEL_TABLES[n]: levels.reaggregate(l1, n) for n in (2, 3)}, out_root)
    l3 = tables.read_table(spark, out_root, LEVEL_TABLES[3])
    tables.write_table(levels.reaggregate(l3, 4), out_root, LEVEL_TABLES[4])


def conviction_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The conviction-level table with its published columns."""
    return tables.read_table(spark, out_root, CONVICTION_LEVEL).select(
        "source_row",
        "person_id",
        "begin_date",
        "offense_arrest_cd",
        "offense_group",
        "offense_count",
        "conviction_order",
        "total_n_convictions",
        "drug_related",
        "drug_order",
        "after_1996",
        "days_since_previous",
    )


def cohort_report(
    spark: SparkSession,
    agg_root: str,
    out_root: str,
    flag_group: str = history.FLAG_GROUP,
    cutoff: _dt.date = history.CUTOFF,
    years: tuple[int, int] = cohort.YEARS,
) -> None:
    """Stage three: cohort roll-up by (label, year, group, code, description)
    and the group-by-year pivot, both written."""
    conv = tables.read_table(spark, agg_root, CONVICTION_LEVEL)
    labelled = cohort.history_rows(conv, flag_group, cutoff)
    tables.write_table(cohort.history_year(labelled, years), out_root, "history_year")
    by_year = tables.read_table(spark, out_root, "history_year")
    tables.write_table(cohort.pivot_group_year(by_year, years), out_root, "pivot_group_year")


def history_exploration(spark: SparkSession, raw_root: str, out_root: str) -> None:
    """Exploration stage: people per group and year plus the frequency tables."""
    keyed = groom.sentence_keys(tables.read_raw(spark, raw_root, "sentence_rows"))
    outputs = {
        "group_year_people": explore.group_year_people(keyed),
        "conviction_frequency": explore.conviction_frequency(keyed),
        "offense_freq_single": explore.offense_freq_single(keyed),
        "offense_freq_single_multi": explore.offense_freq_single_multi(keyed),
        "group_people_single": explore.group_people_single(keyed),
    }
    tables.write_tables(outputs, out_root)


def _stage(spark: SparkSession, folder: str, parameters: dict, run) -> None:
    marker, wanted = f"{folder}/{STAGE_DONE}", json.dumps(parameters, default=str, sort_keys=True)
    if tables.read_note(spark, marker) == wanted:
        return
    tables.write_note(spark, marker, "unfinished")  # the old tables are about to go
    run()
    tables.write_note(spark, marker, wanted)


def run_stages(
    spark: SparkSession,
    raw_root: str,
    work_root: str,
    flag_group: str = history.FLAG_GROUP,
    cutoff: _dt.date = history.CUTOFF,
    years: tuple[int, int] = cohort.YEARS,
    sentinel: _dt.date = groom.SENTINEL,
) -> DataFrame:
    """Run groom, aggregate and cohort stages in order under ``work_root``,
    skipping stages already finished under the same parameters. Each stage's
    note also names those of the stages before it. Returns the cohort roll-up."""
    s1, s2, s3 = (f"{work_root}/{n}" for n in ("groomed", "aggregated", "cohorts"))
    first = {"tables": raw_root, "sentinel": sentinel}
    second = first | {"flag_group": flag_group, "cutoff": cutoff}
    _stage(spark, s1, first, lambda: greet_sentences(spark, raw_root, s1, sentinel))
    _stage(spark, s2, second, lambda: aggregate_levels(spark, s1, s2, flag_group, cutoff))
    _stage(spark, s3, second | {"years": years}, lambda: cohort_report(spark, s2, s3, flag_group, cutoff, years))
    return tables.read_table(spark, s3, "history_year")


def codebook_csv_roundtrip(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Write the cleaned codebook as one CSV file and read it back."""
    codebook = groom.clean_codebook(tables.read_raw(spark, raw_root, "field_codebook"))
    path = tables.write_csv_with_na(codebook, f"{out_root}/codebook.csv")
    return tables.read_csv_with_na(spark, path, schemas.FIELD_CODEBOOK)


GREETED_COLUMNS = [
    "source_row",
    "person_id",
    "begin_date",
    "offense_begin_date",
    "offense_arrest_cd",
    "offense_arrest",
    "offense_count",
    "conviction_id",
    "year",
    "month",
    "offense_group",
]


def greeted_sentences(spark: SparkSession, out_root: str) -> DataFrame:
    """The groomed sentence table with its published key columns."""
    return tables.read_table(spark, out_root, "sentence").select(*GREETED_COLUMNS)

