"""The staged pipeline: outputs, restart after a stop, CSV round trip."""

from __future__ import annotations

import datetime
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from histra.operators import cohort, groom
from histra.plans import jobs, stages
from histra.sources import tables


def test_restart_skips_finished_stages(spark, tiny):
    work = tempfile.mkdtemp(prefix="stages-")
    first = sorted(map(tuple, stages.run_stages(spark, tiny, work).collect()), key=str)
    # simulate a stop inside stage three: its marker and one table are gone
    os.remove(f"{work}/cohorts/{stages.STAGE_DONE}")
    groomed_files = sorted(os.listdir(f"{work}/groomed/sentence.parquet"))
    again = sorted(map(tuple, stages.run_stages(spark, tiny, work).collect()), key=str)
    assert again == first
    # finished stages were not rewritten
    assert sorted(os.listdir(f"{work}/groomed/sentence.parquet")) == groomed_files
    for stage in ("groomed", "aggregated", "cohorts"):
        assert os.path.exists(f"{work}/{stage}/{stages.STAGE_DONE}")


def test_other_parameters_redo_what_they_affect(spark, tiny, tmp_path):
    work = str(tmp_path)
    stages.run_stages(spark, tiny, work)
    before = {s: sorted(os.listdir(f"{work}/{s}")) for s in ("groomed", "aggregated")}
    groomed = sorted(os.listdir(f"{work}/groomed/sentence.parquet"))
    some = stages.run_stages(spark, tiny, work, years=(1990, 1991))
    assert {r.year for r in some.select("year").distinct().collect()} == {1990, 1991}
    assert sorted(os.listdir(f"{work}/groomed/sentence.parquet")) == groomed and before["groomed"] == sorted(os.listdir(f"{work}/groomed"))
    cutoff = datetime.date(1980, 1, 1)
    later = sorted(map(tuple, stages.run_stages(spark, tiny, work, cutoff=cutoff).collect()), key=str)
    keyed = groom.sentence_keys(tables.read_raw(spark, tiny, "sentence_rows"))
    assert later == sorted(map(tuple, cohort.history_year(cohort.history_rows(keyed, cutoff=cutoff)).collect()), key=str)


def test_text_like_the_missing_value_comes_back(spark, tmp_path):
    """Made-up cells: the mark for null, its guarded form, and null itself."""
    df = spark.createDataFrame([("NA", "\\NA", None), (None, "x", "\\\\NA"), ("NAN", "a,b", "NA")], "a string, b string, c string")
    back = tables.read_csv_with_na(spark, tables.write_csv_with_na(df, str(tmp_path / "x.csv")), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_counties_come_back_as_stored(spark, tiny, tmp_path):
    """Made-up county names that a folder name would turn into null or a number."""
    raw = tables.read_raw(spark, tiny, "sentence_rows").withColumn("county", F.element_at(F.array(F.lit(""), F.lit("007"), F.lit(None)), (F.col("source_row") % 3 + 1).cast("int")))
    raw.write.parquet(str(tmp_path / "sentence_rows.parquet"))
    assert {r.county for r in jobs.category_cohort_counts(spark, str(tmp_path)).collect()} == {"", "007", None}


def test_stage_outputs_agree_with_direct_jobs(spark, tiny):
    staged = sorted(map(tuple, jobs.cohort_report(spark, tiny).collect()), key=str)
    direct = sorted(map(tuple, jobs.history_year(spark, tiny).collect()), key=str)
    assert staged == direct
    levels_from_stage = jobs.aggregate_levels(spark, tiny)
    timeline = jobs.conviction_timeline(spark, tiny)
    a = sorted(map(tuple, levels_from_stage.select(*timeline.columns).collect()), key=str)
    b = sorted(map(tuple, timeline.collect()), key=str)
    assert a == b


def test_codebook_roundtrip(spark, small):
    from histra.operators import groom

    back = jobs.codebook_csv_roundtrip(spark, small)
    want = groom.clean_codebook(tables.read_raw(spark, small, "field_codebook"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert any("\n" in (r["description"] or "") for r in back.collect())


def test_greet_report(spark, tiny):
    out = tempfile.mkdtemp(prefix="greet-")
    report = dict((n, (r, c)) for n, r, c in stages.greet_sentences(spark, tiny, out))
    raw = tables.read_raw(spark, tiny, "sentence_rows")
    assert report["sentence"][0] == raw.count()
    assert os.path.exists(f"{out}/codebook.csv")
    kept = {r["table_name"]: (r["n_rows"], r["n_columns"]) for r in tables.read_table(spark, out, "greet_report").collect()}
    assert kept == report


def test_ingest_check_counts_reasons(spark, tiny):
    out = tempfile.mkdtemp(prefix="ingest-")
    failing = jobs.ingest_check_sentences(spark, tiny, out).collect()
    want = Counter(reason for r in failing for reason in r["reasons"].split(","))
    assert want
    assert {r["reason"]: r["n_records"] for r in tables.read_table(spark, out, "reason_counts").collect()} == want
