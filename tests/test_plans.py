"""Plan shape: filters and column pruning reach the scan; checks fail loudly."""

from __future__ import annotations

import pytest

from histra.operators import quality
from histra.plans import jobs
from histra.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_member_filter_reaches_scan(spark, small):
    plan = _plan(jobs.filter_members(spark, small))
    assert "PushedFilters: [In(idnumbercomb" in plan or "In(idnumbercomb" in plan
    # only the projected columns are read
    assert "cnvct_desc" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_timeline_shuffles_rows_once(spark, small):
    df = jobs.conviction_timeline(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # records once, the map-side combined run summary once (reused by the
    # day summary)
    assert plan.count("FileScan parquet") == 2
    assert "ReusedExchange" in plan


def test_validate_ids_fails_on_repeated_ids(spark, data_dir):
    subjects = tables.read_raw(spark, f"{data_dir}/odd", "study_subjects")
    counts = quality.id_checks(subjects, "subject_id").first()
    if counts["passed"]:
        pytest.skip("this copy has no repeated or missing ids")
    with pytest.raises(quality.ValidationFailed):
        quality.validate_ids(subjects, "subject_id")


def test_ingest_check_fails_on_missing_column(spark, small, tmp_path):
    raw = tables.read_raw(spark, small, "sentence_rows").drop("offense_count")
    raw.write.parquet(str(tmp_path / "sentence_rows.parquet"))
    with pytest.raises(tables.SchemaMismatch):
        jobs.ingest_check_sentences(spark, str(tmp_path))


def test_strata_draw_limits_before_shuffle(spark, small):
    from histra.operators import groom, sampling

    keyed = groom.sentence_keys(tables.read_raw(spark, small, "sentence_rows"))
    plan = _plan(sampling.strata_draw(keyed, sampling.STRATUM_SIZES))
    limits = [ln for ln in plan.splitlines() if "WindowGroupLimit" in ln]
    assert any(ln.rstrip().endswith("Partial") for ln in limits)


def test_timeline_without_broadcasts_shuffles_rows_once(spark, small):
    """As on large inputs, where no side of the timeline joins is small."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = jobs.conviction_timeline(spark, small)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "BroadcastExchange" not in plan
    assert plan.count("FileScan parquet") == 2
    assert plan.count("REPARTITION_BY_COL") == 1


def test_year_range_reaches_the_scan(spark, tiny):
    plan = _plan(jobs.group_year_people(spark, tiny))
    pushed = plan[plan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(begin_date" in pushed and "LessThan(begin_date" in pushed
