"""Streaming jobs equal their batch counterparts, through stops, restarts and replayed batches."""

from __future__ import annotations

import os

import pytest

from histra.operators import cohort, groom
from histra.plans import jobs, streams
from histra.sources import tables
from histra.streaming import jobs as streaming
from histra.streaming.landing import land_in_order


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def batch_cohorts(spark, root):
    return cohort.cohort_sizes(groom.sentence_keys(tables.read_raw(spark, root, "sentence_rows")))


@pytest.mark.parametrize(
    "stream_job,batch_job",
    [
        (streams.stream_person_totals, jobs.agg_person),
        (streams.stream_ingest_check, jobs.ingest_check_sentences),
        (streams.stream_cohort_counts, batch_cohorts),
    ],
)
def test_streams_equal_batch(spark, small, stream_job, batch_job):
    """Each job stops and resumes after every slice that lands."""
    assert rows(stream_job(spark, small)) == rows(batch_job(spark, small))


@pytest.mark.parametrize(
    "start,result,batch_job",
    [
        (streaming.start_person_totals, streaming.person_totals, jobs.agg_person),
        (streaming.start_cohort_state, streaming.cohort_counts, batch_cohorts),
        (streaming.start_ingest_check, lambda s, out: streaming.quarantined(s, out).select("source_row", "reasons"), jobs.ingest_check_sentences),
    ],
)
def test_a_stop_inside_a_batch_counts_nothing_twice(spark, tiny, tmp_path, start, result, batch_job):
    """The progress note of the last finished batch is lost, so the batch runs once more."""
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    catch_up = lambda: start(spark, f"{landing}/*", out, progress, max_files_per_trigger=3).awaitTermination()
    land_in_order(tables.read_raw(spark, tiny, "sentence_rows"), "recorded_at", landing, lambda: None)
    catch_up()
    last = max(int(n) for n in os.listdir(f"{progress}/commits") if n.isdigit())
    os.remove(f"{progress}/commits/{last}")
    os.remove(f"{progress}/commits/.{last}.crc")
    catch_up()
    assert rows(result(spark, out)) == rows(batch_job(spark, tiny))


def test_old_versions_of_the_totals_go(spark, tiny, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land_in_order(tables.read_raw(spark, tiny, "sentence_rows"), "recorded_at", landing, lambda: None, slices=5)
    streaming.start_person_totals(spark, f"{landing}/*", out, str(tmp_path / "progress"), max_files_per_trigger=1).awaitTermination()
    assert len(os.listdir(f"{out}/current")) == 2
