"""Streaming jobs over the whole sentence table: ``job(spark, root) -> DataFrame``.

The table arrives in recorded order and in several slices. After each slice the
query resumes from its checkpoint, catches up and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from histra.sources import tables
from histra.streaming import jobs as streaming
from histra.streaming.landing import land_in_order


def _caught_up(spark: SparkSession, root: str, start: Callable, name: str) -> str:
    """Folder with the results of the query ``start`` over all of sentence_rows."""
    work = tables.new_run_folder(spark, name)
    catch_up = lambda: start(spark, f"{work}/landing/*", f"{work}/out", f"{work}/progress").awaitTermination()
    land_in_order(tables.read_raw(spark, root, "sentence_rows"), "recorded_at", f"{work}/landing", catch_up)
    return f"{work}/out"


def stream_person_totals(spark: SparkSession, root: str) -> DataFrame:
    """Person-level conviction totals, kept current as records arrive."""
    return streaming.person_totals(spark, _caught_up(spark, root, streaming.start_person_totals, "stream_totals"))


def stream_cohort_counts(spark: SparkSession, root: str) -> DataFrame:
    """People per drug-history cohort, counted as records arrive."""
    return streaming.cohort_counts(spark, _caught_up(spark, root, streaming.start_cohort_state, "stream_cohorts"))


def stream_ingest_check(spark: SparkSession, root: str) -> DataFrame:
    """Failing records with their reasons, set aside as they arrive."""
    out = _caught_up(spark, root, streaming.start_ingest_check, "stream_ingest")
    return streaming.quarantined(spark, out).select("source_row", "reasons")
