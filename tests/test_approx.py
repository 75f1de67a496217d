"""Approximate queries against exact counts and ranks.

Distinct-count estimates must be within 5 % of the true count for at least
95 % of rows and exact below 100; approximate quartiles must be data values
whose rank is within 1 % of n of the exact rank.
"""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from histra.operators import explore, groom, quality, trend
from histra.sources import tables


def _check_counts(pairs: list[tuple[int, int]]) -> None:
    assert pairs
    for true, est in pairs:
        if true < 100:
            assert est == true
    close = sum(1 for true, est in pairs if abs(est - true) <= 0.05 * max(true, 1))
    assert close >= 0.95 * len(pairs)


@pytest.mark.parametrize("which", ["odd", "sf0.01", "sf0.1"])
def test_group_year_people(spark, data_dir, which):
    keyed = groom.sentence_keys(tables.read_raw(spark, f"{data_dir}/{which}", "sentence_rows"))
    true = keyed.groupBy("offense_group", F.year("begin_date").alias("year")).agg(
        F.count_distinct("person_id").alias("true")
    )
    est = explore.approx_group_year_people(keyed)
    on = [true["offense_group"].eqNullSafe(est["offense_group"]), true["year"].eqNullSafe(est["year"])]
    joined = true.join(est, on, "full_outer").select("true", "approx_people").collect()
    assert all(r["true"] is not None and r["approx_people"] is not None for r in joined)
    _check_counts([(r["true"], r["approx_people"]) for r in joined])


@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_column_cardinality(spark, data_dir, which):
    raw = tables.read_raw(spark, f"{data_dir}/{which}", "sentence_rows")
    true = raw.agg(*[F.count_distinct(c).alias(c) for c in raw.columns]).first().asDict()
    est = {r["variable"]: r["approx_distinct"] for r in quality.approx_column_cardinality(raw).collect()}
    assert set(est) == set(true)
    _check_counts([(true[c], est[c]) for c in true])


@pytest.mark.parametrize("which", ["odd", "sf0.01", "sf0.1"])
def test_box_quartiles_rank_error(spark, data_dir, which):
    visits = tables.read_raw(spark, f"{data_dir}/{which}", "visit_waves")
    values = {}
    for r in visits.where(F.col("metric").isNotNull()).select("study_name", "metric").collect():
        values.setdefault(r["study_name"], []).append(r["metric"])
    got = trend.approx_box_stats(visits).collect()
    assert {r["study_name"] for r in got} == set(values)
    for r in got:
        xs = sorted(values[r["study_name"]])
        n = len(xs)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            first = bisect.bisect_left(xs, q) + 1
            last = bisect.bisect_right(xs, q)
            assert first <= last, "not a data value"
            gap = max(first - p * n, p * n - last, 0)
            assert gap <= 0.01 * n
