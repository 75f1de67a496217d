"""Null and tie rules on the edge fixture, with hand-worked expectations."""

from __future__ import annotations

import datetime as _dt

import pytest

from histra.operators import cohort, explore, groom, history, levels
from tests.fixture import edge_sentences


def _keyed(spark):
    return groom.sentence_keys(edge_sentences(spark))


def test_timeline_rules(spark):
    got = {
        r["source_row"]: (
            r["conviction_order"], r["total_n_convictions"], r["drug_related"], r["drug_order"],
            r["after_1996"], r["days_since_previous"],
        )
        for r in history.timeline_columns(history.conviction_timeline(_keyed(spark))).collect()
    }
    assert got == {
        1: (1, 3, True, 1, False, None),
        2: (2, 3, True, 2, False, 0),
        3: (3, 3, False, 3, True, 2470),
        4: (1, 2, True, 1, False, None),
        5: (2, 2, True, 2, True, 1),
        6: (1, 1, False, 1, True, None),
        7: (2, 2, True, 2, None, None),
        8: (1, 2, True, 1, True, None),
        9: (1, 1, None, None, True, None),
        10: (1, 1, True, 1, True, None),
        11: (1, 1, False, 1, False, None),
    }


def test_person_level(spark):
    ds4 = levels.aggregate_level(levels.with_flags(_keyed(spark)), 4)
    got = {tuple(r)[0]: tuple(r)[1:] for r in ds4.collect()}
    assert got == {
        None: (1, 1, 0, 0, 0),
        1: (4, 3, 2, 1, 0),
        2: (4, 2, 2, 1, 1),
        3: (2, 1, 0, 1, 0),
        4: (None, 2, 2, 1, 1),
        5: (1, 1, 0, 1, 0),
        6: (1, 1, 1, 1, 1),
    }


def test_levels_reaggregate_and_grouping_sets_agree(spark):
    flagged = levels.with_flags(_keyed(spark))
    l1 = levels.aggregate_level(flagged, 1)
    one_pass = levels.all_levels(flagged)
    for lvl in (2, 3, 4):
        direct = sorted(map(tuple, levels.aggregate_level(flagged, lvl).collect()), key=str)
        rolled = sorted(map(tuple, levels.reaggregate(l1, lvl).collect()), key=str)
        assert direct == rolled
        keys = levels.LEVEL_KEYS[lvl]
        from_sets = one_pass.where(f"level = {lvl}").select(*keys, *levels.MEASURES)
        assert sorted(map(tuple, from_sets.collect()), key=str) == direct


def test_frequency(spark):
    got = dict(map(tuple, explore.conviction_frequency(_keyed(spark)).collect()))
    assert got == {1: 4, 2: 2, 3: 1}


def test_cohorts(spark):
    labels = dict(map(tuple, cohort.person_labels(_keyed(spark)).collect()))
    assert labels == {1: "before_1996", 2: "before_after", 3: "never", 6: "after_1996", None: "never"}


def test_cohort_rollup(spark):
    rolled = cohort.history_year(cohort.history_rows(_keyed(spark)))
    got = sorted(
        (r["drug_conviction_history"], r["year"], r["offense_group"], r["offense_arrest_cd"],
         r["n_convictions"], r["n_offense_counts"], r["n_people"])
        for r in rolled.collect()
    )
    assert got == [
        ("after_1996", 2005, "C", "C02", 1, 1, 1),
        ("before_1996", 1990, "C", "C31", 2, 3, 1),
        ("before_1996", 1997, "D", "D21", 1, 1, 1),
        ("before_after", 1996, "C", "C10", 2, 4, 2),
        ("never", 1985, "A", "A01", 1, 1, 1),
        ("never", 2000, "B", "B26", 1, 2, 1),
    ]


def test_unpivot_matches_case_form(spark):
    keyed = _keyed(spark)
    long = cohort.history_unpivot(keyed).where("value").select("source_row", "drug_conviction_history")
    case = cohort.history_rows(keyed).select("source_row", "drug_conviction_history")
    assert sorted(map(tuple, long.collect())) == sorted(map(tuple, case.collect()))


def test_flags_exclusive(spark):
    status = {r["person_id"]: r["status"] for r in cohort.cohort_flags_check(_keyed(spark)).collect()}
    assert status[4] == "missing" and status[5] == "missing"
    assert all(v == "ok" for k, v in status.items() if k not in (4, 5))


def test_missing_counts(spark):
    from histra.operators import quality

    raw = edge_sentences(spark)
    patterns = {tuple(r)[:4]: r["n_rows"] for r in quality.comissing(raw).collect()}
    assert sum(patterns.values()) == 11
    incomplete = sum(n for p, n in patterns.items() if any(p))
    assert incomplete == 4


@pytest.mark.parametrize("run_rows", [history.RUN_ROWS, 3, 1])
def test_levelled_timeline_equals_person_window(spark, data_dir, run_rows):
    from histra.sources import tables

    for root in (f"{data_dir}/odd", f"{data_dir}/sf0.001"):
        keyed = groom.sentence_keys(tables.read_raw(spark, root, "sentence_rows"))
        a = history.timeline_columns(history.conviction_timeline(keyed, run_rows=run_rows))
        b = history.timeline_columns(history.conviction_timeline_person_window(keyed))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_hot_day_is_split_into_runs(spark):
    """A single person-day holding every record, with codes and nulls."""
    rows = [
        (i, 7, _dt.date(2001, 5, 5), [None, "C1", "A2", "C1"][i % 4], 1) for i in range(1, 41)
    ] + [(41, 7, None, "C9", 1), (42, 7, _dt.date(1990, 1, 1), "B1", 1)]
    keyed = spark.createDataFrame(
        rows, "source_row bigint, person_id int, begin_date date, offense_arrest_cd string, offense_count int"
    )
    a = history.timeline_columns(history.conviction_timeline(keyed, run_rows=4))
    b = history.timeline_columns(history.conviction_timeline_person_window(keyed))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert sorted(r[0] for r in a.select("conviction_order").collect()) == list(range(1, 43))


def test_person_gap_profile_by_hand(spark):
    d = _dt.date
    rows = [
        (1, 5, d(2000, 1, 1)), (2, 5, d(2000, 1, 1)), (3, 5, d(2000, 1, 3)),
        (4, 5, d(2000, 1, 10)), (5, 5, None), (6, 8, d(1999, 4, 4)), (7, None, d(2001, 1, 1)),
        (8, None, d(2001, 1, 5)), (9, 9, None),
    ]
    keyed = spark.createDataFrame(rows, "source_row bigint, person_id int, begin_date date")
    got = {r["person_id"]: tuple(r)[1:] for r in explore.person_gap_profile(keyed).collect()}
    assert got == {5: (3, 2, 2, 4.5, 7), 8: (1, 0, None, None, None), None: (2, 1, 4, 4.0, 4)}
