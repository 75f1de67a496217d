"""Every query with reference SQL equals that SQL, on the odd table copy
(nulls, repeated rows and keys) and on sf0.01."""

from __future__ import annotations

import pytest

from histra.operators import cohort, explore, groom, history, levels, persons, quality, recent, repair, sets, trend
from histra.plans import jobs, repairs, study
from tests.oracle import assert_same, duck

PAIRS = [
    (jobs.derive_keys, groom.DERIVE_KEYS_SQL),
    (jobs.serial_dates, groom.SERIAL_DATES_SQL),
    (jobs.groom_sentinel, groom.GROOM_SENTINEL_SQL),
    (jobs.conviction_timeline, history.CONVICTION_TIMELINE_SQL),
    (jobs.person_totals, history.PERSON_TOTALS_SQL),
    (jobs.agg_person_date_group, levels.AGG_PERSON_DATE_GROUP_SQL),
    (jobs.agg_person_date, levels.AGG_PERSON_DATE_SQL),
    (jobs.agg_person_group, levels.AGG_PERSON_GROUP_SQL),
    (jobs.agg_person, levels.AGG_PERSON_SQL),
    (jobs.agg_all_levels, levels.AGG_ALL_LEVELS_SQL),
    (jobs.conviction_frequency, explore.CONVICTION_FREQUENCY_SQL),
    (jobs.offense_freq_single, explore.OFFENSE_FREQ_SINGLE_SQL),
    (jobs.offense_freq_single_multi, explore.OFFENSE_FREQ_SINGLE_MULTI_SQL),
    (jobs.group_people_single, explore.GROUP_PEOPLE_SINGLE_SQL),
    (jobs.group_year_people, explore.GROUP_YEAR_PEOPLE_SQL),
    (jobs.history_exploration, explore.GROUP_YEAR_PEOPLE_SQL),
    (jobs.person_distinct_dates, explore.PERSON_DISTINCT_DATES_SQL),
    (jobs.head_pairs, explore.HEAD_PAIRS_SQL),
    (jobs.person_gap_profile, explore.PERSON_GAP_PROFILE_SQL),
    (jobs.next_sentence_gap_by_group, explore.NEXT_SENTENCE_GAP_BY_GROUP_SQL),
    (jobs.offense_transitions, explore.OFFENSE_TRANSITIONS_SQL),
    (jobs.subject_series, trend.SUBJECT_SERIES_SQL),
    (jobs.county_year_persons, explore.COUNTY_YEAR_PERSONS_SQL),
    (jobs.history_rows, cohort.HISTORY_ROWS_SQL),
    (jobs.history_unpivot, cohort.HISTORY_UNPIVOT_SQL),
    (jobs.history_year, cohort.HISTORY_YEAR_SQL),
    (jobs.cohort_report, cohort.HISTORY_YEAR_SQL),
    (jobs.run_stages, cohort.HISTORY_YEAR_SQL),
    (jobs.history_year_persons, cohort.HISTORY_YEAR_PERSONS_SQL),
    (jobs.cohort_flags_check, cohort.COHORT_FLAGS_CHECK_SQL),
    (jobs.person_year_flags, cohort.PERSON_YEAR_FLAGS_SQL),
    (jobs.category_cohort_counts, cohort.CATEGORY_COHORT_COUNTS_SQL),
    (jobs.county_cohort_share, cohort.COUNTY_COHORT_SHARE_SQL),
    (jobs.cohort_transition_years, cohort.COHORT_TRANSITION_YEARS_SQL),
    (jobs.cohort_gap_profile, cohort.COHORT_GAP_PROFILE_SQL),
    (jobs.venn_two, sets.VENN_TWO_SQL),
    (jobs.venn_three, sets.VENN_THREE_SQL),
    (jobs.set_difference, sets.SET_DIFFERENCE_SQL),
    (jobs.set_union, sets.SET_UNION_SQL),
    (jobs.shadow, quality.SHADOW_SQL),
    (jobs.comissing, quality.COMISSING_SQL),
    (jobs.validate_ids, quality.VALIDATE_IDS_SQL),
    (jobs.ingest_check_sentences, quality.INGEST_CHECK_SENTENCES_SQL),
    (jobs.dedupe_sentence_rows, quality.DEDUPE_SENTENCE_ROWS_SQL),
    (jobs.column_cardinality, quality.COLUMN_CARDINALITY_SQL),
    (jobs.subject_trend, trend.SUBJECT_TREND_SQL),
    (jobs.subject_trend_clocks, trend.SUBJECT_TREND_CLOCKS_SQL),
    (jobs.missing_shifted, trend.MISSING_SHIFTED_SQL),
    (jobs.codebook_lookup, jobs.CODEBOOK_LOOKUP_SQL),
    (jobs.grouped_sum, jobs.GROUPED_SUM_SQL),
    (jobs.flow_totals, jobs.FLOW_TOTALS_SQL),
    (jobs.pivot_group_year, cohort.PIVOT_GROUP_YEAR_SQL),
    (jobs.missing_by_variable, quality.MISSING_BY_VARIABLE_SQL),
    (jobs.missing_summary, quality.MISSING_SUMMARY_SQL),
    (jobs.missing_hist, trend.MISSING_HIST_SQL),
    (study.study_persons, persons.STUDY_PERSONS_SQL),
    (study.return_survival, persons.RETURN_SURVIVAL_SQL),
    (study.recent_history, recent.RECENT_HISTORY_SQL),
    (study.release_returns, recent.RELEASE_RETURNS_SQL),
    (study.check_visit_clocks, trend.CHECK_VISIT_CLOCKS_SQL),
    (repairs.recover_cohort_labels, repair.RECOVER_COHORT_LABELS_SQL),
    (jobs.flow_by_fill, cohort.FLOW_BY_FILL_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, data_dir, job, sql, which):
    root = f"{data_dir}/{which}"
    assert_same(job(spark, root), duck(root), sql, digits=8)
