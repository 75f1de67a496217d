"""One function per published query: ``job(spark, root) -> DataFrame``.

``root`` is the folder that holds the input tables (one Parquet dataset
per table, named after the table). Each job reads what it needs with the
declared schemas and returns a lazy DataFrame, except where a check must
fail the job (sampling sizes, id validation) or a fit must iterate; those
run their bounded actions before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histra.functions.dates import utc_years_between
from histra.operators import (
    chains,
    cohort,
    explore,
    glm,
    groom,
    history,
    levels,
    quality,
    sampling,
    sets,
    trend,
)
from histra.plans import stages
from histra.sources import tables


def _sentences(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_raw(spark, root, "sentence_rows")


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    return groom.sentence_keys(_sentences(spark, root))


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return levels.with_flags(_keyed(spark, root))


# ---------------------------------------------------------------- grooming


def groom_sentinel(spark: SparkSession, root: str) -> DataFrame:
    """Sentinel day nulled in every date and text column."""
    clean = groom.null_sentinels(_sentences(spark, root))
    return clean.select(
        "source_row",
        "begin_date",
        "offense_begin_date",
        "parole_eligibility_date",
        "tentative_release_date",
        "actual_dschrg_dt",
    )


def groom_names(spark: SparkSession, root: str) -> DataFrame:
    """Codebook headers cleaned and matched to the export's columns."""
    codebook = tables.read_raw(spark, root, "field_codebook")
    export_cols = _sentences(spark, root).columns
    return groom.match_names(codebook, export_cols)


def derive_keys(spark: SparkSession, root: str) -> DataFrame:
    """conviction_id, year, month and offense group of every record."""
    return groom.derive_keys(_keyed(spark, root)).select(
        "source_row", "conviction_id", "year", "month", "offense_group"
    )


def serial_dates(spark: SparkSession, root: str) -> DataFrame:
    """Discharge day numbers as calendar dates."""
    return groom.discharge_dates(_sentences(spark, root))


# ---------------------------------------------------------------- history


def conviction_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Ordered per-person history measures on every record."""
    return history.timeline_columns(history.conviction_timeline(_keyed(spark, root)))


def person_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each person's conviction and offense totals on every record."""
    joined = history.attach_person_totals(_keyed(spark, root))
    return joined.select("source_row", "person_id", "total_n_convictions", "total_n_offenses")


# ---------------------------------------------------------------- levels


def agg_person_date_group(spark: SparkSession, root: str) -> DataFrame:
    return levels.aggregate_level(_flagged(spark, root), 1)


def agg_person_date(spark: SparkSession, root: str) -> DataFrame:
    return levels.aggregate_level(_flagged(spark, root), 2)


def agg_person_group(spark: SparkSession, root: str) -> DataFrame:
    return levels.aggregate_level(_flagged(spark, root), 3)


def agg_person(spark: SparkSession, root: str) -> DataFrame:
    return levels.aggregate_level(_flagged(spark, root), 4)


def agg_all_levels(spark: SparkSession, root: str) -> DataFrame:
    return levels.all_levels(_flagged(spark, root))


# ---------------------------------------------------------------- explore


def conviction_frequency(spark: SparkSession, root: str) -> DataFrame:
    return explore.conviction_frequency(_keyed(spark, root))


def offense_freq_single(spark: SparkSession, root: str) -> DataFrame:
    return explore.offense_freq_single(_keyed(spark, root))


def offense_freq_single_multi(spark: SparkSession, root: str) -> DataFrame:
    return explore.offense_freq_single_multi(_keyed(spark, root))


def group_people_single(spark: SparkSession, root: str) -> DataFrame:
    return explore.group_people_single(_keyed(spark, root))


def group_year_people(spark: SparkSession, root: str) -> DataFrame:
    in_years = utc_years_between(F.col("begin_date"), *explore.MAIN_YEARS)
    return explore.group_year_people(groom.sentence_keys(_sentences(spark, root).where(in_years)))


def approx_group_year_people(spark: SparkSession, root: str) -> DataFrame:
    return explore.approx_group_year_people(_keyed(spark, root))


def person_distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    return explore.person_distinct_dates(_keyed(spark, root))


def county_year_persons(spark: SparkSession, root: str) -> DataFrame:
    """Distinct persons and records per county of commitment and year."""
    return explore.county_year_persons(_keyed(spark, root))


def person_county_moves(spark: SparkSession, root: str) -> DataFrame:
    """Counties of commitment per person. How many persons have more than
    one is written beside the rows, as table ``persons_moved``."""
    folder = tables.new_run_folder(spark, "county_moves")
    tables.write_table(explore.person_county_moves(tables.read_raw(spark, root, "sentence_rows")), folder, "person_counties")
    rows = tables.read_table(spark, folder, "person_counties")
    tables.write_table(rows.agg(F.count_if(F.col("n_counties") > 1).alias("n_persons_moved")), folder, "persons_moved")
    return rows


def person_gap_profile(spark: SparkSession, root: str) -> DataFrame:
    """Days between a person's consecutive sentence days: count, min, median, max."""
    return explore.person_gap_profile(_keyed(spark, root))


def next_sentence_gap_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of the days to the next sentence day, by offense group of the earlier day."""
    return explore.next_sentence_gap_by_group(_keyed(spark, root))


def offense_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Which offense group follows which on a person's next sentence day."""
    return explore.offense_transitions(_keyed(spark, root))


def head_pairs(spark: SparkSession, root: str) -> DataFrame:
    return explore.head_pairs(_keyed(spark, root))


# ---------------------------------------------------------------- cohorts


def history_rows(spark: SparkSession, root: str) -> DataFrame:
    return cohort.history_rows(_keyed(spark, root)).select("source_row", "person_id", "drug_conviction_history")


def history_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return cohort.history_unpivot(_keyed(spark, root))


def history_year(spark: SparkSession, root: str) -> DataFrame:
    return cohort.history_year(cohort.history_rows(_keyed(spark, root)))


def history_year_persons(spark: SparkSession, root: str) -> DataFrame:
    return cohort.history_year_persons(cohort.history_rows(_keyed(spark, root)))


def pivot_group_year(spark: SparkSession, root: str) -> DataFrame:
    return cohort.pivot_group_year(history_year(spark, root))


def cohort_flags_check(spark: SparkSession, root: str) -> DataFrame:
    return cohort.cohort_flags_check(_keyed(spark, root))


def person_year_flags(spark: SparkSession, root: str) -> DataFrame:
    return cohort.person_year_flags(_keyed(spark, root))


def county_cohort_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each drug-history label among the labelled persons of each county."""
    return cohort.county_cohort_share(_keyed(spark, root))


def cohort_transition_years(spark: SparkSession, root: str) -> DataFrame:
    """Persons drug-convicted before and after the cut-off, by year of their first drug conviction after it."""
    return cohort.cohort_transition_years(_keyed(spark, root))


def cohort_gap_profile(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of the days between consecutive sentence days, per drug-history label."""
    return cohort.cohort_gap_profile(_keyed(spark, root))


def category_cohort_counts(
    spark: SparkSession, root: str, cohort_label: str | None = None, out: str | None = None
) -> DataFrame:
    """Per county: convictions and persons per offense group, optionally for
    one cohort. Written with one folder for each county; the county is also
    kept as a column, since a folder name can't tell an empty text from null
    or digits from a number."""
    result = cohort.category_cohort_counts(_keyed(spark, root), cohort_label)
    target = out or tables.new_run_folder(spark, "category_cohort_counts")
    tables.write_table(result.withColumn("county_folder", F.col("county")), target, "county_group", partition_by=["county_folder"])
    return tables.read_table(spark, target, "county_group").select(
        "county", "offense_group", "n_convictions", "n_persons"
    )


def filter_members(
    spark: SparkSession,
    root: str,
    persons: tuple[int, ...] = (40217, 58803, 91456),
    years: tuple[int, int] = (1995, 1997),
) -> DataFrame:
    """Records of the listed persons within a year range (filters reach the scan)."""
    wanted = F.col("idnumbercomb").isin(list(persons)) & utc_years_between(F.col("begin_date"), *years)
    return groom.sentence_keys(_sentences(spark, root).where(wanted)).where("begin_date IS NOT NULL").select(
        "source_row",
        "person_id",
        "inmate_name",
        "begin_date",
        "offense_arrest_cd",
        "offense_count",
        "offense_arrest",
    )


def codebook_lookup(
    spark: SparkSession,
    root: str,
    names: tuple[str, ...] = ("begin_date", "offense_arrest_cd", "offense_arrest"),
) -> DataFrame:
    """Codebook entries of the named export columns."""
    from histra.functions.text import export_name_col

    codebook = tables.read_raw(spark, root, "field_codebook")
    return codebook.where(export_name_col(F.col("field_name")).isin(list(names)))


def grouped_sum(
    spark: SparkSession,
    root: str,
    metric: str = "offense_count",
    groupers: tuple[str, ...] = ("offense_group", "county"),
) -> DataFrame:
    """Poisoned sum of ``metric`` per grouper combination, sorted."""
    from histra.functions.nullsafe import poison_sum

    return (
        _keyed(spark, root)
        .groupBy(*groupers)
        .agg(poison_sum(metric).alias(metric))
        .orderBy(*[F.col(g).asc_nulls_last() for g in groupers])
    )


def flow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Flow weights between offense group and felony class, plus axis totals."""
    from histra.functions.nullsafe import poison_sum

    keyed = _keyed(spark, root).select(
        F.col("offense_group").alias("axis1"), F.col("felony_msdmnr_cd").alias("axis2"), "docket_count"
    )
    gid = F.grouping_id("axis1", "axis2")
    agg = keyed.groupingSets([["axis1", "axis2"], ["axis1"], ["axis2"]], "axis1", "axis2").agg(
        poison_sum("docket_count").alias("weight"), gid.alias("_gid")
    )
    kind = F.when(F.col("_gid") == 0, "flow").when(F.col("_gid") == 1, "axis1").otherwise("axis2")
    return agg.select(kind.alias("kind"), "axis1", "axis2", F.col("weight").cast("bigint"))


def flow_by_fill(
    spark: SparkSession,
    root: str,
    metric: str = "docket_count",
    axis1: str = "offense_group",
    axis2: str = "felony_msdmnr_cd",
    fill: str | None = "drug_conviction_history",
) -> DataFrame:
    """Flow weights between any two columns, split by a third, plus axis
    totals. People without a drug-history label stay, with a null one."""
    rows = _keyed(spark, root)
    if "drug_conviction_history" in (metric, axis1, axis2, fill):
        rows = cohort.labelled_rows(rows)
    return explore.flows(rows, metric, axis1, axis2, fill)


# Reference SQL (DuckDB) of the codebook lookup with its default names:
# blanks to '_', lower case, one pass of '__' to '_', the literal
# '(month&year)' removed and '/' to '_'.
CODEBOOK_LOOKUP_SQL = """
SELECT field_name, description, sample_data FROM field_codebook
WHERE replace(replace(replace(lower(replace(field_name, ' ', '_')), '__', '_'), '(month&year)', ''), '/', '_')
  IN ('begin_date', 'offense_arrest_cd', 'offense_arrest')
"""

# Reference SQL (DuckDB) of the grouped sum and the flow weights with their
# default parameters: sums are null when any summed value is null.
GROUPED_SUM_SQL = groom.KEYED_SENTENCES + """
SELECT grp AS offense_group, county,
  CASE WHEN count(offense_count) = count(*) THEN CAST(sum(offense_count) AS BIGINT) END AS offense_count
FROM s GROUP BY grp, county
"""

_FLOW_WEIGHT = "CASE WHEN count(docket_count) = count(*) THEN CAST(sum(docket_count) AS BIGINT) END"
FLOW_TOTALS_SQL = groom.KEYED_SENTENCES + f"""
, k AS (SELECT grp AS axis1, felony_msdmnr_cd AS axis2, docket_count FROM s)
SELECT 'flow' AS kind, axis1, axis2, {_FLOW_WEIGHT} AS weight FROM k GROUP BY axis1, axis2
UNION ALL
SELECT 'axis1', axis1, NULL, {_FLOW_WEIGHT} FROM k GROUP BY axis1
UNION ALL
SELECT 'axis2', NULL, axis2, {_FLOW_WEIGHT} FROM k GROUP BY axis2
"""


# ---------------------------------------------------------------- sampling


def sample_values(
    spark: SparkSession, root: str, column: str = "idnumbercomb", n: int = 500, show_all: bool = False, seed: int = 1
) -> DataFrame:
    return sampling.sample_values(_sentences(spark, root), column, n, show_all, seed)


def sample_strata(spark: SparkSession, root: str, sizes: dict[int, int] | None = None, seed: int = 1) -> DataFrame:
    return sampling.sample_strata(_keyed(spark, root), sizes, seed)


def sample_rows(spark: SparkSession, root: str, sizes: dict[int, int] | None = None, seed: int = 1) -> DataFrame:
    keyed = _keyed(spark, root)
    drawn = sampling.sample_strata(keyed, sizes, seed)
    rows = sampling.sample_rows(keyed, drawn)
    timeline = history.conviction_timeline(rows)
    return timeline.select(
        "source_row",
        "person_id",
        "begin_date",
        "offense_arrest_cd",
        "offense_count",
        F.col("conviction_order").cast("int"),
    )


# ---------------------------------------------------------------- sets


def venn_two(spark: SparkSession, root: str) -> DataFrame:
    a = _sentences(spark, root).select("id_number")
    b = tables.read_raw(spark, root, "inmate_roster").select("id_number")
    return sets.venn_two(a, b)


def venn_three(spark: SparkSession, root: str) -> DataFrame:
    return sets.venn_three(sets.person_sets(_keyed(spark, root)))


def set_difference(spark: SparkSession, root: str) -> DataFrame:
    return sets.only_third(sets.person_sets(_keyed(spark, root)))


def set_union(spark: SparkSession, root: str) -> DataFrame:
    a = _sentences(spark, root).select("id_number")
    b = tables.read_raw(spark, root, "inmate_roster").select("id_number")
    return sets.id_union(a, b)


# ---------------------------------------------------------------- quality

PROFILED_TABLES = ["sentence_rows", "inmate_roster", "field_codebook", "study_subjects", "visit_waves"]


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    parts = [quality.table_shape(t, tables.read_raw(spark, root, t)) for t in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sentences_groomed_cells(spark: SparkSession, root: str) -> DataFrame:
    return groom.null_sentinels(_sentences(spark, root))


def missing_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_summary(_sentences_groomed_cells(spark, root))


def missing_by_variable(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_by_variable(_sentences_groomed_cells(spark, root))


def shadow(spark: SparkSession, root: str) -> DataFrame:
    return quality.shadow(_sentences(spark, root))


def comissing(spark: SparkSession, root: str) -> DataFrame:
    return quality.comissing(_sentences(spark, root))


def comissing_clustered(spark: SparkSession, root: str) -> DataFrame:
    return quality.comissing_clustered(_sentences(spark, root))


def column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_cardinality(_sentences(spark, root))


def approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_column_cardinality(_sentences(spark, root))


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_dictionary(_sentences(spark, root), tables.read_raw(spark, root, "field_codebook"))


def validate_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_ids(tables.read_raw(spark, root, "study_subjects"), "subject_id")


def ingest_check_sentences(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Failing records with reasons, written to a quarantine table, and
    beside it ``reason_counts``: how many records fail each check."""
    path = tables.table_path(root, "sentence_rows")
    from histra.sources.schemas import SENTENCE_REQUIRED, SENTENCE_ROWS

    tables.check_stored_schema(spark, path, SENTENCE_ROWS, SENTENCE_REQUIRED)
    failing = quality.failing_records(_sentences(spark, root))
    target = out or tables.new_run_folder(spark, "ingest_check")
    tables.write_table(failing, target, "quarantine")
    quarantine = tables.read_table(spark, target, "quarantine")
    tables.write_table(quality.reason_counts(quarantine), target, "reason_counts")
    return quarantine.select("source_row", "reasons")


def dedupe_sentence_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deduplicated export written with all columns; (source_row, n_copies) returned."""
    deduped = quality.dedupe(_sentences(spark, root))
    target = out or tables.new_run_folder(spark, "dedupe")
    tables.write_table(deduped, target, "sentence_rows")
    return tables.read_table(spark, target, "sentence_rows").select("source_row", "n_copies")


# ---------------------------------------------------------------- trends


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_raw(spark, root, "visit_waves")


def subject_trend(spark: SparkSession, root: str) -> DataFrame:
    return trend.subject_trend(_visits(spark, root))


def subject_trend_clocks(spark: SparkSession, root: str) -> DataFrame:
    return trend.subject_trend_clocks(_visits(spark, root))


def subject_series(spark: SparkSession, root: str) -> DataFrame:
    """Every subject's measures in order, by age, follow-up year and date."""
    return trend.subject_series(_visits(spark, root))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return trend.box_stats(_visits(spark, root))


def approx_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return trend.approx_box_stats(_visits(spark, root))


def missing_hist(spark: SparkSession, root: str) -> DataFrame:
    return trend.missing_hist(_visits(spark, root))


def missing_shifted(spark: SparkSession, root: str) -> DataFrame:
    return trend.missing_shifted(_visits(spark, root))


def age_density_by_missing(spark: SparkSession, root: str) -> DataFrame:
    return trend.age_density_by_missing(_visits(spark, root))


def subject_smooth(spark: SparkSession, root: str) -> DataFrame:
    return trend.subject_smooth(_visits(spark, root))


# ---------------------------------------------------------------- chains


def link_commitment_chains(spark: SparkSession, root: str) -> DataFrame:
    return chains.commitment_chains(_sentences(spark, root))


# ---------------------------------------------------------------- models


def _subjects(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_raw(spark, root, "study_subjects")


def glm_gaussian(spark: SparkSession, root: str) -> DataFrame:
    fit, _ = glm.fit_gaussian(_subjects(spark, root))
    return spark.createDataFrame(
        glm.gaussian_table(fit), "term string, estimate double, std_error double, t_value double, p_value double"
    )


def _binomial_full(spark: SparkSession, root: str) -> glm.LogitFit:
    preds = glm.SUBJECT_MEASURES
    fits = glm.logistic_fits(_subjects(spark, root), glm.BINOMIAL_RESPONSE, preds, [tuple(preds)])
    return glm.settled(fits[("pooled", tuple(preds))])


def glm_binomial(spark: SparkSession, root: str) -> DataFrame:
    fit = _binomial_full(spark, root)
    return spark.createDataFrame(
        glm.logistic_table(fit), "term string, estimate double, std_error double, z_value double, p_value double"
    )


def glm_info(spark: SparkSession, root: str) -> DataFrame:
    gfit, _ = glm.fit_gaussian(_subjects(spark, root))
    preds = glm.SUBJECT_MEASURES
    fits = glm.logistic_fits(
        _subjects(spark, root), glm.BINOMIAL_RESPONSE, preds, [tuple(preds), ()]
    )
    full, null = glm.settled(fits[("pooled", tuple(preds))]), glm.settled(fits[("pooled", ())])
    k = full.k
    binom = (
        "binomial", full.n, full.log_lik, full.deviance, null.deviance, full.aic, full.bic, full.aicc,
        full.n - 1, full.n - k,
    )
    schema = (
        "family string, n bigint, log_lik double, deviance double, null_deviance double, aic double, "
        "bic double, aicc double, df_null bigint, df_residual bigint"
    )
    return spark.createDataFrame([glm.gaussian_info(gfit), binom], schema)


def glm_coef_table(spark: SparkSession, root: str) -> DataFrame:
    from histra.functions.text import coefficient_text, significance_stars

    base = glm_binomial(spark, root)
    return base.select(
        "term",
        F.when(F.col("estimate") >= 0, "+").otherwise("-").alias("sign"),
        coefficient_text(F.col("estimate")).alias("est_text"),
        coefficient_text(F.col("std_error")).alias("se_text"),
        "p_value",
        significance_stars(F.col("p_value")).alias("stars"),
    )


def glm_odds(spark: SparkSession, root: str) -> DataFrame:
    base = glm_binomial(spark, root)
    return base.select(
        "term",
        F.exp("estimate").alias("odds_ratio"),
        F.exp(F.col("estimate") - glm.Z_95 * F.col("std_error")).alias("ci_low"),
        F.exp(F.col("estimate") + glm.Z_95 * F.col("std_error")).alias("ci_high"),
    )


def glm_predict(spark: SparkSession, root: str) -> DataFrame:
    fit = _binomial_full(spark, root)
    data = glm.complete_cases(_subjects(spark, root), glm.SUBJECT_MEASURES)
    eta = glm.linear_predictor(fit.terms, fit.estimate)
    return data.select(
        "subject_id",
        eta.alias("linear_predictor"),
        (1.0 / (1.0 + F.exp(-eta))).alias("probability"),
    )


def glm_local(spark: SparkSession, root: str) -> DataFrame:
    preds = tuple(glm.SUBJECT_MEASURES)
    fits = glm.logistic_fits(
        _subjects(spark, root), glm.BINOMIAL_RESPONSE, list(preds), [preds], scope_col="study_name", pooled=False
    )
    rows = []
    for (scope, _), fit in sorted(fits.items()):
        if fit.converged:
            for term, est, se, _, p in glm.logistic_table(fit):
                rows.append((scope, term, est, se, p, fit.n))
    return spark.createDataFrame(
        rows, "study_name string, term string, estimate double, std_error double, p_value double, n bigint"
    )


def _subset_fits(spark: SparkSession, root: str, local: bool) -> dict:
    preds = glm.SUBJECT_MEASURES
    models = glm.all_subsets(preds)
    return glm.logistic_fits(
        _subjects(spark, root),
        glm.BINOMIAL_RESPONSE,
        preds,
        models,
        scope_col="study_name" if local else None,
        pooled=True,
    )


def glm_best_subset(spark: SparkSession, root: str) -> DataFrame:
    fits = _subset_fits(spark, root, local=False)
    ranked = glm.rank_models([f for (s, _), f in fits.items() if s == "pooled"])
    return spark.createDataFrame(
        [(r, f.formula, f.k, f.aicc) for r, f in ranked], "rank int, formula string, k int, aicc double"
    )


def glm_best_subset_local(spark: SparkSession, root: str) -> DataFrame:
    fits = _subset_fits(spark, root, local=True)
    rows = []
    for scope in sorted({s for s, _ in fits}):
        for r, f in glm.rank_models([f for (s, _), f in fits.items() if s == scope]):
            rows.append((scope, f.formula, f.k, f.aicc, r))
    return spark.createDataFrame(rows, "scope string, formula string, k int, aicc double, rank int")


def glm_compare_top(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    fits = _subset_fits(spark, root, local=False)
    pooled = [f for (s, _), f in fits.items() if s == "pooled"]
    full = glm.settled(fits[("pooled", tuple(glm.SUBJECT_MEASURES))])

    def row(source, f):
        return (source, f.formula, f.log_lik, f.aic, f.bic, f.aicc, f.deviance, f.n - f.k)

    rows = [row("fitted", full)] + [row("subset", f) for _, f in glm.rank_models(pooled, top)]
    return spark.createDataFrame(
        rows,
        "source string, formula string, log_lik double, aic double, bic double, aicc double, "
        "deviance double, df_residual bigint",
    )


def glm_wide_table(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    from histra.functions.text import coefficient_text, right_align, significance_stars

    fits = _subset_fits(spark, root, local=False)
    best = glm.rank_models([f for (s, _), f in fits.items() if s == "pooled"], top)
    long_rows = []
    for r, f in best:
        for term, est, se, _, p in glm.logistic_table(f):
            long_rows.append((term, f"m{r}", est, se, p))
    long = spark.createDataFrame(long_rows, "term string, model string, estimate double, std_error double, p_value double")
    cell = F.concat(
        right_align(coefficient_text(F.col("estimate")), 5),
        F.lit("("),
        right_align(coefficient_text(F.col("std_error")), 4),
        F.lit(")"),
        significance_stars(F.col("p_value")),
    )
    names = [f"m{r}" for r in range(1, top + 1)]
    wide = long.withColumn("cell", cell).groupBy("term").pivot("model", names).agg(F.first("cell"))
    return wide.select("term", *[F.coalesce(F.col(n), F.lit("")).alias(n) for n in names])


def glm_residuals(spark: SparkSession, root: str) -> DataFrame:
    subjects = _subjects(spark, root)
    fit, _ = glm.fit_gaussian(subjects)
    return glm.residuals(subjects, fit)


def glm_deviance_split(spark: SparkSession, root: str) -> DataFrame:
    fit, _ = glm.fit_gaussian(_subjects(spark, root))
    return spark.createDataFrame(
        [glm.deviance_split(fit)],
        "sse double, sst double, ssr double, df_error bigint, df_total bigint, df_regression bigint, "
        "mse double, mst double, msr double, r_squared double",
    )


def glm_anova(spark: SparkSession, root: str) -> DataFrame:
    fit, m = glm.fit_gaussian(_subjects(spark, root))
    return spark.createDataFrame(
        glm.anova(fit, m), "term string, df int, seq_ss double, partial_ss double, f_value double, p_value double"
    )


def glm_vcov_ci(spark: SparkSession, root: str) -> DataFrame:
    fit, _ = glm.fit_gaussian(_subjects(spark, root))
    return spark.createDataFrame(
        glm.vcov_ci(fit), "term_a string, term_b string, covariance double, ci_low double, ci_high double"
    )



# ---------------------------------------------------------------- stages


def greet_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Stage one into a fresh run folder; the groomed sentences returned."""
    out = tables.new_run_folder(spark, "greet")
    stages.greet_sentences(spark, root, out)
    return stages.greeted_sentences(spark, out)


def aggregate_levels(spark: SparkSession, root: str) -> DataFrame:
    """Stages one and two; the conviction-level rows returned."""
    work = tables.new_run_folder(spark, "aggregate")
    stages.greet_sentences(spark, root, f"{work}/groomed")
    stages.aggregate_levels(spark, f"{work}/groomed", f"{work}/aggregated")
    return stages.conviction_rows(spark, f"{work}/aggregated")


def cohort_report(spark: SparkSession, root: str) -> DataFrame:
    """All three stages; the cohort roll-up returned."""
    return stages.run_stages(spark, root, tables.new_run_folder(spark, "cohort_report"))


def run_stages(spark: SparkSession, root: str, work: str | None = None, **parameters) -> DataFrame:
    """Restartable three-stage run under ``work`` (a fresh folder by default);
    ``parameters`` are those of :func:`stages.run_stages`."""
    return stages.run_stages(spark, root, work or tables.new_run_folder(spark, "run_stages"), **parameters)


def history_exploration(spark: SparkSession, root: str) -> DataFrame:
    """Exploration tables written; people per group and year returned."""
    out = tables.new_run_folder(spark, "exploration")
    stages.history_exploration(spark, root, out)
    return tables.read_table(spark, out, "group_year_people")


def codebook_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned codebook written as CSV and read back."""
    return stages.codebook_csv_roundtrip(spark, root, tables.new_run_folder(spark, "codebook_csv"))
