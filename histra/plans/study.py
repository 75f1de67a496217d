"""Jobs of the return study and its models: ``job(spark, root) -> DataFrame``.

The study asks whether people first sentenced for drugs return more often
after the cut-off than before. ``study_persons`` is its analysis file; the
other jobs are curves and models over it.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histra.operators import glm, groom, logit, panel, persons, recent, survival, trend
from histra.sources import tables


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    return groom.sentence_keys(tables.read_raw(spark, root, "sentence_rows"))


def study_persons(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The person table, written as ``study_persons`` for later analyses."""
    folder = out or tables.new_run_folder(spark, "study_persons")
    tables.write_table(persons.study_persons(_keyed(spark, root), tables.read_raw(spark, root, "inmate_roster")), folder, "study_persons")
    return tables.read_table(spark, folder, "study_persons")


def return_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of people still without a further sentence, by days since the first."""
    return survival.survival_curves(persons.first_returns(_keyed(spark, root)))


def return_states(spark: SparkSession, root: str) -> DataFrame:
    """Chance of no further sentence, or of the latest being for drugs or for something else."""
    return survival.state_probabilities(_keyed(spark, root))


def return_effect(spark: SparkSession, root: str, horizon: int = 1095) -> DataFrame:
    """Logistic model of a return within ``horizon`` days, over people who could be followed that long."""
    end = persons.last_sentence_day(_keyed(spark, root))
    rows = persons.return_model_rows(study_persons(spark, root)).where(F.datediff(F.lit(end), "first_day") >= horizon)
    within = (F.col("returned") & (F.col("follow_days") <= horizon)).cast("double")
    terms = {t: F.col(f"`{t}`") for t in persons.RETURN_TERMS}
    data = logit.design(rows.withColumn("within", within), "within", terms, [])
    model = tuple(terms)
    fit = glm.settled(logit.fits(data, [model])[glm.POOLED, model])
    return spark.createDataFrame(
        [(*row, fit.n) for row in glm.logistic_table(fit)], "term string, estimate double, std_error double, z_value double, p_value double, n bigint"
    )


def return_hazard(spark: SparkSession, root: str) -> DataFrame:
    """Proportional hazards model of the days to a further sentence."""
    rows = persons.return_model_rows(study_persons(spark, root))
    table, n, events = survival.hazard_model(rows, persons.RETURN_TERMS)
    schema = "term string, estimate double, hazard_ratio double, std_error double, z_value double, p_value double, n bigint, n_events bigint"
    return spark.createDataFrame([(*row, n, events) for row in table], schema)


def return_weibull(spark: SparkSession, root: str) -> DataFrame:
    """Weibull model of the days to a further sentence."""
    table, n = survival.weibull_model(persons.return_model_rows(study_persons(spark, root)), persons.RETURN_TERMS)
    return spark.createDataFrame([(*row, n) for row in table], "term string, estimate double, std_error double, z_value double, p_value double, n bigint")


def _measures(spark: SparkSession, root: str, interactions: bool, scope: str | None = None) -> logit.Design:
    names = glm.SUBJECT_MEASURES
    terms = logit.with_interactions(names)
    subjects = tables.read_raw(spark, root, "study_subjects")
    return logit.design(subjects, glm.BINOMIAL_RESPONSE, terms if interactions else {n: terms[n] for n in names}, names, scope)


def glm_best_subset_interactions(spark: SparkSession, root: str, keep: int = 100) -> DataFrame:
    """The ``keep`` best of all models of the measures and their products, pooled and per study."""
    data = _measures(spark, root, True, "study_name")
    fits = logit.fits(data, [m for size in range(len(data.terms) + 1) for m in combinations(data.terms, size)])
    rows = []
    for scope in data.sizes:
        rows += [(scope, f.formula, f.k, f.aicc, rank) for rank, f in glm.rank_models([f for (s, _), f in fits.items() if s == scope], keep)]
    return spark.createDataFrame(rows, "scope string, formula string, k int, aicc double, rank int")


def glm_coef_stack(spark: SparkSession, root: str, set_id: str = "A", top_n: int = 3) -> DataFrame:
    """Coefficients of the full model and of the ``top_n`` best subset models, stacked."""
    from histra.functions.text import p_value_label, significance_stars

    data = _measures(spark, root, False)
    fits = logit.fits(data, glm.all_subsets(data.terms))
    full = glm.settled(fits[glm.POOLED, tuple(data.terms)])
    stack = [full, *(f for _, f in glm.rank_models(list(fits.values()), top_n))]
    rows = [(f"{set_id}_{i}", t, e, s, p) for i, f in enumerate(stack) for t, e, s, _, p in glm.logistic_table(f)]
    table = spark.createDataFrame(rows, "model_type string, term string, estimate double, std_error double, p_value double")
    return table.withColumns({"stars": significance_stars(F.col("p_value")), "p_label": p_value_label(F.col("p_value"))})


def glm_profile_ci(spark: SparkSession, root: str) -> DataFrame:
    """Profile-likelihood intervals of the logistic model of the outcome."""
    data = _measures(spark, root, False)
    model = tuple(data.terms)
    fit = glm.settled(logit.fits(data, [model])[glm.POOLED, model])
    return spark.createDataFrame(logit.profile_intervals(data, fit), "term string, estimate double, ci_low double, ci_high double")


def mixed_trend(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mixed model of the measure over follow-up years. Each subject's expected
    line is written beside it, as table ``subject_lines``."""
    model = panel.MixedModel(tables.read_raw(spark, root, "visit_waves"))
    tables.write_table(model.subject_lines(), out or tables.new_run_folder(spark, "mixed_trend"), "subject_lines")
    rows = [(*row, model.n_subjects, model.n_visits) for row in model.table()]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, n_subjects bigint, n_visits bigint")


def additive_model(spark: SparkSession, root: str) -> DataFrame:
    """Smooth curves of the test score over each of the other measures."""
    rows = panel.additive_model(tables.read_raw(spark, root, "study_subjects"), glm.GAUSSIAN_RESPONSE, glm.GAUSSIAN_PREDICTORS)
    return spark.createDataFrame(rows, "term string, knot int, x double, fitted double, penalty double")


def recent_history(spark: SparkSession, root: str, window: int = recent.WINDOW_DAYS) -> DataFrame:
    """What each person had behind them in the ``window`` days up to every sentence."""
    return recent.recent_history(tables.read_raw(spark, root, "sentence_rows"), window)


def release_returns(spark: SparkSession, root: str) -> DataFrame:
    """How many people are sentenced again within one, two and three years of leaving custody."""
    return recent.release_returns(_keyed(spark, root))


def check_visit_clocks(spark: SparkSession, root: str, tolerance: float = 0.1) -> DataFrame:
    """Visits whose age, follow-up year and date contradict each other, given birth dates."""
    births = tables.read_raw(spark, root, "subject_births")
    return trend.clock_conflicts(tables.read_raw(spark, root, "visit_waves"), births, tolerance)
