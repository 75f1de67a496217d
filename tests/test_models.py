"""Model fits against Spark ML's own GLM and against their algebraic laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from histra.operators import glm
from histra.sources import tables


@pytest.fixture(scope="module")
def subjects(spark, small):
    return tables.read_raw(spark, small, "study_subjects")


def _spark_ml(data, y, xs, family):
    va = VectorAssembler(inputCols=xs, outputCol="features").transform(
        data.withColumn("label", F.col(y).cast("double"))
    )
    return GeneralizedLinearRegression(family=family, tol=1e-12, maxIter=100).fit(va)


def test_gaussian_matches_spark_ml(subjects):
    fit, _ = glm.fit_gaussian(subjects)
    ref = _spark_ml(glm.gaussian_data(subjects), "iq", glm.GAUSSIAN_PREDICTORS, "gaussian")
    want = [ref.intercept, *ref.coefficients]
    # Spark ML lists the intercept last in its summary arrays
    want_se = [ref.summary.coefficientStandardErrors[-1], *ref.summary.coefficientStandardErrors[:-1]]
    for a, b in zip(fit.estimate, want):
        assert math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)
    for a, b in zip(np.sqrt(np.diag(fit.cov)), want_se):
        assert math.isclose(a, b, rel_tol=1e-6)
    info = glm.gaussian_info(fit)
    assert math.isclose(info[5], ref.summary.aic, rel_tol=1e-9)
    assert math.isclose(info[3], ref.summary.deviance, rel_tol=1e-9)


def test_binomial_matches_spark_ml(subjects):
    preds = glm.SUBJECT_MEASURES
    fits = glm.logistic_fits(subjects, "outcome", preds, [tuple(preds), ()])
    fit = fits[("pooled", tuple(preds))]
    data = glm.complete_cases(subjects, ["outcome", *preds])
    ref = _spark_ml(data, "outcome", preds, "binomial")
    for a, b in zip(fit.estimate, [ref.intercept, *ref.coefficients]):
        assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-12)
    assert math.isclose(fit.deviance, ref.summary.deviance, rel_tol=1e-9)
    assert math.isclose(fit.aic, ref.summary.aic, rel_tol=1e-9)
    assert math.isclose(fits[("pooled", ())].deviance, ref.summary.nullDeviance, rel_tol=1e-9)
    se = ref.summary.coefficientStandardErrors
    for a, b in zip(np.sqrt(np.diag(fit.cov)), [se[-1], *se[:-1]]):
        assert math.isclose(a, b, rel_tol=1e-5)


def test_local_fits_equal_single_study_fits(subjects):
    preds = tuple(glm.SUBJECT_MEASURES)
    local = glm.logistic_fits(subjects, "outcome", list(preds), [preds], scope_col="study_name", pooled=True)
    study = sorted({s for s, _ in local if s != "pooled"})[0]
    alone = glm.logistic_fits(subjects.where(F.col("study_name") == study), "outcome", list(preds), [preds])
    a, b = local[(study, preds)], alone[("pooled", preds)]
    assert a.n == b.n
    for x, y in zip(a.estimate, b.estimate):
        assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-12)


def test_residual_laws(spark, subjects):
    fit, _ = glm.fit_gaussian(subjects)
    res = glm.residuals(subjects, fit).agg(F.sum("residual"), F.sum("leverage"), F.count("*")).first()
    assert abs(res[0]) < 1e-6 * fit.n
    assert math.isclose(res[1], fit.k, rel_tol=1e-9)
    assert res[2] == fit.n


def test_anova_partial_of_last_term_equals_sequential(subjects):
    fit, m = glm.fit_gaussian(subjects)
    rows = glm.anova(fit, m)
    assert math.isclose(rows[-1][2], rows[-1][3], rel_tol=1e-9)
    assert math.isclose(sum(r[2] for r in rows), fit.sst - fit.rss, rel_tol=1e-9)


def test_separated_data_have_no_logistic_fit(spark):
    """Made-up rows: x tells the outcome exactly in one study, exactly for half of the rows in another."""
    full = [("full", float(x), int(x > 5)) for x in range(12)]
    half = [("half", float(i % 2), int(i % 2 or i % 4 == 0)) for i in range(24)]
    mixed = [("mixed", float(i % 7), int(i * 37 % 11 > 4)) for i in range(60)]
    df = spark.createDataFrame(full + half + mixed, "study string, x double, y int")
    fits = glm.logistic_fits(df, "y", ["x"], [("x",)], scope_col="study", pooled=False)
    assert {study: fit.converged for (study, _), fit in fits.items()} == {"full": False, "half": False, "mixed": True}


def test_reports_refuse_a_fit_without_solution(spark):
    df = spark.createDataFrame([(float(x), int(x > 5)) for x in range(12)], "x double, y int")
    fit = glm.logistic_fits(df, "y", ["x"], [("x",)])[("pooled", ("x",))]
    with pytest.raises(glm.NotFitted, match="did not converge"):
        glm.settled(fit)
