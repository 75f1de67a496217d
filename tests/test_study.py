"""The return study: curves, states and models against plain computations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from histra.operators import glm, groom, history, logit, persons, survival
from histra.plans import study
from histra.sources import tables


@pytest.fixture(scope="module")
def keyed(spark, small):
    return groom.sentence_keys(tables.read_raw(spark, small, "sentence_rows"))


def spark_ml(data, xs):
    table = VectorAssembler(inputCols=xs, outputCol="features").transform(data)
    return GeneralizedLinearRegression(family="binomial", tol=1e-12, maxIter=100).fit(table)


def test_states_equal_a_loop_over_days(spark, keyed):
    """Each day, everyone still observed is looked at one by one."""
    some = keyed.where("person_id % 9 = 0 OR person_id IS NULL")
    days = defaultdict(dict)
    for r in persons.sentence_days(some).collect():
        days[r.person_id][r.day] = r.drug
    end = persons.last_sentence_day(some)
    people = defaultdict(list)
    for d in days.values():
        first = min(d)
        moves = {(day - first).days: "drug" if d[day] else "other" for day in d if day > first}
        people[d[first], first > history.CUTOFF].append((moves, (end - first).days))
    got = {(r.first_drug, r.first_after_1996, r.day, r.state): r.probability for r in survival.state_probabilities(some).collect()}
    seen = 0
    for group, members in people.items():
        chance, state = dict.fromkeys(survival.STATES, 0.0) | {"first": 1.0}, ["first"] * len(members)
        for day in sorted({t for moves, _ in members for t in moves}):
            present, to = defaultdict(int), defaultdict(int)
            for i, (moves, observed) in enumerate(members):
                if observed >= day:
                    new = moves.get(day, state[i])
                    present[state[i]] += 1
                    to[state[i], new] += 1
                    state[i] = new
            chance = {s: sum(chance[q] * (to[q, s] / present[q] if present[q] else q == s) for q in chance) for s in chance}
            for s, p in chance.items():
                assert got[(*group, day, s)] == pytest.approx(p, abs=1e-12)
                seen += 1
    assert seen == len(got)


def test_nobody_left_in_the_first_state_is_survival(spark, small):
    first = {(r.first_drug, r.first_after_1996, r.day): r.probability for r in study.return_states(spark, small).where("state = 'first'").collect()}
    for r in study.return_survival(spark, small).collect():
        assert first[r.first_drug, r.first_after_1996, r.day] == pytest.approx(r.survival, abs=1e-9)


def test_return_effect_equals_spark_ml(spark, small, keyed):
    rows = persons.return_model_rows(study.study_persons(spark, small)).where(F.datediff(F.lit(persons.last_sentence_day(keyed)), "first_day") >= 1095)
    ref = spark_ml(rows.withColumn("label", (F.col("returned") & (F.col("follow_days") <= 1095)).cast("double")), persons.RETURN_TERMS)
    got = {r.term: r for r in study.return_effect(spark, small).collect()}
    assert got[glm.INTERCEPT].n == rows.count()
    for term, b, se in zip([*persons.RETURN_TERMS, glm.INTERCEPT], [*ref.coefficients, ref.intercept], ref.summary.coefficientStandardErrors):
        assert (got[term].estimate, got[term].std_error) == (pytest.approx(b, rel=1e-5), pytest.approx(se, rel=1e-5))


@pytest.fixture(scope="module")
def times(spark):
    """Made-up people with many returns on the same days, one of them followed for no day."""
    rng = np.random.default_rng(6)
    rows = [(bool(rng.random() < 0.7), int(rng.integers(1, 30)), float(rng.integers(0, 2)), float(rng.normal(40, 9))) for _ in range(300)] + [(False, 0, 1.0, 30.0)]
    return rows, spark.createDataFrame(rows, "returned boolean, follow_days int, male double, age double")


def check_maximum(log_likelihood, estimate, errors):
    """``estimate`` is the top of ``log_likelihood`` and ``errors`` its curvature, by small differences."""
    k, step = len(estimate), np.asarray(errors) * 1e-2
    at = lambda *moves: log_likelihood(estimate + sum((m * step[i] * np.eye(k)[i] for i, m in moves), np.zeros(k)))
    bend = np.array([[(at((i, 1), (j, 1)) - at((i, 1), (j, -1)) - at((i, -1), (j, 1)) + at((i, -1), (j, -1))) / (4 * step[i] * step[j]) for j in range(k)] for i in range(k)])
    slope = np.array([(at((i, 1)) - at((i, -1))) / (2 * step[i]) for i in range(k)])
    assert np.abs(np.linalg.solve(bend, slope) / errors).max() < 1e-3
    np.testing.assert_allclose(np.sqrt(np.diag(np.linalg.inv(-bend))), errors, rtol=1e-3)


def test_hazard_model_maximises_the_partial_likelihood(times):
    rows, table = times
    hit, day, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2:] for r in rows])

    def partial(beta):
        s, total = x @ beta, 0.0
        for t in set(day[hit]):
            own = hit & (day == t)
            risk, tied, d = np.exp(s[day >= t]).sum(), np.exp(s[own]).sum(), own.sum()
            total += s[own].sum() - sum(math.log(risk - tied * j / d) for j in range(d))
        return total

    fit, n, events = survival.hazard_model(table, ["male", "age"])
    assert (n, events) == (len(rows), hit.sum())
    check_maximum(partial, np.array([r[1] for r in fit]), np.array([r[3] for r in fit]))


def test_weibull_model_maximises_the_likelihood(times):
    rows, table = times
    hit, day, x = np.array([r[0] for r in rows[:-1]]), np.array([r[1] for r in rows[:-1]], float), np.array([(1.0, *r[2:]) for r in rows[:-1]])

    def whole(theta):
        shape, scale = math.exp(theta[0]), np.exp(x @ theta[1:])
        z = (day / scale) ** shape
        return (hit * (np.log(shape / day) + np.log(z)) - z).sum()

    fit, n = survival.weibull_model(table, ["male", "age"])
    assert n == len(rows)
    check_maximum(whole, np.array([r[1] for r in fit]), np.array([r[2] for r in fit]))


def test_many_ties_in_closed_form():
    every, own, d = np.array([9000.0, 5000.0, 4100.0]), np.array([1500.0, 4.0, 4000.0]), np.array([3000, 2000, 4000])
    f = [np.arange(n) / n for n in d]
    plain = [[np.log(a - b * g).sum(), (1 / (a - b * g)).sum(), (g / (a - b * g)).sum(), (1 / (a - b * g) ** 2).sum(), (g / (a - b * g) ** 2).sum(), (g * g / (a - b * g) ** 2).sum()] for a, b, g in zip(every, own, f)]
    np.testing.assert_allclose(survival.tie_sums(every, own, d).T, plain, rtol=1e-9)


def test_models_without_a_unique_estimate_fail(spark, times):
    _, table = times
    for extra in (F.lit(1.0), 2 * F.col("age") + 1, F.col("returned").cast("double")):
        for fit in (survival.hazard_model, survival.weibull_model):
            with pytest.raises(glm.NotFitted):
                fit(table.withColumn("extra", extra).where("follow_days > 0 AND (returned OR male = 1)"), ["age", "extra"] if "returned" not in str(extra) else ["extra"])


def test_subset_search_with_interactions(spark, small):
    """Thirty random models of all scopes against Spark ML; ranks run from 1 in every scope."""
    rows = study.glm_best_subset_interactions(spark, small).collect()
    subjects = glm.complete_cases(tables.read_raw(spark, small, "study_subjects"), ["outcome", *glm.SUBJECT_MEASURES])
    terms = logit.with_interactions(glm.SUBJECT_MEASURES)
    data = subjects.select("study_name", F.col("outcome").cast("double").alias("label"), *[c.alias(t) for t, c in terms.items()]).cache()
    by_scope = defaultdict(list)
    for r in rows:
        by_scope[r.scope].append(r)
    assert len(by_scope) == 6 and all(len(found) == 100 for found in by_scope.values())
    for found in by_scope.values():
        assert [r.rank for r in sorted(found, key=lambda r: (r.aicc, r.formula))] == list(range(1, 101))
    for i in np.random.default_rng(1).choice(len(rows), 30, replace=False):
        r = rows[int(i)]
        xs = [] if r.formula.endswith("~ 1") else r.formula.removeprefix("outcome ~ ").split(" + ")
        own = data if r.scope == glm.POOLED else data.where(F.col("study_name") == r.scope)
        n, k = own.count(), r.k
        deviance = spark_ml(own, xs).summary.deviance
        assert k == len(xs) + 1 and r.aicc == pytest.approx(deviance + 2 * k + 2 * k * (k + 1) / (n - k - 1), rel=1e-7)


def test_separated_and_repeated_terms_are_left_out(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i % 2), float(rng.normal()), float(i % 2) * 3 + float(rng.random())) for i in range(200)]
    df = spark.createDataFrame(rows, "y int, a double, b double")
    data = logit.design(df, "y", {"a": F.col("a"), "twice": 2 * F.col("a") + 1, "b": F.col("b")}, ["a", "b"])
    found = {m: f.converged for (_, m), f in logit.fits(data, [(), ("a",), ("twice",), ("a", "twice"), ("b",), ("a", "b")]).items()}
    assert found == {(): True, ("a",): True, ("twice",): True, ("a", "twice"): False, ("b",): False, ("a", "b"): False}


def test_stacked_coefficients(spark, small):
    from histra.plans import jobs

    got = study.glm_coef_stack(spark, small, "B", 2).collect()
    full = {r.term: r for r in jobs.glm_binomial(spark, small).collect()}
    assert {r.model_type for r in got} == {"B_0", "B_1", "B_2"}
    best = [r.formula for r in jobs.glm_best_subset(spark, small).orderBy("rank").take(2)]
    for i, formula in enumerate(best, 1):
        assert {r.term for r in got if r.model_type == f"B_{i}"} == {"(Intercept)", *formula.removeprefix("outcome ~ ").split(" + ")}
    for r in got:
        if r.model_type == "B_0":
            assert (r.estimate, r.std_error, r.p_value) == pytest.approx((full[r.term].estimate, full[r.term].std_error, full[r.term].p_value), rel=1e-5)
        assert r.p_label == next((f"<={b}" for b in (".001", ".01", ".05", ".10") if r.p_value <= float(b)), "> .10")


def test_profile_intervals_by_refitting(spark, small):
    """At a bound the best fit with that coefficient held fixed lies 1.92 below the best fit of all."""
    names = glm.SUBJECT_MEASURES
    rows = glm.complete_cases(tables.read_raw(spark, small, "study_subjects"), ["outcome", *names]).select("outcome", *names).toPandas().astype(float)
    y, x = rows["outcome"].to_numpy(), np.column_stack([np.ones(len(rows)), rows[names].to_numpy()])
    size = np.abs(x).max(0)

    def best(free, offset, beta):
        for _ in range(60):
            mu = 1 / (1 + np.exp(-free @ beta - offset))
            step = np.linalg.solve((free * (mu * (1 - mu))[:, None]).T @ free, free.T @ (y - mu))
            beta = beta + step * min(1, 1 / np.abs(free @ step).max())
        eta = free @ beta + offset
        return (y * eta - np.logaddexp(0, eta)).sum()

    found = study.glm_profile_ci(spark, small).collect()
    estimate = np.array([r.estimate for r in found]) * size
    top = best(x / size, 0, estimate)
    for j, r in enumerate(found):
        assert r.ci_low < r.estimate < r.ci_high
        for bound in (r.ci_low, r.ci_high):
            assert top - best(np.delete(x / size, j, 1), x[:, j] * bound, np.delete(estimate, j)) == pytest.approx(1.920729, abs=1e-5)
