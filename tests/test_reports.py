"""Model tables, name matching and smooths against numpy and plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from itertools import combinations

import numpy as np
import pytest

from histra.operators import trend
from histra.plans import jobs
from histra.sources import tables

MEASURES = ["iq", "ses", "parent_edu", "house_cost"]


@pytest.fixture(scope="module")
def people(spark, small):
    return tables.read_raw(spark, small, "study_subjects").toPandas()


def logistic(rows, names):
    """Estimates, standard errors and log-likelihood by Newton steps on columns of one size."""
    y = rows["outcome"].to_numpy(float)
    x = np.column_stack([np.ones(len(rows)), *(rows[n].to_numpy(float) for n in names)])
    size = np.abs(x).mean(0)
    x, b = x / size, np.zeros(len(size))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        information = x.T @ (x * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(information, x.T @ (y - p))
    log_lik = float((y * np.log(p) + (1 - y) * np.log(1 - p)).sum())
    return b / size, np.sqrt(np.diag(np.linalg.inv(information))) / size, log_lik


def ranked(rows):
    """(aicc, formula, names) of all subsets of the measures, best first."""
    found = []
    for names in (c for k in range(5) for c in combinations(MEASURES, k)):
        n, k = len(rows), len(names) + 1
        aicc = -2 * logistic(rows, names)[2] + 2 * k + 2 * k * (k + 1) / (n - k - 1)
        found.append((aicc, "outcome ~ " + (" + ".join(names) or "1"), names))
    return sorted(found)


def short(value):
    return re.sub(r"^(-?)0\.", r"\1.", f"{value:.2f}")


def stars(p):
    return next((mark for limit, mark in [(0.001, "***"), (0.01, "**"), (0.05, "*"), (0.1, ".")] if p <= limit), "")


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_logistic_tables(spark, small, people):
    est, se, _ = logistic(people.dropna(subset=[*MEASURES, "outcome"]), MEASURES)
    shown, odds = by_key(jobs.glm_coef_table(spark, small), "term"), by_key(jobs.glm_odds(spark, small), "term")
    assert len(shown) == len(odds) == 5
    for term, b, s in zip(["(Intercept)", *MEASURES], est, se):
        p = math.erfc(abs(b / s) / math.sqrt(2))
        row = shown[term]
        assert (row["sign"], row["est_text"], row["se_text"], row["stars"]) == ("+" if b >= 0 else "-", short(b), short(s), stars(p))
        assert row["p_value"] == pytest.approx(p, rel=1e-4, abs=1e-12)
        want = [math.exp(b + z * s) for z in (0, -1.959964, 1.959964)]
        assert [odds[term][c] for c in ("odds_ratio", "ci_low", "ci_high")] == pytest.approx(want, rel=1e-5)


def test_every_complete_subject_is_scored(spark, small, people):
    est, _, _ = logistic(people.dropna(subset=[*MEASURES, "outcome"]), MEASURES)
    known = people.dropna(subset=MEASURES)
    eta = est[0] + known[MEASURES].to_numpy(float) @ est[1:]
    got = jobs.glm_predict(spark, small).toPandas().set_index("subject_id").loc[known["subject_id"]]
    assert len(got) == len(known) == jobs.glm_predict(spark, small).count()
    assert np.allclose(got["linear_predictor"], eta, atol=1e-6)
    assert np.allclose(got["probability"], 1 / (1 + np.exp(-eta)), atol=1e-6)


def test_subset_ranking_pooled_and_by_study(spark, small, people):
    complete = people.dropna(subset=[*MEASURES, "outcome"])
    scopes = {"pooled": complete} | dict(list(complete.groupby("study_name")))
    want = {scope: [(f, len(names) + 1, r) for r, (_, f, names) in enumerate(ranked(rows), 1)] for scope, rows in scopes.items()}
    pooled = jobs.glm_best_subset(spark, small).orderBy("rank").collect()
    assert [(r.formula, r.k, r["rank"]) for r in pooled] == want["pooled"]
    assert [r.aicc for r in pooled] == pytest.approx([a for a, _, _ in ranked(complete)], rel=1e-9)
    local = jobs.glm_best_subset_local(spark, small).orderBy("rank").collect()
    assert {s: [(r.formula, r.k, r["rank"]) for r in local if r.scope == s] for s in scopes} == want
    assert len(local) == 16 * len(scopes)


def test_best_models_side_by_side(spark, small, people):
    complete = people.dropna(subset=[*MEASURES, "outcome"])
    best, n = ranked(complete), len(complete)
    cells = {}
    for place, (_, _, names) in enumerate(best[:3]):
        for term, b, s in zip(["(Intercept)", *names], *logistic(complete, names)[:2]):
            text = f"{short(b):>5}({short(s):>4}){stars(math.erfc(abs(b / s) / math.sqrt(2)))}"
            cells.setdefault(term, ["", "", ""])[place] = text
    assert {r.term: [r.m1, r.m2, r.m3] for r in jobs.glm_wide_table(spark, small).collect()} == cells
    compared = {(r.source, r.formula): r for r in jobs.glm_compare_top(spark, small).collect()}
    full = "outcome ~ " + " + ".join(MEASURES)
    assert compared.keys() == {("fitted", full), *(("subset", f) for _, f, _ in best[:5])}
    for _, formula, names in best[:5]:
        row, log_lik, k = compared["subset", formula], logistic(complete, names)[2], len(names) + 1
        want = [log_lik, -2 * log_lik + 2 * k, -2 * log_lik + k * math.log(n), -2 * log_lik, n - k]
        assert [row.log_lik, row.aic, row.bic, row.deviance, row.df_residual] == pytest.approx(want, rel=1e-9)


def test_linear_model_tables(spark, small, people):
    rows = people.dropna(subset=MEASURES)
    y = rows["iq"].to_numpy(float)
    x = np.column_stack([np.ones(len(rows)), rows[MEASURES[1:]].to_numpy(float)])
    size = np.abs(x).mean(0)
    b = np.linalg.lstsq(x / size, y, rcond=None)[0] / size
    sse, sst, n = ((y - x @ b) ** 2).sum(), ((y - y.mean()) ** 2).sum(), len(y)
    split = jobs.glm_deviance_split(spark, small).first().asDict()
    mse = sse / (n - 4)
    want = {"sse": sse, "sst": sst, "ssr": sst - sse, "df_error": n - 4, "df_total": n - 1, "df_regression": 3, "mse": mse, "mst": sst / (n - 1), "msr": (sst - sse) / 3, "r_squared": 1 - sse / sst}
    assert split == pytest.approx(want, rel=1e-7)
    covariance = mse * np.linalg.inv((x / size).T @ (x / size)) / np.outer(size, size)
    terms = ["(Intercept)", *MEASURES[1:]]
    got = {(r.term_a, r.term_b): r for r in jobs.glm_vcov_ci(spark, small).collect()}
    assert len(got) == 16
    for i, a in enumerate(terms):
        for j, c in enumerate(terms):
            r = got[a, c]
            assert r.covariance == pytest.approx(covariance[i, j], rel=1e-6)
            half = 1.959964 * math.sqrt(covariance[i, i])
            assert (r.ci_low, r.ci_high) == (pytest.approx((b[i] - half, b[i] + half), rel=1e-6) if i == j else (None, None))


def test_fit_statistics(spark, small, people):
    got = by_key(jobs.glm_info(spark, small), "family")
    complete = people.dropna(subset=[*MEASURES, "outcome"])
    full, null, n = logistic(complete, MEASURES)[2], logistic(complete, [])[2], len(complete)
    want = {"n": n, "log_lik": full, "deviance": -2 * full, "null_deviance": -2 * null, "aic": -2 * full + 10, "bic": -2 * full + 5 * math.log(n)}
    want |= {"aicc": -2 * full + 10 + 60 / (n - 6), "df_null": n - 1, "df_residual": n - 5}
    assert {k: v for k, v in got["binomial"].items() if k != "family"} == pytest.approx(want, rel=1e-9)
    g = got["gaussian"]
    log_lik = -g["n"] / 2 * (math.log(2 * math.pi * g["deviance"] / g["n"]) + 1)
    assert g["log_lik"] == pytest.approx(log_lik, rel=1e-9)
    assert g["aic"] == pytest.approx(-2 * log_lik + 10, rel=1e-9)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_codebook_names(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    columns = tables.read_raw(spark, root, "sentence_rows").columns
    want = {}
    for r in tables.read_raw(spark, root, "field_codebook").collect():
        name = r.field_name.replace(" ", "_").lower().replace("__", "_").replace("(month&year)", "").replace("/", "_")
        want[r.field_name] = (name, name in columns)
    assert {r.field_name: (r.clean_name, r.in_export) for r in jobs.groom_names(spark, root).collect()} == want


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_records_of_listed_persons(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    rows = tables.read_raw(spark, root, "sentence_rows").select("source_row", "idnumbercomb", "begin_date", "offense_count").collect()
    some = sorted({r.idnumbercomb for r in rows if r.idnumbercomb is not None})[::3]
    want = {
        r.source_row: (r.idnumbercomb, r.begin_date.date(), r.offense_count)
        for r in rows
        if r.idnumbercomb in set(some) and r.begin_date and 1980 <= r.begin_date.year <= 2001
    }
    got = jobs.filter_members(spark, root, tuple(some), (1980, 2001)).collect()
    assert want and {r.source_row: (r.person_id, r.begin_date, r.offense_count) for r in got} == want
    # the year of a conversion error is no year
    assert all(r.begin_date > dt.date(1800, 1, 1) for r in jobs.filter_members(spark, root, tuple(some), (1700, 2020)).collect())


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_missing_patterns_stay_together(spark, data_dir, which):
    """Each pattern has one place, and each record the pattern that it is counted under."""
    root = f"{data_dir}/{which}"
    flags = ["person_missing", "date_missing", "code_missing", "count_missing"]
    got = jobs.comissing_clustered(spark, root).groupBy("pattern_order", "n_missing_vars", *flags).count().collect()
    assert sorted(r.pattern_order for r in got) == list(range(1, len(got) + 1))
    assert all(r.n_missing_vars == sum(r[f] for f in flags) for r in got)
    counted = jobs.comissing(spark, root)
    number = next(c for c in counted.columns if c not in flags)
    assert {tuple(r[f] for f in flags): r["count"] for r in got} == {tuple(r[f] for f in flags): r[number] for r in counted.collect()}


def test_smooth_equals_a_fit_on_all_points(spark, small):
    """Binned time moves the curve by far less than the points scatter."""
    visits = tables.read_raw(spark, small, "visit_waves")
    points = visits.select("fu_year", "metric").dropna().toPandas()
    x, y = points["fu_year"].to_numpy(float), points["metric"].to_numpy(float)
    got = trend.subject_smooth(visits, grid_points=7).orderBy("point").collect()
    assert [r.x for r in got] == pytest.approx(np.linspace(x.min(), x.max(), 7))
    for r in got:
        away = np.abs(x - r.x)
        w = np.clip(1 - (away / np.sort(away)[int(0.75 * len(x))]) ** 3, 0, None) ** 3
        design = np.column_stack([np.ones(len(x)), x - r.x])
        fit = np.linalg.solve(design.T @ (design * w[:, None]), design.T @ (w * y))[0]
        assert r.smooth == pytest.approx(fit, abs=0.02 * y.std())
    line = spark.createDataFrame([(float(i % 50), 3.0 - 0.5 * (i % 50)) for i in range(500)], "fu_year double, metric double")
    assert all(r.smooth == pytest.approx(3 - 0.5 * r.x) for r in trend.subject_smooth(line).collect())
