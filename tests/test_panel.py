"""Mixed and additive models against their dense formulas."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from histra.operators import glm, panel
from histra.plans import study
from histra.sources import tables


def visits(spark, rng, sd_slope=0.8, subjects=150):
    """Made-up visits of subjects with lines of their own, one visit repeated and some values unusable."""
    rows = []
    for i in range(subjects):
        u = rng.multivariate_normal([0, 0], [[4, 1.2 * sd_slope], [1.2 * sd_slope, sd_slope**2]])
        for wave in range(1, 2 + i % 6):
            x = float(rng.uniform(0, 10))
            rows.append((i, wave, x, 50 + u[0] + (0.7 + u[1]) * x + rng.normal(0, 1.5)))
    odd = [rows[5], (900, 1, 2.0, None), (901, 1, None, 4.0), (902, 1, 1.0, float("nan")), (903, 1, float("inf"), 1.0)]
    return rows, spark.createDataFrame([(i, w, x, float(y) if y is not None else None) for i, w, x, y in rows + odd], "subject_id long, wave int, fu_year double, metric double")


def restricted_likelihood(rows, beta_too=False):
    """By the definition, with the whole covariance matrix of each subject."""
    by = {}
    for i, _, x, y in rows:
        by.setdefault(i, []).append((x, y))

    def value(s0, s1, r, s):
        g = np.array([[s0**2, r * s0 * s1], [r * s0 * s1, s1**2]])
        xx, xy, yy, det, n = np.zeros((2, 2)), np.zeros(2), 0.0, 0.0, 0
        for points in by.values():
            x, y = np.array(points).T
            z = np.column_stack([np.ones(len(x)), x])
            v = z @ g @ z.T + s**2 * np.eye(len(x))
            w = np.linalg.inv(v)
            xx, xy, yy, det, n = xx + z.T @ w @ z, xy + z.T @ w @ y, yy + y @ w @ y, det + np.linalg.slogdet(v)[1], n + len(x)
        beta = np.linalg.solve(xx, xy)
        out = -0.5 * (det + np.linalg.slogdet(xx)[1] + yy - beta @ xy + (n - 2) * np.log(2 * np.pi))
        return (out, beta, np.sqrt(np.diag(np.linalg.inv(xx)))) if beta_too else out

    return value


def test_mixed_model_is_the_top_of_the_restricted_likelihood(spark):
    rows, table = visits(spark, np.random.default_rng(4))
    model = panel.MixedModel(table)
    got = {t: (e, s) for t, e, s in model.table()}
    assert (model.n_subjects, model.n_visits) == (150, len(rows))
    at = [got[t][0] for t in ("sd_intercept", "sd_slope", "correlation", "sd_residual")]
    top, beta, errors = restricted_likelihood(rows, True)(*at)
    assert [got["(Intercept)"][0], got["fu_year"][0]] == pytest.approx(beta, rel=1e-7)
    assert [got["(Intercept)"][1], got["fu_year"][1]] == pytest.approx(errors, rel=1e-7)
    value = restricted_likelihood(rows)
    for i in range(4):
        for move in (-1e-3, 1e-3):
            beside = [x + move * (k == i) for k, x in enumerate(at)]
            assert value(*beside) < top
            # a top, not a slope: both sides fall off alike
        up, down = (value(*[x + m * (k == i) for k, x in enumerate(at)]) for m in (1e-3, -1e-3))
        assert abs(up - down) < 0.02 * (2 * top - up - down)
    assert at == pytest.approx([2, 0.8, 0.6, 1.5], rel=0.35)  # what the visits were made with


def test_expected_lines_shrink_to_the_average(spark):
    rows, table = visits(spark, np.random.default_rng(5))
    model = panel.MixedModel(table)
    t = {n: e for n, e, _ in model.table()}
    g = np.array([[t["sd_intercept"] ** 2, t["correlation"] * t["sd_intercept"] * t["sd_slope"]]] * 2)
    g[1] = g[0, 1], t["sd_slope"] ** 2
    lines = {r.subject_id: (r.intercept, r.slope) for r in model.subject_lines().collect()}
    fixed = np.array([t["(Intercept)"], t["fu_year"]])
    for i in (0, 5, 77):
        x, y = np.array([r[2:] for r in rows if r[0] == i]).T
        z = np.column_stack([np.ones(len(x)), x])
        v = z @ g @ z.T + t["sd_residual"] ** 2 * np.eye(len(x))
        assert lines[i] == pytest.approx(fixed + g @ z.T @ np.linalg.solve(v, y - z @ fixed), rel=1e-6)


def test_slopes_that_do_not_differ(spark):
    """Without differences between slopes, or between subjects at all, the best variance can be zero."""
    rng = np.random.default_rng(11)
    rows = [(i, w, float(w), float(10 + w + rng.normal())) for i in range(80) for w in range(4)]
    by = {}
    for r in rows:  # residuals without any likeness inside a subject
        by.setdefault(r[0], []).append(r)
    alike = [(i, w, x, y - np.mean([r[3] for r in by[i]]) + 11.5) for i, w, x, y in rows]
    got = {t: e for t, e, _ in panel.MixedModel(spark.createDataFrame([(i, w, x, float(y)) for i, w, x, y in alike], "subject_id long, wave int, fu_year double, metric double")).table()}
    assert got["sd_intercept"] == pytest.approx(0, abs=0.5)
    assert got["correlation"] is None or abs(got["correlation"]) <= 1 + 1e-9
    with pytest.raises(glm.NotFitted):
        panel.MixedModel(spark.createDataFrame([(i, 1, 2.0, float(i)) for i in range(9)], "subject_id long, wave int, fu_year double, metric double"))


def test_additive_model_equals_a_dense_solution(spark, small):
    names = glm.GAUSSIAN_PREDICTORS
    rows = panel.finite(tables.read_raw(spark, small, "study_subjects"), ["iq", *names]).select("iq", *names).toPandas().astype(float)
    got = study.additive_model(spark, small).collect()
    y, n = rows["iq"].to_numpy(), len(rows)
    blocks, rough, knots = [np.ones((n, 1))], [], {}
    for p in names:
        x = rows[p].to_numpy()
        knots[p] = np.array([r.x for r in got if r.term == p])
        k = (knots[p] - x.min()) / (x.max() - x.min())
        # truncated powers that are straight beyond the ends, and their roughness by fine steps
        cube = lambda z: np.maximum(z, 0) ** 3
        piece = lambda z, j: (cube(z - k[j]) - cube(z - k[-1])) / (k[-1] - k[j])
        basis = lambda z: np.column_stack([z, *[piece(z, j) - piece(z, len(k) - 2) for j in range(len(k) - 2)]])
        z = (x - x.min()) / (x.max() - x.min())
        mean = basis(z).mean(0)
        blocks.append(basis(z) - mean)
        grid = (np.arange(40_000) + 0.5) / 40_000
        bend = np.gradient(np.gradient(basis(grid), grid, axis=0), grid, axis=0)
        rough.append(bend.T @ bend / len(grid))
        knots[p] = (knots[p], basis(k) - mean)
    x = np.column_stack(blocks)
    ends = np.cumsum([b.shape[1] for b in blocks])

    def fit(penalties):
        s = np.zeros((x.shape[1], x.shape[1]))
        for a, b, r, q in zip(ends, ends[1:], rough, penalties):
            s[a:b, a:b] = q * r
        solve = np.linalg.solve(x.T @ x / n + s, np.column_stack([x.T @ x / n, x.T @ y / n]))
        beta = solve[:, -1]
        return ((y - x @ beta) ** 2).mean() / (1 - np.trace(solve[:, :-1]) / n) ** 2, beta

    chosen = [next(r.penalty for r in got if r.term == p) for p in names]
    score, beta = fit(chosen)
    assert score <= min(fit(q)[0] for q in product(panel.PENALTIES[::3], repeat=3)) * (1 + 1e-6)
    for a, b, p in zip(ends, ends[1:], names):
        assert [r.fitted for r in got if r.term == p] == pytest.approx(beta[0] + knots[p][1] @ beta[a:b], rel=1e-3)
