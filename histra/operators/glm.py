"""Generalized linear models fitted with distributed sufficient statistics.

Gaussian models need only centred cross-product sums: two aggregation
passes give every coefficient, standard error, nested-model sum of squares
and the hat-matrix diagonal (as a column expression). Logistic models are
fitted by iteratively reweighted least squares in which each iteration is
ONE pass over the data: every partition computes, with numpy over Arrow
batches, the weighted cross products of every candidate model in every
scope (pooled and per study), and one small aggregation adds the
partitions' sums. A best-subset search over 16 models in 6 scopes costs as
many passes as a single fit. Only p x p matrices reach the Spark driver.

Predictors are centred and scaled with pooled moments before fitting for
numerical stability; estimates and covariances are mapped back exactly.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histra.functions.distributions import f_upper, normal_two_sided, t_two_sided
from histra.sources.tables import shared_work_root

INTERCEPT = "(Intercept)"
SUBJECT_MEASURES = ["iq", "ses", "parent_edu", "house_cost"]
GAUSSIAN_RESPONSE = "iq"
GAUSSIAN_PREDICTORS = ["ses", "parent_edu", "house_cost"]
BINOMIAL_RESPONSE = "outcome"
Z_95 = 1.959964
# Scope name of fits over all rows.
POOLED = "pooled"


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with every listed column present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


# --------------------------------------------------------------------------
# Gaussian (least squares)
# --------------------------------------------------------------------------


@dataclass
class Moments:
    """Count, means and centred cross-product sums of some variables."""

    n: int
    names: list[str]
    means: np.ndarray
    cross: np.ndarray

    def idx(self, cols: list[str]) -> list[int]:
        return [self.names.index(c) for c in cols]


def centred_moments(df: DataFrame, names: list[str]) -> Moments:
    """Two aggregation passes: means, then centred cross products."""
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in names]).first()
    n = int(first["n"])
    means = np.array([float(first[c]) if first[c] is not None else 0.0 for c in names])
    dev = {c: F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(names, means)}
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    second = df.agg(*[F.sum(dev[names[i]] * dev[names[j]]).alias(f"s{i}_{j}") for i, j in pairs]).first()
    cross = np.zeros((len(names), len(names)))
    for i, j in pairs:
        v = second[f"s{i}_{j}"]
        cross[i, j] = cross[j, i] = float(v) if v is not None else 0.0
    return Moments(n, list(names), means, cross)


@dataclass
class OlsFit:
    response: str
    predictors: list[str]
    n: int
    estimate: np.ndarray  # intercept first
    cov: np.ndarray
    rss: float
    sst: float
    x_means: np.ndarray
    sxx_inv: np.ndarray

    @property
    def k(self) -> int:
        return len(self.predictors) + 1

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.predictors]

    @property
    def mse(self) -> float:
        return self.rss / (self.n - self.k)


def ols_rss(m: Moments, response: str, predictors: list[str]) -> float:
    """Residual sum of squares of a least-squares model with intercept."""
    yi = m.idx([response])[0]
    syy = m.cross[yi, yi]
    if not predictors:
        return float(syy)
    xi = m.idx(predictors)
    sxx = m.cross[np.ix_(xi, xi)]
    sxy = m.cross[xi, yi]
    b = np.linalg.solve(sxx, sxy)
    return float(syy - b @ sxy)


def ols(m: Moments, response: str, predictors: list[str]) -> OlsFit:
    """Least-squares fit with intercept from centred moments."""
    yi = m.idx([response])[0]
    xi = m.idx(predictors)
    sxx = m.cross[np.ix_(xi, xi)]
    sxy = m.cross[xi, yi]
    sxx_inv = np.linalg.inv(sxx)
    slopes = sxx_inv @ sxy
    mx = m.means[xi]
    b0 = m.means[yi] - slopes @ mx
    rss = float(m.cross[yi, yi] - slopes @ sxy)
    k = len(predictors) + 1
    mse = rss / (m.n - k)
    cov = np.zeros((k, k))
    cov[1:, 1:] = mse * sxx_inv
    cov[0, 1:] = cov[1:, 0] = -mse * (sxx_inv @ mx)
    cov[0, 0] = mse * (1.0 / m.n + mx @ sxx_inv @ mx)
    return OlsFit(
        response, list(predictors), m.n, np.concatenate([[b0], slopes]), cov, rss,
        float(m.cross[yi, yi]), mx, sxx_inv,
    )


def gaussian_data(subjects: DataFrame) -> DataFrame:
    return complete_cases(subjects, [GAUSSIAN_RESPONSE, *GAUSSIAN_PREDICTORS])


def fit_gaussian(subjects: DataFrame) -> tuple[OlsFit, Moments]:
    data = gaussian_data(subjects)
    m = centred_moments(data, [GAUSSIAN_RESPONSE, *GAUSSIAN_PREDICTORS])
    return ols(m, GAUSSIAN_RESPONSE, GAUSSIAN_PREDICTORS), m


def gaussian_table(fit: OlsFit) -> list[tuple]:
    df_res = fit.n - fit.k
    rows = []
    for name, est, var in zip(fit.terms, fit.estimate, np.diag(fit.cov)):
        se = math.sqrt(var)
        t = est / se
        rows.append((name, float(est), float(se), float(t), float(t_two_sided(t, df_res))))
    return rows


def gaussian_info(fit: OlsFit) -> tuple:
    n, k = fit.n, fit.k
    big_k = k + 1
    log_lik = -0.5 * n * (math.log(2 * math.pi * fit.rss / n) + 1.0)
    aic = -2 * log_lik + 2 * big_k
    return (
        "gaussian", n, log_lik, fit.rss, fit.sst, aic, -2 * log_lik + big_k * math.log(n),
        aic + 2 * big_k * (big_k + 1) / (n - big_k - 1), n - 1, n - k,
    )


def deviance_split(fit: OlsFit) -> tuple:
    sse, sst = fit.rss, fit.sst
    ssr = sst - sse
    df_e, df_t, df_r = fit.n - fit.k, fit.n - 1, fit.k - 1
    vals = (sse, sst, ssr, df_e, df_t, df_r, sse / df_e, sst / df_t, ssr / df_r, ssr / sst)
    return tuple(int(v) if isinstance(v, int) else float(v) for v in vals)


def anova(fit: OlsFit, m: Moments) -> list[tuple]:
    """Sequential and partial sums of squares per term, F test of the partial."""
    rows = []
    terms = fit.predictors
    mse = fit.mse
    for i, term in enumerate(terms):
        seq = ols_rss(m, fit.response, terms[:i]) - ols_rss(m, fit.response, terms[: i + 1])
        partial = ols_rss(m, fit.response, [t for t in terms if t != term]) - fit.rss
        f = partial / mse
        rows.append((term, 1, float(seq), float(partial), float(f), float(f_upper(f, 1, fit.n - fit.k))))
    return rows


def vcov_ci(fit: OlsFit) -> list[tuple]:
    rows = []
    for a, ta in enumerate(fit.terms):
        for b, tb in enumerate(fit.terms):
            lo = hi = None
            if a == b:
                se = math.sqrt(fit.cov[a, a])
                lo, hi = float(fit.estimate[a] - Z_95 * se), float(fit.estimate[a] + Z_95 * se)
            rows.append((ta, tb, float(fit.cov[a, b]), lo, hi))
    return rows


def linear_predictor(terms: list[str], estimate: np.ndarray) -> Column:
    """Intercept plus coefficient times value, with literal coefficients."""
    expr = F.lit(float(estimate[0]))
    for name, b in zip(terms[1:], estimate[1:]):
        expr = expr + F.lit(float(b)) * F.col(name).cast("double")
    return expr


def residuals(subjects: DataFrame, fit: OlsFit) -> DataFrame:
    """Fitted values, residuals, leverage and Cook's distance per row used.

    Leverage is 1/n + (x - mean)' Sxx^-1 (x - mean), a column expression
    with the p x p inverse as literals; nothing is collected.
    """
    data = gaussian_data(subjects)
    fitted = linear_predictor(fit.terms, fit.estimate)
    dev = [F.col(c).cast("double") - F.lit(float(mu)) for c, mu in zip(fit.predictors, fit.x_means)]
    lev = F.lit(1.0 / fit.n)
    for i in range(len(dev)):
        for j in range(len(dev)):
            lev = lev + F.lit(float(fit.sxx_inv[i, j])) * dev[i] * dev[j]
    out = data.select(
        "subject_id",
        fitted.alias("fitted"),
        (F.col(fit.response) - fitted).alias("residual"),
        lev.alias("leverage"),
    )
    cooks = (
        F.col("residual") ** 2 / (F.lit(fit.k * fit.mse)) * F.col("leverage") / (1 - F.col("leverage")) ** 2
    )
    return out.withColumn("cooks_distance", cooks)


# --------------------------------------------------------------------------
# Logistic (IRLS, many models and scopes per pass)
# --------------------------------------------------------------------------


@dataclass
class LogitFit:
    scope: str
    predictors: tuple[str, ...]
    n: int
    estimate: np.ndarray = field(default=None)  # intercept first, raw scale
    cov: np.ndarray = field(default=None)
    deviance: float = float("nan")
    converged: bool = False

    @property
    def k(self) -> int:
        return len(self.predictors) + 1

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.predictors]

    @property
    def formula(self) -> str:
        rhs = " + ".join(self.predictors) if self.predictors else "1"
        return f"{BINOMIAL_RESPONSE} ~ {rhs}"

    @property
    def log_lik(self) -> float:
        return -0.5 * self.deviance

    @property
    def aic(self) -> float:
        return self.deviance + 2 * self.k

    @property
    def bic(self) -> float:
        return self.deviance + self.k * math.log(self.n)

    @property
    def aicc(self) -> float:
        # undefined unless at least two residual degrees of freedom remain
        if self.n - self.k - 1 <= 0:
            return float("nan")
        return self.aic + 2 * self.k * (self.k + 1) / (self.n - self.k - 1)


def all_subsets(names: list[str]) -> list[tuple[str, ...]]:
    """Every subset, names kept in their given order."""
    return [c for r in range(len(names) + 1) for c in itertools.combinations(names, r)]


def logistic_fits(
    df: DataFrame,
    response: str,
    predictors: list[str],
    models: list[tuple[str, ...]],
    scope_col: str | None = None,
    pooled: bool = True,
    max_iter: int = 50,
    tol: float = 1e-12,
) -> dict[tuple[str, tuple[str, ...]], LogitFit]:
    """Fit every model in every scope by IRLS, one aggregation per iteration.

    Scopes are 'pooled' (all rows, when ``pooled``) and each value of
    ``scope_col``. Rows are complete cases on the response and all
    ``predictors``. A fit that hits a singular information matrix or whose
    deviance and coefficients don't both settle, as with separated data, is
    reported with ``converged=False``.
    """
    shared_work_root(df.sparkSession)
    data = complete_cases(df, [response, *predictors])
    stats = data.agg(
        *[F.avg(c).alias(f"m_{c}") for c in predictors],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in predictors],
    ).first()
    mean = {c: float(stats[f"m_{c}"] or 0.0) for c in predictors}
    scale = {c: float(stats[f"s_{c}"] or 1.0) or 1.0 for c in predictors}
    z = [((F.col(c).cast("double") - mean[c]) / scale[c]).alias(f"z{j + 1}") for j, c in enumerate(predictors)]
    scope = F.lit(POOLED) if scope_col is None else F.col(scope_col).cast("string")
    design = data.select(scope.alias("_scope"), F.col(response).cast("double").alias("_y"), *z).checkpoint(
        eager=True
    )
    sizes = {r["_scope"]: int(r["count"]) for r in design.groupBy("_scope").count().collect()}
    if scope_col is not None and pooled:
        sizes[POOLED] = sum(sizes.values())
    pos = {c: j + 1 for j, c in enumerate(predictors)}
    cols = {m: [0] + [pos[c] for c in m] for m in models}

    fits: dict = {}
    beta: dict = {}
    prev_dev: dict = {}
    active = set()
    for s, n in sizes.items():
        for m in models:
            fits[(s, m)] = LogitFit(s, m, n)
            if n > len(m) + 1:
                beta[(s, m)] = np.zeros(len(m) + 1)
                active.add((s, m))
    n_pred = len(predictors)
    for _ in range(max_iter):
        if not active:
            break
        state = {key: beta[key] for key in active}
        partial = _irls_partial_sums(state, cols, n_pred)
        sums = (
            design.mapInPandas(partial, "_scope string, _model int, _i int, _v double")
            .groupBy("_scope", "_model", "_i")
            .agg(F.sum("_v").alias("_v"))
            .collect()
        )
        got: dict = {}
        for r in sums:
            got.setdefault((r["_scope"], r["_model"]), {})[r["_i"]] = r["_v"]
        for s, m in list(active):
            k = len(m) + 1
            vals = got.get((s, models.index(m)), {})
            h = np.zeros((k, k))
            g = np.zeros(k)
            pos_i = 0
            for a in range(k):
                for b in range(a, k):
                    h[a, b] = h[b, a] = vals.get(pos_i, 0.0)
                    pos_i += 1
            for a in range(k):
                g[a] = vals.get(pos_i, 0.0)
                pos_i += 1
            dev = float(vals.get(pos_i, 0.0))
            old = prev_dev.get((s, m))
            try:
                stepped = np.linalg.solve(h, g)
            except np.linalg.LinAlgError:
                stepped = np.full(k, np.nan)
            if not np.isfinite(stepped).all():
                active.discard((s, m))
                continue
            # separated data settle in deviance while the coefficients still grow
            move = np.abs(stepped - beta[(s, m)]).max() / max(1.0, np.abs(stepped).max())
            if old is not None and abs(dev - old) / (abs(dev) + 0.1) < tol and move < 1e-6:
                _finish(fits[(s, m)], beta[(s, m)], h, dev, m, mean, scale)
                active.discard((s, m))
                continue
            beta[(s, m)] = stepped
            prev_dev[(s, m)] = dev
    return fits


def _irls_partial_sums(state: dict, cols: dict, n_pred: int):
    """Per-partition IRLS sums for every (scope, model) still being fitted.

    For each model the partition adds X'WX (upper triangle), X'(W eta + y -
    mu) and the deviance, vectorised with numpy over Arrow batches, and
    emits one row per sum; Spark then adds the partitions' rows together.
    """
    models = list(cols)
    jobs = [(s, models.index(m), np.asarray(cols[m]), b) for (s, m), b in state.items()]

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            y_all = pdf["_y"].to_numpy(dtype=float)
            x_all = np.column_stack(
                [np.ones(len(pdf))] + [pdf[f"z{j + 1}"].to_numpy(dtype=float) for j in range(n_pred)]
            )
            scopes = pdf["_scope"].to_numpy()
            for s, mi, idx, b in jobs:
                if s == POOLED:
                    x, y = x_all[:, idx], y_all
                else:
                    sel = scopes == s
                    if not sel.any():
                        continue
                    x, y = x_all[sel][:, idx], y_all[sel]
                eta = x @ b
                mu = 0.5 * (1.0 + np.tanh(0.5 * eta))  # can't overflow
                w = mu * (1.0 - mu)
                xtwx = x.T @ (x * w[:, None])
                iu = np.triu_indices(len(idx))
                g = x.T @ (w * eta + y - mu)
                dev = 2.0 * (np.logaddexp(0.0, eta) - y * eta).sum()
                vec = np.concatenate([xtwx[iu], g, [dev]])
                key = (s, mi)
                acc[key] = acc[key] + vec if key in acc else vec
        out_s, out_m, out_i, out_v = [], [], [], []
        for (s, mi), vec in acc.items():
            out_s += [s] * len(vec)
            out_m += [mi] * len(vec)
            out_i += list(range(len(vec)))
            out_v += list(vec)
        if out_v:
            yield pd.DataFrame(
                {"_scope": out_s, "_model": np.array(out_m, dtype="int32"),
                 "_i": np.array(out_i, dtype="int32"), "_v": out_v}
            )

    return run


def _finish(fit: LogitFit, b_std: np.ndarray, info: np.ndarray, dev: float, m, mean, scale) -> None:
    try:
        cov_std = np.linalg.inv(info)
    except np.linalg.LinAlgError:
        return
    k = len(m) + 1
    t = np.eye(k)
    for j, c in enumerate(m, start=1):
        t[j, j] = 1.0 / scale[c]
        t[0, j] = -mean[c] / scale[c]
    fit.estimate = t @ b_std
    fit.cov = t @ cov_std @ t.T
    fit.deviance = dev
    fit.converged = bool(np.all(np.isfinite(fit.estimate)) and np.all(np.diag(fit.cov) > 0))


class NotFitted(ArithmeticError):
    """A fit that a report depends on has no finite solution."""


def settled(fit: LogitFit) -> LogitFit:
    """``fit`` itself, or a clear error where it did not converge."""
    if not fit.converged:
        raise NotFitted(f"the logistic model {fit.formula} did not converge on {fit.n} rows; some term may separate the outcomes")
    return fit


def logistic_table(fit: LogitFit) -> list[tuple]:
    rows = []
    for name, est, var in zip(fit.terms, fit.estimate, np.diag(fit.cov)):
        se = math.sqrt(var)
        zv = est / se
        rows.append((name, float(est), float(se), float(zv), float(normal_two_sided(zv))))
    return rows


def null_deviance_binomial(y_mean: float, n: int) -> float:
    if y_mean <= 0 or y_mean >= 1:
        return 0.0
    return -2.0 * n * (y_mean * math.log(y_mean) + (1 - y_mean) * math.log(1 - y_mean))


def rank_models(fits: list[LogitFit], keep: int = 100) -> list[tuple[int, LogitFit]]:
    """Converged fits with a defined AICc ranked by it (ties by formula), best
    ``keep`` kept."""
    ok = [f for f in fits if f.converged and math.isfinite(f.aicc)]
    ok.sort(key=lambda f: (f.aicc, f.formula))
    return list(enumerate(ok[:keep], start=1))
