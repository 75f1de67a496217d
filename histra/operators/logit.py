"""Many logistic models of one response in one pass a step.

All models share the rows and a list of terms. Their coefficients are the
columns of one matrix, with zeros for terms that a model lacks. So a batch of
rows gives the likelihood, slope and information of every model with three
matrix products, and a search over a thousand models in several scopes takes
as many passes as one fit. Terms may be products of columns.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histra.operators.glm import POOLED, LogitFit, NotFitted, _finish, complete_cases
from histra.sources.tables import shared_work_root

#: Rows multiplied at once; bounds the memory of a task, with a thousand models about 30 MB.
ROWS = 1000


def with_interactions(names: list[str]) -> dict[str, Column]:
    """The columns ``names`` and, after them, the products a:b of every pair."""
    terms = {a: F.col(a).cast("double") for a in names}
    return terms | {f"{a}:{b}": terms[a] * terms[b] for a, b in itertools.combinations(names, 2)}


@dataclass
class Design:
    """Rows with a scope, response and standardised terms, written once."""

    rows: DataFrame
    terms: list[str]
    mean: dict[str, float]
    scale: dict[str, float]
    sizes: dict[str, int]

    def sums(self, coefficients: dict[str, np.ndarray]) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each scope and each of its rows of coefficients (intercept
        first): log-likelihood, score and information."""
        k = len(self.terms) + 1
        upper = np.triu_indices(k)
        scopes = list(coefficients)

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = [np.zeros((1 + k + len(upper[0]), len(coefficients[s]))) for s in scopes]
            for b in batches:
                for i, scope in enumerate(scopes):
                    own = b if scope == POOLED else b[b["scope"] == scope]
                    for at in range(0, len(own), ROWS):
                        part = own.iloc[at : at + ROWS]
                        y = part["y"].to_numpy()[:, None]
                        x = np.column_stack([np.ones(len(part)), part[[f"z{j}" for j in range(k - 1)]].to_numpy()])
                        eta = x @ coefficients[scope].T
                        mu = 0.5 * (1 + np.tanh(0.5 * eta))  # can't overflow
                        total[i][0] += (y * eta - np.logaddexp(0, eta)).sum(0)
                        total[i][1 : 1 + k] += x.T @ (y - mu)
                        total[i][1 + k :] += (x[:, upper[0]] * x[:, upper[1]]).T @ (mu * (1 - mu))
            values = np.concatenate([t.ravel() for t in total])
            yield pd.DataFrame({"i": np.arange(len(values)), "v": values})

        summed = self.rows.mapInPandas(add, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
        values, out, at = summed.sort_values("i")["v"].to_numpy(), {}, 0
        for scope in scopes:
            m = len(coefficients[scope])
            got = values[at : at + m * (1 + k + len(upper[0]))].reshape(-1, m)
            at += got.size
            information = np.zeros((m, k, k))
            information[:, upper[0], upper[1]] = information[:, upper[1], upper[0]] = got[1 + k :].T
            out[scope] = got[0], got[1 : 1 + k].T, information
        return out


def design(df: DataFrame, response: str, terms: dict[str, Column], needed: list[str], scope: str | None = None) -> Design:
    """Rows of ``df`` with all ``needed`` columns, ready for fits in the scope
    'pooled' and, with ``scope``, in each of that column's values."""
    shared_work_root(df.sparkSession)
    data = complete_cases(df, [response, *needed])
    of = F.lit(None).cast("string") if scope is None else F.col(scope).cast("string")
    rows = data.select(of.alias("scope"), F.col(response).cast("double").alias("y"), *[c.alias(f"t{j}") for j, c in enumerate(terms.values())])
    stats = rows.agg(*[f(f"t{j}") for f in (F.avg, F.stddev_pop) for j in range(len(terms))]).first()
    mean = {t: float(m or 0) for t, m in zip(terms, stats)}
    scale = {t: float(s or 0) or 1.0 for t, s in zip(terms, stats[len(terms) :])}
    z = [((F.col(f"t{j}") - mean[t]) / scale[t]).alias(f"z{j}") for j, t in enumerate(terms)]
    written = rows.select("scope", "y", *z).checkpoint()
    sizes = {r["scope"]: r["count"] for r in written.groupBy("scope").count().collect()}
    total = sum(sizes.values())
    return Design(written, list(terms), mean, scale, {POOLED: total} | {s: n for s, n in sizes.items() if s is not None})


def fits(data: Design, models: list[tuple[str, ...]], rounds: int = 40) -> dict[tuple[str, tuple[str, ...]], LogitFit]:
    """Fit ``models`` (tuples of terms) in every scope of ``data``.

    A model without a unique finite estimate stays unconverged: too few rows,
    terms that follow from others, or a term that separates the outcomes.
    """
    out = {(s, m): LogitFit(s, m, n) for s, n in data.sizes.items() for m in models}
    column = {t: j + 1 for j, t in enumerate(data.terms)}
    k = len(data.terms) + 1
    used = np.zeros((len(models), k), bool)
    used[:, 0] = True
    for i, m in enumerate(models):
        used[i, [column[t] for t in m]] = True
    # per scope: models still being fitted, their estimates, last steps and likelihoods
    open_ = {s: np.flatnonzero(used.sum(1) + 1 < n) for s, n in data.sizes.items()}
    beta = {s: np.zeros((len(models), k)) for s in data.sizes}
    step = {s: np.zeros((len(models), k)) for s in data.sizes}
    best = {s: np.full(len(models), -np.inf) for s in data.sizes}
    for _ in range(rounds):
        open_ = {s: i for s, i in open_.items() if len(i)}
        if not open_:
            break
        sums = data.sums({s: beta[s][i] for s, i in open_.items()})
        for s, i in list(open_.items()):
            value, score, information = sums[s]
            mask = used[i]
            worse = value < best[s][i] - 1e-9 * np.abs(value)
            step[s][i[worse]] /= 2  # back halfway to the last point
            beta[s][i[worse]] -= step[s][i[worse]]
            information = np.where(mask[:, :, None] & mask[:, None, :], information, np.eye(k))
            size = np.sqrt(np.einsum("mii->mi", information))
            sound = np.isfinite(information).all((1, 2)) & (size > 0).all(1)
            scaled = np.where(sound[:, None, None], information / np.maximum(size[:, :, None] * size[:, None, :], 1e-300), np.eye(k))
            sound &= np.linalg.eigvalsh(scaled)[:, 0] > 1e-10
            go = ~worse & sound
            new = np.linalg.solve(information[go], np.where(mask, score, 0)[go][:, :, None])[:, :, 0]
            moved = np.abs(new).max(1, initial=0) / np.maximum(1, np.abs(beta[s][i[go]]).max(1, initial=0))
            done = np.zeros(len(i), bool)
            done[np.flatnonzero(go)[moved < 1e-7]] = True
            for j in np.flatnonzero(done):
                own = np.flatnonzero(mask[j])
                _finish(out[s, models[i[j]]], beta[s][i[j]][own], information[j][np.ix_(own, own)], float(-2 * value[j]), models[i[j]], data.mean, data.scale)
            best[s][i[go]] = value[go]
            step[s][i[go]] = new
            beta[s][i[go]] += new
            open_[s] = i[(worse | sound) & ~done]
    return out


#: Half the 95 percent point of chi-squared with one degree of freedom.
DROP_95 = 1.920729


def profile_intervals(data: Design, fit: LogitFit, drop: float = DROP_95, rounds: int = 60) -> list[tuple[str, float, float, float]]:
    """(term, estimate, low, high) of the model with all terms of ``data``.

    At a bound the likelihood is ``drop`` below its maximum and flat in every
    direction that leaves the coefficient alone. All bounds are searched side
    by side, one pass a step, each step solving both conditions for the
    quadratic that fits the likelihood at its point.
    """
    k = fit.k
    raw = np.eye(k)  # raw coefficients from standardised ones
    for j, t in enumerate(data.terms, 1):
        raw[j, j], raw[0, j] = 1 / data.scale[t], -data.mean[t] / data.scale[t]
    centre = np.linalg.solve(raw, fit.estimate)
    top, _, ((information),) = (x[0:1] for x in data.sums({POOLED: centre[None, :]})[POOLED])
    along = np.repeat(raw, 2, axis=0)
    side = np.tile([-1.0, 1.0], k)
    push = np.linalg.solve(information, along.T).T
    at = centre + side[:, None] * push * np.sqrt(2 * drop / np.einsum("ij,ij->i", push, along))[:, None]
    last = np.full(2 * k, np.inf)
    for _ in range(rounds):
        value, score, info = data.sums({POOLED: at})[POOLED]
        a = np.linalg.solve(info, score[:, :, None])[:, :, 0]
        b = np.linalg.solve(info, along[:, :, None])[:, :, 0]
        # the likelihood at the best point of the quadratic, minus the wanted one
        excess = value + 0.5 * np.einsum("ij,ij->i", score, a) - (top - drop)
        move = a + side[:, None] * b * np.sqrt(np.maximum(2 * excess, 0) / np.einsum("ij,ij->i", b, along))[:, None]
        size = np.abs(move).max(1)
        move *= np.minimum(1, 2 / np.maximum(size, 1e-300))[:, None]  # no step leaves the region where the quadratic says anything
        at, last = at + move, size
        if last.max() < 1e-9:
            found = np.einsum("ij,ij->i", along, at).reshape(-1, 2)
            return [(t, float(e), float(lo), float(hi)) for t, e, (lo, hi) in zip(fit.terms, fit.estimate, found)]
    raise NotFitted(f"no interval bound after {rounds} steps; the likelihood is nearly flat")
