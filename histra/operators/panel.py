"""Mixed and additive models of panel measures from small summaries.

A mixed model needs six sums per subject, an additive model one matrix of
cross products. Both are found in one pass over the rows; what follows works on
the summaries, however many rows there were.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histra.operators.glm import INTERCEPT, NotFitted
from histra.operators.ranks import quantiles
from histra.sources.tables import shared_work_root


def finite(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows in which every one of ``columns`` is a number."""
    for c in columns:
        x = F.abs(F.col(c).cast("double"))
        df = df.where(x.isNotNull() & ~F.isnan(x) & (x < float("inf")))
    return df


# ------------------------------------------------------------- mixed model

SUMS = ["n", "x", "xx", "y", "xy", "yy"]


class MixedModel:
    """metric = (b0 + u0) + (b1 + u1) * fu_year + error, by restricted likelihood.

    The random part is described by a lower triangle L: (u0, u1) has covariance
    s^2 L L', with s^2 the variance of errors. For a given L all else follows
    from sums over subjects of 2 x 2 matrices, so one pass weighs many
    candidates; the search is Newton's with slopes from small differences.
    """

    def __init__(self, visits: DataFrame) -> None:
        shared_work_root(visits.sparkSession)
        rows = finite(visits, ["metric", "fu_year"]).dropDuplicates(["subject_id", "wave"])
        first = rows.agg(F.avg("metric"), F.sqrt(F.avg(F.col("fu_year") ** 2)), F.min("fu_year") < F.max("fu_year")).first()
        if not first[2]:
            raise NotFitted("no unique estimate: the follow-up year does not vary")
        self.centre, self.unit = float(first[0]), float(first[1])
        x, y = F.col("fu_year") / self.unit, F.col("metric") - self.centre
        sums = [F.count(F.lit(1)).cast("double"), F.sum(x), F.sum(x * x), F.sum(y), F.sum(x * y), F.sum(y * y)]
        self.subjects = rows.groupBy("subject_id").agg(*[s.alias(n) for s, n in zip(sums, SUMS)]).checkpoint()
        self.n_subjects, self.n_visits = (int(v or 0) for v in self.subjects.agg(F.count(F.lit(1)), F.sum("n")).first())
        self.triangle = self._search()
        _, self.fixed, cov, self.variance = self._solve(self._pass(self.triangle[None]))[0]
        self.errors = np.sqrt(self.variance * np.diag(cov))

    def _pass(self, candidates: np.ndarray) -> np.ndarray:
        """For each candidate (a, b, c) of L = [[a, 0], [b, c]]: the summed log
        determinant, and X'X, X'y and y'y weighted by the inverse covariance."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(candidates), 7))
            for batch in batches:
                s = batch[SUMS].to_numpy()
                for i, candidate in enumerate(candidates):
                    z, inner, shrink = shrinkage(s, candidate)
                    w = (z - z[:, :, :2] @ shrink @ z[:, :2]).sum(0)
                    total[i] += [np.log(np.linalg.det(inner)).sum(), w[0, 0], w[0, 1], w[1, 1], w[0, 2], w[1, 2], w[2, 2]]
            yield pd.DataFrame({"i": np.arange(total.size), "v": total.ravel()})

        got = self.subjects.mapInPandas(run, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
        return got.sort_values("i")["v"].to_numpy().reshape(-1, 7)

    def _solve(self, sums: np.ndarray) -> list[tuple[float, np.ndarray, np.ndarray, float]]:
        """Restricted deviance, fixed effects, their covariance over s^2, and s^2 of each candidate."""
        out, free = [], self.n_visits - 2
        for log_det, a, b, c, d, e, yy in sums:
            xx, xy = np.array([[a, b], [b, c]]), np.array([d, e])
            if free < 1 or np.linalg.cond(xx) > 1e12:
                raise NotFitted("no unique estimate: too few visits, or none at another follow-up year")
            beta = np.linalg.solve(xx, xy)
            variance = (yy - beta @ xy) / free
            if variance <= 1e-12 * max(yy, 1e-300) / self.n_visits:
                raise NotFitted("no unique estimate: the lines fit every visit")
            out.append((log_det + np.log(np.linalg.det(xx)) + free * (1 + np.log(2 * np.pi * variance)), beta, np.linalg.inv(xx), variance))
        return out

    def _deviance(self, candidates: list[np.ndarray]) -> np.ndarray:
        return np.array([d for d, *_ in self._solve(self._pass(np.array(candidates)))])

    def _search(self, rounds: int = 60, h: float = 1e-4) -> np.ndarray:
        at, axes = np.array([1.0, 0.0, 0.5]), np.eye(3) * h
        pairs = list(combinations(range(3), 2))
        for _ in range(rounds):
            moves = [np.zeros(3), *axes, *-axes, *(s * (axes[i] + axes[j]) for i, j in pairs for s in (1, -1))]
            d = self._deviance([at + m for m in moves])
            slope = (d[1:4] - d[4:7]) / (2 * h)
            bend = np.diag((d[1:4] - 2 * d[0] + d[4:7]) / h**2)
            for k, (i, j) in enumerate(pairs):
                bend[i, j] = bend[j, i] = (d[7 + 2 * k] + d[8 + 2 * k] - 2 * d[0]) / (2 * h**2) - (bend[i, i] + bend[j, j]) / 2
            size, axis = np.linalg.eigh(bend)
            if np.abs(size).min() < 1e-6 * np.abs(size).max():
                raise NotFitted("no unique estimate: the visits don't tell the variances apart")
            step = -axis @ (axis.T @ slope / np.abs(size))
            tries = [at + step * 2.0**-k for k in range(12)]
            found = self._deviance(tries)
            best = int(found.argmin())
            moved = np.abs(tries[best] - at).max()
            if found[best] >= d[0] - 1e-10 * abs(d[0]) or moved < 1e-8:
                at = tries[0] if found[0] <= d[0] + 1e-10 * abs(d[0]) else at
                break
            at = tries[best]
        else:
            raise NotFitted(f"no estimate after {rounds} rounds")
        # a variance or a free part of the slopes that only nears zero is zero
        edges = [at * keep for keep in ([1, 1, 0], [0, 0, 1], [1, 0, 0], [0, 0, 0])]
        d = self._deviance([at, *edges])
        flat = [e for e, value in zip(edges, d[1:]) if value <= d[0] + 1e-7]
        return flat[-1] if flat else at

    def table(self) -> list[tuple[str, float | None, float | None]]:
        """(term, estimate, error) in the units of the measures."""
        a, b, c = self.triangle
        s, slope = np.sqrt(self.variance), np.hypot(b, c)
        rows = [
            (INTERCEPT, self.fixed[0] + self.centre, self.errors[0]),
            ("fu_year", self.fixed[1] / self.unit, self.errors[1] / self.unit),
            ("sd_intercept", s * abs(a), None),
            ("sd_slope", s * slope / self.unit, None),
            ("correlation", np.sign(a) * b / slope if a and slope else None, None),
            ("sd_residual", s, None),
        ]
        return [(t, *(None if v is None else float(v) for v in values)) for t, *values in rows]

    def subject_lines(self) -> DataFrame:
        """(subject_id, intercept, slope): each subject's expected line, given their visits."""
        triangle, fixed, centre, unit = self.triangle, self.fixed, self.centre, self.unit

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                z, _, shrink = shrinkage(batch[SUMS].to_numpy(), triangle)
                own = fixed + (shrink @ (z[:, :2, 2] - z[:, :2, :2] @ fixed)[:, :, None])[:, :, 0]
                yield pd.DataFrame({"subject_id": batch["subject_id"], "intercept": own[:, 0] + centre, "slope": own[:, 1] / unit})

        return self.subjects.mapInPandas(run, "subject_id long, intercept double, slope double")


def shrinkage(sums: np.ndarray, candidate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per subject: cross products of (1, x, y), I + L'Z'ZL, and L (I + L'Z'ZL)^-1 L'."""
    n, x, xx, y, xy, yy = sums.T
    z = np.stack([np.stack([n, x, y], 1), np.stack([x, xx, xy], 1), np.stack([y, xy, yy], 1)], 1)
    a, b, c = candidate
    triangle = np.array([[a, 0], [b, c]])
    inner = np.eye(2) + triangle.T @ z[:, :2, :2] @ triangle
    return z, inner, triangle @ np.linalg.solve(inner, np.broadcast_to(triangle.T, inner.shape))


# ---------------------------------------------------------- additive model

#: Quantiles at which the curves have knots, and penalties to choose from.
KNOTS = [i / 9 for i in range(10)]
PENALTIES = [10.0**e for e in range(-8, 2)]


def second_derivatives(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a natural cubic spline given by its values at ``knots``: the matrix
    that turns them into second derivatives, and that of the roughness."""
    gap, k = np.diff(knots), len(knots)
    rise, band = np.zeros((k - 2, k)), np.zeros((k - 2, k - 2))
    for i in range(k - 2):
        rise[i, i : i + 3] = 1 / gap[i], -1 / gap[i] - 1 / gap[i + 1], 1 / gap[i + 1]
        band[i, i] = (gap[i] + gap[i + 1]) / 3
        if i:
            band[i, i - 1] = band[i - 1, i] = gap[i] / 6
    bend = np.zeros((k, k))
    bend[1:-1] = np.linalg.solve(band, rise)
    return bend, rise.T @ bend[1:-1]


def spline_basis(z: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Weights of the knots' values in the spline at each ``z``."""
    bend, _ = second_derivatives(knots)
    i = np.clip(np.searchsorted(knots, z, "right") - 1, 0, len(knots) - 2)
    gap, one = (knots[i + 1] - knots[i])[:, None], np.eye(len(knots))
    right = (z - knots[i])[:, None] / gap
    left = 1 - right
    return left * one[i] + right * one[i + 1] - left * right * gap**2 / 6 * ((1 + left) * bend[i] + (1 + right) * bend[i + 1])


def additive_model(subjects: DataFrame, response: str, predictors: list[str]) -> list[tuple[str, int, float, float, float]]:
    """(term, knot, x, fitted, penalty): smooth curves whose penalties together
    have the smallest cross-validation score."""
    rows = finite(subjects, [response, *predictors]).select(*[F.col(c).cast("double") for c in [response, *predictors]])
    places = {}
    for p in predictors:
        found = quantiles(rows.select(F.lit(0).alias("all"), p), "all", p, KNOTS, "half").first()
        places[p] = np.unique([found[f"q_{i}"] for i in range(len(KNOTS))]) if found else np.zeros(0)
        if len(places[p]) < 2:
            raise NotFitted(f"no unique solution: {p} does not vary")
    scaled = {p: (x - x[0]) / (x[-1] - x[0]) for p, x in places.items()}
    centre = float(rows.agg(F.avg(response)).first()[0])

    def cross(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for b in batches:
            curves = [spline_basis((b[p].to_numpy() - x[0]) / (x[-1] - x[0]), scaled[p]) for p, x in places.items()]
            every = np.column_stack([np.ones(len(b)), *curves, b[response].to_numpy() - centre])
            total = total + every.T @ every
        if np.ndim(total):
            yield pd.DataFrame({"i": np.arange(total.size), "v": total.ravel()})

    sums = rows.mapInPandas(cross, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")["v"].to_numpy()
    width = int(np.sqrt(len(sums)))
    sums = sums.reshape(width, width)
    n = sums[0, 0]
    sums = sums / n
    # each curve averages 0 over the rows: its values at the knots are free but for one condition
    free, rough, at = [np.ones((1, 1))], [], 1
    for p, k in scaled.items():
        free.append(np.linalg.svd(sums[:1, at : at + len(k)])[2][1:].T)
        at += len(k)
    whole = np.zeros((at, sum(f.shape[1] for f in free)))
    row = column = 0
    for i, f in enumerate(free):
        whole[row : row + len(f), column : column + f.shape[1]] = f
        if i:
            penalty = np.zeros((at, at))
            penalty[row : row + len(f), row : row + len(f)] = second_derivatives(scaled[predictors[i - 1]])[1]
            rough.append(penalty)
        row, column = row + len(f), column + f.shape[1]
    xx, xy, yy = whole.T @ sums[:-1, :-1] @ whole, whole.T @ sums[:-1, -1], sums[-1, -1]
    rough = np.array([whole.T @ r @ whole for r in rough])
    size = np.sqrt(np.diag(xx + rough.sum(0)))
    if np.linalg.eigvalsh((xx + rough.sum(0)) / np.outer(size, size))[0] < 1e-12:
        raise NotFitted("no unique solution: the predictors follow from each other")
    choices = np.array(list(product(PENALTIES, repeat=len(predictors))))
    system = xx + np.einsum("cp,pij->cij", choices, rough)
    solved = np.linalg.solve(system, np.concatenate([xx, xy[:, None]], 1))
    beta, edf = solved[:, :, -1], np.einsum("cii->c", solved[:, :, :-1])
    error = yy - 2 * beta @ xy + np.einsum("ci,ij,cj->c", beta, xx, beta)
    best = int((error / (1 - edf / n) ** 2).argmin())
    values = whole @ beta[best]
    out, at = [], 1
    for p, x, penalty in zip(predictors, places.values(), choices[best]):
        fitted = centre + values[0] + values[at : at + len(x)]
        out += [(p, i, float(k), float(v), float(penalty)) for i, (k, v) in enumerate(zip(x, fitted), 1)]
        at += len(x)
    return out
