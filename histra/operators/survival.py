"""Time to a further sentence: survival curves, states, and regressions.

People are summed by day first. What runs over days in order then holds one
row for each calendar day and group, however many people there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histra.functions.distributions import normal_two_sided
from histra.operators.glm import INTERCEPT, NotFitted
from histra.operators.persons import last_sentence_day, sentence_days
from histra.operators.history import after_flag
from histra.sources.tables import shared_work_root

GROUPS = ["first_drug", "first_after_1996"]
STATES = ["first", "drug", "other"]


def survival_curves(persons: DataFrame) -> DataFrame:
    """Product-limit curves per group of ``GROUPS``: one row per day on which
    someone returned. People who leave on that day are still at risk."""
    of_group = Window.partitionBy(*GROUPS)
    by_day = (
        persons.where("follow_days IS NOT NULL")
        .groupBy(*GROUPS, F.col("follow_days").alias("day"))
        .agg(F.count(F.lit(1)).alias("leave"), F.count_if("returned").alias("n_returned"))
        .withColumn("n_at_risk", F.sum("leave").over(of_group.orderBy(F.desc("day"))))
        .where("n_returned > 0")
    )
    stay = 1 - F.col("n_returned") / F.col("n_at_risk")
    return by_day.select(*GROUPS, "day", "n_at_risk", "n_returned", F.product(stay).over(of_group.orderBy("day")).alias("survival"))


def state_probabilities(keyed: DataFrame) -> DataFrame:
    """Chance of each of ``STATES`` by days since the first sentence, per group:
    daily transition shares, multiplied in order of days."""
    person = Window.partitionBy("person_id").orderBy("day")
    kind = F.when(F.col("drug"), "drug").otherwise("other")
    moves = sentence_days(keyed).withColumns(
        {
            "start": F.first("day").over(person),
            "first_drug": F.first("drug").over(person),
            "place": F.row_number().over(person),
            "last": F.lead("day").over(person).isNull(),
        }
    )
    moves = moves.withColumn("to", F.when(F.col("place") == 1, "first").otherwise(kind)).withColumn("from", F.lag("to").over(person))
    end = F.lit(last_sentence_day(keyed)).cast("date")
    since = lambda day: F.datediff(day, "start").alias("day")
    nobody = F.lit(None).cast("string")
    events = F.array(
        F.struct(since(F.col("day")), F.col("from"), F.col("to")),  # from null: enters the study
        F.struct(since(end), F.when(F.col("last"), F.col("to")).alias("from"), nobody.alias("to")),  # to null: observed until that day
    )
    counts = (
        moves.select("first_drug", after_flag(F.col("start")).alias("first_after_1996"), F.inline(events))
        .where("from IS NOT NULL OR to IS NOT NULL")
        .groupBy(*GROUPS, "day", "from", "to")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def multiply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        code = {s: i for i, s in enumerate(STATES)}
        source, target = rows["from"].map(code), rows["to"].map(code)
        days = np.unique(rows["day"][source.notna() & target.notna()])
        present = np.zeros(3)
        present[0] = rows["n"][source.isna()].sum()
        moved, left = np.zeros((len(days), 3, 3)), np.zeros((len(days) + 1, 3))
        move = source.notna() & target.notna()
        at = np.searchsorted(days, rows["day"][move])
        np.add.at(moved, (at, source[move].astype(int), target[move].astype(int)), rows["n"][move])
        gone = source.notna() & target.isna()
        # whoever is observed until a day is missing from the next event day on
        np.add.at(left, (np.searchsorted(days, rows["day"][gone], "right"), source[gone].astype(int)), rows["n"][gone])
        chance, out = np.array([1.0, 0, 0]), np.zeros((len(days), 3))
        for i in range(len(days)):
            present = present - left[i]
            leave = moved[i].sum(1)
            share = moved[i] / np.maximum(present, 1)[:, None]
            chance = chance * (1 - leave / np.maximum(present, 1)) + chance @ share
            out[i] = chance
            present = present - leave + moved[i].sum(0)
        return pd.DataFrame(
            {"first_drug": key[0], "first_after_1996": key[1], "day": np.repeat(days, 3), "state": STATES * len(days), "probability": out.ravel()}
        )

    schema = "first_drug boolean, first_after_1996 boolean, day int, state string, probability double"
    return counts.groupBy(*GROUPS).applyInPandas(multiply, schema)  # at most a few rows for each calendar day


# ------------------------------------------------------------- regressions


def solve_unique(information: np.ndarray, score: np.ndarray) -> np.ndarray:
    """information^-1 score; raises where the terms do not tell a unique solution."""
    size = np.sqrt(np.diag(information))
    if not (np.isfinite(information).all() and (size > 0).all()) or np.linalg.eigvalsh(information / np.outer(size, size))[0] < 1e-10:
        raise NotFitted("no unique finite estimate: some term is constant, follows from others or separates the outcomes")
    return np.linalg.solve(information, score)


def maximise(evaluate: Callable, start: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Newton's method with halved steps. ``evaluate`` returns value, score
    and information; the result is the estimate and its covariance."""
    at, (value, score, information) = start, evaluate(start)
    for _ in range(rounds):
        step = solve_unique(information, score)
        while True:
            new = evaluate(at + step)
            if np.isfinite(new[0]) and new[0] >= value - 1e-9 * abs(value):
                break
            step = step / 2
            if np.abs(step).max() < 1e-12:
                raise NotFitted("the likelihood can't be raised any further, though its slope is not zero")
        at, (value, score, information) = at + step, new
        if np.abs(step).max() < 1e-8 * max(1.0, np.abs(at).max()):
            return at, np.linalg.inv(information)
    raise NotFitted(f"no finite estimate after {rounds} rounds: some term separates the outcomes")


def standardised(rows: DataFrame, terms: list[str]) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """(returned, follow_days, x0, x1, ..) written once, with means and scales of ``terms``."""
    shared_work_root(rows.sparkSession)
    stats = rows.agg(*[F.avg(f"`{t}`") for t in terms], *[F.stddev_pop(f"`{t}`") for t in terms]).first()
    mean, scale = (np.array([s or 0.0 for s in part]) for part in (stats[: len(terms)], stats[len(terms) :]))
    if not (scale > 0).all():
        raise NotFitted("no unique estimate: " + ", ".join(t for t, s in zip(terms, scale) if not s > 0) + " does not vary")
    x = [((F.col(f"`{t}`") - float(m)) / float(s)).alias(f"x{i}") for i, (t, m, s) in enumerate(zip(terms, mean, scale))]
    return rows.select(F.col("returned").cast("double"), F.col("follow_days").cast("double"), *x).checkpoint(), mean, scale


#: Returns on one day that are summed one by one; for more, the sum is an integral with corrections.
TIES = 1000


def tie_sums(all_risk: np.ndarray, own_risk: np.ndarray, d: np.ndarray) -> np.ndarray:
    """For each day, with D = all - own * f: the sums over f = 0, 1/d, ..,
    (d-1)/d of log D, 1/D, f/D, 1/D^2, f/D^2 and f^2/D^2."""

    def terms(f: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        u = 1 / (a - b * f)
        return np.stack([-np.log(u), u, f * u, u * u, f * u * u, f * f * u * u])

    out = np.zeros((6, len(d)))
    many = (d > TIES) & (own_risk < all_risk / 2)  # smooth: no pole near f = 1
    for i in np.flatnonzero(~many):
        for at in range(0, int(d[i]), 1 << 20):
            f = np.arange(at, min(at + (1 << 20), int(d[i]))) / d[i]
            out[:, i] += terms(f, all_risk[i], own_risk[i]).sum(1)
    a, b, n = all_risk[many], own_risk[many], d[many]
    nodes, weights = np.polynomial.legendre.leggauss(24)
    whole = sum(w / 2 * terms(np.full(len(a), (x + 1) / 2), a, b) for x, w in zip(nodes, weights)) if len(a) else np.zeros((6, 0))
    slope = lambda f: (terms(f + 1e-4, a, b) - terms(f - 1e-4, a, b)) / 2e-4
    one, zero = np.ones(len(a)), np.zeros(len(a))
    out[:, many] = n * whole - (terms(one, a, b) - terms(zero, a, b)) / 2 + (slope(one) - slope(zero)) / (12 * n)
    return out


def hazard_model(rows: DataFrame, terms: list[str]) -> tuple[list[tuple], int, int]:
    """Proportional hazards fit with Efron's ties: rows of (term, estimate,
    hazard ratio, error, z, p), people and events.

    Each Newton step is one pass that sums people by day; risk sets are then
    running sums over days, at most one row for each day of the calendar."""
    data, _, scale = standardised(rows, terms)
    k = len(terms)
    upper = np.triu_indices(k)
    names = [f"{s}{i}" for s in "ae" for i in range(1 + k + len(upper[0]))]
    sizes = data.agg(F.count(F.lit(1)), F.sum("returned")).first()
    if not sizes[1]:
        raise NotFitted("no unique estimate: nobody returned")

    def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def by_day(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                x = b[[f"x{i}" for i in range(k)]].to_numpy()
                r = np.exp(x @ beta)
                sums = np.column_stack([r, x * r[:, None], x[:, upper[0]] * x[:, upper[1]] * r[:, None]])
                hit = b["returned"].to_numpy()
                own = pd.DataFrame(np.column_stack([sums, sums * hit[:, None]]), columns=names)
                own = own.assign(d=hit, s=x @ beta * hit, **{f"g{i}": x[:, i] * hit for i in range(k)})
                yield own.groupby(b["follow_days"].to_numpy()).sum().rename_axis("day").reset_index()

        columns = [*names, "d", "s", *[f"g{i}" for i in range(k)]]
        days = data.mapInPandas(by_day, ", ".join(f"{c} double" for c in ["day", *columns]))
        t = days.groupBy("day").agg(*[F.sum(c).alias(c) for c in columns]).toPandas().sort_values("day", ascending=False)
        every, own = np.cumsum(t[names[: len(names) // 2]].to_numpy(), 0), t[names[len(names) // 2 :]].to_numpy()
        hit = t["d"].to_numpy() > 0
        every, own, d = every[hit], own[hit], t["d"].to_numpy()[hit]
        log, u0, u1, v0, v1, v2 = tie_sums(every[:, 0], own[:, 0], d)
        a, b = every[:, 1 : k + 1], own[:, 1 : k + 1]
        score = t[[f"g{i}" for i in range(k)]].to_numpy().sum(0) - u0 @ a - u1 @ -b
        information = np.zeros((k, k))
        information[upper] = u0 @ every[:, k + 1 :] - u1 @ own[:, k + 1 :]
        information = np.triu(information) + np.triu(information, 1).T
        cross = (a * v1[:, None]).T @ b
        information -= (a * v0[:, None]).T @ a - cross - cross.T + (b * v2[:, None]).T @ b
        return t["s"].sum() - log.sum(), score, information

    estimate, cov = maximise(evaluate, np.zeros(k))
    estimate, error = estimate / scale, np.sqrt(np.diag(cov)) / scale
    table = [(t, float(e), float(np.exp(e)), float(s), float(e / s), float(normal_two_sided(e / s))) for t, e, s in zip(terms, estimate, error)]
    return table, int(sizes[0]), int(sizes[1])


def weibull_model(rows: DataFrame, terms: list[str]) -> tuple[list[tuple], int]:
    """Weibull fit of the time to return, for people still without one as
    well: rows of (term, estimate, error, z, p), and people. One pass a step."""
    data, mean, scale = standardised(rows, terms)
    k = len(terms) + 2  # log shape, intercept, terms
    upper = np.triu_indices(k)
    n, events, time = data.agg(F.count(F.lit(1)), F.sum("returned"), F.sum("follow_days")).first()
    if not events:
        raise NotFitted("no unique estimate: nobody returned")

    def evaluate(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + k + len(upper[0]))
            for b in batches:
                b = b[b["follow_days"] > 0]  # on day 0 the chance of no return is 1
                hit, log_time = b["returned"].to_numpy(), np.log(b["follow_days"].to_numpy())
                x = np.column_stack([np.ones(len(b)), b[[f"x{i}" for i in range(k - 2)]].to_numpy()])
                shape = np.exp(theta[0])
                z = shape * (log_time - x @ theta[1:])
                risk = np.exp(z)
                slope = np.column_stack([z, -shape * x])  # of z
                value = (hit * (theta[0] - log_time + z) - risk).sum()
                score = (hit - risk) @ slope
                score[0] += hit.sum()
                information = (slope * risk[:, None]).T @ slope
                bend = (hit - risk) @ slope  # z bends along the log shape as fast as it slopes
                information[0] -= bend
                information[1:, 0] -= bend[1:]
                total += np.concatenate([[value], score, information[upper]])
            yield pd.DataFrame({"i": np.arange(len(total)), "v": total})

        got = data.mapInPandas(sums, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")["v"].to_numpy()
        information = np.zeros((k, k))
        information[upper] = got[1 + k :]
        return got[0], got[1 : 1 + k], information + np.triu(information, 1).T

    # a constant rate first
    theta, cov = maximise(evaluate, np.array([0.0, np.log(max(time, 1) / events), *[0.0] * len(terms)]))
    back = np.eye(k)
    back[2:, 2:] = np.diag(1 / scale)
    back[1, 2:] = -mean / scale
    estimate, error = back @ theta, np.sqrt(np.diag(back @ cov @ back.T))
    names = ["log_shape", INTERCEPT, *terms]
    return [(t, float(e), float(s), float(e / s), float(normal_two_sided(e / s))) for t, e, s in zip(names, estimate, error)], int(n)
