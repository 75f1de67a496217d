"""Exact order statistics and densities against numpy over the same rows."""

from __future__ import annotations

import math

import numpy as np

from histra.operators import ranks, trend
from histra.sources import tables


def _type5(x, p):
    x = np.sort(x)
    n = len(x)
    h = min(max(n * p + 0.5, 1), n)
    lo = int(math.floor(h))
    hi = min(lo + 1, n)
    return x[lo - 1] + (h - lo) * (x[hi - 1] - x[lo - 1])


def test_box_stats_brute_force(spark, small):
    visits = tables.read_raw(spark, small, "visit_waves")
    pdf = visits.toPandas()
    got = {r["study_name"]: r for r in trend.box_stats(visits).collect()}
    for study, grp in pdf.dropna(subset=["metric"]).groupby("study_name"):
        x = grp["metric"].to_numpy()
        r = got[study]
        q1, med, q3 = (_type5(x, p) for p in (0.25, 0.5, 0.75))
        assert r["n"] == len(x)
        assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = x[(x >= lo) & (x <= hi)]
        assert r["whisker_low"] == inside.min() and r["whisker_high"] == inside.max()
        assert r["n_outliers"] == len(x) - len(inside)


def test_linear_quantiles_match_numpy(spark, small):
    visits = tables.read_raw(spark, small, "visit_waves")
    pdf = visits.toPandas()
    got = {r["study_name"]: r for r in ranks.quantiles(visits, "study_name", "age_at_visit", [0.25, 0.75]).collect()}
    for study, grp in pdf.groupby("study_name"):
        q = np.quantile(grp["age_at_visit"].to_numpy(), [0.25, 0.75])
        assert math.isclose(got[study]["q_0"], q[0]) and math.isclose(got[study]["q_1"], q[1])


def test_quantiles_where_one_value_holds_half_of_the_rows(spark):
    rng = np.random.default_rng(5)
    groups = {"a": [*[3.0] * 500, *rng.normal(3, 2, 499)], None: [1.0, 1.0, 2.0], "one": [7.0]}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), ("empty", None)]
    probs = [0.0, 0.1, 0.5, 0.77, 1.0]
    for rule, method in (("linear", "linear"), ("half", "hazen")):
        got = ranks.quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", probs, rule).collect()
        assert {r["g"]: r["n"] for r in got} == {g: len(v) for g, v in groups.items()}
        for r in got:
            assert np.allclose([r[f"q_{i}"] for i in range(len(probs))], np.quantile(groups[r["g"]], probs, method=method))


def test_density_matches_direct_sum(spark, small):
    visits = tables.read_raw(spark, small, "visit_waves")
    pdf = visits.toPandas()
    got = trend.age_density_by_missing(visits, points=64).toPandas()
    for marker, grp in pdf.groupby(pdf["metric"].isna()):
        label = "NA" if marker else "!NA"
        x = grp["age_at_visit"].to_numpy()
        n = len(x)
        iqr = np.subtract(*np.quantile(x, [0.75, 0.25]))
        bw = 0.9 * min(np.std(x, ddof=1), iqr / 1.34) * n ** (-0.2)
        grid = np.linspace(x.min(), x.max(), 64)
        want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / bw) ** 2).sum(axis=1) / (n * bw * math.sqrt(2 * math.pi))
        mine = got[got["metric_na"] == label].sort_values("point")["density"].to_numpy()
        assert np.allclose(mine, want, rtol=1e-9)
