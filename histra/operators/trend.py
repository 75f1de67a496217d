"""Per-subject trends, distribution summaries and smooths of visit measures.

Per-subject fits use Spark's built-in regression aggregates (one partial
aggregation; a subject has a handful of visits). Distribution summaries
that need exact quantiles go through :mod:`histra.operators.ranks`, so a
study that holds most of the visits is still spread over many tasks.
Smooth curves are evaluated from per-partition partial sums or from
fixed-resolution bins, never from all rows in one place.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histra.functions.dates import days_since_epoch
from histra.operators.groom import SENTINEL
from histra.operators.persons import DAYS_A_YEAR
from histra.operators.ranks import quantiles

# Plot limits of the age and follow-up clocks (rows outside are dropped).
AGE_LIMITS = (60.0, 100.0)
FU_LIMITS = (0.0, 20.0)


def _line_fit(y: str, x: str):
    return [
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.count(F.lit(1)).alias("n_points"),
        (F.max(F.col(x)) > F.min(F.col(x))).alias("_spread"),
    ]


def _nullify_flat(df: DataFrame) -> DataFrame:
    spread = F.col("_spread")
    return df.withColumns(
        {
            "slope": F.when(spread, F.col("slope")),
            "intercept": F.when(spread, F.col("intercept")),
        }
    ).drop("_spread")


def subject_trend(visits: DataFrame) -> DataFrame:
    """Least-squares line of the measure on follow-up years, per subject.
    Visits without a measure are left out; a subject with fewer than two
    distinct follow-up years gets null slope and intercept."""
    pts = visits.where(F.col("metric").isNotNull())
    fit = pts.groupBy("subject_id").agg(*_line_fit("metric", "fu_year"))
    return _nullify_flat(fit).select(
        "subject_id", "slope", "intercept", F.col("n_points").cast("bigint")
    )


def clock_points(visits: DataFrame) -> DataFrame:
    """Each visit with a measure, once per clock it falls inside:
    age (60..100), follow-up year (0..20) and calendar day (since 1970)."""
    pts = visits.where(F.col("metric").isNotNull())
    clocks = F.array(
        F.struct(F.lit("age").alias("clock"), F.col("age_at_visit").alias("x")),
        F.struct(F.lit("fu_year").alias("clock"), F.col("fu_year").alias("x")),
        F.struct(F.lit("date").alias("clock"), days_since_epoch(F.col("date_at_visit")).alias("x")),
    )
    long = pts.select("subject_id", "wave", "metric", F.inline(clocks))
    keep = (
        ((F.col("clock") == "age") & F.col("x").between(*AGE_LIMITS))
        | ((F.col("clock") == "fu_year") & F.col("x").between(*FU_LIMITS))
        | ((F.col("clock") == "date") & F.col("x").isNotNull())
    )
    return long.where(keep)


def subject_trend_clocks(visits: DataFrame) -> DataFrame:
    """Per (subject, clock): least-squares line of the measure on the clock."""
    fit = clock_points(visits).groupBy("subject_id", "clock").agg(*_line_fit("metric", "x"))
    return _nullify_flat(fit).select(
        "subject_id", "clock", "slope", "intercept", F.col("n_points").cast("bigint")
    )


def subject_series(visits: DataFrame) -> DataFrame:
    """Each subject's measures in order, once per clock: the points behind
    ``subject_trend_clocks``. Repeated visits stay; NaN counts as missing."""
    order = Window.partitionBy("subject_id", "clock").orderBy("x", "wave", "metric")
    points = clock_points(visits.where(~F.isnan("metric")))
    return points.select("subject_id", "clock", F.row_number().over(order).alias("position"), "x", "metric")


def clock_conflicts(visits: DataFrame, births: DataFrame, tolerance: float) -> DataFrame:
    """Visits that fail a check of their three clocks, with the names of the
    failed ones: age_by_date is the age that date and birth date give. What
    lacks a date is not compared; a NaN agrees with nothing."""
    one = visits.dropDuplicates(["subject_id", "wave"])
    start = one.where("wave = 1").select(F.col("subject_id").alias("_s"), F.col("date_at_visit").alias("_start"))
    born = births.where(F.col("date_of_birth") != F.lit(SENTINEL)).select(F.col("subject_id").alias("_b"), F.col("date_of_birth").alias("_born"))
    years = lambda since: F.datediff("date_at_visit", since) / DAYS_A_YEAR
    off = lambda clock, by_date: F.coalesce(F.abs(F.col(clock) - by_date) > tolerance, F.lit(False))
    known = one.join(start, F.col("subject_id") == F.col("_s"), "left").join(born, F.col("subject_id") == F.col("_b"), "left")
    failed = {
        "date_missing": F.col("date_at_visit").isNull(),
        "birth_missing": F.col("_born").isNull(),
        "age_disagrees": off("age_at_visit", years("_born")),
        "fu_year_disagrees": off("fu_year", years("_start")),
    }
    reasons = F.concat_ws(",", *[F.when(condition, name) for name, condition in failed.items()])
    return known.select("subject_id", "wave", years("_born").alias("age_by_date"), reasons.alias("reasons")).where("reasons <> ''")


def box_stats(visits: DataFrame, group: str = "study_name", value: str = "metric") -> DataFrame:
    """Quartiles (h = n*p + 0.5 rule), fences, whiskers, notches and the
    outlier count per group, from exact order statistics."""
    q = quantiles(visits, group, value, [0.25, 0.5, 0.75], rule="half").select(
        F.col(group).alias("_g"),
        "n",
        F.col("q_0").alias("q1"),
        F.col("q_1").alias("median"),
        F.col("q_2").alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fenced = q.withColumns({"_lo": F.col("q1") - 1.5 * iqr, "_hi": F.col("q3") + 1.5 * iqr})
    vals = visits.select(group, value).where(F.col(value).isNotNull())
    joined = vals.join(F.broadcast(fenced.select("_g", "_lo", "_hi")), vals[group] == F.col("_g"))
    inside = F.col(value).between(F.col("_lo"), F.col("_hi"))
    tails = joined.groupBy("_g").agg(
        F.min(F.when(inside, F.col(value))).alias("whisker_low"),
        F.max(F.when(inside, F.col(value))).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"),
    )
    out = fenced.join(tails, "_g")
    notch = 1.58 * (F.col("q3") - F.col("q1")) / F.sqrt(F.col("n"))
    return out.select(
        F.col("_g").alias(group),
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        (F.col("median") - notch).alias("notch_low"),
        (F.col("median") + notch).alias("notch_high"),
        F.col("n_outliers").cast("bigint"),
    )


def approx_box_stats(
    visits: DataFrame, group: str = "study_name", value: str = "metric", accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles per group from mergeable quantile sketches
    (rank error about n/accuracy); n is exact."""
    pq = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    agg = (
        visits.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), pq.alias("_q"))
    )
    return agg.select(
        group,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def missing_marker(c: str = "metric"):
    return F.when(F.col(c).isNull(), "NA").otherwise("!NA")


def missing_hist(visits: DataFrame, width: float = 5.0) -> DataFrame:
    """Age histogram (left-closed bins of ``width`` years) split by whether
    the measure is missing; density = n / (width * rows of the marker)."""
    binned = visits.select(
        (F.floor(F.col("age_at_visit") / width) * width).cast("double").alias("bin_start"),
        missing_marker().alias("metric_na"),
    )
    counts = binned.groupBy("bin_start", "metric_na").agg(F.count(F.lit(1)).alias("n"))
    per_marker = Window.partitionBy("metric_na")
    return counts.withColumn("density", F.col("n") / (F.lit(width) * F.sum("n").over(per_marker)))


def missing_shifted(visits: DataFrame) -> DataFrame:
    """Scatter points; a missing measure is drawn 10 % of the observed range
    below the observed minimum. The range is a scalar subquery."""
    stats = visits.agg(F.min("metric").alias("lo"), F.max("metric").alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    shift = lo - F.lit(0.1) * (hi - lo)
    return visits.select(
        "subject_id",
        "wave",
        F.col("fu_year").alias("x"),
        F.coalesce(F.col("metric"), shift).alias("y"),
        F.col("metric").isNull().alias("is_missing"),
    )


def _bw_nrd0(n: int, sd: float, iqr: float) -> float:
    """Silverman's rule of thumb, with the usual fallbacks for flat data."""
    lo = min(sd, iqr / 1.34) if n > 1 else 0.0
    if not lo or not math.isfinite(lo):
        lo = sd if sd and math.isfinite(sd) else 1.0
    return 0.9 * lo * n ** (-0.2)


def kernel_density(
    df: DataFrame, group: str, value: str, points: int = 512
) -> DataFrame:
    """Gaussian kernel density per group, evaluated at ``points`` evenly
    spaced values from the group's minimum to its maximum.

    Bandwidth per group comes from exact moments and quartiles. Repeated
    values are first collapsed into (value, count) pairs by a partial
    aggregation -- measured values have a bounded number of distinct
    values, so this shrinks large inputs to a fixed size. Each partition
    then adds the weighted kernels of its values at the grid points (numpy
    over Arrow batches) and emits one partial curve per group; the partial
    curves are summed by a small aggregation.
    """
    spark = df.sparkSession
    data = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(
        F.col("v").isNotNull()
    )
    moments = data.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("v").alias("sd"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    )
    quart = quantiles(data, "g", "v", [0.25, 0.75], rule="linear")
    stats = moments.join(quart.select("g", "q_0", "q_1"), "g").collect()
    params = {}
    for r in stats:
        n = int(r["n"])
        sd = float(r["sd"]) if r["sd"] is not None else 0.0
        bw = _bw_nrd0(n, sd, float(r["q_1"] - r["q_0"]))
        params[r["g"]] = (float(r["lo"]), float(r["hi"]), bw, n)

    def partial(batches):
        acc = {g: np.zeros(points) for g in params}
        grids = {g: np.linspace(p[0], p[1], points) for g, p in params.items()}
        for pdf in batches:
            for g, sub in pdf.groupby("g"):
                lo, hi, bw, _ = params[g]
                x = sub["v"].to_numpy()
                c = sub["c"].to_numpy(dtype="float64")
                for start in range(0, len(x), 2048):
                    chunk = x[start : start + 2048]
                    z = (grids[g][None, :] - chunk[:, None]) / bw
                    acc[g] += c[start : start + 2048] @ np.exp(-0.5 * z * z)
        rows = []
        for g, a in acc.items():
            if a.any():
                rows.append(pd.DataFrame({"g": g, "point": np.arange(1, points + 1, dtype="int32"), "s": a}))
        if rows:
            yield pd.concat(rows, ignore_index=True)

    weighted = data.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    sums = weighted.mapInPandas(partial, "g string, point int, s double")
    curve = sums.groupBy("g", "point").agg(F.sum("s").alias("s"))
    grid_rows = [
        (g, i + 1, float(x), float(1.0 / (p[3] * p[2] * math.sqrt(2 * math.pi))))
        for g, p in params.items()
        for i, x in enumerate(np.linspace(p[0], p[1], points))
    ]
    grid = spark.createDataFrame(grid_rows, "g string, point int, x double, scale double")
    return curve.join(F.broadcast(grid), ["g", "point"]).select(
        F.col("g").alias(group), "point", "x", (F.col("s") * F.col("scale")).alias("density")
    )


def age_density_by_missing(visits: DataFrame, points: int = 512) -> DataFrame:
    """Density of age at visit, split by whether the measure is missing."""
    marked = visits.select(missing_marker().alias("metric_na"), "age_at_visit")
    return kernel_density(marked, "metric_na", "age_at_visit", points)


def subject_smooth(
    visits: DataFrame, span: float = 0.75, grid_points: int = 101, resolution: int = 2000
) -> DataFrame:
    """Local linear (tricube-weighted) smooth of the measure over follow-up
    years across all subjects, evaluated on an even grid.

    Points are first reduced to at most ``resolution`` equal-width bins of
    follow-up time with count, sum and sum of squares of both coordinates
    (one partial aggregation); the local fits then run on those bounded
    sufficient statistics. ``span`` is the share of points in each local
    neighbourhood, as in LOESS.
    """
    spark = visits.sparkSession
    pts = visits.where(F.col("metric").isNotNull() & F.col("fu_year").isNotNull())
    rng = pts.agg(F.min("fu_year").alias("lo"), F.max("fu_year").alias("hi")).first()
    if rng["lo"] is None:
        return spark.createDataFrame([], "point int, x double, smooth double, n_points bigint")
    lo, hi = float(rng["lo"]), float(rng["hi"])
    width = (hi - lo) / resolution if hi > lo else 1.0
    b = F.least(F.floor((F.col("fu_year") - lo) / width), F.lit(resolution - 1)).cast("int")
    bins = (
        pts.groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("fu_year").alias("sx"),
            F.sum("metric").alias("sy"),
            F.sum(F.col("fu_year") * F.col("fu_year")).alias("sxx"),
            F.sum(F.col("fu_year") * F.col("metric")).alias("sxy"),
        )
        .toPandas()
        .sort_values("bin")
    )
    n = bins["n"].to_numpy(dtype=float)
    cx = bins["sx"].to_numpy() / n
    total = n.sum()
    need = max(span * total, 1.0)
    out = []
    for i, x0 in enumerate(np.linspace(lo, hi, grid_points)):
        d = np.abs(cx - x0)
        order = np.argsort(d)
        cum = np.cumsum(n[order])
        k = int(np.searchsorted(cum, need))
        radius = d[order][min(k, len(order) - 1)] * 1.0001 + 1e-12
        w = np.clip(1 - (d / radius) ** 3, 0, None) ** 3
        sw, swx, swy = (w * n).sum(), (w * bins["sx"]).sum(), (w * bins["sy"]).sum()
        swxx, swxy = (w * bins["sxx"]).sum(), (w * bins["sxy"]).sum()
        det = sw * swxx - swx * swx
        if sw <= 0:
            fit = float("nan")
        elif abs(det) < 1e-12 * max(sw * swxx, 1e-300):
            fit = swy / sw
        else:
            slope = (sw * swxy - swx * swy) / det
            fit = (swy - slope * swx) / sw + slope * x0
        out.append((i + 1, float(x0), float(fit), int(total)))
    return spark.createDataFrame(out, "point int, x double, smooth double, n_points bigint")


# Reference SQL (DuckDB) of the per-subject trend and the age histogram.
SUBJECT_TREND_SQL = """
SELECT subject_id,
  CASE WHEN max(fu_year) > min(fu_year) THEN regr_slope(metric, fu_year) END AS slope,
  CASE WHEN max(fu_year) > min(fu_year) THEN regr_intercept(metric, fu_year) END AS intercept,
  count(*) AS n_points
FROM visit_waves WHERE metric IS NOT NULL GROUP BY subject_id
"""

_CLOCK_POINTS = """
WITH v AS (SELECT * FROM visit_waves WHERE metric IS NOT NULL)
, c AS (
  SELECT subject_id, 'age' AS clock, age_at_visit AS x, metric, wave FROM v WHERE age_at_visit BETWEEN 60 AND 100
  UNION ALL
  SELECT subject_id, 'fu_year', fu_year, metric, wave FROM v WHERE fu_year BETWEEN 0 AND 20
  UNION ALL
  SELECT subject_id, 'date', CAST(date_at_visit - DATE '1970-01-01' AS DOUBLE), metric, wave FROM v
  WHERE date_at_visit IS NOT NULL
)
"""

SUBJECT_TREND_CLOCKS_SQL = _CLOCK_POINTS + """
SELECT subject_id, clock,
  CASE WHEN max(x) > min(x) THEN regr_slope(metric, x) END AS slope,
  CASE WHEN max(x) > min(x) THEN regr_intercept(metric, x) END AS intercept,
  count(*) AS n_points
FROM c GROUP BY subject_id, clock
"""

SUBJECT_SERIES_SQL = _CLOCK_POINTS + """
SELECT subject_id, clock,
  CAST(row_number() OVER (PARTITION BY subject_id, clock ORDER BY x, wave, metric) AS INTEGER) AS position, x, metric
FROM c WHERE NOT isnan(metric)
"""

MISSING_SHIFTED_SQL = """
WITH r AS (SELECT min(metric) AS lo, max(metric) AS hi FROM visit_waves)
SELECT subject_id, wave, fu_year AS x, coalesce(metric, lo - 0.1 * (hi - lo)) AS y, metric IS NULL AS is_missing
FROM visit_waves, r
"""

MISSING_HIST_SQL = """
WITH b AS (
  SELECT CAST(floor(age_at_visit / 5.0) * 5 AS DOUBLE) AS bin_start,
    CASE WHEN metric IS NULL THEN 'NA' ELSE '!NA' END AS metric_na
  FROM visit_waves
), c AS (SELECT bin_start, metric_na, count(*) AS n FROM b GROUP BY ALL)
SELECT bin_start, metric_na, n, n / (5.0 * sum(n) OVER (PARTITION BY metric_na)) AS density FROM c
"""

CHECK_VISIT_CLOCKS_SQL = """
WITH v AS (SELECT DISTINCT ON (subject_id, wave) * FROM visit_waves),
f AS (SELECT subject_id, date_at_visit AS start FROM v WHERE wave = 1),
b AS (SELECT subject_id, date_of_birth AS born FROM subject_births WHERE date_of_birth <> DATE '1800-01-01'),
c AS (SELECT v.*, (date_at_visit - born) / 365.25 AS age_by_date, (date_at_visit - start) / 365.25 AS since, born
  FROM v LEFT JOIN f USING (subject_id) LEFT JOIN b USING (subject_id))
SELECT subject_id, wave, age_by_date, concat_ws(',',
  CASE WHEN date_at_visit IS NULL THEN 'date_missing' END, CASE WHEN born IS NULL THEN 'birth_missing' END,
  CASE WHEN abs(age_at_visit - age_by_date) > 0.1 THEN 'age_disagrees' END, CASE WHEN abs(fu_year - since) > 0.1 THEN 'fu_year_disagrees' END) AS reasons
FROM c WHERE reasons <> ''
"""
