"""Name rules, number formatting and distribution tails."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from histra.functions import distributions, text


@pytest.mark.parametrize(
    "raw,clean",
    [("Offense Arrest CD", "offense_arrest_cd"), ("Offense Begin  Date", "offense_begin_date"),
     ("a___b", "a__b"), ("Felony/Msdmnr CD", "felony/msdmnr_cd")],
)
def test_snake_name(raw, clean):
    assert text.snake_name(raw) == clean


@pytest.mark.parametrize(
    "raw,clean",
    [("Felony/Msdmnr CD", "felony_msdmnr_cd"), ("x_(month&year)", "x_"), ("Min Year", "min_year")],
)
def test_export_name(raw, clean):
    assert text.export_name(raw) == clean


@pytest.mark.parametrize("raw,clean", [("date...5", "date_5"), ("date...12", "date._2"), ("county1", "cou_1")])
def test_rename_debris(raw, clean):
    assert text.strip_rename_debris(raw) == clean


def test_column_rules_match_python(spark):
    names = ["Offense Arrest CD", "Offense Begin  Date", "a___b", "Felony/Msdmnr CD", "x_(month&year)"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(text.snake_name_col(F.col("n")), text.export_name_col(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(text.snake_name(n), text.export_name(n)) for n in names]


def test_formatting_matches_c_printf(spark):
    values = [0.125, -0.25, 6.25, 0.15, 0.35, 2.675, 12.5, 1234.5678, -0.001, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select(text.fixed_decimals(F.col("v"), 2), text.percent_label(F.col("v"))).collect()
    for v, r in zip(values, got):
        assert r[0] == "%.2f" % v or (v == -0.001 and r[0] == "-0.00")
        assert r[1] == "%.1f%%" % v


def test_coefficient_text(spark):
    df = spark.createDataFrame([(0.125,), (-0.25,), (1.5,), (-3.361,)], "v double")
    got = [r[0] for r in df.select(text.coefficient_text(F.col("v"))).collect()]
    assert got == [".12", "-.25", "1.50", "-3.36"]


def test_stars(spark):
    df = spark.createDataFrame([(0.001,), (0.0011,), (0.01,), (0.05,), (0.1,), (0.2,)], "p double")
    got = [r[0] for r in df.select(text.significance_stars(F.col("p"))).collect()]
    assert got == ["***", "**", "**", "*", ".", ""]


def test_t_and_f_tails():
    # known values: t = 2.228 with 10 df is the two-sided 5 % point
    assert abs(distributions.t_two_sided(2.228138852, 10) - 0.05) < 1e-8
    assert abs(distributions.f_upper(4.964602744, 1, 10) - 0.05) < 1e-8
    assert abs(distributions.normal_two_sided(1.959963985) - 0.05) < 1e-9
    assert math.isclose(distributions.f_upper(2.0**2, 1, 30), distributions.t_two_sided(2.0, 30), rel_tol=1e-10)
