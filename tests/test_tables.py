"""CSV round trip and code pattern on edge values."""

from __future__ import annotations

from histra.operators import quality
from histra.plans import jobs
from histra.sources import tables


def test_csv_keeps_blanks_at_the_edges(spark, tmp_path):
    rows = [(" lead", "tab\t"), ("a, \"b\"\nc ", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    path = tables.write_csv_with_na(df, str(tmp_path / "t.csv"))
    assert sorted(map(tuple, tables.read_csv_with_na(spark, path, df.schema).collect())) == sorted(rows)


def test_code_pattern_takes_the_whole_value(spark):
    df = spark.createDataFrame([("C31",), ("C31\n",), ("c31",), ("C311",)], "code string")
    assert [r.code for r in df.where(df.code.rlike(quality.CODE_PATTERN)).collect()] == ["C31"]


def test_county_moves(spark, small):
    got = {r.person_id: r.n_counties for r in jobs.person_county_moves(spark, small).collect()}
    raw = spark.read.parquet(f"{small}/sentence_rows.parquet").select("idnumbercomb", "county_cd").toPandas()
    expected = raw.dropna(subset="idnumbercomb").groupby("idnumbercomb")["county_cd"].nunique()
    assert got == {int(k): int(v) for k, v in expected.items()}
