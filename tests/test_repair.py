"""Recovered offense groups and the shareable extract."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from histra.operators import repair
from histra.plans import repairs
from histra.sources import tables


def test_extract_names_nobody(spark, small, tmp_path):
    raw = tables.read_raw(spark, small, "sentence_rows")
    secret = "made up for this test"
    rows = repairs.shareable_extract(spark, small, secret, str(tmp_path / "a"))
    again, other = (repairs.shareable_extract(spark, small, s, str(tmp_path / f)) for s, f in ((secret, "b"), ("another", "c")))
    assert rows.columns == ["person_key", "year", "after_1996", "sentence_order", "offense_arrest_cd", "offense_arrest", "offense_count"]
    count = lambda df, c: {tuple(r) for r in df.groupBy(c).count().collect()}
    keys = count(rows, "person_key")
    assert keys == count(again, "person_key") and not {k for k, _ in keys if k} & {k for k, _ in count(other, "person_key")}
    assert sorted(n for _, n in keys) == sorted(n for _, n in count(raw, "idnumbercomb"))
    assert dict(keys)[None] == raw.where("idnumbercomb IS NULL").count()
    for r in rows.groupBy("person_key").agg({"sentence_order": "max"}).where("person_key IS NOT NULL").collect():
        assert r[1] is None or r[1] >= 1
    plan = rows._jdf.queryExecution().toString()
    assert secret not in plan
    with pytest.raises(ValueError, match="secret"):
        repairs.shareable_extract(spark, small)


@pytest.mark.parametrize("frequent", [1, 1000])
def test_recovered_groups_stay_spread(spark, monkeypatch, frequent):
    """Common and rare descriptions alike, with most records in need of no group."""
    monkeypatch.setattr(repair, "FREQUENT", frequent)
    odd = [(None, " theft "), (None, "theft"), ("b1", "Theft"), ("B2", "THEFT"), (None, "fraud"), ("c1", "fraud"), ("d1", "fraud"), (None, "arson"), ("e", "arson"), (None, "new"), (None, " "), (None, None), ("", "new")]
    groups = ["B", "B", None, None, None, None, None, "E", None, None, None, None, None]
    rows = [(i, *r) for i, r in enumerate(odd + [("a1", "assault")] * 4000)]
    keyed = spark.createDataFrame(rows, "source_row long, offense_arrest_cd string, offense_arrest string").repartition(8)
    found = repair.with_recovered_group(keyed).withColumn("part", F.spark_partition_id()).collect()
    assert {r.source_row: r.recovered_group for r in found} == dict(enumerate(groups + [None] * 4000)) and len(found) == len(rows)
    sizes = [sum(r.part == p for r in found) for p in {r.part for r in found}]
    assert max(sizes) < len(rows) / 4
