"""Table shapes, the data dictionary and the sampled records against
brute-force recomputation from the files and from pandas."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from histra.functions.text import export_name
from histra.operators import groom, history, quality, sets
from histra.plans import jobs
from histra.sources import tables


def _stored_bytes(path: str) -> int:
    if os.path.isfile(path):
        return os.path.getsize(path)
    return sum(
        os.path.getsize(os.path.join(d, f))
        for d, _, files in os.walk(path)
        for f in files
        if f.endswith(".parquet")
    )


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_table_shape(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    got = {r["table_name"]: r for r in jobs.table_shape(spark, root).collect()}
    assert set(got) == set(jobs.PROFILED_TABLES)
    for name in jobs.PROFILED_TABLES:
        path = tables.local_path(tables.table_path(root, name))
        meta = pq.ParquetDataset(path).read().schema
        rows = pq.ParquetDataset(path).read().num_rows
        assert got[name]["n_rows"] == rows
        assert got[name]["n_columns"] == len(meta.names)
        assert got[name]["bytes"] == _stored_bytes(path)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_data_dictionary(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    raw = tables.read_raw(spark, root, "sentence_rows")
    pdf = raw.toPandas()
    book = tables.read_raw(spark, root, "field_codebook").toPandas()
    got = {r["variable"]: r for r in jobs.data_dictionary(spark, root).collect()}
    assert set(got) == set(raw.columns)
    for f in raw.schema.fields:
        r = got[f.name]
        assert r["data_type"] == f.dataType.simpleString()
        col = pdf[f.name]
        assert r["n_missing"] == int(col.isna().sum())
        assert r["n_distinct"] == col.dropna().nunique() + int(col.isna().any())
        matches = sorted(
            (fn, d) for fn, d in zip(book["field_name"], book["description"]) if export_name(fn) == f.name
        )
        assert r["description"] == (matches[0][1] if matches else None)


def test_sample_rows_are_whole_histories(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sizes = {3: 3, 4: 4, 6: 1}
    got = jobs.sample_rows(spark, root, sizes=sizes, seed=7).toPandas()
    drawn = set(jobs.sample_strata(spark, root, sizes=sizes, seed=7).toPandas()["person_id"])
    keyed = groom.sentence_keys(tables.read_raw(spark, root, "sentence_rows"))
    full = history.timeline_columns(history.conviction_timeline(keyed)).toPandas()
    want = full[full["person_id"].isin(drawn)]
    assert sorted(got["source_row"]) == sorted(want["source_row"])
    order = dict(zip(want["source_row"], want["conviction_order"]))
    assert all(order[s] == o for s, o in zip(got["source_row"], got["conviction_order"]))
    per_person = got.groupby("person_id").size().to_dict()
    assert sorted(per_person.values()) == sorted(n for n, k in sizes.items() for _ in range(k))


def test_empty_tables_have_no_shares(spark, small):
    raw = tables.read_raw(spark, small, "sentence_rows").limit(0)
    assert tuple(quality.missing_summary(raw).first())[::2] == (None, None)
    assert quality.missing_by_variable(raw).first().pct_missing is None
    ids = raw.select("id_number")
    assert sets.venn_two(ids, ids).first().pct_both is None
