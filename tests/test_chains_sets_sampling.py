"""Connected components, set regions and samples against brute force."""

from __future__ import annotations

import pytest

from histra.operators import chains, explore, groom, sampling, sets
from histra.plans import repairs
from histra.sources import tables


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_brute_force(spark, small):
    raw = tables.read_raw(spark, small, "sentence_rows")
    got = {r["id_number"]: (r["chain_id"], r["chain_size"]) for r in chains.commitment_chains(raw).collect()}
    pdf = raw.select("id_number", "previous_id_number").toPandas()
    links = pdf[pdf.previous_id_number.notna() & (pdf.previous_id_number != 0)]
    pairs = [(int(a), int(b)) for a, b in zip(links.id_number, links.previous_id_number)]
    nodes = set(int(x) for x in pdf.id_number) | {b for _, b in pairs}
    label = _union_find(pairs, nodes)
    sizes = {}
    for n, lab in label.items():
        sizes[lab] = sizes.get(lab, 0) + 1
    assert got == {n: (lab, sizes[lab]) for n, lab in label.items()}


def test_chains_of_odd_shapes(spark, monkeypatch):
    """Made-up links: a long chain that holds most ids, loops, repeats, lost links, and persons on either side."""
    rows = [(i + 1, i, 7 if i % 10 == 0 else None) for i in range(1, 400)] + [(400, 399, None)]
    rows += [(900, 901, 1), (901, 900, 2), (902, 902, None), (903, 0, None), (904, None, 5), (906, 905, 3), (907, 905, None)]
    raw = spark.createDataFrame(rows, "id_number long, previous_id_number long, idnumbercomb long")
    got = {r.id_number: tuple(r)[1:] for r in chains.commitment_chains(raw).collect()}
    expected = {i: (1, 400, 1) for i in range(1, 401)}
    expected |= {900: (900, 2, 2), 901: (900, 2, 2), 902: (902, 1, 0), 903: (903, 1, 0), 904: (904, 1, 1), 905: (905, 3, 1), 906: (905, 3, 1), 907: (905, 3, 1)}
    assert got == expected
    monkeypatch.setattr(chains, "LARGE", 1)  # no chain is large
    assert {r.id_number: tuple(r)[1:] for r in chains.commitment_chains(raw).collect()} == expected
    found = {r.id_number: (r.person_id, r.n_candidates) for r in chains.recovered_persons(raw).collect()}
    assert found[2] == (7, 1) and found[907] == (3, 1) and found[902] == (None, 0) and 906 not in found


def test_recovered_person_ids(spark, small, tmp_path):
    raw = tables.read_raw(spark, small, "sentence_rows").select("source_row", "id_number", "previous_id_number", "idnumbercomb").collect()
    links = [(r.id_number, r.previous_id_number) for r in raw if r.previous_id_number]
    label = _union_find(links, {r.id_number for r in raw} | {b for _, b in links})
    persons = {}
    for r in raw:
        persons.setdefault(label[r.id_number], set()).update({r.idnumbercomb} - {None})
    expected = {}
    for r in raw:
        if r.idnumbercomb is None:
            known = persons[label[r.id_number]]
            expected[r.source_row] = (r.id_number, min(known) if len(known) == 1 else None, len(known))
    got = {r.source_row: tuple(r)[1:] for r in repairs.recover_person_ids(spark, small, str(tmp_path)).collect()}
    assert got == expected
    written = {r.source_row: r.idnumbercomb for r in tables.read_table(spark, str(tmp_path), "sentence_rows").collect()}
    assert written == {r.source_row: r.idnumbercomb or expected[r.source_row][1] for r in raw}


def test_golden_sets(spark):
    a = spark.createDataFrame([(x,) for x in (1, 2, 3)], "v long")
    b = spark.createDataFrame([(x,) for x in (3, 4, 5, 6)], "v long")
    c = spark.createDataFrame([(x,) for x in range(1, 9)], "v long")
    m = sets.membership({"a": a, "b": b, "c": c}).withColumnRenamed("value", "person_id")
    r = sets.venn_three(m).first()
    assert (r.n_a, r.n_b, r.n_c, r.n_ab, r.n_ac, r.n_bc, r.n_abc) == (3, 4, 8, 1, 3, 4, 1)
    assert sorted(x[0] for x in sets.only_third(m).collect()) == [7, 8]


def test_strata_sizes_and_determinism(spark, small):
    keyed = groom.sentence_keys(tables.read_raw(spark, small, "sentence_rows"))
    sizes = {3: 3, 4: 4, 6: 1}
    one = sampling.sample_strata(keyed, sizes, seed=7).collect()
    two = sampling.sample_strata(keyed, sizes, seed=7).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, two))
    counts = dict(map(tuple, explore.conviction_counts(keyed).collect()))
    per = {}
    for pid, n in map(tuple, one):
        assert counts[pid] == n
        per[n] = per.get(n, 0) + 1
    assert per == sizes and len({p for p, _ in map(tuple, one)}) == sum(sizes.values())


def test_sample_fails_when_pool_too_small(spark, small):
    keyed = groom.sentence_keys(tables.read_raw(spark, small, "sentence_rows"))
    with pytest.raises(sampling.SampleTooLarge):
        sampling.sample_strata(keyed, {2: 10_000}, seed=1)
    raw = tables.read_raw(spark, small, "sentence_rows")
    with pytest.raises(sampling.SampleTooLarge):
        sampling.sample_values(raw, "offense_run_cd", 50, seed=1)


def test_sample_values_distinct_in_pool(spark, small):
    raw = tables.read_raw(spark, small, "sentence_rows")
    got = [r[0] for r in sampling.sample_values(raw, "idnumbercomb", 100, seed=3).collect()]
    pool = {r[0] for r in raw.select("idnumbercomb").where("idnumbercomb is not null").distinct().collect()}
    assert len(got) == len(set(got)) == 100 and set(got) <= pool
