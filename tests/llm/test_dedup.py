"""Exact and near deduplication against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from histra.llm import exact_dedup, simhash

SCHEMA = "doc_id long, text string, digest string, row int"
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a large group of copies, near copies, repeated rows, nulls and blanks."""
    rng = np.random.default_rng(5)
    base = [list(rng.choice(WORDS, 300)) for _ in range(20)]
    rows = [(i, "the same text again") for i in range(300)]
    for i, words in enumerate(base):
        rows.append((1000 + i, " ".join(words)))
        near = words.copy()
        near[7] = "other"
        rows.append((2000 + i, " ".join(near)))
    return rows + [(3000, None), (3001, ""), (3002, " \n"), (3003, "x" * 200_000), (3003, "x" * 200_000)]


def test_copy_groups(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], SCHEMA)
    largest, size = {}, {}
    for i, t in texts:
        largest[t or ""] = max(i, largest.get(t or "", i))
        size[t or ""] = size.get(t or "", 0) + 1
    got = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(docs).collect())
    assert got == sorted((i, largest[t or ""], size[t or ""], i == largest[t or ""]) for i, t in texts)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(largest.values())


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicate_groups(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], SCHEMA)
    prints = [(i, slow_fingerprint(t)) for i, t in texts]
    group = {i: i for i, _ in prints}
    for _ in range(len(prints)):
        before = dict(group)
        for i, a in prints:
            group[i] = min(group[j] for j, b in prints if (a ^ b).bit_count() <= 3)
        if group == before:
            break
    got = sorted({(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()})
    assert got == sorted({(i, f"{a:016x}", group[i]) for i, a in prints})
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())


def test_every_close_pair_is_found(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [int(b) ^ sum(1 << int(p) for p in rng.choice(64, k, replace=False)) for b in base for k in (1, 2, 3, 4)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = sorted({signed(int(x)) for x in [*base, *flips]})
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    got = simhash.linked_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long")).distinct().collect()
    assert {(r.a, r.b) for r in got} == expected


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.copy_groups(none).count() == 0
    assert exact_dedup.drop_copies(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
