"""Document fingerprints, the filter audit and the Merkle manifest."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from histra.llm import filter_audit, improbable, merkle
from tests.oracle import assert_same, duck

DOCS = "doc_id long, text string, lang string, source string, n_chars long, level int, node string, digest string"


def made_up(spark, rows):
    """Documents of (doc_id, text, lang) with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, g, "s", None if t is None else len(t), 1, "n", "d") for i, t, g in rows], DOCS)


# ------------------------------------------------------------ Merkle manifest


def node(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([node(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def way_up(levels, i):
    for level in levels[:-1]:
        yield i % 2, level[i ^ 1] if i ^ 1 < len(level) else ""
        i //= 2


def slow_proofs(rows, altered):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, more=0: node(*map(field, (r.doc_id, r.source, r.lang, r.n_chars if r.n_chars is None else r.n_chars + more, r.text)))
    languages = sorted({r.lang for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r.lang == g), key=lambda r: (r.doc_id, leaf(r))) for g in languages}
    trees = {g: levels_of([leaf(r) for r in members[g]]) for g in languages}
    top = levels_of([trees[g][-1][0] for g in languages])
    for at, g in enumerate(languages):
        for i, r in enumerate(members[g]):
            way = [*way_up(trees[g], i), *way_up(top, at)]
            h = leaf(r, int(r.doc_id in altered))
            for right, sibling in way:
                h = node(sibling, h) if right else node(h, sibling)
            yield r.doc_id, leaf(r), trees[g][-1][0], top[-1][0], node(*[s for _, s in way]), h, h == top[-1][0]


@pytest.mark.parametrize("n", [1, 2, 700])
def test_proofs_equal_a_plain_tree(spark, n):
    rows = [(7 * i % 1009, f"text {i} é", "en" if i % 5 else ["de", None, ""][i % 3]) for i in range(n)]
    rows += [(2000, None, None), (2001, "x" * 300_000, "fr"), (2002, "same", "fr"), (2002, "same", "fr")] if n > 2 else []
    docs = made_up(spark, rows)
    altered = {i for i, _, _ in rows if i % 4 == 0}
    found = F.when(F.col("doc_id") % 4 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = merkle.prove(docs, found).collect()
    assert sorted(map(tuple, got)) == sorted(slow_proofs(docs.collect(), altered))
    assert {r.verified for r in got if r.doc_id == 2000} <= {True}  # a null length stays null


def test_trees_of_several_spans(spark):
    """Three node rows on the way up, the last one not full."""
    rows = spark.range(66_000).select(
        F.lit("t").alias("tree"), F.col("id").alias("at"), F.lit(66_000).cast("long").alias("n"), F.unhex(F.sha2(F.col("id").cast("string").cast("binary"), 256)).alias("hash"),
        F.lit(None).cast("struct<doc_id:bigint,found:binary>").alias("row"), F.lit(None).cast("string").alias("name"),
    )
    tables = merkle.grow(rows)
    assert len(tables) == 3
    assert merkle.tops(tables).first()["hash"].hex() == levels_of([node(str(i)) for i in range(66_000)])[-1][0]


# --------------------------------------------------------------- filter audit


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_audit_equals_sql(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    assert_same(filter_audit.audit(docs, labels), duck(root), filter_audit.FILTER_AUDIT_SQL)


def test_audit_of_copies_and_repeated_rows(spark):
    copies = [(i, "copy copy", "en") for i in range(3, 300)] + [(3, "copy copy", "en"), (None, "copy copy", "en")]
    docs = made_up(spark, copies + [(1, None, None), (2, "", None), (900, " ".join(f"w{i}" for i in range(99_999)), "en")])
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 1), (2, None, 1)], "doc_id long, quality int, toxic int")
    rows = {(r.filter_order, r.step): r for r in filter_audit.audit(docs, labels).collect()}
    assert len(rows) == 600
    first = rows["EABCD", 1]
    assert (first.kept, first.removed) == (4, 298)  # both rows of document 3 stay, and the one of no id goes
    assert (first.good_lost, first.toxic_lost) == (1, 2)
    assert rows["AEBCD", 2].redundant == 298 and rows["AEBCD", 2].removed == 0
    assert rows["DABCE", 2].removed == 301 and rows["DABCE", 5].kept == 1


# --------------------------------------------------------------- fingerprints


def slow_levels(data):
    for at in range(len(data) - improbable.WINDOW + 1):
        counts = np.unique(data[at : at + improbable.WINDOW], return_counts=True)[1]
        yield (improbable._FULL - int(improbable._WEIGHT[counts].sum())) * 1000 // improbable._FULL


def test_entropy_of_every_window():
    data = np.frombuffer(b"aaaaaaaaaaaaaaaaaaaaaaa the quick brown fox 0123456789abcdefg", np.uint8)
    assert improbable.entropy_levels(data).tolist() == list(slow_levels(data))


def test_long_texts_are_read_in_pieces_without_a_seam(monkeypatch):
    rng = np.random.default_rng(3)
    texts = [bytes(rng.integers(97, 110, n).astype(np.uint8)) for n in (0, 5, 16, 40, 3000, 9000)]
    rarity = rng.permutation(improbable.LEVELS)
    whole = [a.tolist() for a in improbable.features(texts, rarity)]
    monkeypatch.setattr(improbable, "PIECE", 100)
    monkeypatch.setattr(improbable, "CHUNK", 700)
    assert [a.tolist() for a in improbable.features(texts, rarity)] == whole
    assert set(whole[0]) == {1, 2, 3, 4, 5}  # only the empty text has no feature


def test_edits_against_neighbours(spark):
    rng = np.random.default_rng(9)
    prose = lambda: " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(3, 9))) for _ in range(250))
    rows = [(i, prose(), "en") for i in range(40)] + [(50, None, "en"), (51, "", "en"), (52, "öä", "en"), (60, "same text", "en"), (61, "same text", "en"), (61, "same text", "en")]
    rows.append((70, "long " + prose() * 400, "en"))
    docs = made_up(spark, rows).repartition(7)
    got = sorted(improbable.compare_with_edits(docs, improbable.entropy_rarity(docs)).collect(), key=lambda r: -r.doc_id)
    order = sorted(rows, key=lambda r: -r[0])
    assert [r.doc_id for r in got] == [r[0] for r in order]
    for r, (_, text, _), (_, after, _) in zip(got, order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        if r.doc_id < 40:
            assert 0.3 < r.near_edited < 0.8 and (r.near_next < 0.1 or r.doc_id == 0)
    assert len({r.fingerprint for r in got if r.doc_id in (60, 61)}) == 1
    assert [r.near_next for r in got if r.doc_id == 51] == [1.0]  # both without bytes


def test_empty_tables(spark):
    none = made_up(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert merkle.prove(none, F.col("n_chars")).count() == 0
    assert filter_audit.audit(none, labels).count() == 0
    assert improbable.compare_with_edits(none, improbable.entropy_rarity(none)).count() == 0


def test_long_chains_are_compared_in_blocks(monkeypatch):
    rng = np.random.default_rng(6)
    texts = [bytes(rng.integers(32, 120, n).astype(np.uint8)) for n in (60_000, 40_000)]
    a, b = improbable.filters([texts[0], texts[1] + texts[0][:30_000]], np.arange(improbable.LEVELS))
    whole = improbable.likeness(a, b)
    monkeypatch.setattr(improbable, "COMPARED_AT_ONCE", 3)
    assert len(a) > 6 and improbable.likeness(a, b) == pytest.approx(whole) and whole > 0.2
