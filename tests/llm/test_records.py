"""Licence scan, quality rules, mixing and web archives."""

from __future__ import annotations

import hashlib
import random
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from histra.llm import licences, mixing, quality, topics, warc


def test_licences(spark):
    mit = "Copyright (c) 2020 A. Person\n\n" + licences.CATALOGUE[0][1].replace("sublicense", "sub-license").upper().replace(",", " ")
    rows = [(1, mit), (2, "Some text.\n* Licensed under the Apache License,  version 2.0"), (3, mit + " more"), (4, None), (5, "")]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["Apache-2.0"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_whole_licence_texts(spark):
    texts = {p.stem: p.read_text("utf-8") for p in licences.TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0"} <= texts.keys()
    rows = list(texts.items())
    rows += [("Apache-2.0", texts["Apache-2.0"].partition("END OF TERMS")[0]), ("GPL-3.0", texts["GPL-3.0"].replace("https:", "http:"))]
    rows += [("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, A. Person\nAll rights reserved.\n\n" + texts["BSD-3-Clause"])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.licence for r in licences.scan(docs).collect()} == {i: name for i, (name, _) in enumerate(rows)}


def test_quality_counts_and_verdicts(spark):
    plain = "the man of the house and the dog in the garden saw {} and {} with {} of {} near {}\n"
    rows = [(i, "en", "".join(plain.format(*(f"n{i}x{k}y{j}" for k in range(5))) for j in range(20))) for i in range(40)]
    junk = " ".join(f"$$$ ### &&& {i}" for i in range(100))
    rows += [(100, "en", junk), (101, None, None), (102, "en", "a b c d e f a b c d e\nx\nx\n \n "), (103, "en", "")]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()}
    assert len(got) == len(rows)
    assert not got[100].kept and not got[100].base_failed
    assert (got[101].n_words, got[101].base_failed, got[103].kept) == (0, True, False)
    r = got[102]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (13, 13, 0, 1, 10)


def test_short_texts_without_common_words_fail(spark):
    """Made-up texts of common and random words; those of random words alone fail whatever their length."""
    rng = random.Random(5)
    common = "the of and to in a is was for on with as by at from it".split()
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    text = lambda n, share: " ".join(rng.choice(common) if rng.random() < share else word() for _ in range(n))
    rows = [(i, "en", text(60 if i % 2 else 300, 0.6)) for i in range(60)] + [(100, "en", text(60, 0)), (101, "en", text(300, 0))]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if not r.kept} == {100, 101}


def test_mixture_meets_targets(spark):
    rows = [("a", "en", 900), ("a", "de", 100), ("b", "en", 200), ("b", "de", 50), (None, "de", 40), (None, "en", 0)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long")
    source = spark.createDataFrame([("a", 0.5), ("b", 0.3), (None, 0.2)], "source string, share double")
    lang = spark.createDataFrame([("en", 0.5), ("de", 0.5)], "lang string, share double")
    got = mixing.rake(cells, {"source": source, "lang": lang}).collect()
    total = sum(r.tokens * r.factor for r in got)
    for name, value, share in [("source", "a", 0.5), ("source", "b", 0.3), ("source", None, 0.2), ("lang", "en", 0.5)]:
        assert sum(r.tokens * r.factor for r in got if r[name] == value) / total == pytest.approx(share, abs=0.002)
    assert {r.gap <= mixing.TOLERANCE for r in got} == {True}
    only = {"source": spark.createDataFrame([("a", 1.0)], "source string, share double"), "lang": spark.createDataFrame([("fr", 1.0)], "lang string, share double")}
    assert all(r.gap > 0.5 for r in mixing.rake(cells, only).collect())  # no cell is in French


def test_targets_of_one_language_sources_can_be_met(spark):
    """Sources that hold one language each, or one that no other holds, against a plain loop."""
    rows = [("a", "en", "0", 900), ("b", "en", "1", 150), ("c", "de", "0", 400), ("c", "de", "1", 30), (None, "fr", None, 7), ("d", "en", None, 0)]
    table = np.array([r[3] for r in rows], float)
    flat = np.where(table > 0, table, 0) ** mixing.FLATTEN
    flat, factor = flat / flat.sum() * table.sum(), np.ones(len(rows))
    for _ in range(200):
        for m in range(3):
            for value in {r[m] for r in rows}:
                own = np.array([r[m] == value for r in rows])
                if table[own].sum():
                    factor[own] *= flat[own].sum() / (table * factor)[own].sum()
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    got = {(r.source, r.lang, r.topic): r for r in mixing.rake(cells, mixing.flattened_targets(cells)).collect()}
    assert max(r.gap for r in got.values()) <= mixing.TOLERANCE
    for row, f in zip(rows, factor):
        assert row[3] * got[row[:3]].factor == pytest.approx(row[3] * f, abs=2 * mixing.TOLERANCE * table.sum())


def test_topics_part_texts_by_their_words(spark):
    """Made-up texts about two subjects, without a common word."""
    rng = random.Random(2)
    words = [[f"{kind}{chr(97 + i)}{chr(98 + i)}" for i in range(20)] for kind in ("sea", "law")]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words[i % 2], k=80))) for i in range(200)] + [(900, None), (901, "12 $")], "doc_id long, text string")
    got = {r.doc_id: r.topic for r in topics.assign(docs, topics.learn(docs)).collect()}
    assert not {got[i] for i in range(0, 200, 2)} & {got[i] for i in range(1, 200, 2)}
    assert got[900] is None and got[901] is None


def test_topics_are_learned_from_every_text(spark):
    """Made-up texts, far more than 5,000, each with words of a common subject."""
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "sea wave ship").otherwise("law court judge").alias("text"))
    weights = topics.learn(docs).stages[0]
    assert weights.numDocs == 12_000 and sorted(n for n in weights.docFreq if n) == [4000] * 3 + [8000] * 3


def test_topics_learned_from_disk_hold_no_counts_in_memory(spark):
    """Made-up texts of some 200 different words take over 2,000 bytes each as counts."""
    words = F.transform(F.sequence(F.lit(1), F.lit(200)), lambda i: F.translate((F.col("id") * i % 997).cast("string"), "0123456789", "abcdefghij"))
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words).alias("text"))
    with ThreadPoolExecutor(1) as pool:
        learning, held = pool.submit(topics.learn_counted, topics.counted(docs), on_disk=True), 0
        while not learning.done():
            held = max([held, *(r.memSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo())])
            time.sleep(0.02)
    assert learning.result().stages[0].numDocs == 1000 and held < 200 * 1000


def test_sample_keeps_columns_and_handles_odd_rows(spark):
    rows = [(i, "a b c" if i % 5 else None, "en" if i % 2 else None, f"s{i % 3}", 1.0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, weight double")
    assert mixing.draw(docs).count() == 200
    kept = mixing.sample_to_targets(docs)
    assert kept.columns == docs.columns and 0 < kept.count() <= 200
    assert mixing.sample_to_targets(docs.limit(0)).count() == 0


def test_rare_cell_thins_no_other(spark):
    schema = "doc_id long, text string, lang string, source string"
    rows = [(i, "some words " * 50, "en" if i % 3 else "de", f"s{i % 2}") for i in range(2000)]
    rare = (-1, "five words of its own", "xx", "rare")
    plain, mixed = (mixing.draw(spark.createDataFrame(r, schema), budget=1.0).collect() for r in (rows, [*rows, rare]))
    kept = [sum(r.sampled for r in found if r.doc_id >= 0) for found in (plain, mixed)]
    assert min(kept) > 0.9 * len(rows) and abs(kept[0] - kept[1]) < 0.01 * len(rows)
    assert next(r.copies for r in mixed if r.doc_id == -1) >= 2


def test_sample_has_the_budget(spark):
    docs = spark.createDataFrame([(i, "a b c d", "en" if i % 4 else "de", "s") for i in range(4000)], "doc_id long, text string, lang string, source string")
    for budget in (0.25, 2.5):
        drawn = mixing.sample_to_targets(docs, budget)
        assert drawn.count() == pytest.approx(4000 * budget, rel=0.1)
        assert drawn.distinct().count() == min(4000, drawn.count())


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 60_000 + "\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a", "x" * 2000), (2, None, "x" * 2000), (3, "u", long), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (7, "u", long), (5, "u", "short")]
    got = {tuple(r) for r in warc.stored_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w")).collect()}
    refers = {1: 2, 3: 7}
    expected = set()
    for i, _, html in pages:
        data = (html or "").encode()
        expected.add((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if i in refers else "response", refers.get(i)))
    assert got == expected
    payloads = {r.payload for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert long.encode() in payloads


def test_broken_records():
    with pytest.raises(warc.BrokenRecord):
        warc.http_payload(warc.HTTP_HEAD + b"5\r\nabc\r\n0\r\n\r\n")
    with pytest.raises(warc.BrokenRecord):
        list(warc.parse(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nabc"))
