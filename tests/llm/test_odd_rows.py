"""What every document operator promises for odd rows: one result a row, equal
results for equal texts, no clash with further columns, nothing from nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from histra.llm import exact_dedup, improbable, kneser_ney, language, licences, mixing, pieces, quality, simhash, toxicity, vocabulary

#: Names that operators use inside or return, held by further columns.
CLASHING = ["row", "digest", "fingerprint", "words", "common", "classes", "licence", "lines", "score", "of", "part", "tokens", "topic", "n", "root", "edge", "weight"]


def learned_languages(docs):
    known = vocabulary.load(vocabulary.default_model())
    langs, chance = language.learn(docs, known)
    return language.identify(docs, langs, chance, known).select("row.doc_id", "lang_pred", "score")


def toxicity_of(docs):
    labelled = docs.where("doc_id < 40").select("doc_id", "text", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    return toxicity.score(docs, toxicity.learn(labelled))


OPERATORS = {
    "copies": exact_dedup.copy_groups,
    "near copies": simhash.near_duplicate_groups,
    "licences": licences.scan,
    "quality": quality.judge,
    "toxicity": toxicity_of,
    "language": learned_languages,
    "model": lambda docs: kneser_ney.score(docs, docs),
    "ids": lambda docs: pieces.encoded_documents(docs, vocabulary.load(vocabulary.default_model())),
    "mixture": lambda docs: mixing.draw(docs, budget=1.0).drop("row"),
    "features": lambda docs: improbable.compare_with_edits(docs, improbable.entropy_rarity(docs)),
}
#: Results that depend on the row, not on its text alone.
OF_ROW = {"doc_id", "kept", "copies", "edited_sha256", "edited_fingerprint", "near_edited", "near_next"}


def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "web" if i % 2 else None, None if t is None else len(t)) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    return docs.withColumns({name: F.lit("clash") for name in CLASHING})


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, name):
    texts = [(i, f"Plain words number {i} about the river and the {'good' if i % 2 else 'awful'} town") for i in range(40)]
    texts += [(50, None), (51, None), (52, ""), (53, " \n\t "), (54, "½ ² Ⅷ"), (55, "𝒳 \u0000 é"), (56, "a"), (57, "a"), (57, "a")]
    texts += [(60, "word " * 200_000), (61, "x" * 300_000), (62, "\n" * 50_000)]
    got = OPERATORS[name](documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in texts)
    text_of, seen = dict(texts), {}
    for r in got:
        key = (text_of[r.doc_id] or "", r.doc_id % 6 if name in ("mixture", "quality") else 0)
        result = {k: v for k, v in r.asDict().items() if k not in OF_ROW and k != "probability"}
        assert seen.setdefault(key, result) == result


@pytest.mark.parametrize("name", OPERATORS)
def test_nothing_from_nothing(spark, name):
    assert OPERATORS[name](documents(spark, [])).count() == 0
