"""The corpus pipeline from documents to token ids, odd rows included."""

from __future__ import annotations

import random

import sentencepiece

import corpus_pipeline
from histra.llm import vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, topic long"


def test_documents_become_ids(spark, tmp_path):
    """Made-up texts: copies, near copies, texts without letters, a very long one, and one-language sources."""
    rng = random.Random(8)
    words = {g: [f"{g}{a}{b}" for a in "abcdefgh" for b in "uvwxyz"] for g in ("en", "de")}
    text = lambda g: " ".join(rng.choices(words[g], k=120))
    rows = [(i, text(g), g, g + "_site") for i, g in enumerate(["en", "de"] * 60)]
    rows += [(200 + i, rows[0][1], "en", "copies") for i in range(40)]
    rows += [(300, rows[2][1] + " ", "en", "near"), (301, None, None, None), (302, "½ ² Ⅷ 12", "en", "s"), (303, "", "en", "s"), (304, text("en") * 300, None, "long")]
    spark.createDataFrame([(*r, None, "clash", 1) for r in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary.default_model())
    texts = {r[0]: r[1] for r in rows}
    assert all(r.round_trip and r.piece_ids == model.encode(texts[r.doc_id]) for r in got)
    kept = {r.doc_id for r in got}
    assert not kept & {301, 302, 303}  # nothing to tell a language by
    assert len(kept & {0, *range(200, 240)}) <= 1 and len(kept & {2, 300}) <= 1
    assert len(kept) > 100


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
