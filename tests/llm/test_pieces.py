"""Ids of the encoder equal those of the SentencePiece library."""

from __future__ import annotations

import random

import sentencepiece

from histra.llm import pieces, vocabulary


def test_ids_equal_the_library():
    # made-up texts: random letters, long runs, characters outside the vocabulary
    draw = random.Random(3)
    texts = ["".join(draw.choices("abcdehilnorst  eéü\n.漢𠀀0011", k=draw.randint(0, 40))) for _ in range(3000)]
    texts += ["", "   ", " a  b ", "a" * 5000, "aaaaaaaaab" * 50, "x" * 300 + "é" * 50 + "\U0001f600" * 9, "\x00\x01"]
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary.default_model())
    encoder = pieces.Encoder(vocabulary.load(vocabulary.default_model()))
    assert [x.tolist() for x in encoder.encode(texts)] == library.encode(texts)
    assert len(encoder.encode([None])[0]) == 0
