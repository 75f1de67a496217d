"""Pieces of a public SentencePiece model file."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cache

import sentencepiece

#: Stands for a blank inside pieces.
BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"


def default_model() -> str:
    """Path of the model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@dataclass(frozen=True)
class Pieces:
    """Text pieces with their ids, best (first merged) first, and the ids of the 256 bytes."""

    text: tuple[str, ...]
    ids: tuple[int, ...]
    byte_ids: tuple[int, ...]


@cache
def load(model_file: str) -> Pieces:
    """Read a model; driver only, tasks get the result with their code."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    every = range(model.get_piece_size())
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    plain.sort(key=lambda i: -model.get_score(i))
    byte_ids = tuple(i for i in every if model.is_byte(i))
    return Pieces(tuple(map(model.id_to_piece, plain)), tuple(plain), byte_ids)
