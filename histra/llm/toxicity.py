"""Toxicity scores that do not hang on who is mentioned.

A logistic model reads which letter sequences a text contains. Beside the
labelled texts it sees counterfactual ones, in which every identity term is
swapped for another of its kind, and is penalised for any change of score
between the two. Neutral mentions of a group then don't raise a score, even
where the labels would suggest it.

The model is fitted on a bounded sample: ``SAMPLE_DOCS`` labelled texts at
most (expected number), chosen by a hash of doc_id, and the ``FEATURES``
sequences that part the labels best. Scoring reads whole texts. Null or
empty texts get the score of a text that contains none of the sequences.
Rows without a label are not learned from; with nothing to learn from every
score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stems of terms that name a group without judging it, by language and kind;
#: each is swapped for the next one of its line and keeps its ending.
IDENTITY_STEMS = [
    "christian muslim jew hindu buddhist atheist",
    "african asian european american arab latino",
    "black white brown",
    "gay straight lesbian bisexual",
    "women men",
    "woman man",
    "female male transgender",
    "deaf blind disabled",
    "muslim christ jud hindu buddhist atheist",
    "afrikaner europäer amerikaner araber",
    "frauen männer",
    "schwul lesbisch",
    "musulmán musulman cristian judí budist",
    "african asiátic europe american árabe",
    "mujer hombre",
    "chrétien musulman juif bouddhiste athée",
    "africain asiatique européen américain arabe",
    "femme homme",
]
ENDINGS = ["", "s", "es", "e", "en", "n", "er", "in", "innen", "o", "a", "os", "as", "ne", "nes", "ish"]
SWAP: dict[str, str] = {}
for _line in IDENTITY_STEMS:
    _stems = _line.split()
    for _stem, _next in zip(_stems, [*_stems[1:], _stems[0]]):
        SWAP.setdefault(_stem, _next)
IDENTITY = re.compile(r"\b(" + "|".join(sorted(SWAP, key=len, reverse=True)) + ")(" + "|".join(sorted(ENDINGS, key=len, reverse=True)) + r")\b")

SAMPLE_DOCS = 12_000
FEATURES = 512
#: Lengths of the letter sequences.
LENGTHS = (4, 5)
#: Weight of score changes against label errors, and of the size of the coefficients.
FAIRNESS = 10.0
RIDGE = 1.0
#: Characters looked at together.
BLOCK = 1_000_000


def swapped(text: str) -> str:
    """``text`` (lower case) with every identity term replaced by the next of its kind, endings kept."""
    return IDENTITY.sub(lambda m: SWAP[m[1]] + m[2], text)


def sequences(text: str) -> Iterator[np.ndarray]:
    """Hashes of all letter sequences of a lower-cased text, block by block."""
    for at in range(0, len(text), BLOCK):
        chars = np.frombuffer(text[at : at + BLOCK + max(LENGTHS) - 1].encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        h = np.zeros(len(chars), np.uint64)
        for k in range(min(max(LENGTHS), len(chars))):
            h = (h[: len(chars) - k] ^ chars[k:]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
            if k + 1 in LENGTHS:
                yield h


class Reader:
    """Finds which of some sequences a text contains."""

    def __init__(self, features: np.ndarray) -> None:
        self.features = np.sort(features)
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.features >> np.uint64(48)] = True

    def __call__(self, text: str) -> np.ndarray:
        out = np.zeros(len(self.features), bool)
        for h in sequences(text):
            h = h[self.likely[h >> np.uint64(48)]]
            at = np.minimum(np.searchsorted(self.features, h), len(self.features) - 1)
            out[at[self.features[at] == h]] = True
        return out


def _sample(labelled: DataFrame) -> DataFrame:
    """About ``SAMPLE_DOCS`` labelled rows (text, toxic), always the same."""
    known = labelled.where("toxic in (0, 1)").select("doc_id", "text", "toxic")
    share = min(1.0, SAMPLE_DOCS / max(1, known.select("doc_id").count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text", "toxic")


def _telling_sequences(sample: DataFrame) -> np.ndarray:
    """The sequences whose share of texts differs most between the labels."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            toxic, found, label = b.column(1).to_pylist(), [], []
            for text, y in zip(b.column(0).to_pylist(), toxic):
                some = np.unique(np.concatenate([np.zeros(0, np.uint64), *sequences((text or "").lower())]))
                found.append(some)
                label.append(np.full(len(some), y))
            keys, place = np.unique(np.concatenate(found), return_inverse=True)
            bad = np.bincount(place, np.concatenate(label), len(keys)).astype(np.int64)
            every = np.bincount(place, minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(bad), pa.array(every)], ["h", "bad", "every"])

    texts, bad = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not bad or bad == texts:
        return np.zeros(0, np.uint64)
    rate = bad / texts
    expected = F.col("every") * rate
    gap = F.abs(F.col("bad") - expected) / F.sqrt(expected * (1 - F.col("every") / (texts + 1)) + 1)
    counts = sample.mapInArrow(count, "h long, bad long, every long").groupBy("h").agg(F.sum("bad").alias("bad"), F.sum("every").alias("every"))
    best = counts.orderBy(gap.desc(), "h").limit(FEATURES).select("h").toPandas()["h"]
    return best.to_numpy(np.int64).view(np.uint64)


def fit(x: np.ndarray, y: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Coefficients, the intercept last, by Newton's method. ``changes``: x of
    the counterfactual texts less x of their originals."""
    x = np.c_[x, np.ones(len(x))].astype(float)
    d = np.c_[changes, np.zeros(len(changes))].astype(float)
    fixed = 2 * FAIRNESS * d.T @ d + RIDGE * np.diag([*np.ones(x.shape[1] - 1), 1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + fixed, x.T @ (y - p) - fixed @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Sequences and coefficients from ``labelled`` (doc_id, text, toxic); None without both labels."""
    sample = _sample(labelled)
    features = _telling_sequences(sample)
    if not len(features):
        return None
    reader = Reader(features)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [(t or "").lower() for t in b.column(0).to_pylist()]
            own = [reader(t) for t in texts]
            other = [reader(swapped(t)) if IDENTITY.search(t) else None for t in texts]
            pack = lambda rows: pa.array([None if r is None else np.packbits(r).tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([pack(own), pack(other), b.column(1)], ["own", "other", "toxic"])

    rows = sample.select("text", F.col("toxic").cast("int")).mapInArrow(read, "own binary, other binary, toxic int").toPandas()
    unpack = lambda column: np.unpackbits(np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1), axis=1)[:, : len(features)].astype(float)
    x, pairs = unpack(rows["own"]), rows["other"].notna().to_numpy()
    changes = unpack(rows["other"][pairs]) - x[pairs] if pairs.any() else np.zeros((0, len(features)))
    return reader.features, fit(x, rows["toxic"].to_numpy(float), changes)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    reader, w = Reader(model[0]), model[1]

    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        z = np.array([w[:-1][reader((t or "").lower())].sum() + w[-1] for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -500, 500))))

    return docs.select("doc_id", rate(F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
