"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public
vocabulary. A word's probability is the sum over all its segmentations into
pieces, found by a forward pass; a text's is the product over its words.
Probabilities are learned by expectation maximisation: a forward and a
backward pass give each piece's expected count, summed by Spark.

Learning counts the words of all labelled documents first, so that its rounds
grow with the distinct words only; words longer than ``LONG`` are cut
there. Scoring reads whole texts and whole words, however long.
A text that is null or has no letter gets the language ``und`` and score 0.
Rows without a language are not learned from. With nothing to learn from,
every text is ``und``. Repeated rows are scored each, an empty table gives an
empty result, and further columns pass through whatever their names.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histra.llm.vocabulary import BLANK, Pieces
from histra.sources.tables import shared_work_root

ROUNDS = 4
#: A run of letters is one word. Signs such as a half or a Roman numeral are no letters.
WORD = regex.compile(r"\p{L}+")
#: Turns the ASCII bytes that are no letters into blanks.
BLANKS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
#: Words of up to this length are segmented side by side, longer ones alone.
LONG = 40
#: Starts in a long word that are looked up at once.
STRETCH = 50_000
#: Probability mass kept for letters that the vocabulary lacks, and added to every piece's count.
UNKNOWN = 1e-7
PRIOR = 0.01
UNDETERMINED = "und"
#: Characters of text scored at once, words segmented at once, and runs whose scores or counts a task remembers.
BLOCK = 2_000_000
WORDS = 10_000
REMEMBERED = 400_000


class Lattice:
    """All pieces in a list of words, by start and length.

    Words are grouped by length, so that a pass moves through all words of a
    length together."""

    def __init__(self, pieces: Pieces) -> None:
        # other pieces can't be part of a word
        kept = [i for i, p in enumerate(pieces.text) if p == BLANK or WORD.fullmatch(p.removeprefix(BLANK))]
        self.longest = max((len(pieces.text[i]) for i in kept), default=1)
        hashes = self._hash([pieces.text[i] for i in kept])
        order = np.argsort(hashes)
        self.hashes, self.of = hashes[order], np.asarray(kept)[order]
        self.size = len(pieces.text)
        self.likely = np.zeros(1 << 20, bool)  # by a hash's top bits: most strings are no piece
        self.likely[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def _points(words: list[str]) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)

    @staticmethod
    def _step(h: np.ndarray, c: np.ndarray) -> np.ndarray:
        h = (h ^ (c + np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(29))

    def _hash(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words), np.uint64)
        for i, word in enumerate(words):
            for c in self._points([word]):
                out[i : i + 1] = self._step(out[i : i + 1], np.array([c]))
        return out

    def edges(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places in ``words``, pieces): pieces[w, start, length - 1], ``size`` where there is none."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(lengths):
            every = np.nonzero(lengths == n)[0]
            for at in np.split(every, range(WORDS, len(every), WORDS)):
                # words lie side by side in memory, since passes take one letter of all words at a time
                chars = np.ascontiguousarray(self._points([words[i] for i in at]).reshape(-1, n).T)
                found = np.full((min(self.longest, n), n, len(at)), self.size, np.int32)
                h = np.zeros(chars.shape, np.uint64)
                for k, pieces in enumerate(found):
                    h = self._step(h[: n - k], chars[k:])
                    some = np.flatnonzero(self.likely[h >> np.uint64(44)])
                    wanted = h.ravel()[some]
                    place = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
                    pieces.ravel()[some] = np.where(self.hashes[place] == wanted, self.of[place], self.size)
                yield at, found.transpose(2, 1, 0)


def _forward(found: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations up to each place; ``chance`` is
    [piece, language], its last row for no piece."""
    words, n, most = found.shape
    total = np.zeros((n + 1, words, chance.shape[1]))
    total[0] = 1
    for end in range(1, n + 1):
        total[end] = total[end - 1] * np.maximum(chance[found[:, end - 1, 0]], UNKNOWN)
        for k in range(1, min(end, most)):
            piece = found[:, end - 1 - k, k]
            some = np.flatnonzero(piece < len(chance) - 1)
            total[end][some] += total[end - 1 - k][some] * chance[piece[some]]
    return total


def _long_word_score(word: str, lattice: Lattice, chance: np.ndarray) -> np.ndarray:
    """log10 probability of a word of any length in each language. Only the
    places that a piece can still reach are held, rescaled at every letter."""
    most = min(lattice.longest, len(word))
    ahead, log = np.zeros((most + 1, chance.shape[1])), np.zeros(chance.shape[1])
    ahead[0] = 1
    for at in range(0, len(word), STRETCH):
        some = word[at : at + STRETCH + most - 1]
        ((_, found),) = lattice.edges([some])
        for pieces in found[0, : min(STRETCH, len(word) - at)]:
            step = np.zeros_like(ahead[1:])
            step[: len(pieces)] = chance[pieces]
            np.maximum(step[0], UNKNOWN, out=step[0])
            ahead[:-1] = ahead[1:] + ahead[0] * step
            ahead[-1] = 0
            scale = ahead[0].copy()
            ahead /= scale
            log += np.log10(scale)
    return log


def word_scores(words: list[str], lattice: Lattice, chance: np.ndarray) -> np.ndarray:
    """log10 probability of each word in each language."""
    out = np.zeros((len(words), chance.shape[1]))
    short = np.array([i for i, w in enumerate(words) if len(w) <= LONG], np.int64)
    for at, found in lattice.edges([words[i] for i in short]):
        out[short[at]] = np.log10(_forward(found, chance)[-1])
    for i in np.setdiff1d(np.arange(len(words)), short):
        out[i] = _long_word_score(words[i], lattice, chance)
    return out


class RunScores:
    """Number of words and their summed scores for the runs of a task, computed
    once for runs that return. When too many are remembered, all are forgotten
    and computed anew."""

    def __init__(self, lattice: Lattice, chance: np.ndarray) -> None:
        self.lattice, self.chance = lattice, chance
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, 1 + chance.shape[1]))

    def _computed(self, runs: list[str]) -> np.ndarray:
        words = [words_of(run) for run in runs]
        owner = np.repeat(np.arange(len(runs)), [len(own) for own in words])
        distinct = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        scores = word_scores(list(distinct), self.lattice, self.chance)[[distinct[w] for own in words for w in own]]
        return np.stack([np.bincount(owner, x, len(runs)) for x in (None, *scores.T)], 1)

    def __call__(self, runs: list[str]) -> np.ndarray:
        new = [r for r in set(runs) if r not in self.places]
        if len(new) + len(self.places) > REMEMBERED:
            self.places, self.scores, new = {}, self.scores[:0], list(set(runs))
        if new:
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.scores = np.concatenate([self.scores, self._computed(new)])
        return self.scores[np.fromiter(map(self.places.__getitem__, runs), np.int64, len(runs))]


def expected_counts(words: list[str], weights: np.ndarray, lattice: Lattice, chance: np.ndarray) -> np.ndarray:
    """Expected count of each piece over all segmentations of weighted words of one language."""
    counts = np.zeros(lattice.size + 1)
    for at, found in lattice.edges(words):
        ahead, (_, n, most) = _forward(found, chance)[:, :, 0], found.shape
        behind = np.zeros_like(ahead)
        behind[n] = 1
        weight = weights[at] / ahead[n]
        for start in range(n - 1, -1, -1):
            for k in range(min(n - start, most)):
                piece = found[:, start, k]
                some = np.flatnonzero(piece < lattice.size) if k else slice(None)
                step = chance[piece[some], 0]
                share = (step if k else np.maximum(step, UNKNOWN)) * behind[start + k + 1][some]
                behind[start][some] += share
                np.add.at(counts, piece[some], weight[some] * ahead[start][some] * share)
    counts[-1] = 0
    return counts


def runs_of(text: str | None) -> list[str]:
    """The lower-cased text, split at blanks and ASCII characters that are no
    letters. Few runs differ, so each is searched only once for the letters of
    all scripts, which takes far longer."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(BLANKS).decode("utf-8", "surrogatepass").split()


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, each marked as a word's start."""
    text = (text or "").lower()
    return [BLANK + text] if text.isascii() and text.isalpha() else [BLANK + w for w in WORD.findall(text)]


def learn(labelled: DataFrame, pieces: Pieces) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities [piece, language] from
    ``labelled`` (doc_id, text, lang)."""
    shared_work_root(labelled.sparkSession)
    labelled = labelled.where("lang is not null").select("text", "lang")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter[str]] = defaultdict(Counter)

        def parts() -> pa.RecordBatch:
            merged: defaultdict[tuple[str, str], int] = defaultdict(int)
            for lang, own in counts.items():
                for run, n in own.items():
                    for w in words_of(run):
                        for k in range(0, len(w), LONG):
                            merged[lang, w[k : k + LONG]] += n
            columns = [lang for lang, _ in merged], [w for _, w in merged], list(merged.values())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])

        for b in batches:
            for text, lang in zip(b.column(0), b.column(1)):
                counts[lang.as_py()].update(runs_of(text.as_py()))
                if sum(map(len, counts.values())) > REMEMBERED:
                    yield parts()
                    counts.clear()
        if any(counts.values()):
            yield parts()

    words = labelled.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    langs = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())
    if not langs:
        return [], np.zeros((len(pieces.text) + 1, 0))
    lattice = Lattice(pieces)
    chance = np.full((lattice.size + 1, len(langs)), 1 / lattice.size)
    chance[-1] = 0
    for _ in range(ROUNDS):
        now = labelled.sparkSession.sparkContext.broadcast(chance)

        def expect(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(now.value)
            for b in batches:
                of, words, n = np.array(b.column(0).to_pylist()), b.column(1).to_pylist(), b.column(2).to_numpy()
                for i, lang in enumerate(langs):
                    own = np.nonzero(of == lang)[0]
                    total[:, i] += expected_counts([words[j] for j in own], n[own].astype(float), lattice, now.value[:, i : i + 1])
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], ["piece", "lang", "n"])

        sums = words.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full_like(chance, PRIOR)
        counts[sums["piece"], sums["lang"]] += sums["n"]  # at most one row for each piece and language
        counts[-1] = 0
        chance = counts / counts.sum(0)
        now.unpersist()
    return langs, chance


def identify(docs: DataFrame, langs: list[str], chance: np.ndarray, pieces: Pieces) -> DataFrame:
    """One row per row of ``docs``, (row, lang_pred, score): ``row`` holds its
    columns, ``score`` is the language's probability given the text, all
    languages being equally likely beforehand."""
    lattice, model = Lattice(pieces), docs.sparkSession.sparkContext.broadcast(chance)
    remembered: list[RunScores] = []

    def texts_score(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        runs, sizes = [], []
        for text in texts:
            found = runs_of(text)
            runs += found
            sizes.append(len(found))
        if not remembered:
            remembered.append(RunScores(lattice, model.value))
        owner, scores = np.repeat(np.arange(len(texts)), sizes), remembered[0](runs)
        words, *total = (np.bincount(owner, x, len(texts)) for x in scores.T)
        total = np.stack(total, 1)
        odds = 10 ** np.maximum(total - total.max(1, keepdims=True), -300)
        best, known = total.argmax(1), words > 0
        names = [langs[i] if ok else UNDETERMINED for i, ok in zip(best, known)]
        return names, np.where(known, 1 / odds.sum(1), 0.0)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not langs:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
        names, scores = [], []
        block = (texts.str.len().fillna(0).cumsum() // BLOCK).astype(int)
        for _, some in texts.groupby(block.to_numpy()):
            n, s = texts_score(some.tolist())
            names += n
            scores.append(s)
        return pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores) if scores else []})

    # without this, a filter on the result would have every text scored twice
    once = predict.asNondeterministic()
    return docs.select(F.struct("*").alias("row"), once(F.col("text")).alias("found")).select("row", "found.lang_pred", "found.score")


def drop_undetermined(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``docs`` without texts that have no letter, columns unchanged but for
    ``lang``, which gets the prediction where it was null. A text in a language
    that was not learned stays, and its prediction is the nearest learned one."""
    found = identify(docs, *learn(docs, pieces), pieces).where(F.col("lang_pred") != UNDETERMINED)
    kept = [F.coalesce("row.lang", "lang_pred").alias("lang") if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns]
    return found.select(*kept)
