"""Perplexity under an interpolated modified Kneser-Ney trigram model.

Words are counted and numbered first, common ones lowest, so that counts of
word triples travel as small numbers that compress well. Every task counts the
triples of its texts and deals them out by their middle word, those around a
common word by their first two. One task for each range merges what it gets and
stores it in the shared work folder. What it knows of pairs goes into the next
deal, what that knows of single words into the last. No entry is dropped, and
ranges are added as the corpus grows, so that each fits a task.

Stored entries are found by a 64-bit hash. Its upper bits follow from the place
in the file, so only the lower ones are written. What follows two words is
stored only where they come twice or more: if they come once, one word does.

Scoring: workers map the stored arrays into memory and look up the words of a
batch of texts range by range, so they hold none of the arrays. A range is one
file, mapped only while it is searched. The shared folder must therefore be
mounted as a file system. The arrays are removed once all texts are scored.

Words are the runs between white space with A-Z lower-cased; every text ends
with one end token, which counts. A null text is empty: just an end token.
With nothing to learn from, all words are equally unlikely. Rows that repeat
are learned from and scored each, and columns other than doc_id and text are
not read.
"""

from __future__ import annotations

import mmap
import os
import shutil
import uuid
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histra.sources.tables import local_path, new_run_folder, shared_work_root

#: Hash of the mark after a text, which counts as a word.
END = np.uint64(2)
#: Numbers of words that training lacks and of the marks before a text (two stand there); other words follow.
UNKNOWN, START, FIRST = 0, 1, 2
#: Words for each range, the most common ones, whose triples are spread over all ranges.
COMMON = 4
#: Characters of training text for each range of hashes, and tokens handled at once.
RANGE_CHARS = 16_000_000
TOKENS = 2_000_000


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens, the place of each token among them, and
    tokens of each text. The last hash is that of the end token."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    text, words = pc.list_parent_indices(split), split.flatten()
    real = pc.not_equal(words, "")  # white space at either end leaves an empty word
    text, words = text.filter(real).to_numpy(), words.filter(real).dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    distinct = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    sizes = np.bincount(text, minlength=len(texts)) + 1
    place = np.full(sizes.sum(), len(distinct))
    place[np.arange(len(text)) + text] = words.indices.to_numpy()
    return np.append(distinct, END), place, sizes


def before(words: np.ndarray, sizes: np.ndarray, start: int = START) -> np.ndarray:
    """What stands before each token, ``start`` at the start of a text."""
    out = np.roll(words, 1)
    out[np.cumsum(sizes) - sizes] = start
    return out


def mixed(*numbers: np.ndarray) -> np.ndarray:
    """One evenly spread hash for each row of word numbers."""
    key = np.zeros(1, np.uint64)
    for x in numbers:
        key = (key ^ x.astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
        key = (key ^ (key >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        key = (key ^ (key >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        key ^= key >> np.uint64(31)
    return key


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``TOKENS`` tokens at most; the texts are the last column."""
    for b in batches:
        sizes = pc.fill_null(pc.utf8_length(b.column(b.num_columns - 1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // (6 * TOKENS), prepend=-1))
        for at, end in zip(cuts, [*cuts[1:], len(sizes)]):
            yield b.slice(at, end - at)


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Places at which one of the arrays changes, the first included."""
    new = np.zeros(len(sorted_keys[0]), bool)
    new[:1] = True
    for k in sorted_keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def _summed(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of ``keys``, sorted by the first and so on, and the sums of their counts."""
    packed, free = [], -1  # fewer and wider keys sort faster
    for k in keys:
        width = int(k.max(initial=0)).bit_length()
        if width > free:
            packed.append(k.astype(np.uint64))
            free = 64 - width
        else:
            packed[-1] = packed[-1] << np.uint64(width) | k.astype(np.uint64)
            free -= width
    order = np.lexsort(packed[::-1]) if len(packed) > 1 else np.argsort(packed[0])
    at = _starts(*(k[order] for k in packed))
    return [k[order[at]] for k in keys], np.add.reduceat(counts[order].astype(np.int64), at) if len(at) else counts[:0].astype(np.int64)


def _packed(x: np.ndarray) -> bytes:
    """An array of numbers that aren't negative, compressed with all lowest bytes first."""
    x = x.astype(np.min_scalar_type(int(x.max(initial=0))))
    planes = x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()
    return bytes([x.itemsize]) + len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(b: bytes) -> np.ndarray:
    planes = pa.decompress(b[9:], int.from_bytes(b[1:9], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(b[0], -1).T.copy().view(f"<u{b[0]}")[:, 0].astype(np.uint64)


#: What tasks send each other: packed arrays for a range, or sums for the model (range -1).
#: The first array is sorted and sent as differences.
_PART = pa.schema([("range", pa.int32()), ("arrays", pa.list_(pa.binary()))])
_PART_SQL = "range int, arrays array<binary>"
_LEVELS = ("triple", "pair", "word", "totals")


def _rows(rows: Iterable[tuple[int, list[np.ndarray]]]) -> pa.Table:
    ranges, arrays = [], []
    for r, (first, *others) in rows:
        ranges.append(r)
        arrays.append([_packed(np.diff(first.astype(np.uint64), prepend=np.uint64(0))), *map(_packed, others)])
    return pa.table([pa.array(ranges, pa.int32()), pa.array(arrays, pa.list_(pa.binary()))], schema=_PART)


def _arrays(packed: list[bytes]) -> list[np.ndarray]:
    first, *others = map(_unpacked, packed)
    return [np.cumsum(first, dtype=np.uint64), *others]


def _columns(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """The arrays of all rows, each joined over the rows; the last holds counts."""
    *keys, counts = (np.concatenate(part) for part in zip(*map(_arrays, table["arrays"].to_pylist())))
    return keys, counts


def _dealt(ranges: np.ndarray, arrays: list[np.ndarray]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """A row for each range, in which the arrays keep their order."""
    order = np.argsort(ranges, kind="stable")
    at = _starts(ranges[order])
    for a, b in zip(at, [*at[1:], len(order)]):
        yield int(ranges[order[a]]), [x[order[a:b]] for x in arrays]


def _about(counts: np.ndarray) -> np.ndarray:
    """Per entry what its context sums: the count, and whether it is 1, 2 or more."""
    return np.stack([counts, counts == 1, counts == 2, counts > 2], 1).astype(np.int64)


def _count_of_counts(x: np.ndarray) -> np.ndarray:
    return np.array([(x == k).sum() for k in (1, 2, 3, 4)])


def _store(folder: str, name: str, keys: np.ndarray, columns: np.ndarray) -> None:
    """Write keys with their columns as one file, under its final name in one
    step, so that repeated or doubled tasks do no harm.

    Keys are put into slots by the bits below those that all of them share;
    a slot holds a few, of which only the bits below are written. A column is
    as wide as most of its values need, and larger ones stand in a list."""
    order = np.argsort(keys)
    keys, columns = keys[order], columns[order]
    differ = int(keys[0] ^ keys[-1]).bit_length() if len(keys) else 0
    near = differ - len(keys).bit_length()
    below = min((min(max(near + k, 0), differ) for k in (1, 2, 3)), key=lambda b: len(keys) * np.min_scalar_type((1 << b) - 1 >> 32).itemsize + (4 << differ - b))
    slots = (keys >> np.uint64(below)) - (keys[:1] >> np.uint64(below)) if below < 64 else np.zeros(len(keys), np.uint64)
    rest = keys & np.uint64((1 << below) - 1)
    arrays = [np.searchsorted(slots, np.arange(int(slots.max(initial=0)) + 2, dtype=np.uint64)).astype(np.uint32), rest.astype(np.uint32)]
    high = rest >> np.uint64(32)
    arrays.append(high.astype(np.min_scalar_type(int(high.max(initial=0)))))
    for c in columns.T:
        c = c.astype(np.uint64)
        kind, large = min(((t, np.flatnonzero(c >= np.iinfo(t).max)) for t in (np.uint8, np.uint16, np.uint32, np.uint64)), key=lambda x: x[0]().itemsize * len(c) + 12 * len(x[1]))
        arrays += [np.minimum(c, np.iinfo(kind).max).astype(kind), large.astype(np.uint32), c[large]]
    part = f"{folder}/{uuid.uuid4().hex}.part"
    with open(part, "wb") as f:
        first = int(keys[0] >> np.uint64(below)) if len(keys) and below < 64 else 0
        f.write(np.array([len(arrays), below, first, *(n for x in arrays for n in (x.itemsize, len(x)))], "<u8").tobytes())
        for x in arrays:
            f.write(x.tobytes() + bytes(-x.nbytes % 8))
    os.replace(part, f"{folder}/{name}")


def _found(path: str, keys: np.ndarray, width: int) -> np.ndarray:
    """The columns of a stored file at ``keys``, 0 where they aren't stored."""
    out = np.zeros((len(keys), width), np.int64)
    if not os.path.exists(path):
        return out
    with open(path, "rb") as f:
        data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
    n, below, first = np.frombuffer(data, "<u8", 3).tolist()
    arrays, at = [], 24 + 16 * n
    for size, length in np.frombuffer(data, "<u8", 2 * n, 24).reshape(-1, 2).tolist():
        arrays.append(np.frombuffer(data, f"<u{size}", length, at))
        at += size * length + -size * length % 8
    slots, low, high, *columns = arrays
    slot = (keys >> np.uint64(below)) - np.uint64(first) if below < 64 else np.zeros(len(keys), np.uint64)
    asked = np.flatnonzero(slot < len(slots) - 1)  # smaller ones wrap around and are large
    slot, rest = slot[asked].astype(np.int64), keys[asked] & np.uint64((1 << below) - 1)
    start = slots[slot].astype(np.int64)
    held = slots[slot + 1] - start
    at = np.arange(held.sum()) + np.repeat(start - np.cumsum(held) + held, held)
    same = np.flatnonzero(low[at] == np.repeat(rest.astype(np.uint32), held))
    at, asker = at[same], np.repeat(np.arange(len(asked)), held)[same]
    same = high[at] == rest[asker] >> np.uint64(32)
    at, asker = at[same], asked[asker[same]]
    for k in range(width):
        small, places, large = columns[3 * k : 3 * k + 3]
        value = small[at]
        listed = value == np.iinfo(small.dtype).max
        value = value.astype(np.int64)
        value[listed] = large[np.searchsorted(places, at[listed])]
        out[asker, k] = value
    return out


class Words:
    """The numbered words, in a folder whose files each hold a range of hashes."""

    def __init__(self, folder: str, bits: int) -> None:
        self.folder, self.bits = folder, bits

    def range_of(self, keys: np.ndarray) -> np.ndarray:
        """The range that a hash falls into by its top bits."""
        return (keys >> np.uint64(64 - self.bits)).astype(np.min_scalar_type((1 << self.bits) - 1)) if self.bits else np.zeros(len(keys), np.uint8)

    def _search(self, name: str, keys: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` columns of a table at ``keys``, 0 where they aren't stored."""
        out = np.zeros((len(keys), width), np.int64)
        for r, (keys, place) in _dealt(self.range_of(keys), [keys, np.arange(len(keys))]):
            out[place] = _found(f"{self.folder}/{name}-{r}", keys, width)
        return out

    def numbers(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of hashed words and their counts in training."""
        rank, count = self._search("word", words, 2).T
        return np.where(count > 0, FIRST + (rank << self.bits) + self.range_of(words), UNKNOWN), count

    def context_ranges(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Ranges of what follows two words: that of the second, or of both if
        the second is so common that it could fill much of a range."""
        return np.where(second < FIRST + (COMMON << self.bits), self.range_of(mixed(first, second)), self.range_of(mixed(second)))

    def within(self, ranges: np.ndarray, *numbers: np.ndarray) -> np.ndarray:
        """Hash of a row of words that falls into the given range."""
        return (ranges.astype(np.uint64) << np.uint64(64 - self.bits)) | mixed(*numbers) >> np.uint64(self.bits) if self.bits else mixed(*numbers)


class Model(Words):
    """The stored arrays with the totals of the corpus.

    Files by range: ``word`` holds numbers and counts, ``before`` how many words
    precede a word, ``triple`` and ``pair`` counts, ``after_pair`` and ``after_word``
    what follows a context (sum, and how many once, twice, more often)."""

    def __init__(self, folder: str, bits: int, sums: dict[str, list[int]]) -> None:
        super().__init__(folder, bits)
        self.tokens, self.types, self.preceded, followers = sums["totals"]
        self.discounts = {level: self._discounts(sums[level]) for level in _LEVELS[:3]}
        once, twice, *_ = sums["word"]
        self.kept = self.discounts["word"] @ [0, once, twice, followers - once - twice]

    @staticmethod
    def _discounts(c: list[int]) -> np.ndarray:
        """Discounts of counts 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
        out = [0.0, 0.5, 1.0, 1.5]  # for corpora too small to tell
        y = c[0] / (c[0] + 2 * c[1]) if c[0] else 0.0
        for k in (1, 2, 3):
            d = k - (k + 1) * y * c[k] / c[k - 1] if c[k - 1] else 0.0
            out[k] = d if 0 < d < k else out[k]
        return np.array(out)

    def _level(self, level: str, count: np.ndarray, after: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Probability from counts of one level, with what discounting frees given to the level below."""
        d, (total, *kinds) = self.discounts[level], after.T
        own = (count - d[np.minimum(count, 3)]) / np.maximum(total, 1)
        return np.where(total > 0, own + d[1:] @ kinds / np.maximum(total, 1) * lower, lower)

    def score(self, distinct: np.ndarray, place: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each of the ``tokens``: its count in training, and log10 of its base and of its model probability."""
        third, count = (np.append(x, last) for x, last in zip(self.numbers(distinct), (START, 0)))
        types = self._search("before", mixed(third), 1)[:, 0]
        after_word = self._search("after_word", mixed(third), 4)
        d = self.discounts["word"]
        unseen = (self.kept / self.preceded if self.preceded else 1.0) / (self.types + 1)
        chance = ((types - d[np.minimum(types, 3)]) / max(self.preceded, 1) + unseen)[place]
        previous = before(place, sizes, len(distinct))  # START was put last
        third, second = third[place], third[previous]
        first = before(second, sizes)
        pairs = self._search("pair", self.within(self.range_of(mixed(second)), second, third), 1)[:, 0]
        chance = self._level("pair", pairs, after_word[previous], chance)
        ranges = self.context_ranges(first, second)
        after_pair = self._search("after_pair", self.within(ranges, first, second), 4)
        come_once = (before(pairs, sizes, self.tokens) > 0) & (after_pair[:, 0] == 0)
        after_pair[come_once, :2] = 1
        triples = self._search("triple", self.within(ranges, first, second, third), 1)[:, 0]
        chance = self._level("triple", triples, after_pair, chance)
        count = count[place]
        return count, np.log10((count + 0.5) / (self.tokens + 0.5 * (self.types + 1))), np.log10(chance)


@cache
def _model(folder: str, bits: int, sums: tuple) -> Model:
    """One model for all tasks of a worker process."""
    return Model(folder, bits, {name: list(values) for name, values in sums})


def train(docs: DataFrame, folder: str) -> tuple[int, tuple]:
    """Count ``docs`` (text) into files in ``folder``; returns what ``Model`` needs beside them."""
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    bits = max(0, int(chars) // RANGE_CHARS).bit_length()
    known = Words(folder, bits)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _blocks(batches):
            words, place, _ = tokens(part.column(0))
            (words,), n = _summed([words], np.bincount(place, minlength=len(words)))
            yield from _rows(_dealt(known.range_of(words), [words, n])).to_batches()

    def merge_words(key: tuple, table: pa.Table) -> pa.Table:
        (words,), n = _summed(*_columns(table))
        rank = np.empty(len(n), np.int64)
        rank[np.argsort(-n, kind="stable")] = np.arange(len(n))
        _store(folder, f"word-{key[0].as_py()}", words, np.stack([rank, n], 1))
        return _rows([(-1, [np.array([3]), np.array([n.sum(), len(n), 0, len(n)])])])

    sums = np.zeros((4, 4), np.int64)

    def add(parts: DataFrame) -> None:
        for row in parts.select("arrays").collect():  # a few short rows for each range
            level, values = _arrays(list(map(bytes, row["arrays"])))
            sums[int(level[0])] += values.astype(np.int64)

    add(docs.select("text").mapInArrow(count_words, _PART_SQL).groupBy("range").applyInArrow(merge_words, _PART_SQL))
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _blocks(batches):
            words, place, sizes = tokens(part.column(0))
            numbers, place_of = np.unique(np.append(known.numbers(words)[0], START), return_inverse=True)
            third = place_of[place]  # places among this block's words are small enough to sort fast
            second = before(third, sizes, place_of[-1])
            triples, n = _summed([second, before(second, sizes, place_of[-1]), third], np.ones(len(third), np.int64))
            second, first, third = (numbers[x] for x in triples)
            for row in _dealt(known.context_ranges(first, second), [second, first, third, n]):
                yield from _rows([row]).to_batches()

    def merge_triples(key: tuple, table: pa.Table) -> pa.Table:
        (second, first, third), n = _summed(*_columns(table))
        ranges = np.full(1, key[0].as_py())
        _store(folder, f"triple-{ranges[0]}", known.within(ranges, first, second, third), n[:, None])
        heads = _starts(second, first)
        about = np.add.reduceat(_about(n), heads)
        often = about[:, 0] > 1
        _store(folder, f"after_pair-{ranges[0]}", known.within(ranges, first[heads], second[heads])[often], about[often])
        (second, third), preceded = _summed([second, third], np.ones(len(n), np.int64))
        return _rows([(-1, [np.array([0]), _count_of_counts(n)]), *_dealt(known.range_of(mixed(second)), [second, third, preceded])])

    def merge_pairs(key: tuple, table: pa.Table) -> pa.Table:
        r = key[0].as_py()
        if r < 0:
            return table
        (first, second), preceded = _summed(*_columns(table))
        heads = _starts(first)
        _store(folder, f"after_word-{r}", mixed(first[heads]), np.add.reduceat(_about(preceded), heads))
        _store(folder, f"pair-{r}", known.within(np.full(1, r), first, second), preceded[:, None])
        (words,), n = _summed([second], np.ones(len(second), np.int64))
        return _rows([(-1, [np.array([1]), _count_of_counts(preceded)]), *_dealt(known.range_of(mixed(words)), [words, n])])

    def merge_preceded(key: tuple, table: pa.Table) -> pa.Table:
        r = key[0].as_py()
        if r < 0:
            return table
        (words,), preceded = _summed(*_columns(table))
        _store(folder, f"before-{r}", mixed(words), preceded[:, None])
        return _rows([(-1, [np.array([2]), _count_of_counts(preceded)]), (-1, [np.array([3]), np.array([0, 0, preceded.sum(), 0])])])

    parts = docs.select("text").mapInArrow(count, _PART_SQL)
    for merge in (merge_triples, merge_pairs, merge_preceded):
        parts = parts.groupBy("range").applyInArrow(merge, _PART_SQL)
    add(parts)
    return bits, tuple(zip(_LEVELS, map(tuple, sums.tolist())))


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, train_tokens,
    base_score (a unigram model with half a count added) and score, both
    log10 probabilities of the whole text, and perplexity per token."""
    spark = docs.sparkSession
    shared_work_root(spark)
    folder = local_path(new_run_folder(spark, "ngrams"))
    if "://" in folder:
        raise ValueError(f"workers map files of the shared work folder into memory, so it has to be a mounted one: {folder}")
    folder = "/" + folder.lstrip("/")
    os.makedirs(folder)
    try:
        bits, sums = train(training, folder)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = _model(folder, bits, sums)
            for part in _blocks(batches):
                words, place, sizes = tokens(part.column(1))
                count, base, full = model.score(words, place, sizes)
                start = np.cumsum(sizes) - sizes
                known, base, full = (np.add.reduceat(x, start) for x in ((count > 0).astype(np.int64), base, full))
                columns = [part.column(0), sizes, known, np.full(len(sizes), model.tokens), base, full, 10 ** np.minimum(-full / sizes, 300)]
                names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

        schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema).checkpoint()
    finally:
        shutil.rmtree(folder)
