"""Document fingerprints from improbable byte windows.

A text is a sequence of overlapping byte windows. Windows with a common
entropy, such as plain prose of average variety, say little about a document;
those whose entropy is rare in the corpus say much. A window that is the
rarest of its neighbourhood many times over becomes a feature. Features go
into Bloom filters; when one is full, the next is begun, so a long text has a
chain of them. Two texts are as alike as their filters overlap beyond chance.

Selection looks at a window's surroundings only. So a text that was partly
replaced keeps the features of the rest, and long texts are read in pieces.

The rarity of entropies is counted over all texts by :func:`entropy_rarity`.
Keep its table to compare fingerprints of later corpora. A null text counts
as empty. A text without bytes has no features and an empty fingerprint; two
such texts are fully alike, one such text is unlike all others. A text shorter
than a window is one feature. Rows that repeat are compared one by one, an
empty table gives an empty result, and only doc_id and text are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histra.sources.tables import shared_work_root

#: Bytes of a window, a multiple of 8.
WINDOW = 16
#: Windows that compete for being the rarest, and how often one has to win.
AROUND, WINS = 32, 8
#: Entropies are told apart in thousandths of the highest one; windows below
#: ``DULL``, such as ruled lines, are taken only where there is nothing else.
LEVELS, DULL = 1001, 100
FILTER_BITS, BITS_A_FEATURE, FEATURES_A_FILTER = 2048, 5, 160
#: Bytes of text worked on at once.
PIECE, CHUNK = 1 << 16, 1 << 18
#: Filters of a chain held against others at once, so that very long texts need little memory.
COMPARED_AT_ONCE = 1024

_COUNTS = np.arange(WINDOW + 1)
_WEIGHT = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * (1 << 16)).astype(np.int64)
_STEP = np.diff(_WEIGHT)
_FULL = int(_WEIGHT[-1])


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level, 0 to 1000, of the window that starts at each byte but
    the last few. Sums are integers, so equal windows have equal levels
    wherever they stand."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    total = np.cumsum(_STEP[before])[WINDOW - 1 :]
    total[1:] -= np.cumsum(_STEP[after])[: len(total) - 1]
    return (_FULL - total) * (LEVELS - 1) // _FULL


def _buffers(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int, int, int]]]]:
    """Texts in buffers of about ``CHUNK`` bytes, cut into pieces with their
    surroundings: (text number, start of the piece's own windows in the
    buffer, their number, start and number of all its windows)."""
    parts, pieces, size = [], [], 0
    margin = bytes(AROUND)
    for number, text in enumerate(texts):
        windows = max(1, len(text) - WINDOW + 1) if text else 0
        for at in range(0, windows, PIECE):
            own, low, high = min(PIECE, windows - at), max(0, at - AROUND), min(windows, at + PIECE + AROUND)
            part = text[low : high + WINDOW - 1]
            part = part.ljust(high - low + WINDOW - 1, b"\0")
            start = size + AROUND
            pieces.append((number, start + at - low, own, start, high - low))
            parts += [margin, part]
            size += AROUND + len(part)
            if size >= CHUNK:
                yield np.frombuffer(b"".join([*parts, margin, margin]), np.uint8), pieces
                parts, pieces, size = [], [], 0
    if pieces:
        yield np.frombuffer(b"".join([*parts, margin, margin]), np.uint8), pieces


def _cover(spans: Iterable[tuple[int, int]], length: int) -> np.ndarray:
    edges = np.zeros(length + 1, np.int32)
    for start, n in spans:
        edges[start] += 1
        edges[start + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def _hash(windows: np.ndarray) -> np.ndarray:
    """64-bit hash of each row of bytes."""
    h = np.full(len(windows), 0x9E3779B97F4A7C15, np.uint64)
    for word in np.ascontiguousarray(windows).view("<u8").T:
        h = (h ^ word) * np.uint64(0xFF51AFD7ED558CCD)
        h ^= h >> np.uint64(32)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ h >> np.uint64(29)


def features(texts: list[bytes], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the selected windows, in order of their place."""
    numbers, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for data, pieces in _buffers(texts):
        level = entropy_levels(data)
        key = rarity[level] << 32 | np.arange(len(level))
        key[~_cover(((p[3], p[4]) for p in pieces), len(level))] = 1 << 62
        rarest, width = key, 1
        while width < AROUND:
            step = min(width, AROUND - width)
            rarest, width = np.minimum(rarest[:-step], rarest[step:]), width + step
        wins = np.bincount(rarest[rarest < 1 << 62] & 0xFFFFFFFF, minlength=len(level))
        chosen = np.flatnonzero((wins >= WINS) & _cover(((p[1], p[2]) for p in pieces), len(level)))
        owner = np.searchsorted([p[1] for p in pieces], chosen, "right") - 1
        numbers.append(np.array([p[0] for p in pieces])[owner])
        hashes.append(_hash(np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen]))
    return np.concatenate(numbers), np.concatenate(hashes)


def filters(texts: list[bytes], rarity: np.ndarray) -> list[np.ndarray]:
    """Chain of Bloom filters of each text, as rows of bits."""
    number, h = features(texts, rarity)
    new = np.sort(np.unique(np.rec.fromarrays([number, h]), return_index=True)[1])  # a repeated feature counts once
    number, h = number[new], h[new]
    ends = np.searchsorted(number, np.arange(len(texts) + 1))
    chain = -(-np.diff(ends) // FEATURES_A_FILTER)
    first = np.concatenate([[0], np.cumsum(chain)])
    row = first[number] + (np.arange(len(number)) - ends[number]) // FEATURES_A_FILTER
    bits = np.zeros((first[-1], FILTER_BITS), bool)
    for k in range(BITS_A_FEATURE):
        bits[row, h >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)] = True
    return [bits[a:b] for a, b in zip(first, first[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Overlap of two chains, 0 for no more than chance and 1 for all of the
    shorter one. Each of its filters is held against the best match in the
    other chain and counts by the bits that are set."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    set_a, set_b = a.sum(1, dtype=np.float64)[:, None], b.sum(1, dtype=np.float64)
    best = np.full(len(a), -np.inf)
    for i in range(0, len(a), COMPARED_AT_ONCE):
        own = slice(i, i + COMPARED_AT_ONCE)
        for j in range(0, len(b), COMPARED_AT_ONCE):
            other = slice(j, j + COMPARED_AT_ONCE)
            chance = set_a[own] * set_b[other] / FILTER_BITS
            common = a[own].astype(np.float32) @ b[other].astype(np.float32).T
            match = (common - chance) / np.maximum(np.minimum(set_a[own], set_b[other]) - chance, 1e-9)
            best[own] = np.maximum(best[own], match.max(1))
    return float(np.clip(np.average(best, weights=set_a[:, 0]), 0, 1))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def entropy_rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level, 0 for the rarest among all windows of all
    texts. Only the counts, one for each level, reach the Spark driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for b in batches:
            for data, pieces in _buffers(_bytes(t.as_py()) for t in b.column(0)):
                level = entropy_levels(data)
                counts += np.bincount(level[_cover(((p[1], p[2]) for p in pieces), len(level))], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(counts)], ["level", "n"])

    counts = np.zeros(LEVELS, np.int64)
    for level, n in docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect():
        counts[level] = n
    rank = np.argsort(np.argsort(counts, kind="stable"), kind="stable")
    rank[:DULL] += LEVELS
    return rank


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
)


def compare(ids: list[int | None], texts: list[str], rarity: np.ndarray) -> list[tuple]:
    """Values of ``COMPARED`` for documents in order; ``texts`` has one more,
    the text that follows the last."""
    edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, texts[1:])]
    chains = filters([_bytes(t) for t in texts], rarity)
    changed = filters([_bytes(t) for t in edited], rarity)
    packed = lambda chain: np.packbits(chain).tobytes()
    return [
        (i, len(text), hashlib.sha256(_bytes(e)).hexdigest(), packed(a), packed(c), likeness(a, c), likeness(a, b))
        for i, text, e, a, b, c in zip(ids, texts, edited, chains, chains[1:], changed)
    ]


def compare_with_edits(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Fingerprint of every text and of an edited one, and how alike they are.

    Documents are taken by descending doc_id, null last, and after the last
    comes the first again. The edited text has its second half replaced by
    the beginning of the next text. Returns the columns of ``COMPARED``,
    fingerprints in hex digits; ``near_next`` is the likeness to the next
    document itself.

    Texts are sorted by range and shuffled once. Each task compares
    neighbours as they pass; the last document of a task then meets the first
    one of the next task in a join of one row a task.
    """
    shared_work_root(docs.sparkSession)

    def along(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, first = [], 0, True

        def packed(rows: list[tuple], edge: str | None = None, text: str | None = None) -> pa.RecordBatch:
            columns = [*zip(*[(*r, edge, text) for r in rows])]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

        for b in batches:
            for i, text in zip(b.column(0), b.column(1)):
                row = (i.as_py(), text.as_py() or "")
                if first:
                    yield packed([(row[0], *[None] * 6)], "first", row[1])
                    first = False
                waiting.append(row)
                size += len(row[1])
                if size > CHUNK and len(waiting) > 1:
                    yield packed(compare([i for i, _ in waiting[:-1]], [t for _, t in waiting], rarity))
                    waiting, size = waiting[-1:], len(row[1])
        if len(waiting) > 1:
            yield packed(compare([i for i, _ in waiting[:-1]], [t for _, t in waiting], rarity))
        if waiting:
            yield packed([(waiting[-1][0], *[None] * 6)], "last", waiting[-1][1])

    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64()}
    fields = pa.schema([(n, types[t]) for n, t in (c.split() for c in f"{COMPARED}, edge string, text string".split(", "))])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pa.schema(list(fields)[:-2])
        for b in batches:
            for i, *texts in zip(*(c.to_pylist() for c in b.columns)):
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(compare([i], texts, rarity)[0], own)], schema=own)

    same_id = F.xxhash64("text")
    order = [F.col("doc_id").desc_nulls_last(), same_id]
    done = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(along, f"{COMPARED}, edge string, text string")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    edges = done.where("edge IS NOT NULL").select("part", "edge", "doc_id", "text")
    # one narrow row for each task that had documents
    parts = edges.where("edge = 'first'").select("part").withColumn("all", F.lit(0))
    turn = Window.partitionBy("all")
    follows = parts.select("part", F.coalesce(F.lead("part").over(turn.orderBy("part")), F.min("part").over(turn)).alias("after"))
    starts = edges.where("edge = 'first'").select(F.col("part").alias("after"), F.col("text").alias("next_text"))
    ends = edges.where("edge = 'last'").join(follows, "part").join(starts, "after").select("doc_id", "text", "next_text")
    compared = done.where("edge IS NULL").drop("edge", "text", "part").unionAll(ends.mapInArrow(close, COMPARED))
    return compared.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
