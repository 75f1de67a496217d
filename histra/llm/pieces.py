"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch of texts are concatenated and indexed with a
suffix array. Every piece of the vocabulary is found by binary search as a
range of suffixes; its occurrences are edges from a start to an end. The
edges are sorted by position and relaxed from left to right.

The vocabulary is a byte-pair one, so the best path is not the likeliest but
the one that merging gives. It is the only path whose neighbouring pieces
stay apart when their pair is merged by itself, and its beginnings have the
same property; so relaxing keeps, at each position, the one edge that agrees
with the piece before it. Ids equal those of the SentencePiece library.

Characters outside the vocabulary become their UTF-8 bytes. A null or empty
text has no pieces. Decoding gives back every text exactly, except that the
library's own blank sign U+2581 returns as a blank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histra.llm.vocabulary import BLANK, Pieces

#: Pieces never hold a blank after another character, so these parts of a text are encoded one by one.
PART = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: Characters of text indexed together, and parts that a task remembers.
BLOCK = 250_000
REMEMBERED = 150_000
#: End of a part in the indexed text; in UTF-8 no byte has this value.
STOP = b"\xff"


def suffix_keys(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 8 bytes from each position of ``data``, big-endian, and their sorted order."""
    padded = np.frombuffer(data + b"\0" * 8, np.uint8)
    keys = np.zeros(len(data), np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i : i + len(data)]
    return keys, np.argsort(keys)


class Encoder:
    def __init__(self, pieces: Pieces) -> None:
        self.rank = {p: i for i, p in enumerate(pieces.text)}
        self.known: dict[str, bytes] = {}
        halves = [self.halves(p) for p in pieces.text]
        # a piece that merging never makes of its own text is on no path
        self.pieces = np.array([i for i, h in enumerate(halves) if len(h) < 3])
        self.left = np.array([self.rank[h[0]] if len(h) == 2 else i for i, h in enumerate(halves)])
        self.right = np.array([self.rank[h[1]] if len(h) == 2 else i for i, h in enumerate(halves)])
        joins = sorted(
            (self.rank[p[:k]] << 20 | self.rank[p[k:]], i)
            for i, p in enumerate(pieces.text)
            for k in range(1, len(p))
            if p[:k] in self.rank and p[k:] in self.rank
        )
        self.joins, self.joined = np.array([*joins, (1 << 60, 0)]).T
        self.ids, self.byte_ids = np.array(pieces.ids, np.int32), np.array(pieces.byte_ids, np.int32)
        self.bytes = [p.encode() for p in pieces.text]
        self.sizes = np.array([len(b) for b in self.bytes])
        bound = lambda fill: np.array([int.from_bytes(self.bytes[i][:8].ljust(8, fill), "big") for i in self.pieces], np.uint64)
        self.low, self.high = bound(b"\0"), bound(b"\xff")
        # answers for pairs of pieces, at a place given by a hash; a newer pair takes the place of an older one
        self.pairs, self.apart = np.full(1 << 21, -1), np.zeros(1 << 21, bool)

    def halves(self, piece: str) -> list[str]:
        """What byte-pair merging has made of the text of ``piece`` before the
        last merge: two parts, one for a single character, more if merging
        never gets there."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, len(self.rank)) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.rank):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts if all(p in self.rank for p in parts) else list(piece) + [""] * 2

    def merges_keep(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of pieces a and b gives a and b again.

        The merges that made a and b are undone, latest first. At every step
        the two parts that meet at the border must not have merged before
        the merge that was undone last; of equal merges the left one is first.
        """
        keep = np.ones(len(a), bool)
        at, limit = np.arange(len(a)), np.full(len(a), 2 * len(self.ids))
        while len(at):
            pair = a << 20 | b
            place = np.searchsorted(self.joins, pair)
            # doubled ranks leave room for the order of equal merges
            crossed = (self.joins[place] == pair) & (2 * self.joined[place] < limit)
            keep[at[crossed]] = False
            whole_a, whole_b = self.right[a] == a, self.left[b] == b
            undo_a = ~whole_a & (whole_b | (a > b))
            # a merge left of the border comes before an equal one across it, one to the right after it
            limit = np.where(undo_a, 2 * a, 2 * b + 1)
            more = ~crossed & ~(whole_a & whole_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            at, a, b, limit = at[more], a[more], b[more], limit[more]
        return keep

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``merges_keep`` with remembered answers."""
        pair = a << 20 | b
        place = (pair * 0x9E3779B97F4A7 >> 20) & (len(self.pairs) - 1)
        missing = np.flatnonzero(self.pairs[place] != pair)
        out = self.apart[place]
        if len(missing):
            new, back = np.unique(pair[missing], return_inverse=True)
            out[missing] = self.merges_keep(new >> 20, new & 0xFFFFF)[back]
            at, last = np.unique(place[missing], return_index=True)
            self.pairs[at], self.apart[at] = pair[missing][last], out[missing][last]
        return out

    def edges(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every occurrence of a piece in ``data``."""
        keys, order = suffix_keys(data)
        ordered = keys[order]
        first, last = np.searchsorted(ordered, self.low), np.searchsorted(ordered, self.high, "right")
        counts = last - first
        piece = np.repeat(self.pieces, counts)
        start = order[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        # the range is exact for pieces of up to 8 bytes; longer ones are compared in full
        long = np.flatnonzero(self.sizes[piece] > 8)
        good = np.ones(len(piece), bool)
        good[long] = [data.startswith(self.bytes[p], s) for p, s in zip(piece[long].tolist(), start[long].tolist())]
        return start[good], (start + self.sizes[piece])[good], piece[good]

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of each part, as packed 32-bit integers. All parts are relaxed together, offset by offset."""
        data = STOP.join(p.encode("utf-8", "replace") for p in parts) + STOP
        values = np.frombuffer(data, np.uint8)
        stops = np.flatnonzero(values == STOP[0])
        bases = np.concatenate([[0], stops[:-1] + 1])
        offset = np.arange(len(data)) - np.repeat(bases, stops - bases + 1)
        # at first, every character stands for itself as bytes (-1)
        borders = np.flatnonzero(values & 0xC0 != 0x80)
        came_from = np.zeros(len(data), np.int64)
        came_from[borders[1:]] = borders[:-1]
        by = np.full(len(data), -1)
        start, end, piece = self.edges(data)
        step = offset[end]
        # short numbers are sorted in linear time
        order = np.argsort(step.astype(np.uint16) if offset.max(initial=0) < 1 << 16 else step, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        steps = np.flatnonzero(np.diff(step[order], prepend=-1, append=-1)).tolist()
        for a, b in zip(steps, steps[1:]):
            s, e, p = start[a:b], end[a:b], piece[a:b]
            before = by[s]
            ok = before < 0
            rest = np.flatnonzero(~ok)
            ok[rest] = self.stay_apart(before[rest], p[rest])
            by[e[ok]], came_from[e[ok]] = p[ok], s[ok]
        # walk all parts back from their ends
        at, base, ends = stops, bases, []
        while len(at):
            ends.append(at[at > base])
            at, base = came_from[ends[-1]], base[at > base]
        ends = np.sort(np.concatenate(ends))
        sizes = np.where(by[ends] >= 0, 1, ends - came_from[ends])
        total = np.cumsum(sizes)
        byte = np.arange(sizes.sum()) - np.repeat(total - sizes - came_from[ends], sizes)
        ids = np.where(np.repeat(by[ends] >= 0, sizes), np.repeat(self.ids[by[ends]], sizes), self.byte_ids[values[byte] & 0xFF]).astype(np.int32).tobytes()
        to = (4 * total[np.searchsorted(ends, stops)]).tolist()
        return [ids[a:b] for a, b in zip([0, *to], to)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [PART.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        parts = set().union(*split)
        new = parts - self.known.keys()
        if len(new) + len(self.known) > REMEMBERED:
            self.known, new = {}, parts
        self.known.update(zip(new, self.encode_parts(list(new)) if new else []))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in split]


@cache
def _encoder(pieces: Pieces) -> Encoder:
    """One encoder for all tasks of a worker process, with the parts that it remembers."""
    return Encoder(pieces)


@cache
def _bytes_of_ids(pieces: Pieces) -> pa.Array:
    """Bytes that each id stands for, at the id's place."""
    table = {i: p.replace(BLANK, " ").encode() for i, p in zip(pieces.ids, pieces.text)} | {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}
    return pa.array([table.get(i, b"") for i in range(max(table) + 1)], pa.large_binary())


def decoded(lists: pa.Array, pieces: Pieces) -> pa.Array:
    """Texts of an array of id lists; null stays null."""
    known = _bytes_of_ids(pieces)
    # one text at a time, so that a batch's pieces are never held together; taken pieces lie end to end
    text = lambda ids: known.take(ids).buffers()[2].to_pybytes()[1:].decode("utf-8", "replace") if len(ids) else ""
    return pa.array((text(x.values) if x.is_valid else None for x in lists), pa.string())


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts that hold about ``BLOCK`` characters together."""
    block = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK
    starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(texts)])


def decode(ids: F.Column, pieces: Pieces) -> F.Column:
    """Text of a column of piece ids."""

    def run(lists: pa.Array) -> pa.Array:
        return decoded(lists, pieces)

    run.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(ids)


def encoded_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, round_trip) for every row of ``docs``.

    ``round_trip`` tells whether decoding the ids gives the text back. Results
    leave a task block by block, so it never holds the ids of many texts.
    Rows that repeat are encoded each; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(pieces)
        for batch in batches:
            for a, b in blocks(batch.column(1)):
                texts = batch.column(1)[a:b]
                coded = encoder.encode(texts.to_pylist())
                ends = np.cumsum([0, *map(len, coded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(coded))
                same = pc.equal(pc.fill_null(texts, ""), decoded(ids, pieces))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], ids, same], ["doc_id", "piece_ids", "round_trip"])

    coded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece_ids array<int>, round_trip boolean")
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "round_trip")
