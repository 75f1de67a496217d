"""Near-duplicate texts by 64-bit SimHash and anchor-point covering.

Two fingerprints within 3 bits of each other have a 32-bit half in which
they differ by 1 bit at most. The anchors of a half are the words of a
covering code: the perfect [31, 26] Hamming code on 31 bits, the last bit
left free. Every half lies within the covering radius, 1, of exactly one
anchor, its home. A half within 1 bit of it is then within 1 + 1 = 2 of the
same anchor. So each fingerprint is replicated to every anchor within 2 (17
at most), and comparing home fingerprints with replicas anchor by anchor
finds every pair, none by chance. With 2^27 anchors a half, groups stay
small for billions of distinct fingerprints.

Equal fingerprints are one node; only distinct ones are compared, and only
linked pairs leave the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histra.operators.components import component_roots
from histra.sources.tables import shared_work_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Words hashed at once, so that a very long text needs no more memory than others.
CHUNK = 1 << 16
#: A value on more than 1/FREQUENT of all rows is frequent.
FREQUENT = 1000


def fingerprint(text: str | None) -> int:
    """SimHash over word shingles, A-Z lower-cased, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64. Fewer
    words than a shingle make one shingle; no word (null, empty or blank
    text) gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    n = max(1, len(words) - SHINGLE_WORDS + 1) if words else 0
    votes = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        some = words[at : min(at + CHUNK, n) + SHINGLE_WORDS - 1]
        joined, ends = b" ".join(some), np.cumsum([len(w) + 1 for w in some]).tolist()
        starts = [0, *ends]
        last = ends[SHINGLE_WORDS - 1 :] or ends[-1:]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, last)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed long."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([fingerprint(t.as_py()) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(bits)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, fingerprint long")


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Home anchor of each 32-bit half, and all anchors within distance 2 as
    a matrix of 17 columns (repeated where there are fewer)."""
    half = half.astype(np.int64)
    syndrome = np.zeros_like(half)
    for place in range(1, 32):
        syndrome ^= np.where(half >> (place - 1) & 1, place, 0)
    flip = lambda place: np.where(place > 0, 1 << np.maximum(place - 1, 0), 0)
    home = half ^ flip(syndrome)
    near = [home, home ^ (1 << 31)]
    for i in range(1, 32):
        j = i ^ syndrome  # flipping places i and j reaches a word of the code
        near.append(np.where((syndrome > 0) & (i < j), half ^ flip(np.full_like(half, i)) ^ flip(j), home))
    near = np.sort(np.stack(near, 1), 1)
    return home, near


def linked_pairs(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct ``fingerprint`` values of ``prints`` that
    differ in 1 to 3 bits; every such pair is found."""

    def spread(batches: Iterator[pa.RecordBatch], homes: bool) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = b.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for side in (0, 1):
                home, near = anchors(bits >> np.uint64(32 * side) & np.uint64(0xFFFFFFFF))
                if homes:
                    key, at = home, np.arange(len(bits))
                else:
                    new = np.ones(near.shape, bool)
                    new[:, 1:] = near[:, 1:] != near[:, :-1]
                    at, column = np.nonzero(new)
                    key = near[at, column]
                yield pa.RecordBatch.from_arrays([pa.array(key | side << 32), pa.array(bits[at].view(np.int64))], ["anchor", "bits"])

    home = prints.select("fingerprint").mapInArrow(lambda x: spread(x, True), "anchor long, bits long").withColumnRenamed("bits", "a")
    near = prints.select("fingerprint").mapInArrow(lambda x: spread(x, False), "anchor long, bits long").withColumnRenamed("bits", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    return home.join(near, (home["anchor"] == near["anchor"]) & close).select("a", "b")


def _labelled(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``labels`` (key, n rows that have it, label). The
    labels of frequent keys, fewer than ``FREQUENT``, are broadcast, so that
    no task gathers the rows of one; all others are shuffled."""
    total = labels.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") > max(total / FREQUENT, 1)
    few = F.broadcast(labels.where(frequent).drop("n"))
    return rows.join(few, key).unionByName(rows.join(few, key, "left_anti").join(labels.where(~frequent).drop("n"), key))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` the smallest doc_id
    that links of at most 3 bits reach, itself included. Texts without words
    share fingerprint zero and are linked like any other. Rows that repeat
    have a row each, an empty table gives an empty result, and other columns
    are not read.
    """
    shared_work_root(docs.sparkSession)
    rows = fingerprints(docs).checkpoint()
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).checkpoint()
    roots = component_roots(linked_pairs(nodes)).withColumnRenamed("node", "fingerprint")
    linked = nodes.drop("n").join(roots, "fingerprint").checkpoint()
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("n")).checkpoint()
    found = _labelled(linked, smallest, "root").select("fingerprint", "component_id")
    labels = nodes.join(found, "fingerprint", "left").select("fingerprint", "n", F.coalesce("component_id", "first_id").alias("component_id"))
    return _labelled(rows, labels.checkpoint(), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one of smallest doc_id;
    columns unchanged."""
    gone = near_duplicate_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
