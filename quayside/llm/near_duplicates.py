"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint's bit is set if it is set in more than half of the 64-bit hashes of the text's
word shingles, so similar texts get fingerprints that differ in few bits. To find all pairs
within ``distance`` bits, the 64 bits are cut into ``distance + 2`` blocks: such a pair agrees
in two whole blocks at least, so fingerprints are compared only where two blocks are equal.
Within such a bucket they are sorted by Gray rank, which puts codes with common bits side by
side; runs of them form nodes that keep only the bits all members share, nodes form upper
nodes, and the search drops two whole nodes as soon as their shared bits differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.links import link_buckets
from quayside.llm.workers import map_batches, utf8
from quayside.operators.components import components
from quayside.session import cut_lineage
from quayside.sources.tables import read_table

FAN = 16
SEED = 42
_BLOCK = 1 << 16


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, text) -> (doc_id, fingerprint, component_id), one row per input row.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest doc_id that
    links of at most ``distance`` differing bits reach. A text without words has fingerprint
    zero and is linked like any other. Rows without a doc_id take part; if no row of a
    component has one, its component_id is NULL. ``carried`` names columns of type long that the
    result has too.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, carried))
    distinct = cut_lineage(prints.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    found = components(link_buckets(_buckets(distinct, distance), lambda cell, codes: close_pairs(
        cell, codes.to_numpy(zero_copy_only=False).view(np.uint64), distance)))
    groups = cut_lineage(found.join(distinct, "node").select("node", "root", "first_id"))
    first = groups.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = groups.join(first, "root").select("node", "group_id", F.lit(True).alias("linked"))
    ids = distinct.join(linked, "node", "left").select(
        "node", F.when(F.col("linked"), F.col("group_id")).otherwise(F.col("first_id")).alias("component_id"))
    return prints.join(ids, "node").select(
        "doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id", *carried)


def fingerprints(docs: DataFrame, shingle_words: int, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, text) -> (doc_id, node, *carried): the fingerprint as a signed 64-bit number."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64)), *batch.columns[2:]],
                                             ["doc_id", "node", *carried])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carried), rows,
                       ", ".join(f"{c} long" for c in ("doc_id", "node", *carried)))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text: ASCII letters lower-cased, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends))[:len(words) - size + 1].tolist()
    stops = (ends[size - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for k in range(0, len(starts), _BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k:k + _BLOCK], stops[k:k + _BLOCK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def _buckets(distinct: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint once for every two of its ``distance + 2`` blocks of bits."""
    edges = [round(64 * k / (distance + 2)) for k in range(distance + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("node").bitwiseAND(F.lit(m - (m >> 63 << 64))))
                     for k, m in enumerate(masks)))
    return distinct.select(F.explode(keys).alias("bucket"), "node")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(cell: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of codes in one cell that differ in at most ``distance`` bits.

    ``cell`` is sorted. Every level groups up to ``FAN`` neighbours of the level below and
    keeps the bits set in all members and the bits set in any.
    """
    order = np.lexsort((gray_rank(codes), cell))
    every = any_ = codes[order]
    cells, levels = cell[order], []
    while True:
        run = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1]))) if len(cells) else np.zeros(0, int)
        within = np.arange(len(cells)) - np.repeat(run, np.diff(np.append(run, len(cells))))
        start = np.flatnonzero(within % FAN == 0)
        levels.append((every, ~(every ^ any_), np.append(start, len(cells))))
        if len(start) == len(cells):
            break
        every, any_ = np.bitwise_and.reduceat(every, start), np.bitwise_or.reduceat(any_, start)
        cells = cells[start]
    a = b = np.arange(len(cells))
    offset = np.arange(FAN)
    for every, shared, bounds in reversed(levels[:-1]):
        kept = []
        for k in range(0, len(a), _BLOCK // FAN):
            left, right = a[k:k + _BLOCK // FAN], b[k:k + _BLOCK // FAN]
            i = bounds[left][:, None, None] + offset[:, None]
            j = bounds[right][:, None, None] + offset
            i, j = np.broadcast_arrays(i, j)
            there = (i < bounds[left + 1][:, None, None]) & (j < bounds[right + 1][:, None, None]) & (i <= j)
            i, j = i[there], j[there]
            near = np.bitwise_count((every[i] ^ every[j]) & shared[i] & shared[j]) <= distance
            kept.append((i[near], j[near]))
        a, b = (np.concatenate([p[side] for p in kept]) if kept else np.zeros(0, int) for side in (0, 1))
    other = a != b
    return order[a[other]], order[b[other]]


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    return near_duplicates(read_table(spark, folder, "documents"))
