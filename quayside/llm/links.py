"""Linking similar items that share a bucket.

Candidate buckets (masked fingerprints, MinHash bands) may be hot: a third of all rows can
share one. ``link_buckets`` therefore splits a bucket of more than ``CELL_ROWS`` items into
blocks and compares every pair of blocks in a cell of its own, so a task never holds a whole
bucket and no pair is skipped. A cell doesn't return all its pairs but a spanning forest of
them, which keeps the same components with fewer links than items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.workers import map_batches
from quayside.session import cut_lineage

CELL_ROWS = 1024

# Given the cells' sorted keys and the items' payload, the positions of linked pairs.
PairFinder = Callable[[np.ndarray, pa.Array], tuple[np.ndarray, np.ndarray]]


def link_buckets(items: DataFrame, find_pairs: PairFinder, payloads: DataFrame | None = None) -> DataFrame:
    """(bucket long, node long) -> (a, b): links that connect what ``find_pairs`` links.

    ``payloads`` (node, payload) holds what the pairs are judged by, if that isn't the node
    itself; a node may be repeated there. Items alone in their bucket leave first, so only
    the payloads of the others move. A node may be in many buckets; the same link may then
    be returned more than once.
    """
    sizes = items.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / F.lit(CELL_ROWS)).cast("int")
    own = F.pmod(F.hash("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    shared = items.join(sizes, "bucket")
    if payloads is None:
        shared = shared.withColumn("payload", F.col("node"))
    else:
        shared = cut_lineage(shared)
        needed = payloads.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
            F.first("payload").alias("payload"))
        shared = shared.join(needed, "node")
    cells = (shared.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(others))
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     "node", "payload"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            cell, node = (table[c].to_numpy() for c in ("cell", "node"))
            a, b = find_pairs(cell, table["payload"].combine_chunks())
            member, root = spanning_links(len(node), a, b)
            yield pa.RecordBatch.from_arrays([pa.array(node[member]), pa.array(node[root])], ["a", "b"])

    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return map_batches(dealt, link, "a long, b long").filter("a != b")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted batches again, cut so that no cell is spread over two tables."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        cell = table["cell"].to_numpy()
        cut = int(np.searchsorted(cell, cell[-1]))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the graph of ``n`` positions and links a-b: every linked position and its component's first."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    member = np.flatnonzero(root != np.arange(n))
    return member, root[member]
