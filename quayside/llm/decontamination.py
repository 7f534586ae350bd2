"""Finding benchmark passages in documents, also edited ones.

Benchmark items are compared with windows of their own size at every word of every document:

1. An edit breaks at most two neighbouring word pairs, so a window similar to an item holds many
   of the benchmark's pairs. Windows that hold too few are dropped; none is lost by this.
2. The CGK embedding walks over a window: at each step it writes the current word and moves on
   or stays, by a random bit drawn from the step and the word. After an edit two walks soon fall
   in step again, so edit distance becomes Hamming distance. Keys of a few sampled steps, from
   several walks, make windows and similar items collide.
3. The word edit distance of each colliding pair is computed exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.words import groups, mix, word_codes
from quayside.llm.workers import map_batches, utf8
from quayside.sources.tables import read_table

SIMILARITY = 0.8
WALKS, KEYS, SAMPLED = 4, 4, 3
INDEX_BYTES = 32 << 20
SEARCHED_BYTES = 2 << 20
_PAIR_BITS = 22
_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)


class BenchmarkIndex:
    """Items grouped by length (within a quarter), each with the keys of its walks."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float = SIMILARITY, seed: int = 11):
        self.similarity = similarity
        codes, _, _, owner = word_codes([lower(text) for _, text in items], punctuation=False)
        self.items = {k: codes[owner == k] for k in range(len(items)) if (owner == k).any()}
        self.ids = [item_id for item_id, _ in items]
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        self.longest = max(map(len, self.items.values()), default=0)
        rng, by_size = np.random.default_rng(seed), defaultdict(list)
        for k, words in self.items.items():
            self.pairs[_pairs(words)] = True
            by_size[int(math.log(len(words), 1.25))].append(k)
        self.classes = []
        for members in by_size.values():
            size = min(len(self.items[k]) for k in members)
            edits = max(self.allowed(len(self.items[k])) for k in members)
            steps = [np.sort(rng.choice(2 * size, min(SAMPLED, 2 * size), replace=False)) for _ in range(WALKS * KEYS)]
            known: dict[int, set[int]] = defaultdict(set)
            known_by, joined = {}, []
            for k in members:
                known_by[k] = len(joined)
                joined += self.items[k][:size].tolist()
            keys = walk_keys(np.array(joined, np.uint64), np.array(list(known_by.values())), size, steps)
            for k, column in zip(known_by, keys.T.tolist()):
                for key in column:
                    known[key].add(k)
            self.classes.append((size, size - 1 - 2 * edits, steps, np.array(sorted(known), np.uint64), dict(known)))

    def allowed(self, words: int) -> int:
        """Edits that leave an item of so many words similar enough."""
        return int((1 - self.similarity) * words + 1e-9)

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item id, byte position in the lower-cased text, word edits) of each item in each text, once."""
        codes, first, _, owner = word_codes([lower(t) for t in texts], punctuation=False)
        if not len(codes) or not self.items:
            return
        # Empty words keep the windows of different texts apart.
        shift = np.arange(len(codes)) + owner * (self.longest + 1)
        words = np.zeros(shift[-1] + 2 * self.longest + 2, np.uint64)
        words[shift] = codes
        known = np.concatenate(([0], np.cumsum(self.pairs[_pairs(words)])))
        seen = set()
        for size, least, steps, keys, members in self.classes:
            starts = shift[known[shift + size - 1] - known[shift] >= least]
            if not len(starts):
                continue
            found = walk_keys(words, starts, size, steps)
            for table, column in zip(*np.nonzero(np.isin(found, keys))):
                start = starts[column]
                place = int(np.searchsorted(shift, start))
                for k in members[int(found[table, column])]:
                    hit = int(owner[place]), k
                    if hit in seen:
                        continue
                    item, allowed = self.items[k], self.allowed(len(self.items[k]))
                    text = words[max(0, start - allowed):start + len(item) + allowed]
                    # Each edit explains at most one word of the item that the text lacks.
                    if np.count_nonzero(~np.isin(item, text)) > allowed:
                        continue
                    edits = passage_edits(item, text)
                    if edits <= allowed:
                        seen.add(hit)
                        yield hit[0], self.ids[k], int(first[place]), edits


def lower(text: bytes) -> bytes:
    return text.decode("utf-8", "replace").lower().encode()


def _pairs(words: np.ndarray) -> np.ndarray:
    return (mix(words[:-1] * _NEXT + words[1:]) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int, steps: list[np.ndarray]) -> np.ndarray:
    """Keys (tables x windows) of the CGK walks over ``words[start:start + size]``."""
    keys = []
    for walk in range(0, len(steps), KEYS):
        place, sampled = starts.copy(), defaultdict(list)
        for table, chosen in enumerate(steps[walk:walk + KEYS]):
            for step in chosen.tolist():
                sampled[step].append(table)
        own = np.full((KEYS, len(starts)), walk + 1, np.uint64) + np.arange(KEYS, dtype=np.uint64)[:, None]
        for step in range(max(sampled) + 1):
            word = np.where(place - starts < size, words[np.minimum(place, len(words) - 1)], np.uint64(0))
            for table in sampled.get(step, ()):
                own[table] = mix(own[table] * _NEXT + word)
            coin = np.uint64((step * WALKS * KEYS + walk + 1) * int(_NEXT) & 0xFFFFFFFFFFFFFFFF)
            place += (mix(word ^ coin) & np.uint64(1)).astype(np.int64)
        keys.append(own)
    return np.concatenate(keys)


def passage_edits(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word insertions, deletions and replacements that turn ``item`` into a part of ``text``."""
    count = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, word in enumerate(item):
        new = np.minimum(row + 1, np.concatenate(([k + 1], row[:-1] + (text != word))))
        row = np.minimum.accumulate(new - count) + count
    return int(row.min())


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, position, edits): each benchmark item found in each document.

    An item is found where a part of the text is at most ``1 - similarity`` of the item's words
    in edits away, ignoring case and ASCII punctuation. ``position`` is a byte offset near the
    passage's start. NULL and wordless texts hold nothing and match nothing. The index goes to
    every task; a benchmark of more than ``INDEX_BYTES`` is searched in several passes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // INDEX_BYTES
    found = []
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).orderBy("item_id", "text").toArrow()
        index = BenchmarkIndex(list(zip(part["item_id"].to_pylist(), utf8(part["text"].combine_chunks()))), similarity)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(begin + text, *rest) for begin, group in groups(utf8(batch.column(1)), SEARCHED_BYTES)
                        for text, *rest in shared.value.find(group)]
                text, item, position, edits = zip(*hits) if hits else ([],) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text, pa.int64())), *(pa.array(c, pa.int64()) for c in (item, position, edits))],
                    ["doc_id", "item_id", "position", "edits"])

        found.append(map_batches(texts, rows, "doc_id long, item_id long, position long, edits long"))
    return reduce(DataFrame.unionByName, found)


def document_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
