"""Frequent multi-word phrases and how strongly their words belong together.

Every n-gram gets a Rabin-Karp fingerprint from prefix polynomials over the codes of its words.
A phrase can only be frequent if every pair of neighbouring words in it is. Most pairs are rare,
so a first sweep counts pairs by a short part of their fingerprints only. A second sweep counts
whole fingerprints of single words and of the phrases that the first one left. It knows the
frequent pairs from a bitmap of fixed size. A collision there or in the short parts lets a rare
phrase through but never hides a frequent one.

Each count comes with a pointer to one text that holds the n-gram. A last sweep follows the
pointers of the frequent ones and cuts the phrases out of these texts, so only frequent phrases
ever become text. Within a block of text n-grams are told apart by their words; between blocks
by 96 bits from two independent polynomials.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.words import mix
from quayside.llm.workers import map_batches
from quayside.session import cut_lineage, shuffles_removed
from quayside.sources.tables import read_table

# A task's memory grows with its blocks; smaller ones sum up fewer repeats before the shuffle.
BLOCK_BYTES = 1 << 20
FILTER_BITS = 26
# Enough to tell most pairs of a very large corpus apart.
PAIR_BITS = 40
_BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
# A byte that no UTF-8 text holds marks where a phrase has to end.
_STOP = b"\xff"
_BORDER = re.compile(rb"[ \t.,;:!?\n\v\f\r]")
_LETTERS = bytes(255 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else ord(chr(b).lower()) if b < 128 else b
                 for b in range(256))


def phrase_scores(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000,
                  absorbed_percent: int = 100) -> DataFrame:
    """(lang, text) -> (lang, rank, phrase, a, l, r, n, score): each language's most cohesive phrases.

    Phrases of 2 to ``max_words`` words that occur ``min_count`` times or more (``a``) are scored
    by their weakest cut into two parts, which occur ``l`` and ``r`` times among the language's
    ``n`` words: ``floor(1000 * a * n / (l * r))``. A phrase inside a longer one goes if the
    longer one has at least ``absorbed_percent`` of its occurrences. Words are split at spaces and
    tabs, A-Z count as a-z, and no phrase crosses a line end or one of ``.,;:!?``.

    NULL text is empty, NULL lang is ``und``. Repeated rows count each time. An empty table, or
    one without frequent phrases, gives no rows. Ties in score go to the more frequent phrase,
    then to the smaller one in byte order.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    with shuffles_removed(docs.sparkSession):
        counts = frequent_prints(texts, min_count, max_words)
        found = cut_lineage(_phrases(texts, counts, max_words))
    total = found.filter("words = 0").groupBy("lang").agg(F.sum("n").alias("total"))
    cuts = found.filter("words > 0").drop("n").distinct()
    for size, side, name in (("words", "whole", "a"), ("k", "left", "l"), ("rest", "right", "r")):
        known = counts.select(F.col("size").alias(size), F.struct("print", "check").alias(side), F.col("n").alias(name))
        cuts = cuts.join(known, [size, side])
    # Decimals hold the products exactly, where 64 bits could overflow.
    score = F.expr("(cast(a as decimal(15,0)) * cast(total * 1000 as decimal(20,0)))"
                   " div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    weakest = cuts.join(total, "lang").withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut")).select("lang", "phrase", "cut.*")
    size = F.size("w")
    inner = cuts.filter("words > 2 and k = 1").select("lang", "a", F.split("phrase", " ").alias("w")) \
        .select("lang", "a", "w", F.explode(F.sequence(F.lit(2), size - 1)).alias("m")) \
        .select("lang", "a", "w", "m", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)).alias("at")) \
        .groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("m")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left") \
        .filter(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def frequent_prints(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """(size, print, check, n, mark) of all n-grams up to ``max_words`` words with ``n >= min_count``.

    ``mark`` is the smallest mark of a text that holds the n-gram, and 0 for single words.
    """
    # Summing up before the shuffle would hold all pairs of a task in memory and save little, as most are rare.
    pairs = _pair_counts(texts).repartition("part").groupBy("part").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    frequent = _bitmaps(pairs.withColumn("size", F.lit(2)), (2,), F.shiftleft("part", 64 - PAIR_BITS))[2]
    return cut_lineage(_fingerprint_counts(texts, max_words, frequent).groupBy("size", "print", "check").agg(
        F.sum("n").alias("n"), F.min("mark").alias("mark")).filter(F.col("n") >= min_count))


def _pair_counts(texts: DataFrame) -> DataFrame:
    """(part, n): how often each pair occurs in each block, by the first bits of its fingerprint."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, 2):
            first, n = block.distinct(np.flatnonzero(block.starts(2)), 2)
            part = block.prints(2)[first] >> np.uint64(64 - PAIR_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(n.astype(np.int32))], ["part", "n"])

    return map_batches(texts, rows, "part long, n int")


def _fingerprint_counts(texts: DataFrame, max_words: int, pairs: np.ndarray) -> DataFrame:
    """(size, print, check, n, mark): how often each n-gram that may be frequent occurs in each block."""
    known = texts.sparkSession.sparkContext.broadcast(pairs)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, max_words):
            frequent = _held(known.value, block.prints(2))
            for size in range(1, max_words + 1):
                first, n = block.distinct(np.flatnonzero(_possible(block, size, frequent)), size)
                marks = block.marks[first] if size > 1 else np.zeros(len(n), np.int16)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(n), size, np.int32)), *map(pa.array, block.keys(first, size)),
                    pa.array(n.astype(np.int32)), pa.array(marks)], ["size", "print", "check", "n", "mark"])

    return map_batches(texts, rows, "size int, print long, check int, n int, mark short")


def _phrases(texts: DataFrame, counts: DataFrame, max_words: int) -> DataFrame:
    """The frequent phrases, found through their pointers, with the keys of both parts of every cut.

    One row without words for each block has the number ``n`` of its words.
    """
    sizes = tuple(range(2, max_words + 1))
    wanted = texts.sparkSession.sparkContext.broadcast(
        _bitmaps(counts.filter("size > 1"), sizes, _pointer(F.col("print"), F.col("mark").cast("long"))))
    key = pa.struct([("print", pa.int64()), ("check", pa.int32())])
    names = ["lang", "phrase", "words", "k", "rest", "whole", "left", "right", "n"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, max_words):
            none = pa.nulls(1, key)
            yield pa.RecordBatch.from_arrays([
                pa.array([block.lang]), pa.array([""]), *(pa.array([0], pa.int32()) for _ in range(3)), none, none, none,
                pa.array([int(block.starts(1).sum())])], names)
            for size in sizes:
                there = _held(wanted.value[size], _pointer(block.prints(size).view(np.int64), block.marks.astype(np.int64)))
                first, _ = block.distinct(np.flatnonzero(block.starts(size) & there), size)
                phrase = pa.array([b" ".join(block.words[i] for i in block.ids[f:f + size]).decode() for f in first.tolist()], pa.string())
                for k in range(1, size):
                    keys = [pa.StructArray.from_arrays(list(map(pa.array, block.keys(at, m))), fields=list(key))
                            for at, m in ((first, size), (first, k), (first + k, size - k))]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([block.lang] * len(first), pa.string()), phrase,
                        *(pa.array(np.full(len(first), m, np.int32)) for m in (size, k, size - k)), *keys,
                        pa.nulls(len(first), pa.int64())], names)

    part = "struct<print: long, check: int>"
    return map_batches(texts, rows, "lang string, phrase string, words int, k int, rest int, "
                                    f"whole {part}, left {part}, right {part}, n long")


def _pointer(prints, marks):
    """An n-gram and a text in one number; for columns and arrays alike."""
    return prints.bitwiseXOR(F.shiftleft(marks, 48)) if isinstance(prints, Column) else prints ^ (marks << 48)


class _Block:
    """Words of some texts in one language; the first ``carried`` were counted before."""

    def __init__(self, lang: str, tokens: list[bytes], marks: np.ndarray, carried: int = 0):
        numbers = defaultdict(count().__next__)
        numbers[_STOP]
        self.lang, self.marks, self.carried = lang, marks, carried
        self.ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
        self.words = list(numbers)
        seed = xxhash.xxh64_intdigest(lang.encode())
        codes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(w, seed) for w in self.words]), np.uint64).reshape(-1, 2)
        self._power = _powers(1 << max(10, len(tokens).bit_length()))
        self._sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes[self.ids, k] * self._power[k][0][:len(tokens)])))
                      for k in (0, 1)]
        self._stops = np.concatenate(([0], np.cumsum(self.ids == 0)))

    def starts(self, size: int) -> np.ndarray:
        """Whether an n-gram of ``size`` words starts at each position and wasn't counted before."""
        whole = np.zeros(len(self.ids), bool)
        last = len(self.ids) - size + 1
        if last > 0:
            whole[:last] = self._stops[size:] == self._stops[:last]
            whole[:max(0, self.carried - size + 1)] = False
        return whole

    def _polynomial(self, k: int, at: np.ndarray | slice, to: np.ndarray | slice, size: int) -> np.ndarray:
        return mix((self._sums[k][to] - self._sums[k][at]) * self._power[k][1][at] + np.uint64(size))

    def prints(self, size: int) -> np.ndarray:
        """The fingerprint of the n-gram at each position, as far as there is one."""
        last = max(0, len(self.ids) - size + 1)
        out = np.zeros(len(self.ids), np.uint64)
        out[:last] = self._polynomial(0, slice(last), slice(size, size + last), size)
        return out

    def keys(self, at: np.ndarray, size: int) -> list[np.ndarray]:
        """The fingerprints of the n-grams at the positions ``at`` and 32 further bits of each."""
        return [self._polynomial(0, at, at + size, size).view(np.int64),
                (self._polynomial(1, at, at + size, size) >> np.uint64(32)).astype(np.uint32).view(np.int32)]

    def distinct(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """One position and the number of each n-gram at the positions ``at``, compared word by word."""
        key, span = self.ids[at], len(self.words)
        for k in range(1, size):
            if span * len(self.words) >= 1 << 62:
                known, key = np.unique(key, return_inverse=True)
                span = len(known)
            key, span = key * len(self.words) + self.ids[at + k], span * len(self.words)
        if span * len(at) < 1 << 62:  # keys and places in one number sort several times faster
            key = np.sort(key * len(at) + np.arange(len(at)))
            begin = np.flatnonzero(np.diff(key // max(1, len(at)), prepend=-1))
            return at[key[begin] % max(1, len(at))], np.diff(begin, append=len(at))
        _, first, number = np.unique(key, return_index=True, return_counts=True)
        return at[first], number


@lru_cache(maxsize=4)
def _powers(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers 0 to n-1 of both bases and of their inverses, modulo 2**64."""
    return [tuple(np.cumprod(np.array([1] + [b] * (n - 1), np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
            for base in _BASES]


def _blocks(batches: Iterator[pa.RecordBatch], max_words: int) -> Iterator[_Block]:
    """All texts as blocks of bounded size.

    A text too long for one block is cut between words. Its next block starts with the last
    words of the one before, so no phrase is lost at a border.
    """
    for batch in batches:
        texts, places = batch.column(1).cast(pa.binary()), defaultdict(list)
        for place, lang in enumerate(batch.column(0).to_pylist()):
            places[lang].append(place)
        for lang, group in places.items():
            tokens, marks, size = [], [], 0
            for text in (texts[place].as_py() or b"" for place in group):
                mark = xxhash.xxh32_intdigest(text) >> 17
                if len(text) > BLOCK_BYTES:
                    tail: list[bytes] = []
                    for piece in _pieces(text):
                        own = tail + _tokens(piece)
                        yield _Block(lang, own, np.full(len(own), mark, np.int16), len(tail))
                        tail = own[max(0, len(own) - max_words + 1):]
                    continue
                own = _tokens(text)
                own.append(_STOP)
                tokens += own
                marks.append((mark, len(own)))
                size += len(text)
                if size > BLOCK_BYTES:
                    yield _Block(lang, tokens, _repeated(marks))
                    tokens, marks, size = [], [], 0
            if tokens:
                yield _Block(lang, tokens, _repeated(marks))


def _repeated(marks: list[tuple[int, int]]) -> np.ndarray:
    mark, times = np.array(marks).T
    return np.repeat(mark.astype(np.int16), times)


def _tokens(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).replace(_STOP, b" \xff ").split()


def _pieces(text: bytes) -> Iterator[bytes]:
    begin = 0
    while begin < len(text):
        border = _BORDER.search(text, begin + BLOCK_BYTES)
        end = border.start() if border else len(text)
        yield text[begin:end]
        begin = end


def _held(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _possible(block: _Block, size: int, frequent: np.ndarray) -> np.ndarray:
    """Where an n-gram starts whose pairs are all frequent; ``frequent`` tells it for the pair at each position."""
    out = block.starts(size)
    last = len(out) - size + 1
    for k in range(size - 1 if last > 0 else 0):
        out[:last] &= frequent[k:last + k]
    return out


def _bitmaps(found: DataFrame, sizes: tuple[int, ...], number: Column) -> dict[int, np.ndarray]:
    """For each size the 64-bit numbers of ``found`` as ``2**FILTER_BITS`` bits, however many there are."""
    place = F.shiftrightunsigned(number, 64 - FILTER_BITS)
    words = found.select("size", F.shiftright(place, 6).alias("word"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit")) \
        .groupBy("size", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    size, word, bits = (words[c].to_numpy() for c in ("size", "word", "bits"))
    out = {s: np.zeros(1 << FILTER_BITS - 6, np.uint64) for s in sizes}
    for s in sizes:
        out[s][word[size == s]] = bits[size == s].view(np.uint64)
    return out


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most cohesive phrases of each language in all documents."""
    return phrase_scores(read_table(spark, folder, "documents"))
