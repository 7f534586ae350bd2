"""A supervised text quality classifier on subword embeddings.

Every word and every run of 3 to 5 characters inside a word (its borders included) hashes to
one of ``BUCKETS`` learned vectors; a word that repeats the one before it also counts as the
first of them, which makes stuttering text visible. A document is the mean of its vectors, and a softmax layer
turns it into class probabilities. Training is minibatch gradient descent in numpy on a
bounded sample of labelled documents. A document's score needs only the difference of the two
class logits, so each vector is reduced to one number before the corpus is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.workers import map_batches, utf8
from quayside.sources.tables import read_table

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
KEEP_AT = 0.3
_PIECE = 1 << 20


@dataclass(frozen=True)
class SubwordModel:
    """Logit difference of class 1 against class 0: per bucket, and the constant."""
    weight: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Probability of class 1; a text without words has the constant's."""
        total, n = 0.0, 0
        for ids in subwords(text):
            total, n = total + float(self.weight[ids].sum(dtype=np.float64)), n + len(ids)
        return float(1 / (1 + np.exp(-np.clip(self.bias + (total / n if n else 0.0), -30, 30))))


def subwords(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of the words and character runs of a text, in pieces of bounded size cut at white space."""
    start = 0
    while start < len(text):
        stop = start + _PIECE
        if stop < len(text):
            stop = max(text.rfind(b" ", start + 1, stop), text.rfind(b"\n", start + 1, stop))
            if stop <= start:
                stop = next((k for k in range(start + _PIECE, len(text)) if text[k] in b" \n"), len(text))
        yield _subwords(text[start:stop])
        start = stop


def _subwords(text: bytes) -> np.ndarray:
    points = np.frombuffer((" " + text.decode("utf-8", "replace") + " ").encode("utf-32-le"), np.uint32)
    space = (points <= 32) | (points == 0xA0)
    points = np.where(space, np.uint32(32), points)
    inner = np.flatnonzero(~space)
    if not len(inner):
        return np.zeros(0, np.int64)
    found = []
    code = points * np.uint32(0x9E3779B1)
    run = code.copy()
    # A run of characters may begin or end with white space but has none inside.
    open_ = np.ones(len(points), bool)
    for n in range(2, max(GRAMS) + 1):
        run = run[:-1] * np.uint32(0x01000193) ^ code[n - 1:]
        if n > 2:
            open_ = open_[:-1] & ~space[n - 2:-1]
        else:
            open_ = open_[:-1]
        if n in GRAMS:
            found.append(_bucket(run[open_], n))
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    last = np.flatnonzero(~space[:-1] & space[1:]) + 1
    place = np.arange(len(points), dtype=np.uint32) - np.repeat(
        np.append(0, first), np.diff(np.concatenate(([0], first, [len(points)])))).astype(np.uint32)
    mixed = np.where(space, np.uint32(0), code ^ (code >> np.uint32(15))) * (2 * place + np.uint32(1))
    sums = np.concatenate((np.zeros(1, np.uint32), np.cumsum(mixed, dtype=np.uint32)))
    words = sums[last] - sums[first]
    found += [_bucket(words, 1), np.zeros(np.count_nonzero(words[1:] == words[:-1]), np.int64)]
    return np.concatenate(found)


def _bucket(codes: np.ndarray, kind: int) -> np.ndarray:
    codes = (codes ^ np.uint32(kind * 0x51ED27)) * np.uint32(0x85EBCA6B)
    return ((codes ^ (codes >> np.uint32(13))) & np.uint32(BUCKETS - 1)).astype(np.int64)


def train(texts: list[bytes], classes: np.ndarray, size: int = 8, epochs: int = 6, rate: float = 1.0,
          batch: int = 32, seed: int = 7) -> SubwordModel:
    """Gradient descent on the cross-entropy; both classes get the same total weight.

    Without examples of both classes the model scores their share among the examples (or 0.5).
    """
    share = float(np.mean(classes)) if len(classes) else 0.5
    if not 0 < share < 1:
        return SubwordModel(np.zeros(BUCKETS, np.float32), float(np.log((share + 0.01) / (1.01 - share))))
    rng = np.random.default_rng(seed)
    bags = []
    for text in texts:
        ids, counts = np.unique(np.concatenate([*subwords(text), np.zeros(0, np.int64)]), return_counts=True)
        bags.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    vectors = (rng.random((BUCKETS, size), np.float32) - 0.5) / size
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    cost = np.where(classes == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    steps = epochs * -(-len(bags) // batch)
    for step in range(steps):
        if step * batch % len(bags) < batch:
            order = rng.permutation(len(bags))
        chosen = order[np.arange(step * batch, (step + 1) * batch) % len(bags)]
        ids = np.concatenate([bags[k][0] for k in chosen])
        share_of = np.concatenate([bags[k][1] for k in chosen])
        owner = np.repeat(np.arange(len(chosen)), [len(bags[k][0]) for k in chosen])
        found = vectors[ids] * share_of[:, None]
        mean = np.stack([np.bincount(owner, found[:, d], len(chosen)) for d in range(size)], 1).astype(np.float32)
        logits = mean @ output + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = odds / odds.sum(1, keepdims=True)
        error[np.arange(len(chosen)), classes[chosen]] -= 1
        error *= cost[chosen][:, None] / len(chosen)
        now = np.float32(rate * (1 - step / steps))
        back = error @ output.T
        output -= now * mean.T @ error
        bias -= now * error.sum(0)
        # A document's gradient reaches each vector in proportion to its share; scaling by the
        # number of distinct subwords keeps the step of rare ones from vanishing.
        change = back[owner] * share_of[:, None] * np.float32(now * len(ids) / len(chosen))
        for d in range(size):
            vectors[:, d] -= np.bincount(ids, change[:, d], BUCKETS).astype(np.float32)
    difference = output[:, 1] - output[:, 0]
    return SubwordModel((vectors @ difference).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: str = "doc_id"):
    """A fixed fifth of the ids, by a checksum of their text; NULL ids are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, sample_rows: int, sample_chars: int) -> tuple[list[bytes], np.ndarray]:
    """Texts and classes of at most ``sample_rows`` labelled documents of at most ``sample_chars`` characters.

    Held-out ids never enter. The choice follows a hash of the id. An id with several labels
    has the largest.
    """
    chosen = (labels.filter("quality is not null and doc_id is not null").filter(~held_out())
              .groupBy(F.col("doc_id").cast("long")).agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .filter(F.length("text") <= sample_chars).join(F.broadcast(chosen), "doc_id")
            .select("text", "quality").dropDuplicates().orderBy(F.xxhash64("text"), "quality").limit(sample_rows).toArrow())
    return utf8(rows["text"].combine_chunks()), rows["quality"].to_numpy().astype(np.int64)


def score_documents(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """(doc_id, text) -> (doc_id, score) for every row; NULL text scores as the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t) for t in utf8(batch.column(1))], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), rows,
                       "doc_id long, score double")


def document_quality_scores(spark: SparkSession, folder: str, sample_rows: int = 2000,
                            sample_chars: int = 20_000) -> DataFrame:
    """Every document's probability of good quality, learned from labelled documents not held out."""
    docs = read_table(spark, folder, "documents")
    model = train(*training_sample(docs, read_table(spark, folder, "labels"), sample_rows, sample_chars))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))
