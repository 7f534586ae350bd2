"""A store of tokenized documents that gives access to short documents one at a time.

Documents lie in ascending doc_id order. Each is its token ids as little-endian unsigned 32-bit
integers, compressed on its own with a zstandard dictionary that all share; the dictionary is
trained on the id arrays of a bounded sample. The store is a folder of two Parquet tables:

* ``dictionary``: one row, its bytes and their SHA-256 digest;
* ``blocks``: rows of about 1 MB: the compressed documents behind each other (``frames``), the
  index (``doc_id``, ``n_tokens``, ``ends`` of each frame), ``shard`` and ``block`` numbers in
  order, the smallest and largest doc_id, the shard's ids before the block (``start``), and the
  dictionary's digest.

One document costs one index lookup and one small frame. Spark's writer commits whole tasks, so
a lost executor leaves no half-written block.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce
from operator import or_
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.encoding import text_encoder
from quayside.llm.workers import map_batches
from quayside.session import new_run_dir
from quayside.sources.tables import read_table

BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 16
BLOCKS = ("shard int, block int, start long, tokens long, first_id long, last_id long, doc_id array<long>, "
          "n_tokens array<long>, ends array<long>, frames binary, dictionary string")


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, sample_rows: int = 1000,
                sample_chars: int = 20_000) -> None:
    """Writes (doc_id, text) to a new store at ``path``; each document ends with ``end_id``.

    NULL text is empty; NULL ids come first, and rows that share an id lie side by side. The
    dictionary is trained on at most ``sample_rows`` documents of at most ``sample_chars``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit(""))
                       .alias("text"))
    sample = rows.filter(F.length("text") <= sample_chars).orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    encoder = text_encoder(tokenizer_file)
    dictionary = train_dictionary(list(encoder.encode_all(sample.select("text").toArrow()["text"].combine_chunks())))
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "digest string, content binary").coalesce(1) \
        .write.parquet(f"{path}/dictionary")
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, press = text_encoder(tokenizer_file).encode_all, compressor(dictionary)
        shard, block, start, size = TaskContext.get().partitionId(), 0, 0, 0
        ids, counts, frames = [], [], []
        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                data += end
                ids.append(doc_id)
                counts.append(len(data) // 4)
                frames.append(press.compress(data))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield _block(shard, block, start, ids, counts, frames, digest)
                    block, start, size = block + 1, start + sum(counts), 0
                    ids, counts, frames = [], [], []
        if ids:
            yield _block(shard, block, start, ids, counts, frames, digest)

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def _block(shard, block, start, ids, counts, frames, digest) -> pa.RecordBatch:
    known = [k for k in ids if k is not None]
    values = [shard, block, start, sum(counts), min(known, default=None), max(known, default=None), ids, counts,
              np.cumsum([len(f) for f in frames]).tolist(), b"".join(frames), digest]
    longs = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 4, longs, longs, longs, pa.binary(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                      [field.split()[0] for field in BLOCKS.split(", ")])


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary of the samples; if they are too few to train one, their last bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=1)
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=1)
    return zstandard.ZstdCompressor(dict_data=shared)


def read_store(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids binary) of every stored document; ``start`` counts all ids before it.

    With ``checksums`` the last column is ``ids_crc32`` (long) instead, so the ids stay where they are unpacked.
    The ids before each shard come from one row per shard, so that table is small enough to broadcast.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("n")) \
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("before"))
    return _documents(placed, path, checksums, None)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """(doc_id, n_tokens, ids binary) of the given documents.

    Blocks whose range of ids holds none of them are passed over by Parquet's statistics, and only the
    wanted documents are unpacked.
    """
    near = reduce(or_, [F.lit(k).between(F.col("first_id"), F.col("last_id")) for k in doc_ids], F.lit(False))
    return _documents(spark.read.parquet(f"{path}/blocks").filter(near), path, False, frozenset(doc_ids)).drop("start")


def _documents(blocks: DataFrame, path: str, checksums: bool, wanted: frozenset[int] | None) -> DataFrame:
    digest, content = blocks.sparkSession.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(content)
    name, kind = ("ids_crc32", pa.int64()) if checksums else ("ids", pa.binary())

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        unpress = zstandard.ZstdDecompressor(dict_data=shared).decompress
        for batch in batches:
            for k in range(batch.num_rows):
                start, ids, counts, ends, frames, used = (c[k].as_py() for c in batch.columns)
                if used != digest:
                    raise ValueError("a block was written with another dictionary")
                there = [i for i, doc_id in enumerate(ids) if wanted is None or doc_id in wanted]
                data = (unpress(frames[ends[i - 1] if i else 0:ends[i]]) for i in there)
                starts = start + np.cumsum([0, *counts[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i in there], pa.int64()), pa.array(starts[there], pa.int64()),
                     pa.array([counts[i] for i in there], pa.int64()),
                     pa.array(map(crc32, data) if checksums else data, kind)], ["doc_id", "start", "n_tokens", name])

    return map_batches(blocks.select("start", "doc_id", "n_tokens", "ends", "frames", "dictionary"), documents,
                       f"doc_id long, start long, n_tokens long, {name} {'long' if checksums else 'binary'}")


def stored_document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes every document to a new token store and returns what the store holds, ids as a checksum."""
    path = new_run_dir(spark, "token-store")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_store(read_table(spark, folder, "documents"), path, tokenizer_file)
    return read_store(spark, path, checksums=True)
