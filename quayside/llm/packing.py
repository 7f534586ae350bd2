"""Packing token sequences of several window lengths without cutting more than needed.

Documents are routed to the shortest window that holds them; what exceeds the longest fills
windows of its own. A window opens with a document of its tier and is filled from shorter
tiers, whole documents first; only the last gap is closed by cutting one. So every window is
exactly full, but for one at the end of each partition. Windows of one length are dealt to
step groups with equal token counts. Every partition is packed where it is read: no shuffle.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.encoding import text_encoder
from quayside.llm.workers import map_batches
from quayside.sources.tables import read_table

WINDOWS = (512, 1024, 2048, 4096)
STEP_TOKENS = 32 * 4096
POOL_TOKENS = 256 * 4096
END_ID = 2
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, window int, "
          "step long, ids binary")


class Packer:
    """Packs pieces (doc_id, doc_tokens, start, ids as bytes, 4 each) given one document at a time."""

    def __init__(self, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS):
        self.windows, self.step_tokens = sorted(windows), step_tokens
        self.waiting = {w: deque() for w in self.windows}
        self.tokens = dict.fromkeys(self.windows, 0)
        self.sequences = self.steps = 0
        self.step_of: dict[int, tuple[int, int]] = {}

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Queues a document; yields the full windows of one longer than the longest window."""
        total, top, start = len(ids) // 4, self.windows[-1], 0
        while total - start > top:
            yield from self._emit(top, [(doc_id, total, start, ids[4 * start:4 * (start + top)])])
            start += top
        self._queue((doc_id, total, start, ids[4 * start:]))

    def drain(self, leave: int = 0) -> Iterator[tuple]:
        """Packs windows while more than ``leave`` tokens wait; with 0, also the last, partly filled one."""
        while sum(self.tokens.values()) >= max(leave, self.windows[-1]):
            window = max(self.windows, key=self.tokens.get)
            pieces, gap = [], window
            while gap:
                piece = self._take(gap if pieces else window)
                head, rest = piece[3][:4 * gap], piece[3][4 * gap:]
                pieces.append((*piece[:3], head))
                gap -= len(head) // 4
                if rest:
                    self._queue((*piece[:2], piece[2] + len(head) // 4, rest))
            yield from self._emit(window, pieces)
        if not leave and any(self.waiting.values()):
            yield from self._emit(self.windows[-1], [p for w in reversed(self.windows) for p in self.waiting[w]])
            self.waiting = {w: deque() for w in self.windows}
            self.tokens = dict.fromkeys(self.windows, 0)

    def _queue(self, piece: tuple) -> None:
        n = len(piece[3]) // 4
        tier = next(w for w in self.windows if w >= n)
        self.waiting[tier].append(piece)
        self.tokens[tier] += n

    def _take(self, gap: int) -> tuple:
        """A piece of the longest tier that surely fits the gap, else of the shortest tier that has one."""
        fits = [w for w in reversed(self.windows) if w <= gap and self.waiting[w]]
        tier = fits[0] if fits else next(w for w in self.windows if self.waiting[w])
        piece = self.waiting[tier].popleft()
        self.tokens[tier] -= len(piece[3]) // 4
        return piece

    def _emit(self, window: int, pieces: list[tuple]) -> Iterator[tuple]:
        step, room = self.step_of.get(window, (0, 0))
        if room < window:
            step, room = self.steps, self.step_tokens
            self.steps += 1
        self.step_of[window] = step, room - window
        offset = 0
        for doc_id, total, start, ids in pieces:
            yield doc_id, start, len(ids) // 4, total, self.sequences, offset, window, step, ids
            offset += len(ids) // 4
        self.sequences += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, text) -> one row per piece of a document in a packed sequence.

    Each document is its token ids and ``end_id``; NULL text is empty, so only that id.
    ``start`` counts the document's ids before the piece, ``offset`` the sequence's; ``ids`` are
    little-endian unsigned 32-bit. ``window`` is the length a sequence is padded to.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, base = text_encoder(tokenizer_file), Packer(), TaskContext.get().partitionId() << 32
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            done = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                done += packer.add(doc_id, encoder.encode(text or "") + end)
                done += packer.drain(POOL_TOKENS)
                if len(done) > 2000:
                    yield _batch(done, base)
                    done = []
            yield _batch(done, base)
        yield _batch(list(packer.drain()), base)

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), rows, SCHEMA)


def _batch(pieces: list[tuple], base: int) -> pa.RecordBatch:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
    columns = list(zip(*pieces)) or [[]] * len(names)
    columns[4], columns[7] = [base + k for k in columns[4]], [base + k for k in columns[7]]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack_documents`` with a checksum in place of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step")


def packed_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of at most 4096 tokens."""
    return packed_pieces(read_table(spark, folder, "documents"))
