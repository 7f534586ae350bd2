"""Token counts of whole texts under a SentencePiece byte-pair model, with a whole-token shortcut.

The model never joins a word to the space after it: no vocabulary entry has a space behind
another character (``WordCounts`` checks this). So a text's count is the sum over its words,
each with the spaces before it. Which words are a single token is proved once from the
vocabulary; a text's other words are merged by the library and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayside.llm.workers import map_batches
from quayside.sources.tables import read_table

SPACE = "▁"  # how the model writes a space
CACHED_WORDS = 1_000_000
TOKEN_LIMIT = 4096
_SPACED_WORDS = re.compile(" +[^ ]*")


class WordCounts(dict):
    """Word -> tokens of a space and the word. Starts with every word proved to be one token."""

    def __init__(self, model_file: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the vocabulary joins words across spaces")
        words = [p[1:] for p in pieces if p[:1] == SPACE and p[1:].strip(SPACE)]
        self.update((w, 1) for w, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1)

    def __missing__(self, word: str) -> int:
        # An empty word is a lone space: the model adds none to an empty text.
        n = len(self.model.encode(word)) if word else 1
        if len(self) < CACHED_WORDS:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of the whole text; the model itself puts a space before a text that isn't empty."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if "" in words:
            words = [w[1:] for w in _SPACED_WORDS.findall(" " + text)]
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def word_counts(model_file: str) -> WordCounts:
    return WordCounts(model_file)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) -> (doc_id, n_bytes, n_tokens), one row per row; NULL text counts as empty."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = word_counts(model_file)
        for batch in batches:
            tokens = pa.array([counts.count(t or "") for t in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"),
                                   text.alias("text")), rows, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds one context of 4096 tokens."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), model_file) \
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
