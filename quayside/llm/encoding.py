"""Token ids of whole texts, exactly as a ``tokenizers`` file gives them, through a cache of words.

Byte-pair encoding merges inside the pieces of a split pattern. Where a text can be cut so that
no piece crosses a cut, its ids are the concatenation of its chunks' ids, and most chunks of a
corpus are repeats. Chunks not seen before go to the library.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_CHUNKS = 1_000_000
PART_BYTES = 1 << 24
CUT = b"\xff"  # never part of UTF-8


class _Chunks(dict):
    """Chunk -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.marks = {mark: self._encode(mark) for mark in ".,!"}

    def __missing__(self, chunk: str) -> bytes:
        # An ASCII letter followed by one mark at the end is cut there by every pattern: fewer distinct chunks.
        # After other letters normalising may join the two, as in "İ.".
        if len(chunk) > 1 and chunk[-1] in self.marks and chunk[-2].isascii() and chunk[-2].isalpha():
            ids = self[chunk[:-1]] + self.marks[chunk[-1]]
        else:
            ids = self._encode(chunk)
        if len(self) < CACHED_CHUNKS:
            self[chunk] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)


class _SpacedChunks:
    """Ids of texts whose words carry the space before them.

    Texts are cut before white space that follows a word. Each distinct chunk of many texts is looked
    up once, and new ones go to the library many at a time.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.known = tokenizer, {}
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        # Some patterns join a line break to the mark before it.
        self.leads = " \n" if len(ids("\n")) == 1 and ids("a.\na") == ids("a.") + ids("\n") + ids("a") else " "
        space = tokenizer.id_to_token(ids("a a")[1])[0]
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.starts = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts[[k for token, k in vocabulary.items() if token.startswith(space)]] = True
        if "\n" in self.leads:
            self.starts[ids("\n")] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        marked = texts.cast(pa.large_binary())
        for lead in self.leads.encode():
            marked = pc.replace_substring(marked, bytes([lead]), CUT + bytes([lead]))
        for space in b" \n\t\r":  # runs of white space stay whole
            marked = pc.replace_substring(marked, bytes([space]) + CUT, bytes([space]))
        chunks = pc.split_pattern(marked, CUT)
        codes = chunks.flatten().dictionary_encode()
        ids = pa.array(self._look_up(codes.dictionary.to_pylist()), pa.large_binary()).take(codes.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(chunks.offsets, ids), pa.scalar(b"", pa.large_binary()))
        return [self._whole(texts[k].as_py()) if data is None else data for k, data in enumerate(joined.to_pylist())]

    def _look_up(self, chunks: list[bytes]) -> list[bytes | None]:
        found = list(map(self.known.get, chunks))
        new = [chunk for chunk, ids in zip(chunks, found) if ids is None]
        fresh = self._encode_new([chunk.decode() for chunk in new])
        self.known.update(islice(zip(new, fresh), max(0, CACHED_CHUNKS - len(self.known))))
        rest = iter(fresh)
        return [next(rest) if ids is None else ids for ids in found]

    def _encode_new(self, chunks: list[str]) -> list[bytes | None]:
        """None for a chunk that ends in rarer white space: the cut after it may lie inside a run."""
        ids = {}
        words = [c for c in chunks if c[:1] and c[0] in self.leads and c.split() == [c[1:]]]
        for k in range(0, len(words), 1000):
            group = words[k:k + 1000]
            found = np.array(self.tokenizer.encode_batch_fast(["".join(group)], add_special_tokens=False)[0].ids, "<u4")
            at = np.flatnonzero(self.starts[found])
            if len(at) == len(group):
                data = found.tobytes()
                ids.update(zip(group, (data[a:b] for a, b in pairwise([*(4 * at).tolist(), len(data)]))))
        return [ids[c] if c in ids else None if c[-1:].isspace() and c[-1] not in " \n\t\r" else self._whole(c)
                for c in chunks]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class TextEncoder:
    """Encodes texts with one tokenizer file; two kinds of split pattern are known.

    If the pattern drops white space, texts are cut at it. If words carry the space before
    them, texts are cut between a word and the white space after it.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.spaced, self.cased = ids("a a")[1:] != ids("a"), ids("A") != ids("a")
        self.chunks = _SpacedChunks(tokenizer) if self.spaced else _Chunks(tokenizer)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers, without added special tokens."""
        if self.spaced:
            return self.chunks.encode(pa.array([text]))[0]
        if not self.cased and "<|" not in text and _is_latin(text):
            text = text.lower()
        return b"".join(map(self.chunks.__getitem__, filter(None, text.replace("\n", " ").split(" "))))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn. Words common to many texts cost less than in ``encode``."""
        if not self.spaced:
            yield from map(self.encode, texts.to_pylist())
            return
        parts = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // PART_BYTES
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]):
            yield from self.chunks.encode(texts[a:b])


def _is_latin(text: str) -> bool:
    """Only characters whose lower case doesn't depend on their neighbours."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and Python process, so later tasks find its cache filled."""
    return TextEncoder(path)
