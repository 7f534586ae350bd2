"""Words of many texts as 64-bit codes, computed on whole byte arrays at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

GROUP_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
# Letters in lower case; white space and, in the second table, ASCII punctuation become spaces.
_WHITE = bytes(32 if b in b" \t\n\r\v\f" else ord(chr(b).lower()) if b < 128 else b for b in range(256))
_PLAIN = bytes(32 if b < 128 and not chr(b).isalnum() else c for b, c in enumerate(_WHITE))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit codes over the result."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    return tuple(np.cumprod(np.full(n, p, np.uint64)) for p in (_MULTIPLIER, inverse))


def run_codes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A code of each run ``values[first:last]``; equal runs have equal codes wherever they stand."""
    power, inverse = _powers(1 << max(len(values), GROUP_BYTES).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * power[:len(values)])))
    return mix((sums[last] - sums[first]) * inverse[first])


def word_codes(texts: list[bytes], punctuation: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes, first, last, owner) of all words: bytes [first, last) of text number ``owner``.

    Words are split at ASCII white space; without ``punctuation`` also at ASCII punctuation.
    """
    data = b" ".join([b"", *texts, b""]).translate(_WHITE if punctuation else _PLAIN)
    letters = np.frombuffer(data, np.uint8)
    edge = np.flatnonzero(np.diff(letters != 32))
    first, last = edge[::2] + 1, edge[1::2] + 1
    codes, begin = np.empty(len(first), np.uint64), 0
    while begin < len(first):  # in parts, so that a very long text needs little memory beside its words
        end = max(begin + 1, int(np.searchsorted(last, first[begin] + GROUP_BYTES, "right")))
        a, b = first[begin], last[end - 1]
        codes[begin:end] = run_codes(letters[a:b].astype(np.uint64) + np.uint64(1), first[begin:end] - a, last[begin:end] - a)
        begin = end
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    owner = np.searchsorted(starts, first, "right") - 1
    return codes, first - starts[owner], last - starts[owner], owner


def groups(texts: list[bytes], group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(position of the first, texts) in groups that end once they hold ``group_bytes``."""
    begin, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= group_bytes:
            yield begin, texts[begin:k + 1]
            begin, size = k + 1, 0
    if begin < len(texts):
        yield begin, texts[begin:]
