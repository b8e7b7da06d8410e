"""The words of many texts as flat NumPy arrays of 64-bit hashes.

Tasks that touch every word of a corpus cannot afford a Python object per word. Here a batch of
texts is one byte buffer, and word limits and hashes come from array operations over it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: White space: every other byte belongs to a word.
WHITE_SPACE = _byte_set((0x09, 0x0D), (0x20, 0x20))
#: Everything in ASCII but letters and digits; bytes of other scripts belong to words.
PUNCTUATION = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``, kept for the next call."""
    if base not in _powers or len(_powers[base]) < size:
        table = np.full(max(size, BLOCK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:size]


class Block(NamedTuple):
    """Words of the texts ``first`` up to ``last`` (exclusive) of a batch, in text order."""

    first: int
    last: int
    text: np.ndarray  # of each word, the number of its text, counted from ``first``
    hashes: np.ndarray


def word_blocks(texts: pa.Array, separators: np.ndarray = WHITE_SPACE,
                block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Hash the words of every text, A-Z lower-cased; a null text has no words.

    A block holds whole texts of about ``block_bytes`` together. A longer text is a block of its own
    and needs about 40 bytes of working memory for each of its bytes.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        text, hashes = _words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first],
                              separators)
        yield Block(first, last, text, hashes)
        first = last


def _words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = len(data)
    inside = np.zeros(size + 2, dtype=bool)  # with a separator before and after
    inside[1:-1] = ~separators[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1  # words end where their text ends
    starts[heads] = inside[1:-1][heads]
    ends[tails] = inside[1:-1][tails]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_KEYS[_LOWER[data]] * _power_table(_BASE, size), out=sums[1:])
    inverse = _power_table(pow(_BASE, -1, 1 << 64), size)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return np.searchsorted(offsets, starts, "right") - 1, hashes
