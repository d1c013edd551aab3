"""Words of whole texts as arrays: positions and rolling hashes for Arrow batches.

Texts are read as UTF-8 bytes.  A word is a maximal run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return, so no
character is ever split.  Hashes are 64-bit Rabin-Karp polynomials: prefix
sums give the hash of any run of bytes, or of any run of words, in one
subtraction, without building a string for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


class _Powers:
    """Powers of the hash's base and of its inverse, extended when needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            inverse = pow(_BASE, -1, 1 << 64)
            size = max(n, PIECE_BYTES + 1)
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size, base, np.uint64))])
                for base in (_BASE, inverse)
            )
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each start and end."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words(NamedTuple):
    """Words of some texts, in order.

    ``first[i]:first[i + 1]`` are the words of text i; ``start`` and ``end``
    are their byte positions in ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        rows = self.text_of_word()
        at = np.arange(len(self.hash))
        at = at[at + size <= self.first[rows + 1]]
        return at, _runs(self.hash, at, at + size)

    def whole(self) -> np.ndarray:
        """Hash of each text's full word sequence."""
        return _runs(self.hash, self.first[:-1], self.first[1:])


def words_of(texts: pa.Array, lower: bool = False, separators: np.ndarray = _SEPARATORS) -> Words:
    """Words of each text; a null text has none.

    ``lower`` folds A-Z to a-z; ``separators`` says of each byte value whether
    it ends a word.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~separators[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, inside
    before[offsets] = after[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, first, _runs((_LOWER_VALUES if lower else _BYTE_VALUES)[data], start, end))


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in slices of about PIECE_BYTES of text, so that memory stays bounded."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + PIECE_BYTES, side="right")) - 1)
        yield batch.slice(at, upto - at)
        at = upto
