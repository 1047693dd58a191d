"""Words and their rolling hashes, computed for many texts at once.

A batch of texts is one byte buffer. Words are maximal runs of word bytes, and
every word gets a 64-bit hash from a few array operations over the buffer, so
whole texts of any length are read without a Python loop over their words.
All non-ASCII characters are made of bytes from 0x80 up, so a byte class can
state a word pattern over characters as long as it treats those alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts reach Python and are worked on about this many bytes at a time to bound memory.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x5851F42D4C957F2D)
_BASE_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32

#: Bytes of words that end at white space only.
NON_SPACE = np.array([b != 0x20 and not 9 <= b <= 13 for b in range(256)])
#: Bytes of words made of ASCII letters and digits and any non-ASCII character.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _BASE)]), dtype=np.uint64)
            self.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _BASE_INVERSE)]), dtype=np.uint64)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer text is alone in its range."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets = buffers(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, end
        at = end


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    data: np.ndarray        # bytes as given
    offsets: np.ndarray     # of each text in data
    starts: np.ndarray      # first byte of each word
    hashes: np.ndarray      # of each word, A-Z read as a-z
    text_of: np.ndarray     # index of the text that holds each word

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.bincount(self.text_of, minlength=len(self.offsets) - 1)

    def first(self) -> np.ndarray:
        """Index of the first word of each text, and the number of words last."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> Words:
    """Find and hash the words of ``texts``."""
    data, offsets = buffers(texts)
    inside = word_bytes[data]
    begins = inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return Words(data, offsets, starts, none, np.zeros(0, np.int64))
    up, down = _POWERS.upto(len(data))
    values = (_BYTE_VALUES * word_bytes)[_LOWER[data]] * up
    hashes = mix(np.add.reduceat(values, starts) * down[starts])
    return Words(data, offsets, starts, hashes, np.searchsorted(offsets, starts, "right") - 1)


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive word hashes."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(mix(np.arange(101, 101 + k, dtype=np.uint64)) | np.uint64(1)):
        total += hashes[j: j + n] * factor
    return mix(total)


def prefix_hashes(found: Words, word_bytes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the first ``n`` bytes of every word, A-Z read as a-z; 0 for shorter words."""
    if not len(found.starts):
        return np.zeros(0, np.uint64)
    up, down = _POWERS.upto(len(found.data))
    inside = word_bytes[found.data]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[_LOWER[found.data]] * up, dtype=np.uint64)])
    runs = np.concatenate([[0], np.cumsum(inside)])
    ends = np.minimum(found.starts + n, len(found.data))
    ends = np.minimum(ends, found.offsets[found.text_of + 1])
    whole = runs[ends] - runs[found.starts] == n
    return np.where(whole, mix((sums[ends] - sums[found.starts]) * down[found.starts] + np.uint64(n)), np.uint64(0))
