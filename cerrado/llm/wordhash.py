"""Words of many texts at once, as hashes, from the bytes of an Arrow batch.

A word is a run of bytes other than space and tab to carriage return, that is
``[^\\x20\\x09-\\x0D]+``. Word hashes are 64 bits wide, equal for equal words in
every task, and come from running sums over the bytes, so the cost does not
depend on word length or on how many different words there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1 << 21
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _inverse(odd: int) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 2**64))


INVERSE = _inverse(BASE)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _range_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for every pair, independent of where the range lies."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(BASE, n), out=total[1:])
    return (total[end] - total[start]) * _powers(INVERSE, n + 1)[start]


@dataclass
class Words:
    """Words of consecutive texts: ``hashes[first[i]:first[i + 1]]`` belong to text i."""

    data: np.ndarray      # the bytes of the texts
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    hashes: np.ndarray
    first: np.ndarray     # first word of each text, and the word count at the end

    def grams(self, n: int, seed: int = 0) -> np.ndarray:
        """Hash of the n words from each word on; only meaningful where they lie in one text."""
        k = len(self.hashes)
        at = np.arange(k)
        words = mix(self.hashes + np.uint64(seed)) if seed else self.hashes
        return mix(_range_sums(words, at, np.minimum(at + n, k)))

    def text(self, words: np.ndarray) -> bytes:
        """The given words, joined by one space."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[words], self.end[words], strict=True))


def split(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of a string array; null counts as empty. ``lower`` folds A-Z only."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    cut = offsets[:-1][offsets[:-1] < len(data)]
    before[cut] = False                       # a text's first byte starts a word of its own
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    last = offsets[1:] - 1
    after[last[last >= 0]] = False
    end = np.flatnonzero(inside & ~after) + 1
    hashes = mix(_range_sums(_BYTE_VALUES[data], start, end) + (end - start).astype(np.uint64))
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def word_starts(words: Words, n: int) -> np.ndarray:
    """Hash of the first ``n`` bytes of each word, or of the whole word if it is shorter."""
    return mix(_range_sums(_BYTE_VALUES[words.data], words.start, np.minimum(words.start + n, words.end)))


def slices(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``limit`` bytes of text, or one row."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
