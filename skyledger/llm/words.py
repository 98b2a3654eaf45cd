"""Word and n-gram hashes of whole Arrow batches of texts.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; other Unicode white space belongs
to words.  All functions work on a batch at once with numpy, so a task's cost
follows its bytes and not its number of documents.  Words and n-grams are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BATCH_BYTES = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(20240607)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Hashes of all words of a batch, in text order.

    ``row[i]`` is the batch row of word ``i``; the words of row ``r`` are
    ``first[r]`` to ``first[r + 1]``.
    """

    hashes: np.ndarray
    row: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {"up": _powers(_BASE, 1024), "down": _powers(_BASE_INVERSE, 1024)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        _tables["up"], _tables["down"] = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    return _tables["up"], _tables["down"]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset of each row's text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end (exclusive)."""
    solid = np.zeros(len(raw) + 2, bool)
    np.logical_not(_SPACE[raw], out=solid[1:-1])
    begins = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    # A text's edge also ends a word, whatever byte the next text starts with.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    cut = edges[solid[edges] & solid[edges + 1]]
    begins[cut] = True
    ends[cut] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def hash_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Hash every word of every text; ``lower`` folds A-Z (and no other letters)."""
    raw, offsets = text_bytes(texts)
    starts, ends = word_bounds(raw, offsets)
    hashes = np.empty(len(starts), np.uint64)
    table = _BYTE_LOWER if lower else _BYTE
    i = 0
    while i < len(starts):
        # Slices end between words; one longer than a slice gets its own.
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[raw[low:high]] * up[: high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        hashes[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    first = np.searchsorted(starts, offsets)
    return Words(hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words, also where they span two texts."""
    size = max(0, len(hashes) - n + 1)
    grams = np.zeros(size, np.uint64)
    for k in range(n):
        grams = (grams ^ hashes[k : k + size]) * np.uint64(_BASE)
        grams ^= grams >> np.uint64(32)
    return mix(grams)


def whole(words: Words, n: int) -> np.ndarray:
    """Whether each run of ``n`` consecutive words lies in one text."""
    size = max(0, len(words.row) - n + 1)
    return words.row[:size] == words.row[n - 1 : n - 1 + size]


def hash_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the index of each run's first word."""
    at = np.flatnonzero(whole(words, n))
    return rolling(words.hashes, n)[at], at


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of rows with about ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    sums = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sums):
        done = sums[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sums, done + limit, "right")))
        yield batch.slice(start, end - start)
        start = end
