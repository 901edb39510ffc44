"""Hashes of the words of many texts at once, straight from Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(20240229)
_BYTES = _random.integers(0, 2**64, 256, np.uint64)
_LOWERED = _BYTES.copy()
_LOWERED[65:91] = _BYTES[97:123]
_PLACES = _random.integers(0, 2**64, 1 << 16, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOW = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (and the last ends).

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    starts = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def word_starts(raw: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word's first byte, and the number of words of each text."""
    inside = ~_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = begins[:-1][begins[:-1] < len(raw)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.diff(np.searchsorted(starts, begins))


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words of each text.

    Words are runs of characters other than ASCII white space; A-Z count as
    a-z. Equal words have equal hashes in every batch and process.
    """
    raw, begins = text_bytes(texts)
    starts, counts = word_starts(raw, begins)
    inside = ~_SPACE[raw]
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # windows of whole words bound the memory of the wide arrays
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _WINDOW)))
        low, high = starts[at], starts[to] if to < len(starts) else len(raw)
        own = starts[at:to] - low
        place = np.arange(high - low) - np.repeat(own, np.diff(own, append=high - low))
        weight = _PLACES[place & 0xFFFF] + (place >> 16).astype(np.uint64) * (_STEP << np.uint64(1))
        value = np.where(inside[low:high], _LOWERED[raw[low:high]] * weight, np.uint64(0))
        out[at:to] = np.add.reduceat(value, own)
        at = to
    return mix(out), counts


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each (one row at least)."""
    _, begins = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(begins, begins[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
