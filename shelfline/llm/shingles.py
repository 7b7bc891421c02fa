"""Hashed words and shingles of a batch of texts, by whole-array operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
#: Odd multipliers for the words of a shingle.
_PLACES = np.random.default_rng(7).integers(1 << 62, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (NULL as empty) and where each one's begin and end."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, (offsets - offsets[0]) if len(texts) else np.zeros(1, np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts in order, and where each text's words begin and end."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    gap = _GAP[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = ~gap[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    spans = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(int(spans.max()), _BASE, np.uint64))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    parts = (data[starts[0]:].astype(np.uint64) + np.uint64(1)) * powers[place]
    parts[gap[starts[0]:]] = 0
    return mixed(np.add.reduceat(parts, starts - starts[0])), np.searchsorted(starts, bounds)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``width`` words (of all words, if fewer) and the number of the text it is in."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    sums = np.zeros(len(words), np.uint64)
    for j in range(min(width, len(words))):
        sums[:len(words) - j] += words[j:] * _PLACES[j]
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(len(words)) + width <= bounds[1:][text] if len(words) else np.empty(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < width))
    few = [np.sum(words[bounds[i]:bounds[i + 1]] * _PLACES[:counts[i]]) + np.uint64(counts[i]) for i in short]
    return (mixed(np.concatenate((sums[whole], np.array(few, np.uint64)))), np.concatenate((text[whole], short)))
