"""Words, fingerprints and shingles of whole Arrow batches, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Fingerprints are 64 bits wide and depend only on the
word's bytes, so every executor gives the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
IS_SPACE = np.isin(_BYTES, np.frombuffer(b" \t\n\v\f\r", np.uint8))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_CODES = _BYTE_CODES[_LOWER]
_STEP = 0x2545F4914F6CDD1D


def _powers(n: int, step: int = _STEP) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(256)
#: Powers of the step and of its inverse, for sums over windows of a row's words.
_ROW_POWERS = _powers(1024), _powers(1024, pow(_STEP, -1, 1 << 64))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, UTF-8 bytes and row bounds of successive slices of a string column (null: empty)."""
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each row's first word (one more entry than rows)."""
    black = np.zeros(len(data) + 1, bool)
    black[:-1] = ~IS_SPACE[data]
    begins = black[:-1].copy()
    begins[1:] &= ~black[:-2]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts] |= black[cuts]
    ends = black[:-1] & ~black[1:]
    ends[cuts - 1] |= black[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A fingerprint of each word, of its bytes with A-Z lower-cased if ``lower``."""
    global _POWERS
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    if lengths.max() > len(_POWERS):
        _POWERS = _powers(int(lengths.max()))
    at = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data[within + np.repeat(starts, lengths)]]
    return mix(np.add.reduceat(codes * _POWERS[within], at))


def hashed_rows(texts: pa.Array, lower: bool = True) -> Iterator[np.ndarray]:
    """The word fingerprints of each row, in order."""
    for _, data, bounds in text_slices(texts):
        starts, ends, rows = word_spans(data, bounds)
        hashes = word_hashes(data, starts, ends, lower)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            yield hashes[a:b]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of each window of ``size`` words; of the whole row if it has fewer; none without words."""
    global _ROW_POWERS
    n = min(size, len(words))
    if not n:
        return np.zeros(0, np.uint64)
    if len(words) >= len(_ROW_POWERS[0]):
        _ROW_POWERS = _powers(2 * len(words)), _powers(2 * len(words), pow(_STEP, -1, 1 << 64))
    powers, inverses = _ROW_POWERS
    # A window's sum is the difference of two running sums, moved back to the row's start.
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[1:len(words) + 1], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * inverses[:len(words) - n + 1] + np.uint64(n))
