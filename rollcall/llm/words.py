"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

The functions here run inside tasks on the buffers of an Arrow string array,
so no Python string is made for a word.  A word is a run of ASCII letters and
digits and of characters beyond ASCII; ASCII letters count without case.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; the arrays in use are a few dozen times as large.
WINDOW = 1 << 17
_POWERS = 1 << 12


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The value of each byte in a hash (0: not part of a word), and powers of the hash's base."""
    value = np.zeros(256, np.uint64)
    for b in range(256):
        if b >= 0x80 or chr(b).isalnum():
            value[b] = ord(chr(b).lower()) if b < 0x80 else b
    powers = np.cumprod(np.full(_POWERS, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    return value, powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins and the last ends (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, stem_bytes: int = 0
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, stems, rows): each word's hash, that of its first ``stem_bytes`` bytes, and the
    index in ``hashes`` at which each text begins (one more entry than texts).

    ``bounds`` cuts ``data`` into texts, or into lines; no word runs across a cut.
    """
    value, powers = _tables()
    hashes, stems, starts = [], [], []
    begin = 0
    while begin < len(data):
        end = begin + WINDOW
        while end < len(data) and value[data[end]]:
            end += 1
        own = value.take(data[begin:end])
        inside = own > 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        lo, hi = np.searchsorted(bounds, (begin, begin + len(own)))
        cut = bounds[lo:hi] - begin
        first[cut] = inside[cut]
        at = np.flatnonzero(first)
        if len(at):
            place = np.arange(len(own), dtype=np.int32)
            place -= np.maximum.accumulate(np.where(first, place, 0))
            own *= powers.take(place & (_POWERS - 1))
            hashes.append(np.add.reduceat(own, at))
            if stem_bytes:
                stems.append(np.add.reduceat(np.where(place < stem_bytes, own, np.uint64(0)), at))
            starts.append(at + begin)
        begin += len(own)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return (mix(np.concatenate(hashes)), mix(np.concatenate(stems)) if stems else np.zeros(0, np.uint64),
            np.searchsorted(np.concatenate(starts), bounds))


def shingles(words: np.ndarray, rows: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row within each text, and where each text's begin.

    A text of fewer words has one shingle of all of them; one without words has none.
    """
    counts = np.diff(rows)
    padded = np.append(words, np.zeros(size, np.uint64))
    total = np.zeros(len(words), np.uint64)
    left = np.repeat(rows[1:], counts) - np.arange(rows[0], rows[-1])  # words up to the text's end
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k:k + len(words)], np.uint64(k))
    keep = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    keep[rows[short]] = True
    return mix(total[keep]), np.append(0, np.cumsum(keep))[rows]


def give_back() -> None:
    """Return memory that Arrow has freed but keeps, as tasks run in processes that later stages use too."""
    pa.default_memory_pool().release_unused()


def slices(texts: pa.Array, size: int = 4 * WINDOW):
    """``texts`` in consecutive parts of about ``size`` bytes each, or of one longer text."""
    bounds = utf8(texts)[1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield texts.slice(row, end - row)
        row = end
    give_back()


def lists(values, rows: np.ndarray) -> pa.Array:
    """An Arrow array whose i-th list is ``values[rows[i]:rows[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))


def least_per_row(values: np.ndarray, rows: np.ndarray, none) -> np.ndarray:
    """The smallest of each row's values, or ``none`` for an empty row."""
    out = np.full(len(rows) - 1, none, values.dtype)
    full = np.flatnonzero(np.diff(rows))
    if len(full):
        out[full] = np.minimum.reduceat(values, rows[full])
    return out
