"""Word shingles of texts as 64-bit hashes, for whole Arrow batches at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_WHITE = np.zeros(256, bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True


def _byte_values() -> np.ndarray:
    """A random number per byte: the same for a letter of A-Z in either case, 0 for white space."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[_WHITE] = 0
    return values


_VALUES = _byte_values()
_POWER = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of a text in UTF-8, in order.  Long texts are read in slices that end between words."""
    found, at = [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and not _WHITE[data[end]]:
            end += 1
        part = data[at:end]
        at = end
        inside = ~_WHITE[part]
        starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
        if len(starts):
            place = np.arange(len(part)) - np.repeat(starts, np.diff(np.append(starts, len(part)))) if starts[0] == 0 else None
            if place is None:
                part, starts = part[starts[0] :], starts - starts[0]
                place = np.arange(len(part)) - np.repeat(starts, np.diff(np.append(starts, len(part))))
            powers = np.cumprod(np.full(int(place.max()) + 1, _POWER))
            found.append(mixed(np.add.reduceat(_VALUES[part] * powers[place], starts)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_set(data: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct shingles of ``width`` words; a shorter text is one shingle, a text without words has none."""
    words = word_hashes(data)
    if not len(words):
        return words
    n = min(width, len(words))
    count = len(words) - n + 1
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total += words[k : k + count] * (_PLACES[k % 5] + np.uint64(2 * (k // 5)))
    return np.unique(mixed(total))


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text of an Arrow string array; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for k in range(len(texts)):
        yield whole[ends[k] : ends[k + 1]]
