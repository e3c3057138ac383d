"""64-bit hashes of the words of an Arrow text column, computed on its byte buffer.

Words are runs of anything but the six ASCII white-space characters; A-Z count
as a-z. A word's hash is a polynomial over its bytes: prefix sums over the whole
buffer give every word at once, so no Python string is made. Two different
words of a corpus share a hash with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes hashed at a time: the temporary arrays then stay in the processor's cache.
PIECE = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, size=256, dtype=np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_IN_WORD = ~np.isin(np.arange(256), list(SPACES))
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    size = max(2 * PIECE, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        factors = np.ones((2, size), np.uint64)
        factors[:, 1:] = np.array([[_BASE], [_INVERSE]], np.uint64)
        _POWERS[size] = tuple(np.multiply.accumulate(factors, axis=1))
    up, down = _POWERS[size]
    return up[:n], down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _next_cut(data: np.ndarray, at: int, limit: int) -> int:
    """The first position from `at` on that follows white space, or `limit`."""
    while at < limit:
        found = np.flatnonzero(~_IN_WORD[data[at:min(limit, at + 4096)]])
        if len(found):
            return at + int(found[0]) + 1
        at += 4096
    return limit


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the words of row i are hashes[offsets[i]:offsets[i + 1]]; null has none."""
    if text.null_count:
        text = text.fill_null("")
    text = text.cast(pa.large_string())
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    if bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(text) + 1, np.int64)
    data = np.frombuffer(text.buffers()[2], np.uint8)
    hashes, starts, at, end = [], [], int(bounds[0]), int(bounds[-1])
    while at < end:
        to = min(at + PIECE, end)
        if to < end:
            to = _next_cut(data, to, int(bounds[np.searchsorted(bounds, to)]))
        part = data[at:to]
        inside = _IN_WORD[part]
        rows = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, to)] - at
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[rows] = inside[rows]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        before = rows[rows > 0] - 1
        last[before] = inside[before]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up, out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        at = to
    starts = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(starts, bounds).astype(np.int64)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` words in a row, as (hashes, offsets); a shorter text gives one of all its words."""
    counts = np.diff(offsets)
    n = len(words)
    sums = np.zeros(n, np.uint64)
    room = np.repeat(offsets[1:], counts) - np.arange(n)
    for k in range(size):
        term = mix(words[k:] + np.uint64(k + 1)) * np.uint64(2 * k + 3)
        sums[:n - k] += np.where(room[:n - k] > k, term, np.uint64(0))
    keep = (room >= size) | (np.arange(n) == np.repeat(offsets[:-1], counts))
    kept = np.concatenate(([0], np.cumsum(keep)))
    return mix(sums[keep]), kept[offsets]
