"""Words, word shingles and MinHash sketches of texts, as NumPy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. All functions take the UTF-8 bytes of one text.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
SHINGLE_WORDS = 5

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def seeds(n: int, salt: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit integers."""
    return mix(np.arange(1, n + 1, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(salt))


BYTE_CODES = seeds(256, 0)
BASE = U64(0x9E3779B97F4A7C15)
_powers = np.cumprod(np.full(4096, BASE, U64))


def powers(n: int) -> np.ndarray:
    """At least the first ``n`` powers of the hash base, kept between calls."""
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.full(2 * n, BASE, U64))
    return _powers


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of each word."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~SPACE[text]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def word_hashes(text: np.ndarray) -> np.ndarray:
    """One hash per word, in text order."""
    starts, ends = word_spans(text)
    if not len(starts):
        return np.zeros(0, U64)
    text = text[starts[0]:ends[-1]]
    ends, starts = ends - starts[0], starts - starts[0]
    place = np.arange(len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
    codes = BYTE_CODES[text] * powers(int(place.max()) + 1)[place]
    codes[SPACE[text]] = 0
    return mix(np.add.reduceat(codes, starts) + (ends - starts).astype(U64))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = np.zeros(n, U64)
    for j in range(size):
        out = out * U64(0x100000001B3) + words[j:n + j]
    return mix(out)


def shingle_set(text: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingles of ``size`` lower-cased (A-Z) words.

    A text with fewer words has its whole word sequence as its only shingle."""
    words = word_hashes(LOWER[text])
    return np.unique(windows(words, min(size, len(words)))) if len(words) else words


def minima(shingles: np.ndarray, count: int, salt: int = 1) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a non-empty set."""
    factors = seeds(count, salt) | U64(1)
    out = np.full(count, np.iinfo(U64).max, U64)
    for at in range(0, len(shingles), 4096):
        h = shingles[None, at:at + 4096] * factors[:, None]
        h ^= h >> U64(32)
        np.minimum(out, h.min(axis=1), out=out)
    return out


def band_keys(mins: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` consecutive minima, of one set or of a row for each set.

    Bands never share a key."""
    bands = mins.reshape(*mins.shape[:-1], mins.shape[-1] // rows, rows)
    out = seeds(bands.shape[-2], 7)
    for j in range(rows):
        out = mix(out * U64(0x100000001B3) + bands[..., j])
    return out
