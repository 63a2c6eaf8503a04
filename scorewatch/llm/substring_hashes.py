"""XXH64 and CRC-32 of many substrings of one buffer at once.

XXH64 reads a string of under 32 bytes as up to three words of eight bytes, one of four and up
to three single bytes; CRC-32 reads byte after byte. NumPy does each of these steps for all
strings together. Longer strings go through the libraries one by one.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from xxhash import xxh64_intdigest

U64 = np.uint64
#: The five primes that define the hash.
P1, P2, P3, P4, P5 = (U64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161,
                                       9650029242287828579, 2870177450012600261))
SHORT = 32
#: Bytes that must follow the last string in the buffer, as words are read whole.
PADDING = 8


def turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << U64(bits)) | (x >> U64(64 - bits))


def words_at(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The eight bytes from each start on, as little-endian integers."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts]


def hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int = 0) -> np.ndarray:
    """XXH64 of ``data[start:start + length]`` for each pair. ``data`` ends with ``PADDING`` spare bytes."""
    out = U64(seed) + P5 + lengths.astype(U64)
    for done in range(0, SHORT - 8, 8):
        some = np.flatnonzero((lengths >= done + 8) & (lengths < SHORT))
        word = turn(words_at(data, starts[some] + done) * P2, 31) * P1
        out[some] = turn(out[some] ^ word, 27) * P1 + P4
    at = starts + (lengths & ~7)
    some = np.flatnonzero((lengths & 4 > 0) & (lengths < SHORT))
    out[some] = turn(out[some] ^ (words_at(data, at[some]) & U64(0xFFFFFFFF)) * P1, 23) * P2 + P3
    at += lengths & 4
    for done in range(3):
        some = np.flatnonzero((lengths & 3 > done) & (lengths < SHORT))
        out[some] = turn(out[some] ^ (words_at(data, at[some] + done) & U64(0xFF)) * P5, 11) * P1
    out = (out ^ (out >> U64(33))) * P2
    out = (out ^ (out >> U64(29))) * P3
    out ^= out >> U64(32)
    for i in np.flatnonzero(lengths >= SHORT).tolist():
        out[i] = xxh64_intdigest(data[starts[i]:starts[i] + lengths[i]], seed)
    return out


def crc_table() -> np.ndarray:
    """The CRC-32 of each byte before its final inversion."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = crc_table()


def checksums(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:start + length]`` for each pair."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[longest_first], lengths[longest_first]
    text = np.frombuffer(data, np.uint8)
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    long = int(np.searchsorted(-lengths, -SHORT, "right"))
    for done in range(SHORT - 1):
        to = int(np.searchsorted(-lengths, -done, "left"))
        if to <= long:
            break
        now = crc[long:to]
        crc[long:to] = CRC[(now ^ text[starts[long:to] + done]) & 0xFF] ^ (now >> np.uint32(8))
    crc ^= np.uint32(0xFFFFFFFF)
    for i in range(long):
        crc[i] = crc32(data[starts[i]:starts[i] + lengths[i]])
    out = np.empty(len(crc), np.int64)
    out[longest_first] = crc
    return out
