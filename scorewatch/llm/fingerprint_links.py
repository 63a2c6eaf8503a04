"""Near-duplicate documents by SimHash fingerprints, compared bit by bit in vertical order.

A fingerprint has 64 bits; a bit is 1 if it is set in over half of the hashes of the text's
3-word shingles. Fingerprints that differ in at most two bits are linked.

Equal fingerprints become one row first. Of eight bytes, two differing bits leave at least
six untouched, so every link shows among the fingerprints that agree in one of the 28 choices
of six bytes. Such a bucket has two free bytes and thus at most 65,536 members, however the
corpus grows. Inside a bucket, bit ``i`` of 64 members fills one machine word. Carry-save
counters of two bits add up the differences of all members at once, and words in which
every member has gone beyond the radius are left behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewatch.llm.components import connected_components
from scorewatch.llm.corpus import documents, group_starts, key_groups, stored, texts_of, utf8_rows
from scorewatch.llm.substring_hashes import PADDING, hashes
from scorewatch.llm.terms import WORDS, word_chunks

SHINGLE_WORDS = 3
SEED = 42
#: What two bits can count before the counters overflow; the comparison is written for it.
RADIUS = 2
AGREEING_BYTES = 8 - RADIUS
#: Members that are compared with their bucket at a time, and planes between two looks at the counters.
TILE = 64
PLANES_PER_LOOK = 8

U64 = np.uint64
FULL = U64(0xFFFFFFFFFFFFFFFF)


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """XXH64 of every 3-word shingle in order, repeats included, in arrays of bounded size."""
    held: list[bytes] = []
    whole = True
    for words in word_chunks(text, WORDS):
        held += words
        n = len(held) - SHINGLE_WORDS + 1
        if n > 0:
            yield joined_hashes(held, SHINGLE_WORDS)
            held, whole = held[n:], False
    if whole and held:
        yield joined_hashes(held, len(held))


def joined_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words, joined by spaces."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:len(words) - size + 1], ends[size - 1:]
    return hashes(b" ".join(words) + bytes(PADDING), starts, ends - starts, SEED)


def fingerprint(text: bytes) -> int:
    """The fingerprint of a text; 0 for a text without words."""
    ones, n = np.zeros(64, np.int64), 0
    for found in shingle_hashes(text):
        for at in range(0, len(found), 65536):
            part = found[at:at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
        n += len(found)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row ``i`` holds bit ``i`` of all fingerprints, 64 of them to an integer. Missing ones at
    the end of the last integer count as 0."""
    padded = np.zeros(-(-len(prints) // 64) * 64, U64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(U64)


def within_radius(planes: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (index in ``some``, index in ``planes``) of fingerprints that differ in at most two bits."""
    words = np.arange(planes.shape[1])
    ones, twos, beyond = np.zeros((3, len(some), len(words)), U64)
    for first in range(0, 64, PLANES_PER_LOOK):
        for i in range(first, first + PLANES_PER_LOOK):
            flip = np.where(some >> U64(i) & U64(1), FULL, U64(0))
            differ = planes[i, words][None, :] ^ flip[:, None]
            carry = ones & differ
            ones ^= differ
            beyond |= twos & carry
            twos ^= carry
        out = beyond | (ones & twos)
        live = (out != FULL).any(axis=0)
        if not live.all():
            words, ones, twos, beyond, out = words[live], ones[:, live], twos[:, live], beyond[:, live], out[:, live]
        if not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row, word = np.nonzero(out != FULL)
    near = np.unpackbits((~out[row, word])[:, None].view(np.uint8), axis=1, bitorder="little")
    which, bit = np.nonzero(near)
    return row[which], words[word[which]] * 64 + bit


def joined(prints: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the fingerprints an earlier one or itself, so that these steps lead all linked
    fingerprints of a bucket to the same one. ``ends`` holds the end of each one's bucket."""
    up = np.arange(len(prints))

    def tops(rows: np.ndarray) -> np.ndarray:
        at = up[rows]
        while (up[at] != at).any():
            at = up[at]
        return at

    planes = bit_planes(prints)
    for first in range(0, len(prints), TILE):
        last = min(first + TILE, len(prints))
        row, other = within_radius(planes[:, first // 64:-(-ends[last - 1] // 64)], prints[first:last])
        row, other = row + first, other + first // 64 * 64
        later = (other > row) & (other < len(prints))
        row, other = row[later], other[later]
        for a, b in zip(*(np.searchsorted(row, np.unique(row), side) for side in ("left", "right"))):
            found = tops(np.append(other[a:b], row[a]))
            up[found] = found.min()
            up[other[a:b]] = found.min()
    return up


def bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the buckets of a stream sorted by bucket, as few as hold linked fingerprints together."""
    for table in key_groups(batches, ["choice", "bytes"]):
        starts = np.append(group_starts(table, ["choice", "bytes"]), table.num_rows)
        sizes = np.diff(starts)
        shared = np.repeat(sizes > 1, sizes)
        prints = table["print"].to_numpy()[shared].view(U64)
        if not len(prints):
            continue
        sizes = sizes[sizes > 1]
        up = joined(prints, np.repeat(np.cumsum(sizes), sizes))
        far = np.flatnonzero(up != np.arange(len(up)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[far].view(np.int64)), pa.array(prints[up[far]].view(np.int64))], ["a", "b"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed integer, of each row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.tobytes()) for t in utf8_rows(batch["text"])], U64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])
    return docs.mapInArrow(rows, "doc_id long, print long")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """The group of linked fingerprints of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (the smallest
    doc_id that links lead to). A text of fewer than three words has its word sequence as its
    only shingle. Texts without words, null ones included, have fingerprint 0, which is linked
    like any other. Repeated rows keep a row each. A null doc_id keeps its row and can link
    others; its component_id is null only if nothing in its group has an id. Other columns are
    ignored. An empty table gives no rows."""
    prints = stored(fingerprints(texts_of(docs)), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct")
    masks = [sum(0xFF << 8 * b for b in chosen) for chosen in combinations(range(8), AGREEING_BYTES)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    buckets = distinct.select(F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "bytes"), "print")
    links = buckets.repartition("choice", "bytes").sortWithinPartitions("choice", "bytes").mapInArrow(bucket_links, "a long, b long")
    roots = connected_components(links)
    grouped = distinct.join(roots, F.col("print") == F.col("node"), "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))
    grouped = stored(grouped, "grouped")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(smallest, "root").select("print", "component_id")
    return prints.join(component, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_links(spark: SparkSession, folder: str) -> DataFrame:
    """The group of linked fingerprints of every document of the corpus."""
    return fingerprint_groups(documents(spark, folder))
