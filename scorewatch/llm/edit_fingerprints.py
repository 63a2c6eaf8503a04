"""Document fingerprints that follow edit distance: order MinHash.

Pairs of neighbouring words are numbered by occurrence, so that repeats count. Each of 64
hash functions picks its two smallest numbered pairs; the two are put back in text order and
hashed together (Marcais et al., 2019). Moving text about therefore changes a fingerprint,
which plain MinHash would not see. The likeness of two fingerprints is their share of equal
places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewatch.llm.corpus import documents, texts_of
from scorewatch.llm.word_sets import U64, mix, seeds, windows, word_hashes

HASHES = 64
PAIR_WORDS = 2
FACTORS = (seeds(HASHES, 9) | U64(1))[:, None]
#: Blocks of neighbouring documents per shuffle partition.
BLOCKS_PER_PARTITION = 4


def numbered(items: np.ndarray) -> np.ndarray:
    """Hashes of items together with how many equal items come before each."""
    order = np.argsort(items, kind="stable")
    ranked = items[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    times = np.empty(len(items), U64)
    times[order] = np.arange(len(items)) - np.repeat(first, np.diff(np.append(first, len(items))))
    return mix(items + times * U64(0xD6E8FEB86659FD93))


def fingerprint(text: str) -> np.ndarray:
    """64 hashes of 16 bits. Texts of the same words are equal; without words all are zero."""
    words = word_hashes(np.frombuffer(text.encode(), np.uint8))
    if not len(words):
        return np.zeros(HASHES, np.uint16)
    items = numbered(windows(words, min(PAIR_WORDS, len(words))))
    every = np.arange(HASHES)
    least = np.full((HASHES, 2), np.iinfo(U64).max, U64)  # the two smallest values
    place = np.zeros((HASHES, 2), np.int64)
    for at in range(0, len(items), 2048):
        h = items[None, at:at + 2048] * FACTORS
        h ^= h >> U64(32)
        for _ in range(2):
            low = h.argmin(axis=1)
            value = h[every, low]
            h[every, low] = np.iinfo(U64).max
            first, second = value < least[:, 0], value < least[:, 1]
            moved = first[:, None] & np.array([False, True])
            least = np.where(moved, least[:, :1], least)
            place = np.where(moved, place[:, :1], place)
            to = np.where(first, 0, 1)
            least[every[second], to[second]] = value[second]
            place[every[second], to[second]] = low[second] + at
    place.sort(axis=1)
    pair = mix(items[place[:, 0]] * U64(0x100000001B3) + items[place[:, 1]])
    return (pair >> U64(48)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of equal places of two fingerprints."""
    return float((one == other).mean())


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def in_blocks(docs: DataFrame) -> DataFrame:
    """Deal documents out by doc_id in blocks, each ending with the first document of the next.

    Block bounds are ids of documents, so a bound's document is copied to the block before;
    the very first one is copied to the last block. ``copy`` marks these rows."""
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = partitions * BLOCKS_PER_PARTITION
    bounds = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [i / n for i in range(1, n)], 100 * n)).first()
    bounds = sorted({bounds[0], *bounds[1]}) if bounds[0] is not None else []

    @F.pandas_udf("int")
    def block(ids):
        import pandas as pd
        found = np.searchsorted(bounds, ids.fillna(bounds[0] if bounds else 0), side="right") - 1
        return pd.Series(np.maximum(found, 0))

    own = docs.select(block("doc_id").alias("block"), F.lit(False).alias("copy"), "doc_id", "text")
    ahead = own.where(F.col("doc_id").isin(bounds)).select(
        F.when(F.col("block") == 0, len(bounds) - 1).otherwise(F.col("block") - 1).alias("block"),
        F.lit(True).alias("copy"), "doc_id", "text")
    return own.union(ahead).repartition(partitions, "block").sortWithinPartitions("block", "copy", "doc_id")


COLUMNS = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document of sorted blocks once the next one is known."""
    before = None
    for batch in batches:
        out = []
        for doc, copy, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "copy", "text"))):
            if copy and before is None:
                continue
            own = fingerprint(text)
            if before is not None:
                last, last_text, last_own = before
                changed = edited(last_text, text)
                new = fingerprint(changed)
                out.append((last, len(last_text), hashlib.sha256(changed.encode()).hexdigest(),
                            last_own.tobytes().hex(), new.tobytes().hex(), likeness(last_own, new), likeness(last_own, own)))
            before = None if copy else (doc, text, own)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], COLUMNS)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited text replaces the last half of the code points by the start of the document
    with the next doc_id (after the last one, the first). Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` (likeness to
    the edited text) and ``near_next`` (to the next document). A null text counts as empty;
    texts without words are alike. Null doc_ids come first; repeated ones follow each other.
    Other columns are ignored; an empty table gives no rows."""
    return in_blocks(texts_of(docs)).mapInArrow(
        fingerprint_rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                          "edited_fingerprint string, near_edited double, near_next double")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document of the corpus and of its edited version."""
    return fingerprint_documents(documents(spark, folder))
