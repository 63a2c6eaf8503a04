"""Removal of byte strings that documents repeat from earlier ones, by bucket refinement.

A byte goes if a 50-byte string around it also starts in a document with a smaller doc_id.
Comparing the suffixes at every byte would move the corpus many times over, so suffixes
are sampled by content: of the 20-byte grams in each 50-byte string, the one with the
smallest hash is its anchor. Equal strings have equal anchors. A suffix array's refinement
then runs over the anchors only:

1. Anchors are dealt into buckets by their gram; the gram's hash is the bucket's identifier.
2. A bucket that several documents share is refined: its anchors are sorted by the identifiers
   of the buckets at later offsets of the text. Two neighbouring 20-byte buckets name a 40-byte
   one, and two of these, at its start and its end, name the whole stretch of text whose strings
   an anchor stands for. A stretch that an earlier document has too is repeated from end to end.
3. Stretches that share a gram but differ elsewhere are refined once more, string by string, by
   the same 40-byte identifiers.

Identifiers are 64-bit hashes, so every document can name its buckets without asking others. The
search runs over any units that have a code each: bytes here, words where passages are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewatch.llm.corpus import documents, key_groups, stored, texts_of, utf8_rows
from scorewatch.llm.word_sets import BASE, BYTE_CODES, U64, mix

STRING = 50
GRAM = 20
#: Buckets per shuffle partition.
BUCKETS_PER_PARTITION = 2
#: Entries that a task sorts and deals at once; bounds its memory whatever the size of the texts' batches.
ENTRIES_AT_ONCE = 1 << 18

INVERSE = U64(pow(int(BASE), -1, 1 << 64))
HIGH = U64(0xFFFFFFFF00000000)
LOW = U64(0xFFFFFFFF)
Entries = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class Buckets:
    """Identifiers of the buckets that the strings of one text belong to, by the place they start."""

    powers = inverses = np.ones(1, U64)

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        if len(Buckets.powers) <= n:
            Buckets.powers = np.cumprod(np.append(U64(1), np.full(2 * n, BASE, U64)))
            Buckets.inverses = np.cumprod(np.append(U64(1), np.full(2 * n, INVERSE, U64)))
        sums = np.zeros(n + 1, U64)
        np.cumsum(codes * Buckets.powers[:n], out=sums[1:])
        self.grams = mix((sums[GRAM:] - sums[:-GRAM]) * Buckets.inverses[:n + 1 - GRAM])
        self.pairs = refined(self.grams[:-GRAM], self.grams[GRAM:])

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Identifiers of the stretches from ``first`` to the end of the string at ``last``.

        They have 50 to 80 units, so the 40 at either end cover them."""
        return refined(self.pairs[first], self.pairs[last + STRING - 2 * GRAM] + (last - first).astype(U64))


def refined(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The identifier of each bucket's part with the same ``later`` bucket."""
    return mix(bucket * BASE + later)


def byte_codes(text: np.ndarray) -> np.ndarray:
    return BYTE_CODES[text]


def anchors(codes: np.ndarray) -> Entries:
    """Grams, identifiers of the whole stretch, first and last string start of each anchor of a text."""
    if len(codes) < STRING:
        return (np.zeros(0, U64), np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    buckets = Buckets(codes)
    grams = buckets.grams
    lowest, width, wanted = (grams & HIGH) | np.arange(len(grams), dtype=U64), 1, STRING - GRAM + 1
    while width < wanted:  # minima of ever wider windows
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    chosen = (lowest & LOW).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    last = np.append(first[1:], len(chosen)) - 1
    return grams[chosen[first]], buckets.of(first, last), first, last


def strings(codes: np.ndarray, grams: np.ndarray, first: np.ndarray, last: np.ndarray) -> Entries:
    """The entries of each single string of 50 units of some stretches of a text."""
    size = last - first + 1
    starts = np.repeat(first, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(grams, size), Buckets(codes).of(starts, starts), starts, starts


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each of some sorted rows differs from the row before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def least(groups: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest document of each row's group; ``groups`` marks where groups start."""
    return np.minimum.reduceat(docs, np.flatnonzero(groups))[np.cumsum(groups) - 1] if len(docs) else docs


def dealt(docs: np.ndarray, entries: Entries, buckets: int) -> pa.RecordBatch:
    """Entries as one row of arrays per bucket.

    Of equal entries only the smallest document's goes to the bucket of its gram. The others
    are repeated whatever other tasks hold; marked by a ``last`` below zero they travel in a
    bucket of their own document, so a string that most documents share fills no bucket."""
    grams, keys, first, last = entries
    order = np.lexsort((docs, keys, grams))
    docs, grams, keys, first, last = (v[order] for v in (docs, grams, keys, first, last))
    known = docs > least(changes(grams, keys), docs)
    bucket = np.where(known, mix(docs.view(U64)), grams) % U64(buckets)
    last = np.where(known, -1 - last, last)
    order = np.lexsort((first, docs, bucket))
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=U64))
    filled = np.flatnonzero(np.diff(cuts))
    ends = pa.array(np.append(cuts[filled], len(docs)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(v[order])) for v in
             (docs, grams.view(np.int64), keys.view(np.int64), first.astype(np.int32), last.astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *lists], ["bucket", *ENTRY])


ENTRY = ("docs", "grams", "keys", "first", "last")
DEALT = "bucket int, docs array<long>, grams array<long>, keys array<long>, first array<int>, last array<int>"
FOUND = "doc_id long, gram long, first int, last int, repeated boolean"


def runs(docs: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of the same document that follow each other, joined."""
    order = np.lexsort((first, docs))
    docs, first, last = docs[order], first[order], last[order]
    new = changes(docs)
    new[1:] |= first[1:] != last[:-1] + 1
    ends = np.append(new[1:], True)[:len(docs)]
    return docs[new], first[new], last[ends]


def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each bucket. Returns the repeated stretches, and those that share their gram with an
    other document but differ around it."""
    for table in key_groups(batches, ["bucket"]):
        docs, grams, keys, first, last = (pc.list_flatten(table[c]).to_numpy() for c in ENTRY)
        known = last < 0
        again = [(docs[known], first[known], -1 - last[known])]
        order = np.argsort(np.where(known, 0, grams), kind="stable")
        order = order[~known[order]]
        groups = changes(grams[order])
        shared = order[least(groups, docs[order]) < -least(groups, -docs[order])]
        order = shared[np.lexsort((docs[shared], keys[shared], grams[shared]))]
        docs, grams, keys, first, last = (v[order] for v in (docs, grams, keys, first, last))
        late = docs > least(changes(grams, keys), docs)
        again.append((docs[late], first[late], last[late]))
        found = runs(*map(np.concatenate, zip(*again)))
        groups = changes(grams)
        mixed = ~late & (least(groups, keys) < -least(groups, -keys))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found[0], docs[mixed])), pa.array(np.append(np.zeros_like(found[0]), grams[mixed])),
             pa.array(np.append(found[1], first[mixed]), pa.int32()), pa.array(np.append(found[2], last[mixed]), pa.int32()),
             pa.array(np.arange(len(found[0]) + mixed.sum()) < len(found[0]))],
            ["doc_id", "gram", "first", "last", "repeated"])


def portions(batches: Iterator[pa.RecordBatch], codes_of: Callable[[np.ndarray], np.ndarray], entries_of: Callable[..., Entries],
             columns: tuple[str, ...] = ()) -> Iterator[tuple[np.ndarray, Entries]]:
    """The entries of whole documents with their doc_ids, about ``ENTRIES_AT_ONCE`` at a time."""
    docs, made, held = [], [], 0

    def joined() -> tuple[np.ndarray, Entries]:
        return np.repeat(np.array(docs, np.int64), [len(m[0]) for m in made]), tuple(map(np.concatenate, zip(*made)))

    for batch in batches:
        more = [[np.asarray(v) for v in batch[c].to_numpy(zero_copy_only=False)] for c in columns]
        for doc, text, *m in zip(batch["doc_id"].to_numpy(), utf8_rows(batch["text"]), *more):
            made.append(entries_of(codes_of(text), *m))
            docs.append(doc)
            held += len(made[-1][0])
            if held >= ENTRIES_AT_ONCE:
                yield joined()
                docs, made, held = [], [], 0
    if made:
        yield joined()


def in_buckets(texts: DataFrame, codes_of: Callable[[np.ndarray], np.ndarray], entries_of: Callable[..., Entries],
               *columns: str) -> DataFrame:
    """Deal the entries of every document into buckets and refine these.

    ``codes_of`` turns a text into the codes of its units; ``entries_of`` takes these and the
    values of ``columns``."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = partitions * BUCKETS_PER_PARTITION

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, entries in portions(batches, codes_of, entries_of, columns):
            yield dealt(docs, entries, buckets)

    return (texts.mapInArrow(deal, DEALT).repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(refine, FOUND))


def cut(text: np.ndarray, first: np.ndarray | None, last: np.ndarray | None) -> tuple[np.ndarray, int]:
    """Which units of a text stay, and the number of runs that go."""
    if first is None:
        return np.ones(len(text), bool), 0
    edges = np.bincount(first, minlength=len(text) + 1) - np.bincount(last + STRING, minlength=len(text) + 1)
    gone = np.cumsum(edges)[:-1] > 0
    return ~gone, int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the stretches of each document to its text."""
    for batch in batches:
        out = []
        for text, first, last in zip(utf8_rows(batch["text"]), *(batch[c].to_numpy(zero_copy_only=False) for c in ("first", "last"))):
            stays, spans = cut(text, first, last)
            out.append((len(text), int((~stays).sum()), spans, hashlib.sha256(text[stays].tobytes()).hexdigest()))
        columns = zip(*out) if out else [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_strings(numbered: DataFrame, codes_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Per document the stretches ``s`` (``first`` and ``last`` start) of its strings of 50 units
    that also start in a document with a smaller doc_id; documents without any are left out.

    ``numbered`` has columns ``doc_id`` and ``text``, none of them null."""
    found = stored(in_buckets(numbered, codes_of, anchors), "stretches")
    unclear = found.where("not repeated").groupBy("doc_id").agg(F.collect_list(F.struct("gram", "first", "last")).alias("s"))
    unclear = numbered.join(unclear, "doc_id").select(
        "doc_id", "text", F.col("s.gram").alias("gram"), F.col("s.first").alias("first"), F.col("s.last").alias("last"))
    single = stored(in_buckets(unclear, codes_of, strings, "gram", "first", "last").where("repeated"), "strings")
    return (found.where("repeated").union(single).groupBy("doc_id")
            .agg(F.collect_list(F.struct("first", "last")).alias("s")))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove from every document the 50-byte strings that also start in an earlier document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` (of the remaining bytes). Strings are judged on the texts as given. A null
    text counts as empty. Rows that repeat a doc_id are not earlier than each other; a null
    doc_id is compared with nothing. Other columns are ignored."""
    docs = texts_of(docs)
    repeats = repeated_strings(docs.where("doc_id is not null"), byte_codes)
    marked = docs.join(repeats, "doc_id", "left").select(
        "doc_id", "text", F.col("s.first").alias("first"), F.col("s.last").alias("last"))
    return marked.mapInArrow(without_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus without the byte strings it repeats from earlier ones."""
    return remove_repeated_bytes(documents(spark, folder))
