"""Packing of tokenized documents into training sequences by dynamic programming.

Documents are packed in the order in which they are stored. Windows of at most 2048 tokens
may be cut anywhere, but a cut costs nothing only between documents, little at the end of a
sentence and more inside one; unused places of a window cost one each. A window whose length
is a power of two is stored without padding, so it has no unused places.

With positions p on the token stream the best cost is
    cost(p) = cut(p) + min over q of cost(q) + 2048 - (p - q),
whose minimum over the last 2048 positions a monotone queue keeps at hand.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from scorewatch.llm.corpus import documents, resident, texts_of
from scorewatch.llm.token_counts import Words, tokenizer_path

SEQUENCE = 2048
END_ID = 1
#: Costs of a cut, in padding tokens: at the end of a sentence and inside one.
SENTENCE_CUT = 8
INNER_CUT = 64
#: Cuts are considered at every document's end and, inside documents, this far apart at least.
STEP = 16
#: Tokens planned at once; a task holds one such block.
BLOCK = 1_000_000
#: Sequences of one partition: a partition's ids start at its number times this.
PARTITION_IDS = 1 << 33


def little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def word_ids(path: str) -> Words:
    """The token ids of each word, as little-endian unsigned 32-bit integers."""
    return resident(("ids", path), lambda: Words(path, little_endian))


def tokenize(text: str, words: Words) -> tuple[bytes, list[int]]:
    """The ids of a text with the closing id, and the positions at which sentences end."""
    parts, ends, length = [], [], 0
    for sentence in text.replace(". ", ".\n").split("\n"):
        ids = b"".join(map(words.__getitem__, sentence.split(" ")))
        parts.append(ids)
        length += len(ids) // 4
        ends.append(length)
    return b"".join([*parts, END_ID.to_bytes(4, "little")]), ends


def cut_points(length: int, sentence_ends: list[int]) -> list[tuple[int, int]]:
    """Positions inside a document at which it may be cut, with their costs."""
    points, last = [], 0
    for end in sentence_ends:
        while end - last > SEQUENCE // 2:
            last += SEQUENCE // 4
            points.append((last, INNER_CUT))
        if end - last >= STEP and end < length:
            last = end
            points.append((end, SENTENCE_CUT))
    return points


def best_windows(points: list[tuple[int, int]]) -> list[int]:
    """The ends of the windows that pack a stream at the least cost.

    ``points`` are the allowed cuts (position, cost) in order, the last one the stream's end;
    neighbours are at most 2048 apart."""
    at, cost, back = [0], [0], [-1]
    place = {0: 0}
    queue = deque([0])  # indexes of falling age whose cost + position rises
    for n, (position, cut) in enumerate(points, 1):
        while position - at[queue[0]] > SEQUENCE:
            queue.popleft()
        best = queue[0]
        least = cost[best] + SEQUENCE - position + at[best]
        size = 1
        while size <= SEQUENCE:
            i = place.get(position - size)
            if i is not None and cost[i] < least:
                best, least = i, cost[i]
            size *= 2
        at.append(position)
        cost.append(least + cut)
        back.append(best)
        place[position] = n
        while queue and cost[queue[-1]] + at[queue[-1]] >= cost[n] + position:
            queue.pop()
        queue.append(n)
    ends, n = [], len(points)
    while n > 0:
        ends.append(at[n])
        n = back[n]
    return ends[::-1]


def pack_block(block: list[tuple[int, bytes, list[int]]], first_id: int) -> tuple[list[tuple], int]:
    """Pieces of a block of tokenized documents, and the number of sequences made."""
    points, start = [], 0
    for _, ids, ends in block:
        length = len(ids) // 4
        points += [(start + p, c) for p, c in cut_points(length, ends)]
        start += length
        points.append((start, 0))
    windows = best_windows(points)
    pieces, start = [], 0
    for doc, ids, _ in block:
        length, done = len(ids) // 4, 0
        k = bisect_left(windows, start + 1)
        while done < length:
            opened = windows[k - 1] if k else 0
            size = min(length, windows[k] - start) - done
            pieces.append((doc, done, size, zlib.crc32(ids[4 * done:4 * (done + size)]), length, first_id + k,
                           start + done - opened))
            done += size
            k += 1
        start += length
    return pieces, len(windows)


COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Every document
    ends with id 1, so a null or empty text makes one piece of one token. Repeated rows are
    packed each; other columns are ignored. Each partition packs its own documents and leaves
    at most one short sequence per million tokens."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path or tokenizer_path())
        sequence = TaskContext.get().partitionId() * PARTITION_IDS
        block, tokens = [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence, block, tokens
            pieces, made = pack_block(block, sequence)
            sequence, block, tokens = sequence + made, [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pieces)], COLUMNS)

        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for doc, text in zip(ids, texts):
                block.append((doc, *tokenize(text, words)))
                tokens += len(block[-1][1]) // 4
                if tokens >= BLOCK:
                    yield packed()
        if block:
            yield packed()
    return texts_of(docs).mapInArrow(rows, ", ".join(f"{c} long" for c in COLUMNS))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the corpus packed into training sequences."""
    return pack_documents(documents(spark, folder))
