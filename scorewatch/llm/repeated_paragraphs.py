"""Removal of paragraphs that documents repeat from earlier ones, word for word or nearly so.

A paragraph is a line of at least 20 words. MinHash band keys, tuned for recall, bring
similar paragraphs together; colliding ones are compared by the exact Jaccard similarity of
their 5-word shingles, and similar ones form groups. Of each group only the paragraph that
comes first, by doc_id and line, stays.

What remains may still share passages that are part of longer lines or run over short ones.
So every run of 50 words that a document with a smaller doc_id holds too goes as well,
wherever its lines break.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewatch.llm.components import connected_components
from scorewatch.llm.corpus import documents, group_starts, settled, slices, stored, texts_of, utf8_rows
from scorewatch.llm.exact_sets import exact_components
from scorewatch.llm.repeated_bytes import cut, repeated_strings
from scorewatch.llm.word_sets import (LOWER, SHINGLE_WORDS, U64, band_keys, mix, seeds, windows, word_hashes,
                                      word_spans)

MIN_WORDS = 20
MIN_PERCENT = 75
#: 20 bands of three values: two paragraphs at the threshold miss each other once in 57,000 times.
HASHES, BAND_ROWS = 60, 3


class Lines:
    """The lines of at least 20 words of some texts, with all their shingles in one array.

    ``text`` and ``line`` say where a line stands; its shingles start at ``first``."""

    def __init__(self, texts: list[str]):
        joined = "\n".join(texts).encode()
        data = np.frombuffer(joined, np.uint8)
        breaks = np.flatnonzero(data == 0x0A)
        words = word_hashes(LOWER[data])
        at = np.searchsorted(breaks, word_spans(data)[0])
        counts = np.bincount(at, minlength=len(breaks) + 1)
        long = counts >= MIN_WORDS
        self.sizes = counts[long] - SHINGLE_WORDS + 1
        self.first = np.cumsum(self.sizes) - self.sizes
        self.shingles = windows(words, SHINGLE_WORDS)
        within = long[at] if len(at) else np.zeros(0, bool)
        edge = SHINGLE_WORDS - 1
        self.shingles = self.shingles[within[:-edge] & (at[:-edge] == at[edge:])] if len(at) > edge else self.shingles
        per_text = np.array([t.count("\n") + 1 for t in texts])
        where = np.flatnonzero(long)
        self.text = np.repeat(np.arange(len(texts)), per_text)[where]
        self.line = where - (np.cumsum(per_text) - per_text)[self.text]
        bounds = np.concatenate(([-1], breaks, [len(data)]))
        self.bytes = [joined[i + 1:j] for i, j in zip(bounds[where], bounds[where + 1])]

    def keys(self) -> list[bytes]:
        """128 bits per line that name its shingles."""
        if not len(self.first):
            return []
        both = [np.add.reduceat(mix(self.shingles ^ U64(salt)), self.first) for salt in (0, 0xD6E8FEB86659FD93)]
        return [k.tobytes() for k in np.column_stack(both)]

    def bands(self) -> np.ndarray:
        """The band keys of each line."""
        mins = np.empty((len(self.first), HASHES), U64)
        for n, factor in enumerate(seeds(HASHES, 1) | U64(1) if len(mins) else ()):
            h = self.shingles * factor
            h ^= h >> U64(32)
            mins[:, n] = np.minimum.reduceat(h, self.first)
        return band_keys(mins, BAND_ROWS)


def paragraphs(docs: DataFrame) -> DataFrame:
    """The paragraphs of every document: ``doc_id``, ``line``, ``text``, ``size`` (shingles) and ``key``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch["text"].to_pylist()):
                lines = Lines(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(start + lines.text)), pa.array(lines.line, pa.int32()),
                     pa.array(lines.bytes, pa.binary()).cast(pa.string()), pa.array(lines.sizes, pa.int64()),
                     pa.array(lines.keys(), pa.binary())], ["doc_id", "line", "text", "size", "key"])
    return docs.mapInArrow(rows, "doc_id long, line int, text string, size long, key binary")


def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys of the distinct paragraphs of each batch."""
    for batch in batches:
        distinct = dict(zip(batch["key"].to_pylist(), batch["text"].to_pylist()))
        keys = pa.array(distinct, pa.binary())
        for start, texts in slices(list(distinct.values())):
            bands = Lines(texts).bands()
            ends = pa.array(np.arange(len(texts) + 1) * bands.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([keys.slice(start, len(texts)), lists], ["key", "bands"])


def colliding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node of a sorted bucket to the bucket's first node, one batch at a time."""
    last, first = None, pa.array([None], pa.int64())
    for batch in filter(len, batches):
        bands, starts = batch["band"].to_numpy(), group_starts(batch, ["band"])
        place = np.repeat(starts, np.diff(np.append(starts, len(batch)))) + 1
        place[bands == last] = 0  # the bucket began in an earlier batch
        firsts = pa.concat_arrays([first, batch["node"]]).take(pa.array(place))
        last, first = bands[-1], firsts[-1:]
        far = pa.compute.not_equal(batch["node"], firsts)
        yield pa.RecordBatch.from_arrays([batch["node"].filter(far), firsts.filter(far)], ["a", "b"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every paragraph that repeats an earlier one: ``doc_id``, ``line`` and ``source``, the document
    that holds the first paragraph of its group."""
    found = stored(paragraphs(docs.where("doc_id is not null")), "paragraphs")
    bands = found.select("key", "text").mapInArrow(banded, "key binary, bands array<long>")
    # Every paragraph has 20 band keys, so its key travels as a short hash. Keys with the same hash
    # only share a cluster, where their texts are compared.
    node = F.xxhash64("key").alias("node")
    links = (bands.select(F.explode("bands").alias("band"), node).repartition("band").sortWithinPartitions("band", "node")
             .mapInArrow(colliding, "a long, b long"))
    clusters = settled(lambda: connected_components(links).withColumnRenamed("root", "cluster"), "clusters")
    members = found.select("*", node).join(clusters, "node").groupBy("cluster", F.col("key").alias("id"), "size").agg(
        F.any_value("text").alias("text"))
    roots = settled(lambda: exact_components(members, MIN_PERCENT), "roots")
    grouped = found.select("doc_id", "line", "key").join(roots, found.key == roots.node, "left").select(
        "doc_id", "line", F.coalesce("root", "key").alias("group"))
    grouped = stored(grouped, "grouped")
    first = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    again = grouped.join(stored(first.where("n > 1").drop("n"), "first"), "group")
    return again.where("struct(doc_id, line) != first").select("doc_id", "line", F.col("first.doc_id").alias("source"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines that repeat an earlier one, with ``n_removed`` and ``sources``."""
    gone = settled(lambda: repeated_lines(texts_of(docs)), "repeated_lines").groupBy("doc_id").agg(
        F.collect_set("line").alias("_lines"), F.sort_array(F.collect_set("source")).alias("sources"))

    def others(text: str | None, gone: list[int] | None) -> str | None:
        if gone is None or text is None:
            return text
        gone = set(gone)
        return "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)

    @F.pandas_udf("string")
    def left(texts, lines):
        return texts.combine(lines, others)

    kept = docs.drop("n_removed", "sources").join(gone, "doc_id", "left")
    return kept.withColumns({
        "text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(left("text", "_lines")),
        "n_removed": F.coalesce(F.size("_lines"), F.lit(0)),
        "sources": F.coalesce("sources", F.array().cast("array<bigint>"))}).drop("_lines")


def word_codes(text: np.ndarray) -> np.ndarray:
    return word_hashes(LOWER[text])


def without_words(text: np.ndarray, first: np.ndarray, last: np.ndarray) -> bytes:
    """A text without the runs of words that some stretches of strings cover.

    Of the white space around a run one side stays: the one that breaks the line, if any."""
    starts, ends = word_spans(text)
    stays, _ = cut(starts, first, last)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], stays, [True])).astype(np.int8)))
    out, at = [], 0
    for a, b in edges.reshape(-1, 2):
        before = text[ends[a - 1] if a else 0:starts[a]]
        after = text[ends[b - 1]:starts[b] if b < len(starts) else len(text)]
        keep_after = a > 0 and (b == len(starts) or 0x0A in after and 0x0A not in before)
        out.append(text[at:starts[a] - len(before) * keep_after])
        at = ends[b - 1] + len(after) * (not keep_after)
    return b"".join(part.tobytes() for part in [*out, text[at:]])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without the runs of 50 words that an earlier document holds, with ``n_passages``."""
    gone = repeated_strings(texts_of(docs).where("doc_id is not null"), word_codes).select(
        "doc_id", F.col("s.first").alias("_first"), F.col("s.last").alias("_last"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name] for name in batch.schema.names}
            first, last = (columns.pop(c).to_numpy(zero_copy_only=False) for c in ("_first", "_last"))
            texts, counts = columns["text"].to_pylist(), np.zeros(len(batch), np.int32)
            for n, text in enumerate(utf8_rows(batch["text"])):
                if first[n] is not None and texts[n] is not None:
                    counts[n] = cut(word_spans(text)[0], first[n], last[n])[1]
                    texts[n] = without_words(text, first[n], last[n]).decode()
            columns |= {"text": pa.array(texts, batch["text"].type), "n_passages": pa.array(counts)}
            yield pa.RecordBatch.from_pydict(columns)

    docs = docs.drop("n_passages")
    schema = docs.withColumn("n_passages", F.lit(0)).schema
    return docs.join(gone, "doc_id", "left").select(*docs.columns, "_first", "_last").mapInArrow(rows, schema)


def without_repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """The documents without the paragraphs and passages that repeat an earlier one.

    All columns stay; ``text`` loses its repeated lines of at least 20 words, then its runs of
    50 or more words that a document with a smaller doc_id still holds. Added are ``n_removed``
    (lines), ``sources`` (doc_ids that hold the first copies of these lines) and ``n_passages``
    (runs). A null text stays null. Rows that repeat a doc_id lose the same lines and are not
    earlier than each other; a null doc_id loses nothing."""
    return without_repeated_passages(settled(lambda: without_repeated_lines(docs), "lines_cut"))


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus without its repeated paragraphs and passages."""
    return without_repeated_paragraphs(documents(spark, folder)).select(
        "doc_id", "n_removed", "sources", "n_passages", "text")
