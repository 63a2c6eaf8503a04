"""Draw documents that resemble a target text collection (importance resampling).

Every document gets the mean log ratio of how often its words and word pairs occur in the
target and in the corpus, counted over hashed buckets. A Gumbel noise from the document's id
turns taking the highest scores into a weighted draw without replacement.

Each batch of texts interns its n-grams in an open-addressed table of NumPy arrays: XXH64 keys
place an n-gram, its bytes confirm it, and its slot holds bucket and count. Every occurrence
keeps its slot, through which it gathers its bucket's gain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scorewatch.llm.corpus import documents, stored, texts_of, utf8_rows
from scorewatch.llm.substring_hashes import PADDING, checksums, hashes, words_at
from scorewatch.llm.terms import TERMS, word_chunks

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: Words of one table.
BATCH_WORDS = 1 << 15
#: Longer n-grams are compared one by one, shorter ones eight bytes at a time.
LANE_BYTES = 64

U64 = np.uint64
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], U64)


class NgramTable:
    """The distinct words and word pairs of a batch, with the slot of every occurrence.

    ``words`` are the words of some texts in order and ``rows`` the text of each one. A pair needs
    both words in one text. ``slots`` and ``owners`` hold each occurrence's slot and text,
    ``buckets`` and ``counts`` describe each slot (count 0: free)."""

    def __init__(self, words: list[bytes], rows: np.ndarray, repeated: np.ndarray):
        """``repeated`` marks words that only serve as the first half of a pair, since the batch
        before has counted them."""
        self.data = b" ".join(words) + bytes(PADDING)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        single, pair = np.flatnonzero(~repeated), np.flatnonzero(rows[1:] == rows[:-1])
        self.starts = np.concatenate((starts[single], starts[pair]))
        self.lengths = np.concatenate((ends[single], ends[pair + 1])) - self.starts
        self.owners = np.concatenate((rows[single], rows[pair]))
        self.keys = hashes(self.data, self.starts, self.lengths)
        self.fill()

    def equal(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether the bytes of two occurrences are the same, pair by pair."""
        same = (self.keys[some] == self.keys[others]) & (self.lengths[some] == self.lengths[others])
        at = np.flatnonzero(same & (some != others))
        size, a, b = self.lengths[some[at]], self.starts[some[at]], self.starts[others[at]]
        for i in np.flatnonzero(size > LANE_BYTES):
            same[at[i]] = self.data[a[i]:a[i] + size[i]] == self.data[b[i]:b[i] + size[i]]
        for done in range(0, LANE_BYTES, 8):
            more = (size > done) & (size <= LANE_BYTES)
            at, size, a, b = at[more], size[more], a[more], b[more]
            differ = (words_at(self.data, a + done) ^ words_at(self.data, b + done)) & LOW_BYTES[np.minimum(size - done, 8)]
            same[at[differ != 0]] = False
        return same

    def fill(self) -> None:
        n = len(self.keys)
        places = 1 << max(4, (2 * n).bit_length())
        first = np.full(places, -1)
        self.slots = (self.keys & U64(places - 1)).astype(np.int64)
        todo = np.arange(n)
        while len(todo):
            place = self.slots[todo]
            free = first[place] < 0
            first[place[free]] = todo[free]
            todo = todo[~self.equal(todo, first[place])]
            self.slots[todo] = (self.slots[todo] + 1) & (places - 1)
        self.counts = np.bincount(self.slots, minlength=places)
        self.buckets = np.zeros(places, np.int64)
        used = np.flatnonzero(self.counts)
        self.buckets[used] = checksums(self.data, self.starts[first[used]], self.lengths[first[used]]) % BUCKETS


def tables(texts: Iterator[np.ndarray]) -> Iterator[NgramTable]:
    """The n-grams of all texts, in tables of bounded size. A long text may run over several."""
    words, rows, again = [], [], []

    def table() -> NgramTable:
        repeated = np.zeros(len(words), bool)
        repeated[again] = True
        return NgramTable(words, np.repeat(*np.array(rows).T), repeated)

    for row, text in enumerate(texts):
        last: list[bytes] = []
        for chunk in word_chunks(text.tobytes(), TERMS):
            if not chunk:
                continue
            if last and not words:
                again, chunk = [0], last + chunk
            words += chunk
            rows.append((row, len(chunk)))
            last = chunk[-1:]
            if len(words) >= BATCH_WORDS:
                yield table()
                words, rows, again = [], [], []
    if words:
        yield table()


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for t in tables(utf8_rows(batch["text"])):
                np.add.at(total, t.buckets, t.counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of ``docs`` its numbers of words and features, and the mean gain of these, rounded down."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total = np.zeros((2, batch.num_rows), np.int64)
            for t in tables(utf8_rows(batch["text"])):
                n += np.bincount(t.owners, minlength=batch.num_rows)
                np.add.at(total, t.owners, gains[t.buckets][t.slots])
            n_words = (n + 1) // 2  # k words have k - 1 pairs
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             ["doc_id", "n_words", "n_features", "weight"])
    return docs.mapInArrow(rows, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """Draw ``percent`` of the documents of at least 20 words, likelier the more they resemble ``target``.

    Both tables have a column ``text``; other columns than it and ``doc_id`` are ignored. Returns
    for every document ``doc_id``, ``n_features``, ``weight`` (mean gain), ``score`` (with the noise of its
    id) and ``rank`` (1 for the highest score drawn; null if not drawn). Null and empty texts have no
    features, weight 0 and no rank. Repeated rows are drawn apart, each with its id's noise. A null
    doc_id draws like an empty one and comes first among equal scores. An empty target favours
    buckets that are rare in the corpus. An empty corpus gives no rows."""
    docs = texts_of(docs)
    target = target.select(F.coalesce("text", F.lit("")).alias("text"))
    weighed = weights(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel).withColumn("able", F.col("n_words") >= MIN_WORDS), "scored")

    # Scores are whole numbers of a narrow range, so their counts are a small table, and each
    # score's documents can be ranked apart.
    counts = scored.where("able").groupBy("score").agg(F.count("*").alias("n"))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("score", above.alias("above"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("able", "score").orderBy("doc_id"))
    return (scored.join(counts, "score", "left").withColumn("rank", place)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("able") & (F.col("rank") <= F.col("drawn")), F.col("rank")).alias("rank")))


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the corpus, aimed at the texts of the benchmark table."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
