"""Text quality by word statistics and compression bands.

Text that zstandard shrinks far more than prose repeats itself; text that it hardly
shrinks is noise. Whole documents and fixed chunks are both measured, with limits that
depend on the length, since short texts leave the compressor little to work with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from scorewatch.llm.corpus import documents, texts_of, utf8_rows
from scorewatch.llm.word_sets import SPACE, windows, word_hashes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CONTINUES = np.arange(256) & 0xC0 == 0x80
REPEAT_WORDS = 8

#: Bytes of a text at least, smallest and largest ratio of its size to its compressed size. The smallest ones
#: are 15 % below the least ratio that documents of this length with a good label have.
LIMITS = ((16_384, 2.0, 12.0), (4_096, 1.8, 9.0), (1_024, 1.45, 7.0), (256, 1.15, 5.0))
CHUNK_BYTES = 8_192
#: A document fails if more than this share of its chunks lies outside their limits.
BAD_CHUNKS = 0.5


def within_limits(text: np.ndarray, packed: int) -> bool:
    """Whether a text compresses like prose; the shortest texts always do.

    Scripts of several bytes a letter need fewer signs for the same content and compress less, so the
    lower limit shrinks with the share of continuation bytes."""
    ratio, first_bytes = len(text) / packed, 1 - CONTINUES[text].mean()
    return next((low * first_bytes <= ratio <= high for least, low, high in LIMITS if len(text) >= least), True)


def compression_verdict(text: np.ndarray, compressor: zstandard.ZstdCompressor) -> tuple[float, bool]:
    """The whole text's compression ratio, and whether it and its chunks lie within the limits."""
    if not len(text):
        return 1.0, True
    packed = len(compressor.compress(text))
    chunks = [text[at:at + CHUNK_BYTES] for at in range(0, len(text), CHUNK_BYTES)]
    bad = 0 if len(chunks) == 1 else sum(not within_limits(c, len(compressor.compress(c))) for c in chunks)
    return len(text) / packed, within_limits(text, packed) and bad <= BAD_CHUNKS * len(chunks)


def duplicate_lines(text: np.ndarray) -> int:
    """Lines that hold a word and equal an earlier line of the text."""
    lines = [line for line in text.tobytes().split(b"\n") if line.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of eight words found twice or more in the text."""
    runs = windows(words, REPEAT_WORDS)
    if not len(runs):
        return 0
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    edges = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + REPEAT_WORDS, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def judge_quality(docs: DataFrame) -> DataFrame:
    """Word statistics and a verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or over 30 % of them
    repeated), ``kept`` and ``compression`` (bytes by compressed bytes). A null or blank text
    has no words and fails. Other columns are ignored; repeated rows are reported each."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            out = []
            for text in utf8_rows(batch["text"]):
                words = word_hashes(text)
                repeated = repeated_words(words)
                failed = len(words) < 20 or 100 * repeated > 30 * len(words)
                ratio, fits = compression_verdict(text, compressor)
                out.append((len(words), int((~(SPACE | CONTINUES))[text].sum()), int(SYMBOLS[text].sum()),
                            duplicate_lines(text), repeated, failed, fits and not failed, ratio))
            columns = zip(*out) if out else [()] * 8
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                 "compression"])
    return texts_of(docs).mapInArrow(
        rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, compression double")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdicts for every document of the corpus."""
    return judge_quality(documents(spark, folder))
