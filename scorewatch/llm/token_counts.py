"""Token counts of whole texts by a transducer compiled from a tokenizer file.

Tokenizers that split at white space before merging never join tokens across it. So each word
is counted by itself: by the compiled transducer, or, where it holds signs beyond the letters
of western Europe or a special token, by the tokenizer's own library, once per distinct word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from scorewatch.llm.corpus import documents, resident, slices, texts_of
from scorewatch.llm.token_transducer import BYTE_SIGNS, CODES, SPACE, UNREAD, Transducer

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
#: Texts are cut into chunks of this many bytes, which are read side by side.
CHUNK = 512

#: Marks that never belong to the same piece as the letters before them.
MARKS = ".,;:!?*#$%&"
#: Letters before this one are composed already and have one lower-case letter each.
LATIN_END = "\u0130"


class Words(dict):
    """What a tokenizer makes of each word, compiled when first met.

    ``value`` turns a word's encoding into what is kept. Words over 64 characters are not
    kept, and past ``most`` words the table starts afresh, so memory is bounded."""

    def __init__(self, path: str, value, most: int = 500_000):
        super().__init__({"": value([])})
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.value, self.most = value, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
            self[""] = self.value([])
        stem = word.rstrip(MARKS)
        low = stem.lower()
        if not stem.isalpha() or max(stem) >= LATIN_END:
            made = self.value(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif low == word:  # one piece to the merges: skip the patterns before them
            spelt = low if low.isascii() else low.encode().decode("latin-1").translate(BYTE_SIGNS)
            made = self.value([t.id for t in self.model.tokenize(spelt)])
        else:
            made = self[low] + self[word[len(stem):]]
        if len(word) <= 64:
            self[word] = made
        return made


def words_of(text: str) -> list[str]:
    """The text cut at every space and newline; neighbouring ones leave empty words."""
    return text.replace("\n", " ").split(" ")


class Counter:
    """Counts tokens by the transducer of a tokenizer file, which grows with the words it meets.

    Past ``most`` states the transducer starts afresh, so memory is bounded."""

    def __init__(self, path: str, most: int = 200_000):
        self.path, self.most = path, most
        self.words = Words(path, len)
        self.transducer = Transducer(path)

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes and the tokens of each text."""
        if len(self.transducer.states) > self.most:
            self.transducer = Transducer(self.path)
        data = np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)
        sizes = np.array([len(t.encode()) for t in texts])
        starts = np.cumsum(sizes + 1) - sizes - 1
        signs = CODES[data]
        unread = UNREAD[data]
        unread[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))  # special tokens hold <|
        ends = np.flatnonzero(signs == SPACE)
        others = np.unique(np.searchsorted(ends, np.flatnonzero(unread)))
        tokens = np.zeros(len(data), np.int64)
        for first, end in zip(np.where(others > 0, ends[others - 1] + 1, 0).tolist(), ends[others].tolist()):
            tokens[end] = self.words[data[first:end].tobytes().decode()]
            signs[first:end] = SPACE
        return sizes, np.add.reduceat(tokens + self.transducer.added(signs, CHUNK), starts)


def tokenizer_path(name: str = TOKENIZER, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """The number of tokens of every document.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than
    ``limit``). A null text counts as empty: no bytes, no tokens. Other columns are ignored."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = path or tokenizer_path()
        counter = resident(("counts", file), lambda: Counter(file))
        for batch in batches:
            for start, texts in slices(batch["text"].to_pylist()):
                sizes, tokens = counter.counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                     pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return texts_of(docs).mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document of the corpus."""
    return count_tokens(documents(spark, folder))
