"""SentencePiece encoding and decoding over a lattice of pieces.

Every substring of a word that is in the piece table is an edge of the word's lattice. A
fold over the edges, best score first and then from left to right, joins two neighbouring
pieces wherever an edge spans exactly them; the pieces that remain are the encoding. A
sign that no piece covers is spelt by its UTF-8 bytes.

Pieces never run from one word into the next, so each distinct word is encoded once per
worker and texts are put together from the words' ids.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from scorewatch.llm.corpus import documents, resident, texts_of
from scorewatch.llm.token_counts import MARKS, tokenizer_path

PIECES = "piece_bpe_32k.model"
SPACE = "▁"
#: A run of spaces with the word after it; a piece has spaces at its start only.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")


class Lattice(dict):
    """The ids of each word, as little-endian integers, found when first met.

    Words over 64 characters are not kept; past ``most`` words the table starts afresh."""

    def __init__(self, path: str, most: int = 500_000):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        #: The place of each piece in the order of merging, from 1; 0 for what pieces start with.
        self.ranks = {p[:n]: 0 for p in self.pieces for n in range(2, len(p))}
        self.ranks |= {p: n for n, p in enumerate(sorted(self.pieces, key=lambda p: -model.get_score(self.pieces[p])), 1)}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        spelt = {i: p.replace(SPACE, " ").encode() for p, i in self.pieces.items()}
        spelt.update({i: bytes([b]) for b, i in self.bytes.items()})
        self.spelling = [spelt.get(i, b"") for i in range(size)]
        self.most = most

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word."""
        n, ranks, edges = len(word), self.ranks, []
        for i in range(n - 1):
            for j in range(i + 2, n + 1):
                rank = ranks.get(word[i:j])
                if rank is None:  # no piece starts like this
                    break
                if rank:
                    edges.append((rank, i, j))
        edges.sort()
        cuts = bytearray(b"\1" * (n + 1))
        for _, i, j in edges:
            if cuts[i] and cuts[j] and (j == i + 2 or cuts.count(1, i + 1, j) == 1):
                cuts[i + 1:j] = bytes(j - i - 1)
        ends = [i for i, cut in enumerate(cuts) if cut]
        ids = []
        for i, j in zip(ends, ends[1:]):
            piece = self.pieces.get(word[i:j])
            ids += [self.bytes[b] for b in word[i:j].encode()] if piece is None else [piece]
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        stem = word.rstrip(MARKS)
        if stem != word and stem[-1:].isalpha():  # no piece holds a letter and a mark
            made = self[stem] + self[word[len(stem):]]
        else:
            ids = self.encode_word(word)
            made = struct.pack(f"<{len(ids)}i", *ids)
        if len(word) <= 64:
            self[word] = made
        return made

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian 32-bit integers."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, WORD.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def lattice(path: str) -> Lattice:
    return resident(("pieces", path), lambda: Lattice(path))


def encode_pieces(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text.

    Returns ``doc_id``, ``n_pieces``, ``piece_ids`` and ``restored``. A null or empty text has
    no pieces. A text that itself holds the sign for a space (U+2581) is not restored, since
    the vocabulary cannot tell the two apart. Other columns are ignored."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = lattice(path or tokenizer_path(PIECES))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part["text"].to_pylist()
                ids = [np.frombuffer(words.encode(t), "<i4") for t in texts]
                sizes = np.array([len(i) for i in ids])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                                 pa.array(np.concatenate(ids), pa.int32()))
                same = [words.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64()), lists, pa.array(same)],
                                                 ["doc_id", "n_pieces", "piece_ids", "restored"])
    return texts_of(docs).mapInArrow(rows, "doc_id long, n_pieces long, piece_ids array<int>, restored boolean")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece encoding of every document of the corpus."""
    return encode_pieces(documents(spark, folder))
