"""Ranked lexical search with ball trees: the best documents for each of many queries, exactly.

A document scores the sum over the query's terms of the term's weight (rare terms weigh more) times
its impact in the document (growing with its count, less in long documents), all in integers.
That is an inner product of sparse vectors. Documents are laid out in ball trees: a node knows
the centroid of its documents and the radius around it, so no document below it can score more
than the centroid does plus the radius times the query's length. Nodes are visited best bound
first until no bound reaches the scores found so far; only leaves are scored, in integers.

Trees span the documents of one batch, and the best scores of a task carry over from batch to
batch. Queries are handled in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window, functions as F

from scorewatch.llm.corpus import documents, stored, texts_of, utf8_rows
from scorewatch.llm.terms import TERMS, word_chunks

BEST = 10
#: Terms of all queries of one block, about.
BLOCK_TERMS = 20_000
LEAF_DOCUMENTS = 64
#: Postings of one tree, at most, unless a single document has more.
TREE_POSTINGS = 2_000_000
#: What rounding may add to a sum of products, as a share of its size; bounds are widened by it.
ROUNDING = 1e-10
NO_ID = np.iinfo(np.int64).max


def term_counts(text: np.ndarray) -> Counter:
    counts = Counter()
    for words in word_chunks(text.tobytes(), TERMS):
        counts.update(words)
    return counts


class Postings(NamedTuple):
    """Sparse vectors one after the other: vector ``i`` owns the entries from ``at[i]`` to ``at[i + 1]``,
    at least one."""

    at: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Postings:
        sizes = np.diff(self.at)[rows]
        at = np.concatenate(([0], np.cumsum(sizes)))
        entries = np.arange(at[-1]) + np.repeat(self.at[rows] - at[:-1], sizes)
        return Postings(at, self.terms[entries], self.values[entries])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of each vector with a dense one."""
        return np.add.reduceat(self.values * dense[self.terms], self.at[:-1])


class BallTree:
    """Nodes over sparse vectors, each with a centroid, a radius and two halves or the rows of a leaf."""

    def __init__(self, vectors: Postings, width: int):
        self.width = width
        self.centroids, self.radii, self.halves, self.leaves = [], [], [], []
        lengths = np.add.reduceat(vectors.values ** 2, vectors.at[:-1])
        self.grow(vectors, lengths, np.arange(len(lengths)))
        self.by_term = np.ascontiguousarray(np.array(self.centroids).T)
        self.radii = np.array(self.radii)

    def grow(self, vectors: Postings, lengths: np.ndarray, rows: np.ndarray) -> int:
        centre = np.bincount(vectors.terms, vectors.values, self.width) / len(rows)

        def distances(point: np.ndarray) -> np.ndarray:
            return lengths - 2 * vectors.times(point) + point @ point

        def vector(row: int) -> np.ndarray:
            one = slice(vectors.at[row], vectors.at[row + 1])
            return np.bincount(vectors.terms[one], vectors.values[one], self.width)

        away = distances(centre)
        slack = ROUNDING * (lengths.max() + centre @ centre)
        node = len(self.radii)
        self.centroids.append(centre)
        self.radii.append(math.sqrt(max(away.max(), 0) + slack))
        self.halves.append(None)
        self.leaves.append(rows)
        if len(rows) > LEAF_DOCUMENTS and away.max() > slack:
            from_one = distances(vector(away.argmax()))
            order = np.argsort(from_one - distances(vector(from_one.argmax())), kind="stable")
            parts = order[:len(order) // 2], order[len(order) // 2:]
            self.leaves[node] = None
            self.halves[node] = [self.grow(vectors.take(part), lengths[part], rows[part]) for part in parts]
        return node

    def bounds(self, terms: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """For each node what no vector below it exceeds in its product with the query."""
        reach = repeats @ self.by_term[terms] + math.sqrt(repeats @ repeats) * self.radii
        return reach * (1 + ROUNDING)


class Query(NamedTuple):
    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


class Best:
    """The highest scores above 0 found so far, equal ones by ascending id."""

    def __init__(self, most: int):
        self.most = most
        self.scores, self.ids = np.zeros((2, 0), np.int64)

    def least(self) -> int:
        """The score that a further document needs at least."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        able = scores >= self.least()
        if able.any():
            scores, ids = np.append(self.scores, scores[able]), np.append(self.ids, ids[able])
            first = np.lexsort((ids, -scores))[:self.most]
            self.scores, self.ids = scores[first], ids[first]


def search(tree: BallTree, leaves: list[Postings | None], ids: np.ndarray, query: Query, best: Best) -> int:
    """Add the tree's documents that belong to the best ones. Returns how many were scored."""
    bounds = tree.bounds(query.terms, query.repeats)
    repeats = np.zeros(tree.width, np.int64)
    repeats[query.terms] = query.repeats
    heap, scored = [(-bounds[0], 0)], 0
    while heap and -heap[0][0] >= best.least():
        _, node = heappop(heap)
        if tree.halves[node]:
            for half in tree.halves[node]:
                heappush(heap, (-bounds[half], half))
        else:
            best.add(leaves[node].times(repeats), ids[tree.leaves[node]])
            scored += len(tree.leaves[node])
    return scored


def term_vectors(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and place and count of those that the queries have."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in utf8_rows(batch["text"]):
                counts = term_counts(text)
                known = counts.keys() & places.keys()
                sizes.append(counts.total())
                terms.append(np.fromiter(map(places.__getitem__, known), np.int32, len(known)))
                times.append(np.fromiter(map(counts.__getitem__, known), np.int64, len(known)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "times"])
    return docs.mapInArrow(rows, "doc_id long, n long, terms array<int>, times array<long>")


def search_block(docs: DataFrame, items: list[Row], most: int) -> DataFrame:
    """Each task's best documents for some items, given as rows of ``item_id``, ``term`` and ``repeats``."""
    places = {term: i for i, term in enumerate(sorted({bytes(r.term) for r in items}))}
    of_item: dict = {}
    for r in items:
        of_item.setdefault(r.item_id, []).append((places[bytes(r.term)], r.repeats))
    queries = [Query(item, *np.array(sorted(terms)).T) for item, terms in of_item.items()]

    vectors = stored(term_vectors(docs, places), "term_vectors")
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(places), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not queries:
            return
        best = [Best(most) for _ in queries]
        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            length = 25 + 75 * batch["n"].to_numpy() * n_docs // n_terms
            at = batch["terms"].offsets.to_numpy().astype(np.int64)
            times = batch["times"].flatten().to_numpy()
            impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, np.diff(at)))
            terms = batch["terms"].flatten().to_numpy()
            everything = Postings(at - at[0], terms, weights[terms] * impacts)
            filled = np.flatnonzero(np.diff(at))
            cuts = np.flatnonzero(np.diff(everything.at[filled] // TREE_POSTINGS)) + 1
            for rows in np.split(filled, cuts):
                if len(rows):
                    exact = everything.take(rows)
                    tree = BallTree(exact._replace(values=exact.values.astype(np.float64)), len(places))
                    leaves = [None if leaf is None else exact.take(leaf) for leaf in tree.leaves]
                    for query, so_far in zip(queries, best):
                        search(tree, leaves, ids[rows], query, so_far)
        items = np.repeat(np.arange(len(queries)), [len(b.ids) for b in best])
        ids = np.concatenate([b.ids for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array([queries[i].item_id for i in items], pa.int64()), pa.array(ids, mask=ids == NO_ID),
             pa.array(np.concatenate([b.scores for b in best]))], ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(found, "item_id long, doc_id long, score long")


def query_terms(items: DataFrame) -> DataFrame:
    """The terms of each item with their repeats. Equal rows count once; rows that share an item_id
    form one item."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item_id"], utf8_rows(batch["text"])):
                counts = term_counts(text)
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(counts), pa.int64()), pa.array(counts.keys(), pa.binary()),
                                                  pa.array(counts.values(), pa.int64())], ["item_id", "term", "n"])
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    return texts.mapInArrow(rows, "item_id long, term binary, n long").groupBy("item_id", "term").agg(F.sum("n").alias("repeats"))


def best_documents(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` highest-scoring documents for each item.

    ``items`` has columns ``item_id`` and ``text``. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``. Only scores above 0 are returned, so an item without terms, or with none that a document
    holds, has no rows; nor have empty tables. Equal scores rank by ascending doc_id, a null one last.
    Repeated documents rank apart; equal items count once, and different texts of one item_id
    form one query. Null texts have no terms. Other columns are ignored."""
    docs = texts_of(docs)
    terms = stored(query_terms(items), "query_terms")
    blocks = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [search_block(docs, terms.where(block == i).collect(), most) for i in range(blocks)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of the corpus for each text of the benchmark table."""
    return best_documents(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
