"""Near-duplicate documents by b-bit MinHash.

Documents are linked if the sets of their 5-word shingles have a Jaccard similarity of
0.75 or more. Band keys of 128 MinHash values bring similar documents into common buckets.
Inside a bucket the low two bits of the values, packed into four integers, give an
estimate of the similarity that clears most chance meetings away. What remains forms
clusters, in which the links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewatch.llm.components import connected_components
from scorewatch.llm.corpus import documents, group_starts, key_groups, stored, texts_of, utf8_rows
from scorewatch.llm.exact_sets import exact_components
from scorewatch.llm.word_sets import U64, band_keys, minima, mix, shingle_set

MIN_PERCENT = 75
HASHES = 128
#: 32 bands of four values: two sets at the threshold miss each other once in 190,000 times.
BAND_ROWS = 4
#: Five standard deviations of the estimate below the threshold.
LOWEST_ESTIMATE = 0.52
#: The texts of larger buckets are all linked to the first one instead of comparing each pair's
#: packed bits, so that no task holds such a bucket.
COMPARED_BUCKET = 4096


def pack(mins: np.ndarray) -> np.ndarray:
    """The low two bits of each value, 32 values to an integer."""
    bits = (mins & U64(3)).reshape(-1, 32) << (np.arange(32, dtype=U64) * U64(2))
    return np.bitwise_or.reduce(bits, axis=1)


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures: the share of equal two-bit values, less the quarter
    of the unequal minima that agree in these bits by chance."""
    differ = one ^ others
    differ = (differ | (differ >> U64(1))) & U64(0x5555555555555555)
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / HASHES
    return (equal - 0.25) / 0.75


def likely_links(packed: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each row of a bucket the first row it is joined to, directly or through others, by
    pairs whose estimate and sizes allow a link."""
    n = len(packed)
    group = np.arange(n)
    for i in range(1, n):
        fit = 100 * np.minimum(sizes[:i], sizes[i]) >= MIN_PERCENT * np.maximum(sizes[:i], sizes[i])
        near = group[:i][fit & (estimates(packed[i], packed[:i]) >= LOWEST_ESTIMATE)]
        if len(near):
            joined = np.unique(near)
            group[np.isin(group, joined)] = joined[0]
            group[i] = joined[0]
    return group


def sketches(docs: DataFrame) -> DataFrame:
    """Per document the size of its shingle set, a 128-bit key of the set, its band keys and
    its packed signature. A document without words has size 0 and null keys."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, packed = [], [], [], []
            for text in utf8_rows(batch["text"]):
                s = shingle_set(text)
                sizes.append(len(s))
                if not len(s):
                    keys.append(None), bands.append(None), packed.append(None)
                    continue
                mins = minima(s, HASHES)
                key = np.array([mix(s).sum(), mix(s ^ U64(0xD6E8FEB86659FD93)).sum()], U64)
                keys.append(key.tobytes())
                bands.append(band_keys(mins, BAND_ROWS).view(np.int64))
                packed.append(pack(mins).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(packed, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "bands", "packed"])
    return docs.mapInArrow(rows, "doc_id long, n_shingles long, set_key binary, bands array<long>, packed array<long>")


def bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely links of the buckets of a stream sorted by band key, as few as hold them together."""
    for table in key_groups(batches, ["band"]):
        starts = np.append(group_starts(table, ["band"]), table.num_rows)
        ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        packed = np.column_stack([table[f"p{i}"].to_numpy() for i in range(4)]).view(U64)
        root = np.arange(table.num_rows)
        for k in np.flatnonzero(np.diff(starts) > 1):
            a, b = starts[k], starts[k + 1]
            root[a:b] = a + likely_links(packed[a:b], sizes[a:b])
        far = root != np.arange(table.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[root[far]])], ["a", "b"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles; 0 for a null or blank text),
    ``component_id`` (the smallest doc_id that links lead to) and ``kept`` (true for that
    document). A text of fewer than five words has its word sequence as its only shingle.
    Documents without words are kept and linked with nothing. Other columns are ignored; a
    null doc_id makes a row of its own. An empty table gives no rows."""
    docs = texts_of(docs)
    sets = stored(sketches(docs), "sketches")
    same = stored(sets.where("set_key is not null").groupBy("set_key", "n_shingles")
                  .agg(F.min("doc_id").alias("first_id")), "same")
    first = F.col("doc_id") == F.col("first_id")
    owned = sets.select("doc_id", "n_shingles", "set_key").join(same.drop("n_shingles"), "set_key", "left")
    owned = stored(owned.drop("set_key"), "owned")

    single = sets.join(owned.where(first).select("doc_id"), "doc_id")
    banded = single.select(F.explode("bands").alias("band"), "doc_id", "n_shingles",
                           *[F.col("packed")[i].alias(f"p{i}") for i in range(4)])
    crowded = stored(banded.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("b"))
                     .where(F.col("n") > COMPARED_BUCKET).drop("n"), "crowded")
    likely = (banded.join(crowded, "band", "left_anti").repartition("band").sortWithinPartitions("band")
              .mapInArrow(bucket_links, "a long, b long"))
    whole = banded.join(crowded, "band").select(F.col("doc_id").alias("a"), "b")
    clusters = connected_components(likely.union(whole))

    sizes = owned.where(first).select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))
    members = (clusters.select(F.col("node").alias("id"), F.col("root").alias("cluster"))
               .join(sizes, "id").join(docs.select(F.col("doc_id").alias("id"), "text"), "id"))
    roots = exact_components(members, MIN_PERCENT)

    component = F.coalesce("root", "first_id", "doc_id")
    return (owned.join(roots, owned.first_id == roots.node, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(documents(spark, folder))
