"""Exact similarity of word-shingle sets inside clusters of candidate texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from scorewatch.llm.components import connected_components
from scorewatch.llm.corpus import group_starts, key_groups, stored, utf8_rows
from scorewatch.llm.word_sets import shingle_set

#: Shingles that one task compares at first. A larger cluster is cut into such blocks, which
#: some texts of the cluster, its pivots, all share.
FIRST_BLOCK = 100_000
PIVOTS = 16
#: Shingles of one block (8 MB of hashes) when the texts that did not join the largest group of
#: their cluster are compared with all others.
LAST_BLOCK = 1_000_000


def linked_rows(sets: list[np.ndarray], percent: int, since: int = 0) -> np.ndarray:
    """For each set the index of the first set of its component, where two sets are linked if
    100 * intersection size >= ``percent`` * union size.

    Each set from ``since`` on is compared with all earlier ones at once, through the places of
    its shingles."""
    group = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(group, sizes)
    _, value = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(value, kind="stable")
    places, first = owner[order], np.searchsorted(value[order], np.arange(value.max() + 2))
    at = np.concatenate(([0], np.cumsum(sizes)))
    for i in range(max(1, since), len(sets)):
        mine = value[at[i]:at[i + 1]]
        runs = first[mine + 1] - first[mine]
        step = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        common = np.bincount(places[np.repeat(first[mine], runs) + step], minlength=len(sets))[:i]
        near = group[:i][100 * common >= percent * (sizes[:i] + sizes[i] - common)]
        if len(near):
            joined = np.unique(near)
            group[np.isin(group, joined)] = joined[0]
            group[i] = joined[0]
    return group


def compared(dealt: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that hold the components of each task's texts together.

    ``dealt`` has columns ``cluster``, ``low`` and ``high``, which name a task, ``id``, ``text``
    and ``late``; late texts are compared with each other and with the rest of their task."""
    keys = ["cluster", "low", "high"]
    kind = dealt.schema["id"].dataType.simpleString()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_groups(batches, keys):
            starts = group_starts(table, keys)
            ids, late = table["id"].combine_chunks(), table["late"].to_numpy()
            sets = [shingle_set(t) for chunk in table["text"].chunks for t in utf8_rows(chunk)]
            root = np.arange(len(sets))
            for a, b in zip(starts, [*starts[1:], len(sets)]):
                if b - a > 1:
                    root[a:b] = a + linked_rows(sets[a:b], percent, np.count_nonzero(~late[a:b]))
            far = np.flatnonzero(root != np.arange(len(sets)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(far)), ids.take(pa.array(root[far]))], ["a", "b"])

    dealt = dealt.select(*keys, "late", "id", "text")
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "late").mapInArrow(links, f"a {kind}, b {kind}")


def up_to(count: str) -> Column:
    """One row for each number from 0 to below ``count``."""
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def blocks_of(weight: str, size: int) -> Column:
    return F.ceil(F.col(weight) / size).cast("int")


def exact_components(members: DataFrame, percent: int) -> DataFrame:
    """Components of the texts of each cluster under the exact similarity of their shingle sets.

    ``members`` has columns ``cluster``, ``id`` (unique), ``size`` (its number of shingles)
    and ``text``. Returns ``node`` and ``root`` (the smallest id) for each linked id.

    Texts of a large cluster are first compared within blocks. The pivots, which every block
    holds, join the groups that the blocks find, so that a large group of near copies comes
    together at a cost that grows with its size alone. Only the texts outside their cluster's
    largest group are then compared with all others, which leaves no pair out that could
    still link two groups."""
    members = stored(members, "members")
    weight = stored(members.groupBy("cluster").agg(F.sum("size").alias("weight"), F.count("*").alias("texts")), "weight")
    placed = members.join(weight, "cluster").withColumn("blocks", blocks_of("weight", FIRST_BLOCK))
    place = F.xxhash64("id")
    pivot = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("texts") / PIVOTS)) == 0
    own = F.pmod(place, F.col("blocks")).cast("int")
    spots = F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    near = compared(placed.select("cluster", F.explode(spots).alias("low"), F.lit(0).alias("high"),
                                  F.lit(True).alias("late"), "id", "text"), percent)
    groups = connected_components(near)
    if weight.where(F.col("weight") > FIRST_BLOCK).isEmpty():
        return groups

    groups = stored(groups, "groups")
    large = placed.where("blocks > 1")
    grouped = stored(large.select("cluster", "id", "size", "weight").join(groups, F.col("id") == F.col("node"), "left")
                     .select("cluster", "id", "size", "weight", F.coalesce("root", "id").alias("root")), "grouped")
    largest = (grouped.groupBy("cluster", "root").agg(F.sum("size").alias("held"), F.any_value("weight").alias("weight"))
               .groupBy("cluster").agg(F.max_by("root", "held").alias("main"),
                                       (F.any_value("weight") - F.max("held")).alias("outside"), F.any_value("weight").alias("weight"))
               .where("outside > 0"))
    # Few texts outside can be sent to many small blocks, many only to few large ones.
    fine = F.least(blocks_of("weight", FIRST_BLOCK), F.floor(F.col("weight") / F.col("outside")).cast("int"))
    largest = stored(largest.select("cluster", "main", blocks_of("outside", LAST_BLOCK).alias("highs"),
                                    F.greatest(blocks_of("weight", LAST_BLOCK), fine).alias("lows")), "largest")
    outside = grouped.join(largest, "cluster").where("root != main").select("id", "lows", "highs")
    early = members.join(largest, "cluster").select(
        "cluster", F.pmod(place, F.col("lows")).cast("int").alias("low"), up_to("highs").alias("high"),
        F.lit(False).alias("late"), "id", "text")
    late = members.join(outside, "id").select(
        "cluster", up_to("lows").alias("low"), F.pmod(place, F.col("highs")).cast("int").alias("high"),
        F.lit(True).alias("late"), "id", "text")
    return connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
                                .union(compared(early.union(late), percent)))
