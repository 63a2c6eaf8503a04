"""How well a classifier tells groups of rows from a reference: drift of any dependence between columns.

The classifier is Fisher's discriminant on the standardized columns, their squares, pairwise products and
products of absolute values. Its weights follow from sums of products alone, which Spark adds up for all groups
and folds in one pass; solving for them takes a small matrix each. A second pass scores every row with the
weights of the folds that it is not in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.columns import finite_or_null
from scorewatch.operators.auc import grouped_auc
from scorewatch.operators.model import standardization
from scorewatch.session import checkpoint

FOLDS = 5
#: Standardized values beyond this count as this much.
FARTHEST = 6.0
#: Added to the diagonal of the mean products; without it, columns that depend on each other have no solution.
RIDGE = 1e-3
SCORE_DIGITS = 4


def terms(z: np.ndarray) -> np.ndarray:
    """A constant, the columns, and their products with and without signs."""
    i, j = np.triu_indices(z.shape[1])
    apart = i != j
    return np.column_stack([np.ones(len(z)), z, z[:, i] * z[:, j], np.abs(z[:, i[apart]] * z[:, j[apart]])])


def separability(reference: DataFrame, groups: DataFrame, group: str, row_id: str, columns: list[str]) -> DataFrame:
    """Per value of ``group``: ``n_current``, its rows, and ``separability``, the ROC-AUC of the classifier's scores of its
    rows against all reference rows. 0.5 means that nothing tells them apart.

    Both tables have ``columns`` and a ``row_id``, by which rows fall into folds. Missing values take the reference mean."""
    means, scales = standardization(reference, columns)
    known = [(c, m, s) for c, m, s in zip(columns, means, scales) if s]

    def standardized(rows: DataFrame, key) -> DataFrame:
        z = [F.coalesce((finite_or_null(c) - m) / s, F.lit(0.0)) for c, m, s in known]
        near = [F.least(F.greatest(v, F.lit(-FARTHEST)), F.lit(FARTHEST)).alias(f"z{i}") for i, v in enumerate(z)]
        return rows.select(key.alias("key"), F.pmod(F.xxhash64(row_id), F.lit(FOLDS)).cast("int").alias("fold"), *near)

    both = checkpoint(standardized(reference, F.lit(None).cast("string")).union(standardized(groups, F.col(group).cast("string"))))
    width = terms(np.zeros((1, len(known)))).shape[1]
    upper = np.triu_indices(width)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for (key, fold), rows in batch.groupby(["key", "fold"], dropna=False):
                x = terms(rows.iloc[:, 2:].to_numpy())
                place = None if pd.isna(key) else key, fold
                sums[place] = sums.get(place, 0) + (x.T @ x)[upper]
        yield pd.DataFrame([(*place, s) for place, s in sums.items()], columns=["key", "fold", "sums"])

    # Keys times folds times about a thousand sums.
    added = (both.mapInPandas(products, "key string, fold int, sums array<double>").select("key", "fold", F.posexplode("sums").alias("i", "s"))
             .groupBy("key", "fold", "i").agg(F.sum("s").alias("s")).groupBy("key", "fold").agg(F.sort_array(F.collect_list(F.struct("i", "s"))).alias("sums")))
    moments: dict = {}
    for key, fold, sums in added.collect():
        whole = np.zeros((width, width))
        whole[upper] = [s for _, s in sums]
        moments.setdefault(key, np.zeros((FOLDS, width, width)))[fold] = whole + np.triu(whole, 1).T
    base = moments.pop(None, np.zeros((FOLDS, width, width)))

    def weights(own: np.ndarray, fold: int) -> np.ndarray:
        sides = [m.sum(axis=0) - m[fold] for m in (base, own)]
        here, there = (m / max(m[0, 0], 1) for m in sides)
        return np.linalg.solve(here + there + RIDGE * np.eye(width), there[0] - here[0])

    fitted = {key: np.array([weights(own, fold) for fold in range(FOLDS)]) for key, own in moments.items()}

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, fold, keys = terms(batch.iloc[:, 2:].to_numpy()), batch["fold"].to_numpy(), batch["key"].to_numpy(object)
            of_reference = pd.isna(keys)
            for key, w in fitted.items():
                some = np.flatnonzero(of_reference | (keys == key))
                score = np.einsum("ij,ij->i", x[some], w[fold[some]]).round(SCORE_DIGITS)
                yield pd.DataFrame({"key": key, "score": score, "own": (~of_reference[some]).astype(int)}).groupby(
                    ["key", "score"], as_index=False).agg(own=("own", "sum"), n=("own", "size"))

    scored = both.mapInPandas(scores, "key string, score double, own long, n long")
    auc = grouped_auc(scored, ["key"], "score", F.col("own"), F.col("n") - F.col("own"))
    kind = groups.schema[group].dataType
    return auc.select(F.col("key").cast(kind).alias(group), F.col("P").cast("long").alias("n_current"), F.col("auc").alias("separability"))
