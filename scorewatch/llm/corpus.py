"""Reading the document table, storing intermediate tables and walking Arrow columns."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewatch.session import work_dir

T = TypeVar("T")
#: Texts are read together in runs of this many signs.
SLICE_CHARS = 1_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folders that :func:`stored` made since the innermost :func:`settled` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ids and texts of the document table; a null text counts as empty."""
    return texts_of(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of any table of documents, whatever else it holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a new read, not the work before.
    The files stay for as long as the result may be read; the shuffle files of the write,
    which nothing reads again, go at its end."""
    spark = df.sparkSession
    path = os.path.join(work_dir(spark, "corpus"), name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    if _made.get() is not None:
        _made.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``build`` returns, then remove the tables that it stored on the way.

    Only the result is read later, so large steps in between take disk space no longer than needed."""
    outer = _made.set([])
    try:
        result = build()
        passing = _made.get()
    finally:
        _made.reset(outer)
    out = stored(result, name)
    jvm = out.sparkSession.sparkContext._jvm
    for path in passing:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(out.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return out


_resident: dict = {}


def resident(key: object, make: Callable[[], T]) -> T:
    """A large object that a Python worker keeps from one task to the next.

    Workers serve many jobs, so each holds one such object at a time: asking for another key
    lets the former one go first."""
    if key not in _resident:
        _resident.clear()
        _resident[key] = make()
    return _resident[key]


def slices(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts that together hold about a million signs, with the place of their first one."""
    start = held = 0
    for n, text in enumerate(texts):
        held += len(text)
        if held >= SLICE_CHARS or n == len(texts) - 1:
            yield start, texts[start:n + 1]
            start, held = n + 1, 0


def utf8_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each row, as views of the column's buffer."""
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64 if large else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and len(data) else np.zeros(0, np.uint8)
    return (data[a:b] for a, b in zip(ends[:-1], ends[1:]))


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream sorted by ``keys`` into tables that hold whole groups only.

    Each table holds every complete group seen so far; the last group of a batch waits
    for the next batch, so memory holds one batch and one group."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = group_starts(batch, keys)
        first = tuple(batch[k][0].as_py() for k in keys)
        cut = int(starts[-1])
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
        last = tuple(batch[k][batch.num_rows - 1].as_py() for k in keys)
    if held:
        yield pa.Table.from_batches(held)


def group_starts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """The positions at which a new group of equal ``keys`` starts in sorted rows."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for k in keys:
        v = rows[k].to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows[k].to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)
