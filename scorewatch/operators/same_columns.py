"""Columns that repeat another column's values in every row, found in one pass over any table.

Each column gets a fingerprint that doesn't depend on the order of rows: the sum over all rows of a hash of
the whole row and the column's value. Equal columns have equal sums. Columns that differ in a row get
different hashes there, and with 64-bit hashes the sums then agree about once in 10^19 times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

#: Whole numbers below this compare as integers, all others as doubles.
LARGEST_WHOLE = 9.2e18


def comparable(name: str, kind: DataType) -> tuple[str, list[Column]]:
    """A column's kind, and what stands for its value: equal for equal values of one kind, whatever their types."""
    value = F.col(f"`{name}`")
    if isinstance(kind, NumericType):
        x = value.cast("double")
        whole = (x == F.floor(x)) & (F.abs(x) < LARGEST_WHOLE)
        return "number", [F.when(whole, value.cast("long")), F.when(~whole, x)]
    if isinstance(kind, StringType):
        return "text", [value]
    if isinstance(kind, DateType | TimestampType | TimestampNTZType):
        return "time", [F.unix_micros(value.cast("timestamp"))]
    return kind.simpleString(), [F.to_json(F.struct(value))]


def same_columns(table: DataFrame) -> DataFrame:
    """``column_name`` and ``duplicate_of``, the first column that holds the same values, of each column with one.

    Null equals only null, NaN equals NaN. Numbers compare by value and text exactly; columns of different kinds
    are never the same. A table without rows has no such columns."""
    parts = {f.name: comparable(f.name, f.dataType) for f in table.schema.fields}
    # Hashing skips nulls, so each value is hashed with a mark of whether it is null.
    marked = {name: [*values, F.col(f"`{name}`").isNull()] for name, (_, values) in parts.items()}
    row = F.xxhash64(*[v for values in marked.values() for v in values])
    hashed = table.select(row.alias("row"), *[F.struct(*values).alias(f"c{i}") for i, values in enumerate(marked.values())])
    sums = hashed.agg(*[F.sum(F.xxhash64("row", f"c{i}").cast("decimal(20,0)")).alias(f"c{i}") for i in range(len(parts))])
    columns = [F.struct(F.lit(i).alias("place"), F.lit(name).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"c{i}").alias("sum"))
               for i, (name, (kind, _)) in enumerate(parts.items())]
    # From here on there is one row per column.
    listed = sums.select(F.inline(F.array(*columns))).where("sum is not null")
    first = listed.groupBy("kind", "sum").agg(F.min("place").alias("first"), F.min_by("column_name", "place").alias("duplicate_of"))
    return listed.join(first, ["kind", "sum"]).where("place > first").select("column_name", "duplicate_of")
