"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept and is written as Parquet before
the next one starts, so an executor lost later costs no earlier stage. Rows are told apart by
themselves, not by their doc_id: null and repeated ids are handled like any others. An empty table
passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorewatch.llm.corpus import settled, stored
from scorewatch.llm.language import in_learned_language
from scorewatch.llm.near_duplicates import near_duplicate_groups
from scorewatch.llm.packing import pack_documents
from scorewatch.llm.personal_data import redacted
from scorewatch.llm.repeated_paragraphs import without_repeated_paragraphs


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and longer ones that fit none of the languages of labelled documents."""
    return in_learned_language(docs).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id, a null one last."""
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "rows")
    groups = settled(lambda: near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "text")), "groups")
    order = F.struct(F.col("rows.doc_id").isNull(), "rows.doc_id", "row_key")
    kept = (rows.select("doc_id", "row_key").alias("rows").join(groups.alias("groups"), F.col("row_key") == F.col("groups.doc_id"))
            .groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key")))
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def new_paragraphs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut paragraphs and passages that an earlier document has; documents with nothing left go."""
    cut = without_repeated_paragraphs(docs).where("n_removed + n_passages = 0 or trim(text) != ''")
    return with_length(cut).select(docs.columns)


def no_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_length(redacted(docs)).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs)


def with_length(docs: DataFrame) -> DataFrame:
    """Keep ``n_chars``, where there is one, in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_paragraphs", new_paragraphs),
    ("personal_data", no_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the document table in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
