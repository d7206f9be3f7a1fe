"""Prepares a document corpus for training: filters, removes copies and test data, masks, encodes.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the
one before it kept.  Its result is written before the next stage reads it, so a
lost executor costs one stage's work at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm import bpe
from clickpulse.llm.decontamination import remove_contaminated
from clickpulse.llm.pii import mask_personal_data
from clickpulse.llm.quality_rules import keep_good
from clickpulse.llm.simhash import one_of_each_group
from clickpulse.sources.tables import read_table
from clickpulse.sources.workspace import checkpoint_root, fresh_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_good(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return mask_personal_data(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids and the text that these decode to."""
    return bpe.encode_documents(docs, bpe.vocabulary_file(), decode=True)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark text", remove_benchmark_text),
    ("personal data", hide_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to a folder of this run."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
