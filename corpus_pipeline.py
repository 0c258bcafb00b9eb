"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table that is
written before the next stage reads it. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedframe.llm import decontamination, line_dedup, near_dedup, packing, quality_rules
from feedframe.llm.storage import corpus_table, stored


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; what is toxic is learned from ``labels``."""
    return quality_rules.keep_good(docs, toxic_stems=quality_rules.toxic_stems_of(spark, docs, tables_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has."""
    return line_dedup.drop_shared_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    return decontamination.decontaminate(docs, corpus_table(spark, tables_dir, "benchmark", "item_id", "text"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences that hold the documents, with their cleaned texts."""
    return packing.pack_documents(docs, texts=True)


STAGES = [
    ("quality_rules", reject_low_quality),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
