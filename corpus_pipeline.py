"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, as a Parquet table, and returns
the documents that go on; the last one returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.llm import decontamination, language, line_dedup, near_dedup, packing
from docweave.llm.common import staged
from docweave.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in no language."""
    return language.keep_identified(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds as well, and drop documents of nothing else."""
    return line_dedup.remove_repeated_passages(docs, keep_emptied=False)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return packing.pack(packing.tokenize(docs))


STAGES = [
    ("language", identify_language),
    ("line_dedup", remove_repeated_passages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
