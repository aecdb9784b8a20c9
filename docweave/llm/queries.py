"""The training-data operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import (alignment, collocations, decontamination, language, language_model, licenses, line_dedup, near_dedup,
                           neighbours, packing, quality, toxicity, warc)
from docweave.session import new_run_dir
from docweave.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, with
    a digest of the items concerned."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read every record back, and report
    what each one holds: payload size, digest, and what a revisit refers to."""
    path = new_run_dir(spark, "web_archives")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), path)
    stored = F.col("record_type") == "response"
    return warc.read_records(spark, path, index).select(
        "page_id",
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    pieces = packing.tokenize(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return line_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of three-word shingles are at least 85% alike."""
    groups = near_dedup.duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality; a fifth of the labels is held out."""
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    scored = quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                                   training=~held_out)
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it has one."""
    return language.identify_documents(read_table(spark, data_dir, "documents")).drop("id_key", "text_key")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page from its text, markup, address and host."""
    return language.identify_pages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    return neighbours.search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with their places."""
    return licenses.find_notices(read_table(spark, data_dir, "documents"),
                                 licenses.notice_templates(spark)).withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    held_out = lambda column: F.crc32(F.col(column).cast("string")) % 10 == 0
    scored = language_model.score_texts(read_table(spark, data_dir, "documents"), training=~held_out("doc_id"))
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; a third of the labels is held out."""
    held_out = F.crc32(F.col("id").cast("string")) % 3 == 1
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                                     training=~held_out)
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the documents."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document."""
    return alignment.alignment_measures(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
