"""Incremental maintenance of the chunk table from landing-file versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.text import decode_utf8
from docweave.operators import chunking
from docweave.plans.landing import files_table
from docweave.session import new_run_dir
from docweave.sources import landing
from docweave.sources.versioned import VersionedTable

CHUNKS_SCHEMA = "path string, chunk_index int, chunk string, modification_time timestamp"


def _version_rows(files: DataFrame, earliest: bool) -> DataFrame:
    """One row per path: its earliest or its current version (ties: greater
    length, then greater content), with the checks of that row."""
    checked = landing.with_checks(files)
    pick = F.min if earliest else F.max
    chosen = checked.groupBy("path").agg(pick("modification_time").alias("t"))
    at_time = checked.join(chosen, "path").filter(F.col("modification_time") == F.col("t"))
    return (at_time.groupBy("path")
            .agg(F.max(F.struct("length", "content", "modification_time", "ext", "reason_rank")).alias("v"))
            .select("path", "v.modification_time", "v.length", "v.content", "v.ext", "v.reason_rank"))


def chunk_versions(versions: DataFrame) -> DataFrame:
    """Document chunks of the usable text files among ``versions``."""
    texts = (versions.filter((F.col("reason_rank") == 0) & F.col("ext").isin(landing.TEXT_EXTENSIONS))
             .select("path", "modification_time",
                     landing.with_page_markers(decode_utf8("content")).alias("text")))
    return chunking.chunk_texts(texts, "text", ["path", "modification_time"]) \
        .select("path", "chunk_index", "chunk", "modification_time")


def upsert_versions(table: VersionedTable, old: DataFrame, new: DataFrame, version: int) -> DataFrame:
    """Merge ``new`` versions over ``old`` ones (both one row per path): paths
    whose version differs get their chunks replaced (or removed when the new
    version is not a usable text file); others are left as written. Returns
    the changed paths, which the commit also records."""
    changed = (new.alias("n").join(old.alias("o"), "path", "left")
               .filter(F.col("o.modification_time").isNull()
                       | (F.col("o.modification_time") != F.col("n.modification_time"))
                       | (F.col("o.length") != F.col("n.length"))
                       | (F.col("o.content") != F.col("n.content")))
               .select("path"))
    rows = chunk_versions(new.join(changed, "path", "left_semi"))
    table.commit(rows, changed, version)
    return changed


def upsert_changed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chunk table from the earliest version of every file, then
    merge all later versions in by path; returns the final table."""
    files = files_table(spark, data_dir)
    root = new_run_dir(spark, "upsert")
    table = VersionedTable(f"{root}/chunks", ["path"], CHUNKS_SCHEMA)
    first = _version_rows(files, earliest=True)
    table.commit(chunk_versions(first), first.select("path"), 0)
    upsert_versions(table, first, _version_rows(files, earliest=False), 1)
    return table.read(spark)
