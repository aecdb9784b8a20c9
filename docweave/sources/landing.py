"""Landing files: listing, versions, validation and decoding.

A landing table has one row per file version as a binary file listing gives
it: ``path, modification_time, length, content``. The same path can come
again with a later time (a new version), rows can repeat exactly, and rows
arrive in no time order, so "current" always means the greatest
``modification_time`` of a path, never the latest arrival.

Every per-path choice is a ``max`` over a struct ordered by the tie-break
rules. Spark aggregates it partially inside each task before the shuffle, so
only one candidate row per path and task crosses the network, and a path
with many versions never gathers in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.splitter import PAGE_MARKER
from docweave.functions.text import (
    decode_utf8,
    file_extension,
    glob_to_regex,
    is_hidden_path,
    source_name,
    valid_utf8,
)

LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modification_time", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

# File types the pipeline ingests, and the subset read as text.
INGESTED_EXTENSIONS = ["md", "markdown", "txt", "html", "pdf"]
TEXT_EXTENSIONS = ["md", "markdown", "txt"]

# Quarantine reasons, in the order they are checked.
REASONS = ["hidden", "unsupported_type", "empty", "undecodable"]


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """A landing table stored as Parquet, read with the declared schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_landing_folder(spark: SparkSession, folder: str, glob: str | None = None,
                        recursive: bool = True) -> DataFrame:
    """A folder of files read with the binary file source, as a landing table.

    ``glob`` filters file names; the source itself skips empty files and
    files whose names start with '_' or '.', so a folder listing never shows
    the empty versions that a landing table records.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return (reader.load(folder)
            .select("path", F.col("modificationTime").alias("modification_time"),
                    "length", "content"))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder without their content."""
    return read_landing_folder(spark, folder).drop("content")


def _current(*order: Column | str, payload: list[str]) -> Column:
    """Max over (order..., payload...): the current row of a group."""
    fields = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.max(F.struct(*fields, *[F.col(p) for p in payload]))


def list_files(files: DataFrame) -> DataFrame:
    """One row per visible path: file name, latest time, and the length of the
    row with that time (the greatest if several). Empty files are listed."""
    return (files.filter(~is_hidden_path("path"))
            .groupBy("path")
            .agg(F.max(F.struct("modification_time", "length")).alias("c"))
            .select("path", source_name("path").alias("file_name"),
                    "c.modification_time", "c.length"))


def current_versions(files: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The current row of each path: greatest time, then greater length, then
    greater content in byte order. ``extra`` columns ride along."""
    extra = extra or []
    payload = ["content"] + [c for c in extra if c != "content"]
    return (files.groupBy("path")
            .agg(_current("modification_time", "length", payload=payload).alias("c"))
            .select("path", "c.modification_time", "c.length", *[f"c.{p}" for p in payload]))


def read_files_glob(files: DataFrame, glob: str = "*.md") -> DataFrame:
    """Current content of visible, non-empty files whose name matches ``glob``
    ('*' any run, '?' one character, case-sensitive)."""
    matching = files.filter(source_name("path").rlike(glob_to_regex(glob)) & ~is_hidden_path("path"))
    return current_versions(matching).filter(F.col("length") > 0) \
        .select("path", "modification_time", "length", "content")


def with_checks(files: DataFrame) -> DataFrame:
    """Per row: extension and the rank of the first failing check (0 = usable)."""
    ext = file_extension("path")
    reason_rank = (F.when(is_hidden_path("path"), F.lit(1))
                   .when(~ext.isin(INGESTED_EXTENSIONS), F.lit(2))
                   .when(F.col("length") == 0, F.lit(3))
                   .when((ext != "pdf") & ~valid_utf8("content"), F.lit(4))
                   .otherwise(F.lit(0)))
    return files.withColumn("ext", ext).withColumn("reason_rank", reason_rank)


def _reason(rank: Column) -> Column:
    expr = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(REASONS, start=1))):
        expr = F.when(rank == i, F.lit(name)).otherwise(expr)
    return expr


def usable_current_files(files: DataFrame) -> DataFrame:
    """One row per path whose current version is usable, with its time,
    length, lower-case extension and the number of distinct versions."""
    checked = with_checks(files)
    per_path = (checked.groupBy("path")
                .agg(_current("modification_time", "length",
                              payload=["content", "ext", "reason_rank"]).alias("c"),
                     F.size(F.collect_set("modification_time")).alias("versions")))
    return (per_path.filter(F.col("c.reason_rank") == 0)
            .select("path", "c.modification_time", "c.length", "c.ext",
                    F.col("versions").cast("int")))


def quarantine(files: DataFrame) -> DataFrame:
    """Every (path, modification_time) that fails a check, with the earliest
    failing reason among its rows and the greatest length of a failing row."""
    checked = with_checks(files).withColumn(
        "fail_rank", F.when(F.col("reason_rank") > 0, F.col("reason_rank")))
    per_version = (checked.groupBy("path", "modification_time")
                   .agg(F.min("fail_rank").alias("rank"),
                        F.max(F.when(F.col("fail_rank").isNotNull(), F.col("length"))).alias("length")))
    return (per_version.filter(F.col("rank").isNotNull())
            .select("path", "modification_time", "length", _reason(F.col("rank")).alias("reason")))


def file_version_history(files: DataFrame) -> DataFrame:
    """Every distinct (path, time) numbered by time within its path, with
    whether it is current, whether its content changed from the previous
    version, and how many rows (repeats included) carry it.

    Contents are compared by SHA-256 digest, so only digests are shuffled.
    """
    from pyspark.sql import Window

    per_version = (files.withColumn("digest", F.sha2(F.col("content"), 256))
                   .groupBy("path", "modification_time")
                   .agg(F.max("length").alias("length"),
                        F.count(F.lit(1)).alias("copies"),
                        F.collect_set("digest").alias("digests")))
    w = Window.partitionBy("path").orderBy("modification_time")
    latest = Window.partitionBy("path")
    prev = F.lag("digests").over(w)
    changed = F.when(prev.isNull(), F.lit(True)).otherwise(
        F.exists(F.col("digests"), lambda d: ~F.array_contains(prev, d)))
    return per_version.select(
        "path", "modification_time",
        F.row_number().over(w).cast("int").alias("version"),
        (F.col("modification_time") == F.max("modification_time").over(latest)).alias("is_current"),
        "length", changed.alias("changed"), "copies")


def current_text_files(files: DataFrame) -> DataFrame:
    """Current versions that are usable text files (md, markdown, txt), with
    their decoded text. A path whose current version is not a usable text
    file gives no row, even if an older version was one."""
    checked = with_checks(files)
    current = (checked.groupBy("path")
               .agg(_current("modification_time", "length",
                             payload=["content", "ext", "reason_rank"]).alias("c")))
    return (current.filter((F.col("c.reason_rank") == 0) & F.col("c.ext").isin(TEXT_EXTENSIONS))
            .select("path", "c.modification_time", "c.length",
                    decode_utf8("c.content").alias("text")))


def extract_pages(text_files: DataFrame) -> DataFrame:
    """Pages of decoded text files: split at every form feed, numbered from 1,
    empty pages included, text kept exactly."""
    return (text_files
            .select("path", F.posexplode(F.split(F.col("text"), "\f", -1)).alias("pos", "text"))
            .select("path", (F.col("pos") + 1).cast("int").alias("page_num"), "text"))


def with_page_markers(text) -> Column:
    """Form feeds replaced by the page marker the document splitter prefers."""
    return F.replace(text if isinstance(text, Column) else F.col(text), F.lit("\f"), F.lit(PAGE_MARKER))
