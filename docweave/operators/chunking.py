"""Chunking operators: split texts into overlapping chunks and give them ids.

Splitting is sequential inside one text, so the splitter is a small Python
helper run by an Arrow-batched pandas UDF that returns the chunk array of a
row, for a small block of texts at a time; ``posexplode`` then turns it into
rows. No shuffle is involved: chunks are produced in the partition that holds
their document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.blocks import small_blocks
from docweave.functions.splitter import DOCUMENT_SEPARATORS, PAGE_SEPARATORS, split_text
from docweave.functions.text import col_of, has_text

DOCUMENT_CHUNK_SIZE, DOCUMENT_CHUNK_OVERLAP = 2000, 200
PAGE_CHUNK_SIZE, PAGE_CHUNK_OVERLAP = 1500, 300


@functools.lru_cache(maxsize=None)
def _splitter_udf(size: int, overlap: int, separators: tuple[str, ...]):
    seps = list(separators)

    @F.pandas_udf("array<string>")
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for texts in small_blocks(batch, batch):
                yield texts.map(lambda t: split_text(t, size, overlap, seps) if isinstance(t, str) else [])

    return split


def split_column(text, size: int = DOCUMENT_CHUNK_SIZE, overlap: int = DOCUMENT_CHUNK_OVERLAP,
                 separators: list[str] | None = None) -> Column:
    """The chunks of a text column as ``array<string>``."""
    seps = tuple(separators or DOCUMENT_SEPARATORS)
    return _splitter_udf(size, overlap, seps)(col_of(text))


def chunk_texts(docs: DataFrame, text_col: str, keys: list[str],
                size: int = DOCUMENT_CHUNK_SIZE, overlap: int = DOCUMENT_CHUNK_OVERLAP,
                separators: list[str] | None = None) -> DataFrame:
    """One row per chunk: ``keys``, ``chunk_index`` from 0, ``chunk``.

    Null, empty and whitespace-only texts are filtered before the UDF.
    """
    return (docs.filter(has_text(text_col))
            .select(*keys, F.posexplode(split_column(text_col, size, overlap, separators))
                    .alias("chunk_index", "chunk"))
            .withColumn("chunk_index", F.col("chunk_index").cast("int")))


def chunk_documents(docs: DataFrame, text_col: str = "text", size: int = DOCUMENT_CHUNK_SIZE,
                    overlap: int = DOCUMENT_CHUNK_OVERLAP) -> DataFrame:
    """Document chunks (path, chunk_index, chunk) with the document separators."""
    return chunk_texts(docs, text_col, ["path"], size, overlap, DOCUMENT_SEPARATORS)


def chunk_pages(pages: DataFrame, size: int = PAGE_CHUNK_SIZE,
                overlap: int = PAGE_CHUNK_OVERLAP) -> DataFrame:
    """Chunks of single pages, so that no chunk crosses a page; the id is
    'chunk_id_{page_num}_{chunk_index}' and repeats across files, so
    (path, id) identifies a row."""
    chunks = chunk_texts(pages, "text", ["path", "page_num"], size, overlap, PAGE_SEPARATORS)
    return chunks.select(
        "path", "page_num", "chunk_index",
        F.format_string("chunk_id_%d_%d", F.col("page_num"), F.col("chunk_index")).alias("id"),
        "chunk")


def chunk_id(path="path", chunk_index="chunk_index") -> Column:
    """Stable 64-bit id of a chunk: xxHash64 of (path, chunk_index).

    It depends on the pair only, so it is the same across runs, partitionings
    and corpus changes. Builds verify that no two chunks share an id.
    """
    return F.xxhash64(col_of(path), col_of(chunk_index))


def assign_chunk_ids(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("id", chunk_id())


class DuplicateChunkIdError(ValueError):
    """Two different chunks hashed to the same id."""


def verify_unique_ids(chunks: DataFrame, id_col: str = "id") -> None:
    """Fail when an id is shared by two rows.

    One aggregation over the ids; only colliding ids (normally none) reach
    the driver, at most five of them.
    """
    clashes = (chunks.groupBy(id_col).count().filter(F.col("count") > 1)
               .select(id_col).limit(5).collect())
    if clashes:
        raise DuplicateChunkIdError(f"chunk ids collide: {[r[0] for r in clashes]}")


def drop_blank(df: DataFrame, text_col: str = "chunk") -> DataFrame:
    """Rows whose text is not null and holds a non-whitespace character."""
    return df.filter(has_text(text_col))


class SplitDocument:
    """SQL table function ``split_document(text, size, overlap)``: one row per
    chunk (chunk_index, chunk) with the document separators."""

    def eval(self, text, size, overlap):
        if text is None:
            return
        for i, chunk in enumerate(split_text(text, int(size), int(overlap), DOCUMENT_SEPARATORS)):
            yield i, chunk


def register_sql_functions(spark: SparkSession) -> None:
    """Make the document splitter callable from SQL as ``split_document``."""
    udtf = F.udtf(SplitDocument, returnType="chunk_index int, chunk string")
    spark.udtf.register("split_document", udtf)


def project_chunks(df: DataFrame, id_col: str, text_col: str, path_col: str | None = None) -> DataFrame:
    """Any table onto the chunk layout (id, path, chunk): select and rename,
    so that retrieval operators accept it."""
    path = F.col(path_col) if path_col else F.lit(None).cast("string")
    return df.select(F.col(id_col).alias("id"), path.alias("path"), F.col(text_col).alias("chunk"))
