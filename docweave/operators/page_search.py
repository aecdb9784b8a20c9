"""Page chunks of parsed PDFs, and search with page citations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions.embedder import embed_text
from docweave.functions.splitter import PAGE_SEPARATORS
from docweave.operators import similarity
from docweave.operators.chunking import PAGE_CHUNK_OVERLAP, PAGE_CHUNK_SIZE, chunk_texts
from docweave.operators.retrieval import offline_queries
from docweave.session import new_run_dir


def chunk_parsed_pages(current: DataFrame, size: int = PAGE_CHUNK_SIZE, overlap: int = PAGE_CHUNK_OVERLAP) -> DataFrame:
    """Chunks of the pages of current parses: path, page_num, chunk_index, id, chunk.

    No chunk crosses a page. Where several entries of a file have one page number,
    each is split by itself and the index runs on. The id repeats across files.
    """
    pages = (current.select("path", F.posexplode("parsed_content.document.pages").alias("place", "page"))
             .select("path", "place", "page.page_num", "page.text").filter("page_num is not null"))
    chunks = chunk_texts(pages, "text", ["path", "page_num", "place"], size, overlap, PAGE_SEPARATORS)
    order = Window.partitionBy("path", "page_num").orderBy("place", "chunk_index")
    return chunks.withColumn("chunk_index", F.row_number().over(order) - 1).select(
        "path", "page_num", "chunk_index", F.concat_ws("_", F.lit("chunk_id"), "page_num", "chunk_index").alias("id"), "chunk")


def search_pages(questions: DataFrame, chunks: DataFrame, k: int = 3) -> DataFrame:
    """The k page chunks that match each question best, by offline embeddings.

    Chunks are written in the order of path, page and index and numbered in it,
    so that ties between equal scores go to the first of them. Embeddings are
    whole numbers, so scores are compared exactly.
    """
    spark = chunks.sparkSession
    path = new_run_dir(spark, "page_chunks")
    (chunks.orderBy("path", "page_num", "chunk_index").withColumn("number", F.monotonically_increasing_id())
     .write.parquet(path))
    numbered = spark.read.parquet(path)
    corpus = numbered.select(F.col("number").alias("id"), embed_text("chunk").alias("vec"))
    hits = similarity.knn(corpus, offline_queries(questions), k, whole=True).withColumnRenamed("id", "number")
    return hits.join(numbered, "number").select("query_id", "rank", "path", "page_num", "id", "chunk", "score")
