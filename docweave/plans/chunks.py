"""Jobs that build or inspect the chunk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.text import has_text, normalize_spacing, source_name, strip_ws, text_preview
from docweave.operators import chunking
from docweave.plans.landing import files_table
from docweave.session import new_run_dir
from docweave.sources import landing, parsed
from docweave.sources.tables import once_per_key, read_merged, read_table, write_table


def current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current usable text files, decoded, form feeds turned into page markers."""
    docs = landing.current_text_files(files_table(spark, data_dir))
    return docs.withColumn("text", landing.with_page_markers("text"))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping chunks (2,000 / 200) of every current text file."""
    return chunking.chunk_documents(current_documents(spark, data_dir))


def chunk_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks (1,500 / 300) of every page of the current text files."""
    pages = landing.extract_pages(landing.current_text_files(files_table(spark, data_dir)))
    return chunking.chunk_pages(pages)


def assign_chunk_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable ids for the document chunks, verified unique before they are written."""
    out = new_run_dir(spark, "chunk_ids")
    chunks = chunking.assign_chunk_ids(chunk_documents(spark, data_dir))
    write_table(chunks.select("path", "chunk_index", "id"), f"{out}/unverified")
    ids = spark.read.parquet(f"{out}/unverified")
    chunking.verify_unique_ids(ids)
    write_table(ids, f"{out}/ids")
    return spark.read.parquet(f"{out}/ids")


def sql_chunk_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document chunks computed through the SQL table function."""
    chunking.register_sql_functions(spark)
    view = f"docweave_documents_{abs(hash(data_dir))}"
    current_documents(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT d.path, c.chunk_index, c.chunk
        FROM {view} d, LATERAL split_document(d.text, 2000, 200) c
    """)


def build_chunk_table_at(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean parsed documents, chunk them, drop blank chunks, assign stable
    ids, fail on an id collision, and write the table to ``out_dir``.

    The markdown stage is written first, so that what is chunked is exactly
    what was written; an empty corpus writes an empty, typed table.
    """
    clean_path = f"{out_dir}/clean"
    write_table(parsed.clean_markdown(parsed.current_parses(
        read_table(spark, data_dir, "parsed_docs"))), clean_path)
    clean = spark.read.parquet(clean_path)
    chunks = chunking.drop_blank(chunking.chunk_documents(clean, "clean_markdown_text"))
    table = chunking.assign_chunk_ids(chunks).select("id", "path", "chunk_index", "chunk")
    chunks_path = f"{out_dir}/chunks"
    write_table(table, chunks_path)
    written = spark.read.parquet(chunks_path)
    chunking.verify_unique_ids(written)
    return written


def build_chunk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chunk table of the parsed corpus, written once."""
    return build_chunk_table_at(spark, data_dir, new_run_dir(spark, "chunk_table"))


def write_table_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored (id, path, chunk) rows, then append the built chunk
    table, which has an extra ``chunk_index`` column, widening the schema."""
    out = new_run_dir(spark, "merge_schema")
    first = read_table(spark, data_dir, "chunk_vectors").select("id", "path", "chunk").distinct()
    write_table(first, f"{out}/table")
    second = build_chunk_table_at(spark, data_dir, f"{out}/build")
    write_table(second.select("id", "path", "chunk_index", "chunk"), f"{out}/table",
                mode="append", merge_schema=True)
    return read_merged(spark, f"{out}/table").select("id", "path", "chunk", "chunk_index")


# Inspection of the stored chunk table ``chunk_vectors``.

def stored_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``chunk_vectors`` with one row per id (retried appends dropped)."""
    return once_per_key(read_table(spark, data_dir, "chunk_vectors"), "id")


def source_name_of_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """File name of every distinct source path."""
    paths = read_table(spark, data_dir, "chunk_vectors").select("path").distinct()
    return paths.select("path", source_name("path").alias("file_name"))


def text_previews(spark: SparkSession, data_dir: str, n: int = 150) -> DataFrame:
    """First ``n`` characters of every chunk followed by '...'."""
    return (stored_chunks(spark, data_dir).filter(F.col("chunk").isNotNull())
            .select("id", text_preview("chunk", n).alias("preview")))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` chunks with the smallest ids (a top-n, not a full sort)."""
    return stored_chunks(spark, data_dir).select("id", "path", "chunk").orderBy("id").limit(n)


def drop_blank_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored chunks whose text has a non-whitespace character; repeats kept."""
    return chunking.drop_blank(read_table(spark, data_dir, "chunk_vectors")).select("id", "path", "chunk")


def exact_duplicate_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk texts (whitespace-stripped) held by two or more ids."""
    chunks = stored_chunks(spark, data_dir).filter(has_text("chunk"))
    return (chunks.groupBy(strip_ws("chunk").alias("chunk"))
            .agg(F.count(F.lit(1)).alias("n_ids"), F.count_distinct("path").alias("n_paths"),
                 F.min("id").alias("min_id"))
            .filter(F.col("n_ids") >= 2))


def chunk_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: chunk count and chunk lengths in code points."""
    chunks = stored_chunks(spark, data_dir).filter(has_text("chunk")) \
        .withColumn("n_chars", F.char_length("chunk"))
    return (chunks.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n_chunks"), F.min("n_chars").cast("int").alias("min_chars"),
                 F.max("n_chars").cast("int").alias("max_chars"), F.avg("n_chars").alias("avg_chars"),
                 F.sum("n_chars").cast("bigint").alias("total_chars")))


def hot_documents(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` paths holding the most chunks and their share of all chunks.

    The corpus total is a scalar subquery, evaluated once; the top-n is a
    ``TakeOrderedAndProject`` over per-path counts."""
    chunks = stored_chunks(spark, data_dir)
    total = chunks.agg(F.count(F.lit(1))).scalar()
    top = (chunks.groupBy("path").agg(F.count(F.lit(1)).alias("n_chunks"))
           .orderBy(F.desc("n_chunks"), F.asc("path")).limit(n))
    from pyspark.sql import Window
    rank = F.row_number().over(Window.orderBy(F.desc("n_chunks"), F.asc("path")))
    return top.select(rank.cast("int").alias("rank"), "path", "n_chunks",
                      (F.col("n_chunks") / total).alias("share"))


def question_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions equal up to case and spacing, grouped under their normal form."""
    q = read_table(spark, data_dir, "questions").select(
        "query_id", normalize_spacing("question").alias("normalized"))
    return (q.filter(F.col("normalized").isNotNull() & (F.col("normalized") != ""))
            .groupBy("normalized")
            .agg(F.count(F.lit(1)).alias("n"), F.min("query_id").alias("first_query_id"))
            .filter(F.col("n") >= 2))


# Reference SQL (DuckDB dialect). WS is the whitespace class of the jobs.
_WS = "\\s\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"

SOURCE_NAME_SQL = """
SELECT DISTINCT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM chunk_vectors
"""

TEXT_PREVIEW_SQL = """
SELECT DISTINCT id, substring(chunk, 1, 150) || '...' AS preview
FROM chunk_vectors WHERE chunk IS NOT NULL
"""

PREVIEW_ROWS_SQL = """
SELECT DISTINCT ON (id) id, path, chunk FROM chunk_vectors ORDER BY id LIMIT 5
"""

DROP_BLANK_CHUNKS_SQL = f"""
SELECT id, path, chunk FROM chunk_vectors
WHERE chunk IS NOT NULL AND regexp_matches(chunk, '[^{_WS}]')
"""

EXACT_DUPLICATE_CHUNKS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM chunk_vectors),
s AS (SELECT id, path, regexp_replace(chunk, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS chunk FROM c
      WHERE chunk IS NOT NULL AND regexp_matches(chunk, '[^{_WS}]'))
SELECT chunk, count(*) AS n_ids, count(DISTINCT path) AS n_paths, min(id) AS min_id
FROM s GROUP BY chunk HAVING count(*) >= 2
"""

CHUNK_LENGTH_STATS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM chunk_vectors),
s AS (SELECT path, length(chunk) AS n FROM c
      WHERE chunk IS NOT NULL AND regexp_matches(chunk, '[^{_WS}]'))
SELECT path, count(*) AS n_chunks, CAST(min(n) AS INTEGER) AS min_chars,
       CAST(max(n) AS INTEGER) AS max_chars, avg(n) AS avg_chars, CAST(sum(n) AS BIGINT) AS total_chars
FROM s GROUP BY path
"""

HOT_DOCUMENTS_SQL = """
WITH c AS (SELECT DISTINCT ON (id) * FROM chunk_vectors),
p AS (SELECT path, count(*) AS n_chunks FROM c GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY n_chunks DESC, path) AS INTEGER) AS rank, path, n_chunks,
       n_chunks / (SELECT count(*) FROM c) AS share
FROM p ORDER BY n_chunks DESC, path LIMIT 10
"""

QUESTION_DUPLICATES_SQL = f"""
WITH n AS (SELECT query_id,
                  regexp_replace(regexp_replace(lower(question), '^[{_WS}]+|[{_WS}]+$', '', 'g'),
                                 '[{_WS}]+', ' ', 'g') AS normalized
           FROM questions WHERE question IS NOT NULL)
SELECT normalized, count(*) AS n, min(query_id) AS first_query_id
FROM n WHERE normalized <> '' GROUP BY normalized HAVING count(*) >= 2
"""


def near_duplicate_chunks(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Chunks whose embedding nearly repeats a smaller-id chunk's."""
    from docweave.functions.vectors import indexable
    from docweave.operators.dedup import near_duplicates

    chunks = stored_chunks(spark, data_dir)
    vecs = chunks.filter(has_text("chunk") & indexable("embedding")).select(
        "id", F.col("embedding").alias("vec"))
    return near_duplicates(vecs, new_run_dir(spark, "near_duplicates"), threshold)


def orphaned_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of the stored chunk table whose source file is gone from the
    landing files ('missing_file') or whose current version cannot be
    ingested ('unusable_file'), with how many chunks they still hold; these
    chunks should leave the index."""
    from docweave.plans.landing import files_table

    counts = stored_chunks(spark, data_dir).groupBy("path").agg(F.count(F.lit(1)).alias("n_chunks"))
    checked = landing.with_checks(files_table(spark, data_dir))
    status = (checked.groupBy("path")
              .agg(F.max(F.struct("modification_time", "length", "content", "reason_rank")).alias("c"))
              .select("path", F.col("c.reason_rank").alias("reason_rank")))
    reason = (F.when(F.col("reason_rank").isNull(), F.lit("missing_file"))
              .when(F.col("reason_rank") > 0, F.lit("unusable_file")))
    return (counts.join(status, "path", "left")
            .select("path", "n_chunks", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


ORPHANED_CHUNKS_SQL = """
WITH c AS (SELECT DISTINCT ON (id) id, path FROM chunk_vectors),
n AS (SELECT path, count(*) AS n_chunks FROM c GROUP BY path),
raw AS (SELECT DISTINCT * FROM doc_files),
f AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM raw),
k AS (SELECT *,
        CASE WHEN regexp_matches(path, '(^|/)[_.]') THEN 1
             WHEN (CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '([^.]*)$', 1)) ELSE '' END)
                  NOT IN ('md', 'markdown', 'txt', 'html', 'pdf') THEN 2
             WHEN length = 0 THEN 3
             WHEN lower(regexp_extract(file_name, '([^.]*)$', 1)) <> 'pdf' AND try(decode(content)) IS NULL THEN 4
             ELSE 0 END AS reason_rank
      FROM f),
cur AS (SELECT DISTINCT ON (path) path, reason_rank FROM k
        ORDER BY path, modification_time DESC, length DESC, content DESC)
SELECT n.path, n.n_chunks,
       CASE WHEN cur.path IS NULL THEN 'missing_file' ELSE 'unusable_file' END AS reason
FROM n LEFT JOIN cur USING (path)
WHERE cur.path IS NULL OR cur.reason_rank > 0
"""
