"""Jobs over stored embeddings and the offline embedder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import agent_log, retrieval, similarity, vectors
from docweave.session import new_run_dir
from docweave.sources.tables import once_per_key, read_table, write_table


def _chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return once_per_key(read_table(spark, data_dir, "chunk_vectors"), "id")


def validate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every stored embedding; unusable ones are written to a
    quarantine table before indexing."""
    # copies of a row (equal id) are identical, so the small status rows are
    # de-duplicated instead of the rows carrying the vectors
    raw = read_table(spark, data_dir, "chunk_vectors")
    checked = once_per_key(vectors.validate_embeddings(raw), "id")
    out = new_run_dir(spark, "validate_embeddings")
    write_table(checked, f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_table(checked.filter(F.col("status") != "ok"), f"{out}/quarantine")
    return checked


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable stored embedding scaled to unit length."""
    return vectors.l2_normalize(_chunks(spark, data_dir))


def embed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashing embeddings of every chunk text; written with the embedder's
    name and width in the column metadata."""
    chunks = once_per_key(read_table(spark, data_dir, "chunk_vectors").select("id", "chunk"), "id")
    path = new_run_dir(spark, "embed_chunks")
    write_table(vectors.embed_chunks(chunks), path)
    return spark.read.parquet(path)


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length hashing embeddings of every question."""
    return vectors.embed_queries(read_table(spark, data_dir, "questions"))


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of corpus and index sizes."""
    return vectors.index_stats(read_table(spark, data_dir, "chunk_vectors"))


def eval_retrieval(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Top-k chunks for each evaluation case's question, offline embedder."""
    cases = agent_log.eval_case_questions(read_table(spark, data_dir, "eval_cases"))
    chunks = read_table(spark, data_dir, "chunk_vectors")
    hits = similarity.knn(retrieval.offline_corpus(chunks),
                          retrieval.offline_queries(cases, id_col="case_id"), k)
    joined = retrieval.with_text(hits, chunks)
    return joined.select(F.col("query_id").alias("case_id"), "rank", "id", "path", "score")


# Reference SQL (DuckDB dialect).
_WS = "\\s\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"

VALIDATE_EMBEDDINGS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM chunk_vectors),
e AS (SELECT *, list_transform(embedding, lambda x: coalesce(x, 0.0)) AS e0,
             len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) > 0 AS has_nan
      FROM c)
SELECT id, path,
       CASE WHEN embedding IS NULL THEN 'null_embedding'
            WHEN len(embedding) <> 1024 THEN 'wrong_dimension'
            WHEN has_nan THEN 'nan_value'
            WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero_vector'
            WHEN chunk IS NULL OR NOT regexp_matches(chunk, '[^{_WS}]') THEN 'blank_chunk'
            ELSE 'ok' END AS status,
       CAST(len(embedding) AS INTEGER) AS dim,
       CASE WHEN len(embedding) = 1024 AND NOT has_nan THEN sqrt(list_dot_product(e0, e0)) END AS norm
FROM e
"""

INDEX_STATS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM chunk_vectors),
v AS (SELECT count(*) AS n FROM c
      WHERE chunk IS NOT NULL AND regexp_matches(chunk, '[^{_WS}]')
        AND embedding IS NOT NULL AND len(embedding) = 1024
        AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0)
SELECT (SELECT count(DISTINCT path) FROM c) AS n_paths, (SELECT count(*) FROM c) AS n_chunks,
       v.n AS n_vectors,
       CAST(least(greatest(1, floor(v.n / 10)), ceil(4 * sqrt(v.n))) AS INTEGER) AS n_lists,
       (SELECT CAST(min(len(embedding)) AS INTEGER) FROM c) AS dim_min,
       (SELECT CAST(max(len(embedding)) AS INTEGER) FROM c) AS dim_max
FROM v
"""
