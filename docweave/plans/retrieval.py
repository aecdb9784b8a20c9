"""Retrieval jobs over ``questions`` and the stored chunk table ``chunk_vectors``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import page_search, relevance, retrieval, similarity
from docweave.sources.parsed import current_parses
from docweave.sources.tables import read_table

FOLDER_PREFIX = "/mnt/landing/kb/policies/"


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "chunk_vectors"), read_table(spark, data_dir, "questions")


def knn_exact(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k chunks most similar by cosine to every question."""
    chunks, questions = _tables(spark, data_dir)
    return retrieval.knn_stored(chunks, questions, k)


def retrieve(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The four best chunks of every question, with path and text."""
    chunks, questions = _tables(spark, data_dir)
    hits = retrieval.knn_stored(chunks, questions, k)
    return retrieval.with_text(hits, chunks).select("query_id", "rank", "id", "path", "chunk", "score")


def filter_by_score(spark: SparkSession, data_dir: str, threshold: float = 0.65) -> DataFrame:
    """Top-3 hits that reach the relevance threshold."""
    return retrieval.filter_by_score(knn_exact(spark, data_dir, 3), threshold)


def unanswered_queries(spark: SparkSession, data_dir: str, threshold: float = 0.65) -> DataFrame:
    """Questions without any top-3 hit at or above the threshold."""
    _, questions = _tables(spark, data_dir)
    return retrieval.unanswered_queries(questions, filter_by_score(spark, data_dir, threshold))


def format_search_results(spark: SparkSession, data_dir: str, threshold: float = 0.65) -> DataFrame:
    """The search tool's text answer for every question."""
    chunks, questions = _tables(spark, data_dir)
    hits = retrieval.with_text(retrieval.knn_stored(chunks, questions, 3), chunks)
    return retrieval.format_search_results(questions, hits, threshold)


def format_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-3 hit scores as 3- and 4-decimal text."""
    return retrieval.format_scores(knn_exact(spark, data_dir, 3))


def assemble_context(spark: SparkSession, data_dir: str, with_scores: bool = True) -> DataFrame:
    """Numbered context text of every question with hits."""
    return retrieval.assemble_context(retrieve(spark, data_dir, 4), with_scores)


def collect_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered sources and citation lines of every question with hits."""
    return retrieval.collect_sources(retrieve(spark, data_dir, 4))


def build_prompts(spark: SparkSession, data_dir: str,
                  template: str = retrieval.DEFAULT_PROMPT_TEMPLATE) -> DataFrame:
    """Grounded-answer prompt of every question."""
    _, questions = _tables(spark, data_dir)
    return retrieval.build_prompts(questions, assemble_context(spark, data_dir), template)


def similarity_range_join(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Every question-chunk pair with cosine >= threshold."""
    chunks, questions = _tables(spark, data_dir)
    return similarity.range_join(retrieval.stored_corpus(chunks), retrieval.stored_queries(questions),
                                 threshold)


def filtered_search(spark: SparkSession, data_dir: str, prefix: str = FOLDER_PREFIX,
                    k: int = 3) -> DataFrame:
    """Top-k restricted to chunks under one folder; the prefix filter is
    applied before ranking and pushed into the Parquet scan."""
    chunks, questions = _tables(spark, data_dir)
    folder = chunks.filter(F.col("path").startswith(prefix))
    hits = retrieval.knn_stored(folder, questions, k)
    return retrieval.with_text(hits, folder).select("query_id", "rank", "id", "path", "score")


def retrieval_coverage_by_session(spark: SparkSession, data_dir: str,
                                  threshold: float = 0.65) -> DataFrame:
    """Per session: how many questions retrieval could answer."""
    _, questions = _tables(spark, data_dir)
    return retrieval.coverage_by_session(questions, filter_by_score(spark, data_dir, threshold))


def retrieve_offline(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Top-4 chunks per question with the offline embedder on both sides."""
    chunks, questions = _tables(spark, data_dir)
    hits = retrieval.knn_offline(chunks, questions, k)
    return retrieval.with_text(hits, chunks).select("query_id", "rank", "id", "path", "chunk", "score")


def score_retrieval(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """How many of each question's relevant chunks are among its k hits, and how high."""
    _, questions = _tables(spark, data_dir)
    labels = relevance.holding_labels(read_table(spark, data_dir, "relevance_labels"))
    return relevance.score_hits(knn_exact(spark, data_dir, k), labels, questions)


def tune_threshold(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Right and wrong hits and refusals of the search tool at 21 thresholds."""
    _, questions = _tables(spark, data_dir)
    labels = relevance.holding_labels(read_table(spark, data_dir, "relevance_labels"))
    return relevance.sweep_thresholds(knn_exact(spark, data_dir, k), labels, questions)


def search_pdf_pages(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k page chunks of the parsed PDFs that match each question best, with file and page."""
    chunks = page_search.chunk_parsed_pages(current_parses(read_table(spark, data_dir, "parsed_docs")))
    return page_search.search_pages(read_table(spark, data_dir, "questions"), chunks, k)


# Reference SQL (DuckDB dialect). Ties are ranked on the score rounded to 12
# decimals, then id, as the jobs do.
_WS = "\\s\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"

_SCORES_TEMPLATE = f"""
WITH q AS MATERIALIZED (
           SELECT query_id, list_transform(embedding, lambda x: coalesce(x, 0.0)) AS e
           FROM questions
           WHERE embedding IS NOT NULL AND len(embedding) = 1024
             AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0),
c AS MATERIALIZED (
      SELECT DISTINCT ON (id) id, path, chunk, list_transform(embedding, lambda x: coalesce(x, 0.0)) AS e
      FROM chunk_vectors
      WHERE chunk IS NOT NULL AND regexp_matches(chunk, '[^{_WS}]')
        AND embedding IS NOT NULL AND len(embedding) = 1024
        AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0 {{corpus_filter}}),
qn AS (SELECT *, sqrt(list_dot_product(e, e)) AS n FROM q),
cn AS (SELECT *, sqrt(list_dot_product(e, e)) AS n FROM c),
s AS (SELECT q.query_id, c.id, c.path, c.chunk,
             CASE WHEN q.n = 0 OR c.n = 0 THEN 0.0 ELSE list_dot_product(q.e, c.e) / (q.n * c.n) END AS score
      FROM qn q, cn c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, id) AS INTEGER) AS rank
      FROM s)
"""


def scores_sql(corpus_filter: str = "") -> str:
    """CTEs q, c, s (all cosine scores) and r (ranked), over valid vectors."""
    return _SCORES_TEMPLATE.replace("{corpus_filter}", corpus_filter)


_SCORES_SQL = scores_sql()

KNN_EXACT_SQL = _SCORES_SQL + "SELECT query_id, rank, id, score FROM r WHERE rank <= 3"

RETRIEVE_SQL = _SCORES_SQL + "SELECT query_id, rank, id, path, chunk, score FROM r WHERE rank <= 4"

FILTER_BY_SCORE_SQL = _SCORES_SQL + "SELECT query_id, rank, id, score FROM r WHERE rank <= 3 AND score >= 0.65"

UNANSWERED_QUERIES_SQL = _SCORES_SQL + """
SELECT query_id, question,
       CASE WHEN embedding IS NULL OR len(embedding) <> 1024
                 OR len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'no_embedding'
            ELSE 'below_threshold' END AS reason
FROM questions
WHERE query_id NOT IN (SELECT query_id FROM r WHERE rank <= 3 AND score >= 0.65)
"""

_SCORE_TEXT = """
CASE WHEN floor({x} * {m} + 0.5) < 0 THEN '-' ELSE '' END
 || CAST(CAST(abs(floor({x} * {m} + 0.5)) AS HUGEINT) // {m} AS VARCHAR) || '.'
 || lpad(CAST(CAST(abs(floor({x} * {m} + 0.5)) AS HUGEINT) % {m} AS VARCHAR), {d}, '0')
"""


def score_text_sql(x: str, digits: int) -> str:
    return _SCORE_TEXT.format(x=x, m=10 ** digits, d=digits)


FORMAT_SCORE_SQL = _SCORES_SQL + f"""
SELECT query_id, rank, {score_text_sql('score', 3)} AS score3, {score_text_sql('score', 4)} AS score4
FROM r WHERE rank <= 3
"""

FORMAT_SEARCH_RESULTS_SQL = _SCORES_SQL + f"""
, b AS (SELECT query_id, count(*) AS n,
               string_agg(chr(10) || '[Source ' || rank || '] (Score: ' || {score_text_sql('score', 4)}
                          || ') - ' || regexp_extract(path, '([^/]*)$', 1) || chr(10) || chunk,
                          chr(10) ORDER BY rank) AS t
        FROM r WHERE rank <= 3 AND score >= 0.65 GROUP BY query_id)
SELECT q.query_id,
       coalesce(b.t, 'Nothing in the documents reached the similarity threshold (0.65); the question may be outside their scope.') AS result,
       CAST(coalesce(b.n, 0) AS INTEGER) AS n_hits
FROM questions q LEFT JOIN b USING (query_id)
"""

ASSEMBLE_CONTEXT_SQL = _SCORES_SQL + f"""
SELECT query_id, CAST(count(*) AS INTEGER) AS n_sources,
       string_agg('Source ' || rank || ' (Score: ' || {score_text_sql('score', 3)} || ')' || chr(10) || chunk,
                  chr(10) || chr(10) ORDER BY rank) AS context
FROM r WHERE rank <= 4 GROUP BY query_id
"""

COLLECT_SOURCES_SQL = _SCORES_SQL + f"""
SELECT query_id,
       list({{'rank': rank, 'id': id, 'path': path, 'score': score, 'chunk': chunk}} ORDER BY rank) AS sources,
       string_agg(rank || '. ' || regexp_extract(path, '([^/]*)$', 1) || ' (Score: '
                  || {score_text_sql('score', 4)} || ')', chr(10) ORDER BY rank) AS citations
FROM r WHERE rank <= 4 GROUP BY query_id
"""

SIMILARITY_RANGE_JOIN_SQL = _SCORES_SQL + "SELECT query_id, id, score FROM s WHERE score >= 0.8"

FILTERED_SEARCH_SQL = scores_sql("AND starts_with(path, '/mnt/landing/kb/policies/')") + \
    "SELECT query_id, rank, id, path, score FROM r WHERE rank <= 3"

RETRIEVAL_COVERAGE_BY_SESSION_SQL = _SCORES_SQL + """
, a AS (SELECT DISTINCT query_id FROM r WHERE rank <= 3 AND score >= 0.65)
SELECT session_id, count(*) AS n_questions, count(a.query_id) AS n_answered,
       count(a.query_id) / count(*) AS share
FROM questions LEFT JOIN a USING (query_id) GROUP BY session_id
"""

BUILD_PROMPTS_SQL = _SCORES_SQL + f"""
, ctx AS (SELECT query_id,
                 string_agg('Source ' || rank || ' (Score: ' || {score_text_sql('score', 3)} || ')' || chr(10) || chunk,
                            chr(10) || chr(10) ORDER BY rank) AS context
          FROM r WHERE rank <= 4 GROUP BY query_id)
SELECT query_id, question,
       'Answer only from the context below. If it does not hold the answer, reply exactly: "The documents do not contain this answer."'
       || chr(10) || chr(10) || 'Context:' || chr(10) || coalesce(context, '') || chr(10) || chr(10)
       || 'Question:' || chr(10) || question || chr(10) || chr(10) || 'Answer:' AS prompt
FROM questions LEFT JOIN ctx USING (query_id) WHERE question IS NOT NULL
"""

_LABELS_SQL = _SCORES_SQL + """
, d AS (SELECT DISTINCT ON (label_id) * FROM relevance_labels),
held AS (SELECT DISTINCT ON (query_id, chunk_id) query_id, chunk_id AS id, relevant FROM d WHERE relevant IS NOT NULL
         ORDER BY query_id, chunk_id, labeled_at DESC, label_id DESC),
l AS (SELECT * FROM held WHERE query_id IN (SELECT query_id FROM questions))
"""

SCORE_RETRIEVAL_SQL = _LABELS_SQL + """
SELECT l.query_id, count(*) AS n_relevant, count(r.rank) AS n_found, count(r.rank) / count(*) AS recall,
       min(r.rank) AS first_rank, coalesce(1 / min(r.rank), 0.0) AS reciprocal_rank
FROM l LEFT JOIN r ON r.query_id = l.query_id AND r.id = l.id AND r.rank <= 4 WHERE relevant GROUP BY l.query_id
"""

TUNE_THRESHOLD_SQL = _LABELS_SQL + """
, t AS (SELECT i / 20 AS threshold FROM range(21) x(i)),
q2 AS (SELECT query_id, bool_or(relevant) AS answerable FROM l GROUP BY query_id),
h AS (SELECT r.query_id, r.score, coalesce(l.relevant, false) AS ok
      FROM r JOIN q2 USING (query_id) LEFT JOIN l ON l.query_id = r.query_id AND l.id = r.id WHERE r.rank <= 3)
SELECT threshold, n_kept, n_right, n_right / nullif(n_kept, 0) AS precision, n_refused, n_refused_wrongly FROM (
SELECT threshold,
       (SELECT count(*) FROM h WHERE score >= threshold) AS n_kept,
       (SELECT count(*) FROM h WHERE score >= threshold AND ok) AS n_right,
       (SELECT count(*) FROM q2 WHERE NOT EXISTS (FROM h WHERE h.query_id = q2.query_id AND score >= threshold)) AS n_refused,
       (SELECT count(*) FROM q2 WHERE answerable
          AND NOT EXISTS (FROM h WHERE h.query_id = q2.query_id AND score >= threshold)) AS n_refused_wrongly
FROM t)
"""
