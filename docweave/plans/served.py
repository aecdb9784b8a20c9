"""Jobs over the log of served answers and the index log: what has gone stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.text import normalize_spacing
from docweave.plans.landing import files_table
from docweave.sources.tables import once_per_key, read_table


def stale_index_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing paths whose current version is newer than the one the index
    last chunked; paths never chunked are left out."""
    current = files_table(spark, data_dir).groupBy("path").agg(F.max("modification_time").alias("current_time"))
    chunked = (read_table(spark, data_dir, "index_log").filter(F.col("status") == "ok")
               .groupBy("path").agg(F.max(F.struct("indexed_at", "modification_time")).alias("last")))
    return (current.join(chunked, "path").filter(F.col("current_time") > F.col("last.modification_time"))
            .select("path", "current_time", F.col("last.modification_time").alias("chunked_time"), "last.indexed_at"))


def outdated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that rest on a file which changed after they were served, or
    which has left the landing folder: one row per answer and such file.

    Versions are first put in one sorted list per path, so that a file that
    changes often does not multiply the answers that cite it.
    """
    answers = (once_per_key(read_table(spark, data_dir, "answer_log"), "answer_id").filter(F.col("answer").isNotNull())
               .select("answer_id", "question", "answered_at", F.explode(F.array_distinct("sources")).alias("path"))
               .filter(F.col("path").isNotNull()))
    versions = files_table(spark, data_dir).groupBy("path").agg(
        F.array_sort(F.collect_set("modification_time")).alias("times"))
    later = F.filter("times", lambda t: t > F.col("answered_at"))
    return (answers.join(versions, "path", "left").withColumn("changed_at", F.get(later, F.lit(0)))
            .filter(F.col("times").isNull() | F.col("changed_at").isNotNull())
            .select("answer_id", "path", "question",
                    F.when(F.col("times").isNull(), "missing").otherwise("changed").alias("reason"), "changed_at"))


def duplicate_answer_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """For questions asked more than once (up to case and spacing), whether
    all their answers and all their sets of sources agree."""
    no_sources = F.array().cast("array<string>")
    answers = (once_per_key(read_table(spark, data_dir, "answer_log"), "answer_id")
               .select(normalize_spacing("question").alias("normalized"), "answer",
                       F.array_sort(F.array_distinct(F.array_compact(F.coalesce("sources", no_sources)))).alias("paths"))
               .filter(F.col("answer").isNotNull() & (F.col("normalized") != "")))
    return (answers.groupBy("normalized")
            .agg(F.count(F.lit(1)).alias("n_answers"),
                 (F.min("answer") == F.max("answer")).alias("same_answer"),
                 (F.min("paths") == F.max("paths")).alias("same_sources"))
            .filter(F.col("n_answers") >= 2)
            .withColumn("reusable", F.col("same_answer") & F.col("same_sources")))


# Reference SQL (DuckDB dialect). WS is the whitespace class of the jobs.
_WS = "\\s\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"

STALE_INDEX_PATHS_SQL = """
WITH f AS (SELECT path, max(modification_time) AS current_time_ FROM doc_files GROUP BY path),
l AS (SELECT DISTINCT ON (path) path, modification_time AS chunked_time, indexed_at FROM index_log
      WHERE status = 'ok' ORDER BY path, indexed_at DESC, modification_time DESC)
SELECT path, current_time_ AS "current_time", chunked_time, indexed_at
FROM f JOIN l USING (path) WHERE current_time_ > chunked_time
"""

OUTDATED_ANSWERS_SQL = """
WITH a AS (SELECT DISTINCT ON (answer_id) * FROM answer_log),
s AS (SELECT DISTINCT answer_id, question, answered_at, unnest(sources) AS path FROM a WHERE answer IS NOT NULL)
SELECT answer_id, s.path, question, CASE WHEN count(f.path) = 0 THEN 'missing' ELSE 'changed' END AS reason,
       min(f.modification_time) FILTER (f.modification_time > answered_at) AS changed_at
FROM s LEFT JOIN doc_files f ON f.path = s.path WHERE s.path IS NOT NULL
GROUP BY answer_id, s.path, question
HAVING count(f.path) = 0 OR count(*) FILTER (f.modification_time > answered_at) > 0
"""

DUPLICATE_ANSWER_REUSE_SQL = f"""
WITH a AS (SELECT DISTINCT ON (answer_id) * FROM answer_log),
n AS (SELECT regexp_replace(regexp_replace(lower(question), '^[{_WS}]+|[{_WS}]+$', '', 'g'),
                            '[{_WS}]+', ' ', 'g') AS normalized, answer,
             list_sort(list_distinct(coalesce(sources, []))) AS paths
      FROM a WHERE answer IS NOT NULL AND question IS NOT NULL)
SELECT normalized, count(*) AS n_answers, count(DISTINCT answer) = 1 AS same_answer,
       count(DISTINCT paths) = 1 AS same_sources, count(DISTINCT answer) = 1 AND count(DISTINCT paths) = 1 AS reusable
FROM n WHERE normalized <> '' GROUP BY normalized HAVING count(*) >= 2
"""
