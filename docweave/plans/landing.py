"""Jobs over the landing-file table ``doc_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.session import new_run_dir
from docweave.sources import landing
from docweave.sources.tables import write_table


def files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table read with its declared schema."""
    return landing.read_landing_table(spark, f"{data_dir.rstrip('/')}/doc_files.parquet")


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing folder as it stands: visible files, latest time and size."""
    return landing.list_files(files_table(spark, data_dir))


def read_files_glob(spark: SparkSession, data_dir: str, glob: str = "*.md") -> DataFrame:
    """Current content of the visible, non-empty files matching ``glob``."""
    return landing.read_files_glob(files_table(spark, data_dir), glob)


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every landing file, numbered, with change flags."""
    return landing.file_version_history(files_table(spark, data_dir))


def write_ingest(files: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the usable current files and the quarantine as two tables under
    ``out_dir`` (replacing what is there) and return their paths."""
    files_path, quarantine_path = f"{out_dir}/files", f"{out_dir}/quarantine"
    write_table(landing.usable_current_files(files), files_path)
    write_table(landing.quarantine(files), quarantine_path)
    return files_path, quarantine_path


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landing files, quarantine bad versions and keep the
    current usable version of every path; returns the written files table."""
    files_path, _ = write_ingest(files_table(spark, data_dir), new_run_dir(spark, "ingest"))
    return spark.read.parquet(files_path)


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing file version that cannot be ingested, with its reason;
    returns the written quarantine table."""
    path = new_run_dir(spark, "quarantine")
    write_table(landing.quarantine(files_table(spark, data_dir)), path)
    return spark.read.parquet(path)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of the current text files, numbered from 1."""
    return landing.extract_pages(landing.current_text_files(files_table(spark, data_dir)))


# Reference SQL (DuckDB dialect).

_CHECKS_SQL = """
WITH raw AS (SELECT DISTINCT * FROM doc_files),
n AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM raw),
c AS (SELECT *,
        CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '([^.]*)$', 1)) ELSE '' END AS ext,
        regexp_matches(path, '(^|/)[_.]') AS hidden
      FROM n),
k AS (SELECT *, CASE WHEN hidden THEN 1
                     WHEN ext NOT IN ('md', 'markdown', 'txt', 'html', 'pdf') THEN 2
                     WHEN length = 0 THEN 3
                     WHEN ext <> 'pdf' AND try(decode(content)) IS NULL THEN 4
                     ELSE 0 END AS reason_rank
      FROM c)
"""

LIST_FILES_SQL = """
SELECT DISTINCT ON (path) path, regexp_extract(path, '([^/]*)$', 1) AS file_name, modification_time, length
FROM doc_files WHERE NOT regexp_matches(path, '(^|/)[_.]')
ORDER BY path, modification_time DESC, length DESC
"""

READ_FILES_GLOB_SQL = """
WITH cur AS (SELECT DISTINCT ON (path) * FROM doc_files
             ORDER BY path, modification_time DESC, length DESC, content DESC)
SELECT path, modification_time, length, content FROM cur
WHERE regexp_extract(path, '([^/]*)$', 1) GLOB '*.md' AND length > 0
  AND NOT regexp_matches(path, '(^|/)[_.]')
"""

FILE_VERSION_HISTORY_SQL = """
WITH v AS (SELECT path, modification_time, max(length) AS length, count(*) AS copies,
                  list(DISTINCT md5(content)) AS digests
           FROM doc_files GROUP BY path, modification_time),
w AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time) AS version,
             modification_time = max(modification_time) OVER (PARTITION BY path) AS is_current,
             lag(digests) OVER (PARTITION BY path ORDER BY modification_time) AS prev
      FROM v)
SELECT path, modification_time, CAST(version AS INTEGER) AS version, is_current, length,
       CASE WHEN prev IS NULL THEN true
            ELSE len(list_filter(digests, lambda d: NOT list_contains(prev, d))) > 0 END AS changed,
       copies
FROM w
"""

INGEST_LANDING_FILES_SQL = _CHECKS_SQL + """
, cur AS (SELECT DISTINCT ON (path) * FROM k
          ORDER BY path, modification_time DESC, length DESC, content DESC),
vers AS (SELECT path, count(DISTINCT modification_time) AS versions FROM k GROUP BY path)
SELECT path, modification_time, length, ext, CAST(versions AS INTEGER) AS versions
FROM cur JOIN vers USING (path) WHERE reason_rank = 0
"""

QUARANTINE_BAD_FILES_SQL = _CHECKS_SQL + """
SELECT path, modification_time, max(length) FILTER (WHERE reason_rank > 0) AS length,
       ['hidden', 'unsupported_type', 'empty', 'undecodable'][min(reason_rank) FILTER (WHERE reason_rank > 0)] AS reason
FROM k GROUP BY path, modification_time
HAVING count(*) FILTER (WHERE reason_rank > 0) > 0
"""

EXTRACT_PAGES_SQL = _CHECKS_SQL + """
, cur AS (SELECT DISTINCT ON (path) * FROM k
          ORDER BY path, modification_time DESC, length DESC, content DESC),
t AS (SELECT path, string_split(decode(content), chr(12)) AS pages FROM cur
      WHERE reason_rank = 0 AND ext IN ('md', 'markdown', 'txt'))
SELECT path, CAST(i AS INTEGER) AS page_num, pages[i] AS text
FROM t, range(1, len(pages) + 1) r(i)
"""
