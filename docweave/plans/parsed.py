"""Jobs over the parser output table ``parsed_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import generation, page_search
from docweave.session import new_run_dir
from docweave.sources import parsed
from docweave.sources.tables import read_table, write_table


def current_parses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed.current_parses(read_table(spark, data_dir, "parsed_docs"))


def explode_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each current parse."""
    return parsed.explode_elements(current_parses(spark, data_dir))


def document_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: file name, page and element counts, parse error."""
    return parsed.document_summary(current_parses(spark, data_dir))


def element_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of element types per document."""
    return parsed.element_type_counts(current_parses(spark, data_dir))


def clean_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markdown text of each parsed document, written once as a table."""
    path = new_run_dir(spark, "clean_markdown")
    write_table(parsed.clean_markdown(current_parses(spark, data_dir)), path)
    return spark.read.parquet(path)


MARKDOWN_INSTRUCTION = """Write the parsed document below as readable markdown. Keep all headers, tables and captions.
Separate pages by a line with '== page =='. Reply with the markdown alone, without JSON or code blocks.

"""


def clean_markdown_with_model(spark: SparkSession, data_dir: str, model=None, retries: int = generation.RETRIES,
                              backoff: float = 0.5) -> DataFrame:
    """Markdown of each parsed document as a model writes it, or the error of its call.

    The model sees each whole parse once; its replies are written once as a table."""
    docs = parsed.with_text_to_clean(current_parses(spark, data_dir)).select(
        "path", parsed.markdown_prompt(F.col("parsed_content"), MARKDOWN_INSTRUCTION).alias("prompt"))
    path = new_run_dir(spark, "clean_markdown_with_model")
    replies = generation.llm_query(docs, "prompt", model or generation.MarkdownModel(), max_tokens=None, retries=retries,
                                   backoff=backoff, out="clean_markdown_text")
    write_table(replies.select("path", "clean_markdown_text", "error"), path)
    return spark.read.parquet(path)


def chunk_pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks of every page of the parsed PDFs, so that answers can cite file and page."""
    return page_search.chunk_parsed_pages(current_parses(spark, data_dir))


# Reference SQL (DuckDB dialect).

_CURRENT_SQL = """
WITH cur AS (SELECT DISTINCT ON (path) * FROM parsed_docs
             ORDER BY path, modification_time DESC, length DESC)
"""

EXPLODE_ELEMENTS_SQL = _CURRENT_SQL + """
, e AS (SELECT path, unnest(parsed_content.document.elements) AS e FROM cur)
SELECT path, e.element_id, e.page_num, coalesce(e.type, 'unknown') AS type, e.content FROM e
"""

DOCUMENT_SUMMARY_SQL = _CURRENT_SQL + """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name,
       CAST(coalesce(len(parsed_content.document.pages), 0) AS INTEGER) AS pages,
       CAST(coalesce(len(parsed_content.document.elements), 0) AS INTEGER) AS elements,
       parsed_content.error AS error
FROM cur
"""

ELEMENT_TYPE_COUNTS_SQL = _CURRENT_SQL + """
, e AS (SELECT path, unnest(parsed_content.document.elements) AS e FROM cur)
SELECT path, coalesce(e.type, 'unknown') AS type, count(*) AS n FROM e GROUP BY ALL
"""

CLEAN_MARKDOWN_SQL = _CURRENT_SQL + """
, ok AS (SELECT * FROM cur WHERE parsed_content.error IS NULL
                             AND len(parsed_content.document.elements) > 0),
e AS (SELECT path, unnest(parsed_content.document.elements) AS e FROM ok),
k AS (SELECT path, e.page_num AS page_num, e.element_id AS element_id,
             CASE e.type WHEN 'title' THEN '# ' || e.content
                         WHEN 'section_header' THEN '## ' || e.content
                         ELSE e.content END AS text
      FROM e WHERE e.content IS NOT NULL
               AND coalesce(e.type NOT IN ('page_header', 'page_footer'), true)),
p AS (SELECT path, page_num, string_agg(text, chr(10) || chr(10) ORDER BY element_id) AS t
      FROM k GROUP BY path, page_num),
d AS (SELECT path, string_agg(t, chr(10) || '== page ==' || chr(10) ORDER BY page_num) AS clean_markdown_text
      FROM p GROUP BY path)
SELECT ok.path, coalesce(d.clean_markdown_text, '') AS clean_markdown_text
FROM ok LEFT JOIN d USING (path)
"""


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current version of every visible landing file of a
    supported type into pages and elements; failures keep an error. The
    parse is written once as a table."""

    from docweave.operators.parsing import parse_documents as parse
    from docweave.plans.landing import files_table
    from docweave.sources import landing

    checked = landing.with_checks(files_table(spark, data_dir))
    current = landing.current_versions(checked, extra=["reason_rank"])
    candidates = current.filter(F.col("reason_rank").isin(0, 3, 4))
    path = new_run_dir(spark, "parse_documents")
    write_table(parse(candidates), path)
    return spark.read.parquet(path)


def reparse_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """PDF files the hosted parser has to (re)parse: usable current PDF
    versions without a good parse, with their latest parse and a status:
    'not_parsed' (no parse), 'stale' (parsed version older than the file's) or
    'failed' (the current version's parse has an error)."""

    from docweave.plans.landing import files_table
    from docweave.sources import landing

    current = landing.usable_current_files(files_table(spark, data_dir)).filter(F.col("ext") == "pdf")
    parses = parsed.current_parses(read_table(spark, data_dir, "parsed_docs")).select(
        "path", F.col("modification_time").alias("parsed_time"),
        F.col("parsed_content.error").alias("error"))
    status = (F.when(F.col("parsed_time").isNull(), F.lit("not_parsed"))
              .when(F.col("parsed_time") < F.col("modification_time"), F.lit("stale"))
              .when(F.col("error").isNotNull(), F.lit("failed")))
    return current.join(parses, "path", "left").select(
        "path", "modification_time", "parsed_time", status.alias("status")).filter("status is not null")


REPARSE_BACKLOG_SQL = """
WITH raw AS (SELECT DISTINCT * FROM doc_files),
f AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM raw),
cur AS (SELECT DISTINCT ON (path) * FROM f ORDER BY path, modification_time DESC, length DESC, content DESC),
pdf AS (SELECT path, modification_time FROM cur
        WHERE contains(file_name, '.') AND lower(regexp_extract(file_name, '([^.]*)$', 1)) = 'pdf'
          AND NOT regexp_matches(path, '(^|/)[_.]') AND length > 0),
p AS (SELECT DISTINCT ON (path) path, modification_time AS parsed_time, parsed_content.error AS error
      FROM parsed_docs ORDER BY path, modification_time DESC, length DESC)
SELECT pdf.path, pdf.modification_time, p.parsed_time,
       CASE WHEN p.parsed_time IS NULL THEN 'not_parsed'
            WHEN p.parsed_time < pdf.modification_time THEN 'stale'
            WHEN p.error IS NOT NULL THEN 'failed' END AS status
FROM pdf LEFT JOIN p USING (path)
WHERE p.parsed_time IS NULL OR p.parsed_time < pdf.modification_time OR p.error IS NOT NULL
"""
