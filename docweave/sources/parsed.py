"""Parser output: current parse per path, elements, summaries and markdown.

A parse result is ``parsed_content: struct<document: struct<pages:
array<struct<page_num, text>>, elements: array<struct<element_id, page_num,
type, content>>>, error>``. A path can be parsed more than once; the current
parse has the greatest ``modification_time``, then the greater ``length``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.splitter import PAGE_MARKER
from docweave.functions.text import source_name

ELEMENT = T.StructType([
    T.StructField("element_id", T.IntegerType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("content", T.StringType()),
])
PAGE = T.StructType([T.StructField("page_num", T.IntegerType()), T.StructField("text", T.StringType())])
PARSED_CONTENT = T.StructType([
    T.StructField("document", T.StructType([
        T.StructField("pages", T.ArrayType(PAGE)),
        T.StructField("elements", T.ArrayType(ELEMENT)),
    ])),
    T.StructField("error", T.StringType()),
])

# Element types dropped from the markdown text, and heading prefixes.
SKIPPED_TYPES = ["page_header", "page_footer"]
HEADING_PREFIX = {"title": "# ", "section_header": "## "}


def current_parses(parsed: DataFrame) -> DataFrame:
    """One row per path: its parse with the greatest time, then length."""
    return (parsed.groupBy("path")
            .agg(F.max(F.struct("modification_time", "length", "parsed_content")).alias("c"))
            .select("path", "c.modification_time", "c.length", "c.parsed_content"))


def explode_elements(current: DataFrame) -> DataFrame:
    """One row per element; a null type becomes 'unknown'."""
    return (current
            .select("path", F.explode("parsed_content.document.elements").alias("e"))
            .select("path", "e.element_id", "e.page_num",
                    F.coalesce("e.type", F.lit("unknown")).alias("type"), "e.content"))


def document_summary(current: DataFrame) -> DataFrame:
    """File name, page count, element count (0 when missing) and error."""
    doc = F.col("parsed_content.document")
    return current.select(
        "path", source_name("path").alias("file_name"),
        F.coalesce(F.size(doc["pages"]), F.lit(0)).cast("int").alias("pages"),
        F.coalesce(F.size(doc["elements"]), F.lit(0)).cast("int").alias("elements"),
        F.col("parsed_content.error").alias("error"))


def element_type_counts(current: DataFrame) -> DataFrame:
    """Histogram of element types per document."""
    return explode_elements(current).groupBy("path", "type").agg(F.count(F.lit(1)).alias("n"))


def element_markdown(e: Column) -> Column:
    """An element as markdown: titles and section headers become headings."""
    text = e["content"]
    for kind, prefix in HEADING_PREFIX.items():
        text = F.when(e["type"] == kind, F.concat(F.lit(prefix), e["content"])).otherwise(text)
    return text


def ordered_elements(elements: Column) -> Column:
    """Elements with content as markdown, ordered by page, then id."""
    kept = F.filter(elements, lambda e: e["content"].isNotNull()
                    & ~F.coalesce(e["type"].isin(SKIPPED_TYPES), F.lit(False)))
    return F.array_sort(F.transform(kept, lambda e: F.struct(
        e["page_num"].alias("page_num"), e["element_id"].alias("element_id"),
        element_markdown(e).alias("text"))))


def markdown_text(ordered: Column) -> Column:
    """Ordered elements joined with blank lines inside a page and with the page
    marker between pages. ``ordered`` must be a column of its own: as an
    expression it would be sorted again for every element."""
    def piece(e, i):
        prev_page = F.element_at(ordered, i)["page_num"]
        sep = (F.when(i == 0, F.lit(""))
               .when(prev_page.eqNullSafe(e["page_num"]), F.lit("\n\n"))
               .otherwise(F.lit(PAGE_MARKER)))
        return F.concat(sep, e["text"])

    return F.array_join(F.transform(ordered, piece), "")


def clean_markdown(current: DataFrame) -> DataFrame:
    """Markdown text with page markers for every successful parse that has
    elements; ready for the document splitter."""
    elements = F.col("parsed_content.document.elements")
    return (current
            .filter(F.col("parsed_content.error").isNull() & (F.size(elements) > 0))
            .select("path", ordered_elements(elements).alias("ordered"))
            .select("path", markdown_text(F.col("ordered")).alias("clean_markdown_text")))


def markdown_prompt(content: Column, instruction: str) -> Column:
    """``instruction``, then the whole parse as one JSON object with its field
    names; nulls are written out, so that it reads back to the same parse."""
    return F.concat(F.lit(instruction), F.to_json(content, {"ignoreNullFields": "false"}))


def with_text_to_clean(current: DataFrame) -> DataFrame:
    """Successful parses with at least one page or element."""
    document = F.col("parsed_content.document")
    return current.filter(F.col("parsed_content.error").isNull()
                          & ((F.size(document["pages"]) > 0) | (F.size(document["elements"]) > 0)))
