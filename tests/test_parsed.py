import pytest

from docweave.plans import parsed as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("explode_elements", jobs.EXPLODE_ELEMENTS_SQL),
    ("document_summary", jobs.DOCUMENT_SUMMARY_SQL),
    ("element_type_counts", jobs.ELEMENT_TYPE_COUNTS_SQL),
    ("clean_markdown", jobs.CLEAN_MARKDOWN_SQL),
    ("reparse_backlog", jobs.REPARSE_BACKLOG_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_markdown_layout(spark):
    from pyspark.sql import functions as F

    from docweave.sources.parsed import ELEMENT, markdown_text, ordered_elements
    els = [(1, 1, "title", "T"), (0, 1, "page_header", "H"), (2, 1, "text", "a"),
           (3, 2, "section_header", "S"), (4, 2, None, "b"), (5, 3, "figure", None),
           (6, 3, "page_footer", "F")]
    df = spark.createDataFrame([(els,)], f"e array<{ELEMENT.simpleString()}>")
    got = df.select(ordered_elements(F.col("e")).alias("o")).select(markdown_text(F.col("o")).alias("t")).first().t
    assert got == "# T\n\na\n== page ==\n## S\n\nb"
