import pytest

from docweave.plans import landing as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("list_files", jobs.LIST_FILES_SQL),
    ("read_files_glob", jobs.READ_FILES_GLOB_SQL),
    ("file_version_history", jobs.FILE_VERSION_HISTORY_SQL),
    ("ingest_landing_files", jobs.INGEST_LANDING_FILES_SQL),
    ("quarantine_bad_files", jobs.QUARANTINE_BAD_FILES_SQL),
    ("extract_pages", jobs.EXTRACT_PAGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_glob_is_case_sensitive(spark):
    from pyspark.sql import functions as F

    from docweave.sources.landing import LANDING_SCHEMA, read_files_glob
    import datetime as dt
    t = dt.datetime(2026, 1, 5)
    # made-up landing rows for the test
    rows = [("/kb/a/X.MD", t, 2, b"hi"), ("/kb/a/y.md", t, 2, b"hi"), ("/kb/_s/z.md", t, 2, b"hi"),
            ("/kb/a/e.md", t, 0, b""), ("/kb/a/q.mdx", t, 2, b"hi")]
    df = spark.createDataFrame(rows, LANDING_SCHEMA)
    got = [r.path for r in read_files_glob(df, "*.md").orderBy("path").collect()]
    assert got == ["/kb/a/y.md"]
    got = [r.path for r in read_files_glob(df, "?.md").select("path").orderBy(F.col("path")).collect()]
    assert got == ["/kb/a/y.md"]
