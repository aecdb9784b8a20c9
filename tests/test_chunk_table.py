import pytest

from docweave.plans import chunks as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("source_name_of_paths", jobs.SOURCE_NAME_SQL),
    ("text_previews", jobs.TEXT_PREVIEW_SQL),
    ("preview_rows", jobs.PREVIEW_ROWS_SQL),
    ("drop_blank_chunks", jobs.DROP_BLANK_CHUNKS_SQL),
    ("exact_duplicate_chunks", jobs.EXACT_DUPLICATE_CHUNKS_SQL),
    ("chunk_length_stats", jobs.CHUNK_LENGTH_STATS_SQL),
    ("hot_documents", jobs.HOT_DOCUMENTS_SQL),
    ("question_duplicates", jobs.QUESTION_DUPLICATES_SQL),
    ("orphaned_chunks", jobs.ORPHANED_CHUNKS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_orphaned_chunks_on_made_up_tables(spark, tmp_path):
    import datetime as dt

    from docweave.sources.landing import LANDING_SCHEMA
    t = dt.datetime(2026, 2, 1)
    # made-up landing files and chunks for the test
    files = spark.createDataFrame([
        ("/kb/a/ok.pdf", t, 3, b"%PD"),
        ("/kb/a/gone_now.md", t, 2, b"hi"), ("/kb/a/gone_now.md", t + dt.timedelta(days=1), 0, b""),
    ], LANDING_SCHEMA)
    chunks = spark.createDataFrame([
        (1, "/kb/a/ok.pdf", "a", None), (2, "/kb/a/gone_now.md", "b", None), (2, "/kb/a/gone_now.md", "b", None),
        (3, "/kb/a/deleted.pdf", "c", None), (4, "/kb/a/deleted.pdf", "d", None),
    ], "id bigint, path string, chunk string, embedding array<double>")
    files.write.parquet(str(tmp_path / "doc_files.parquet"))
    chunks.write.parquet(str(tmp_path / "chunk_vectors.parquet"))
    got = sorted(map(tuple, jobs.orphaned_chunks(spark, str(tmp_path)).collect()))
    assert got == [("/kb/a/deleted.pdf", 2, "missing_file"), ("/kb/a/gone_now.md", 1, "unusable_file")]
