from docweave.functions.splitter import DOCUMENT_SEPARATORS, PAGE_SEPARATORS, split_text
from docweave.plans import chunks as jobs
from docweave.plans import landing as landing_jobs
from docweave.plans import parsed as parsed_jobs
from tests.oracle import duck, spark_rows

TEXT_FILES_SQL = landing_jobs._CHECKS_SQL + """
, cur AS (SELECT DISTINCT ON (path) * FROM k
          ORDER BY path, modification_time DESC, length DESC, content DESC)
SELECT path, replace(decode(content), chr(12), chr(10) || '== page ==' || chr(10)) AS text
FROM cur WHERE reason_rank = 0 AND ext IN ('md', 'markdown', 'txt')
"""


def expected_document_chunks(data_dir):
    rows = []
    for path, text in duck(data_dir).sql(TEXT_FILES_SQL).fetchall():
        for i, c in enumerate(split_text(text, 2000, 200, DOCUMENT_SEPARATORS)):
            rows.append((path, i, c))
    return sorted(rows, key=repr)


def test_chunk_documents_equals_plain_python(spark, sf001, odd):
    for data_dir in (sf001, odd):
        want = expected_document_chunks(data_dir)
        assert want
        assert spark_rows(jobs.chunk_documents(spark, data_dir)) == want
        assert spark_rows(jobs.sql_chunk_function(spark, data_dir)) == want


def test_chunk_pages_equals_plain_python(spark, odd):
    want = []
    for path, page_num, text in duck(odd).sql(landing_jobs.EXTRACT_PAGES_SQL).fetchall():
        for i, c in enumerate(split_text(text, 1500, 300, PAGE_SEPARATORS)):
            want.append((path, page_num, i, f"chunk_id_{page_num}_{i}", c))
    assert spark_rows(jobs.chunk_pages(spark, odd)) == sorted(want, key=repr)


def test_chunk_ids_are_stable_and_unique(spark, sf001, odd):
    a = {(r.path, r.chunk_index): r.id for r in jobs.assign_chunk_ids(spark, sf001).collect()}
    b = {(r.path, r.chunk_index): r.id for r in jobs.assign_chunk_ids(spark, odd).collect()}
    assert len(set(a.values())) == len(a)
    for key in set(a) & set(b):
        assert a[key] == b[key]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        c = {(r.path, r.chunk_index): r.id for r in jobs.assign_chunk_ids(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == c


def test_build_chunk_table(spark, odd):
    con = duck(odd)
    want = []
    for path, text in con.sql(parsed_jobs.CLEAN_MARKDOWN_SQL).fetchall():
        for i, c in enumerate(split_text(text, 2000, 200, DOCUMENT_SEPARATORS)):
            want.append((path, i, c))
    table = jobs.build_chunk_table(spark, odd)
    got = sorted(((r.path, r.chunk_index, r.chunk) for r in table.collect()), key=repr)
    assert got == sorted(want, key=repr)
    assert table.select("id").distinct().count() == table.count()


def test_write_table_merge_schema(spark, odd):
    out = jobs.write_table_merge_schema(spark, odd)
    assert out.columns == ["id", "path", "chunk", "chunk_index"]
    first = duck(odd).sql("SELECT count(*) FROM (SELECT DISTINCT id, path, chunk FROM chunk_vectors)").fetchall()[0][0]
    built = jobs.build_chunk_table(spark, odd).count()
    assert out.filter("chunk_index IS NULL").count() == first
    assert out.filter("chunk_index IS NOT NULL").count() == built
