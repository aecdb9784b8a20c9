from docweave.functions.sql import register_sql_functions


def test_sql_functions(spark):
    register_sql_functions(spark)
    rows = spark.sql("""
        SELECT c.chunk_index, c.chunk
        FROM VALUES ('aa bb cc dd ee') AS t(text), LATERAL split_document(t.text, 8, 3) c
        ORDER BY c.chunk_index""").collect()
    assert [r.chunk for r in rows] == ["aa bb cc", "cc dd", "dd ee"]
    parsed = spark.sql(
        "SELECT parse_document('/kb/a/x.md', CAST('# T\\n\\nbody' AS BINARY)) AS p").first().p
    assert parsed.error is None
    assert [e.type for e in parsed.document.elements] == ["title", "text"]
    bad = spark.sql("SELECT parse_document('/kb/a/x.pdf', X'25504446') AS p").first().p
    assert bad.document is None and bad.error
    # made-up context and question for the test
    answer = spark.sql(
        "SELECT generate_text('Context:\\nThe pump is checked daily.\\n\\nQuestion:\\nHow often is the pump checked?\\n\\nAnswer:') AS g"
    ).first().g
    assert answer.response == "The pump is checked daily." and answer.error is None
