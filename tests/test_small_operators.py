import numpy as np
from docweave.functions.vectors import cosine_score
from docweave.operators import chunking, similarity


def test_cosine_score_expression(spark):
    df = spark.createDataFrame([([3.0, 4.0], [3.0, 4.0]), ([1.0, 0.0], [0.0, 1.0]), ([0.0, 0.0], [1.0, 1.0]),
                                ([1.0, 2.0], [1.0])], "a array<double>, b array<double>")
    got = [r.s for r in df.select(cosine_score("a", "b").alias("s")).collect()]
    assert abs(got[0] - 1.0) < 1e-12 and got[1] == 0.0 and got[2] == 0.0 and got[3] is None


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(1, 5, 0.9), (1, 3, 0.9), (1, 4, 0.1), (2, 7, 0.5)],
                               "query_id bigint, id bigint, score double")
    got = [(r.query_id, r.rank, r.id) for r in similarity.top_k(df, 2).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 3), (1, 2, 5), (2, 1, 7)]


def test_project_chunks(spark):
    df = spark.createDataFrame([(1, "t", "p")], "doc_id bigint, text string, source string")
    assert chunking.project_chunks(df, "doc_id", "text", "source").columns == ["id", "path", "chunk"]
