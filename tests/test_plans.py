import datetime as dt
from docweave.plans import retrieval as retrieval_jobs
from docweave.sources import landing


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plan_scores_in_arrow_and_limits_per_query(spark, sf001):
    plan = plan_of(retrieval_jobs.knn_exact(spark, sf001))
    assert "MapInArrow" in plan and "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_folder_filter_reaches_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    from docweave.operators import retrieval
    from docweave.sources.tables import read_table
    chunks = read_table(spark, sf001, "chunk_vectors")
    folder = chunks.filter(F.col("path").startswith(retrieval_jobs.FOLDER_PREFIX))
    plan = plan_of(retrieval.stored_corpus(folder))
    assert "StringStartsWith(path,/mnt/landing/kb/policies/)" in plan
    assert "ReadSchema: struct<id:bigint,path:string,chunk:string,embedding:array<double>>" in plan


def test_hot_path_is_aggregated_partially(spark):
    # made-up landing rows: one path holds a third of all versions
    t0 = dt.datetime(2026, 1, 5)
    rows = [("/kb/hot/big.md", t0 + dt.timedelta(seconds=i), i + 1, b"x" * (i + 1)) for i in range(300)]
    rows += [(f"/kb/a/f{i}.md", t0, 3, b"abc") for i in range(600)]
    df = spark.createDataFrame(rows, landing.LANDING_SCHEMA).repartition(8)
    listed = {r.path: r for r in landing.list_files(df).collect()}
    assert listed["/kb/hot/big.md"].length == 300
    assert listed["/kb/hot/big.md"].modification_time == t0 + dt.timedelta(seconds=299)
    assert len(listed) == 601
    assert "partial_max" in plan_of(landing.list_files(df))
