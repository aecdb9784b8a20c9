"""Retrieval against labels, page citations, and markdown written by a model."""

import json

import numpy as np
import pytest
from docweave.functions.splitter import PAGE_SEPARATORS, split_text
from docweave.operators import page_search, relevance
from docweave.plans import parsed as parsed_jobs
from docweave.plans import retrieval as jobs
from docweave.sources.parsed import PARSED_CONTENT
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", [("score_retrieval", jobs.SCORE_RETRIEVAL_SQL), ("tune_threshold", jobs.TUNE_THRESHOLD_SQL)])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_thresholds_without_labels_or_hits(spark):
    hits = spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    labels = spark.createDataFrame([(1, 5, True), (2, 5, False)], "query_id bigint, id bigint, relevant boolean")
    questions = spark.createDataFrame([(1,), (2,)], "query_id bigint")
    rows = relevance.sweep_thresholds(hits, labels, questions).orderBy("threshold").collect()
    assert [tuple(r) for r in rows] == [(i / 20, 0, 0, None, 2, 1) for i in range(21)]
    assert relevance.sweep_thresholds(hits, labels.limit(0), questions).count() == 21


def parse(pages):
    return {"document": {"pages": pages, "elements": []}, "error": None}


def test_pages_with_repeated_numbers_and_odd_entries(spark):
    long = " ".join(f"word{i}" for i in range(400))
    # made-up parses
    rows = [("/a.pdf", parse([(1, long), (2, None), (1, "again"), (None, "lost"), (3, " \n")])), ("/b.pdf", parse(None)),
            ("/c.pdf", {"document": None, "error": "broken"})]
    table = spark.createDataFrame(rows, f"path string, parsed_content {PARSED_CONTENT.simpleString()}")
    got = [tuple(r) for r in page_search.chunk_parsed_pages(table).orderBy("path", "page_num", "chunk_index").collect()]
    texts = split_text(long, 1500, 300, PAGE_SEPARATORS) + ["again"]
    assert got == [("/a.pdf", 1, i, f"chunk_id_1_{i}", t) for i, t in enumerate(texts)]


class Echo:
    def generate(self, prompt, max_tokens=None, temperature=0.0):
        if "handbook" in prompt:
            raise TimeoutError("no reply")
        return prompt


def test_the_model_sees_the_whole_parse(spark, odd):
    current = {r.path: r.parsed_content for r in parsed_jobs.current_parses(spark, odd).collect()}
    wanted = {p for p, c in current.items() if c.error is None and c.document and (c.document.pages or c.document.elements)}
    rows = parsed_jobs.clean_markdown_with_model(spark, odd, Echo(), retries=2, backoff=0.0).collect()
    assert {r.path for r in rows} == wanted and len(rows) == len(wanted)
    for r in rows:
        if r.error is None:
            text = r.clean_markdown_text[len(parsed_jobs.MARKDOWN_INSTRUCTION):]
            assert json.loads(text) == current[r.path].asDict(recursive=True)
        else:
            assert r.clean_markdown_text is None and "no reply" in r.error
    offline = parsed_jobs.clean_markdown_with_model(spark, odd).collect()
    assert len(offline) == len(wanted) and not any(r.error for r in offline)
