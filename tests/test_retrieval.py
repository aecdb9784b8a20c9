import pytest

from docweave.plans import retrieval as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("knn_exact", jobs.KNN_EXACT_SQL),
    ("retrieve", jobs.RETRIEVE_SQL),
    ("filter_by_score", jobs.FILTER_BY_SCORE_SQL),
    ("unanswered_queries", jobs.UNANSWERED_QUERIES_SQL),
    ("format_score", jobs.FORMAT_SCORE_SQL),
    ("format_search_results", jobs.FORMAT_SEARCH_RESULTS_SQL),
    ("assemble_context", jobs.ASSEMBLE_CONTEXT_SQL),
    ("collect_sources", jobs.COLLECT_SOURCES_SQL),
    ("similarity_range_join", jobs.SIMILARITY_RANGE_JOIN_SQL),
    ("filtered_search", jobs.FILTERED_SEARCH_SQL),
    ("retrieval_coverage_by_session", jobs.RETRIEVAL_COVERAGE_BY_SESSION_SQL),
    ("build_prompts", jobs.BUILD_PROMPTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)
