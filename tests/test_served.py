import numpy as np
import pytest
from docweave.plans import index, retrieval, served
from docweave.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (served.stale_index_paths, served.STALE_INDEX_PATHS_SQL),
    (served.outdated_answers, served.OUTDATED_ANSWERS_SQL),
    (served.duplicate_answer_reuse, served.DUPLICATE_ANSWER_REUSE_SQL),
])
def test_equals_reference_sql(spark, sf001, odd, job, sql):
    for data_dir in (sf001, odd):
        assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_saved_index_finds_what_exact_search_finds(spark, sf001):
    exact, lowest = retrieval.retrieve_offline(spark, sf001).collect(), {}
    for r in exact:
        lowest[r.query_id] = min(r.score, lowest.get(r.query_id, 1.0))
    got = index.search_saved_index(spark, sf001).collect()
    assert {r.query_id for r in got} == set(lowest)
    assert np.sum([r.score >= lowest[r.query_id] - 1e-6 for r in got]) >= 0.9 * len(exact)
