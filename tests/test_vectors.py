import math

import numpy as np
import pytest
from docweave.plans import vectors as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("validate_embeddings", jobs.VALIDATE_EMBEDDINGS_SQL),
    ("index_stats", jobs.INDEX_STATS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_l2_normalize(spark, odd):
    rows = duck(odd).sql("SELECT DISTINCT ON (id) id, embedding FROM chunk_vectors").fetchall()
    want = {}
    for i, e in rows:
        if e is None or any(x is None or math.isnan(x) for x in e):
            continue
        v = np.array(e, dtype=np.float64)
        n = math.sqrt(sum(x * x for x in e))
        want[i] = (v / n if n > 0 else v).astype(np.float32)
    got = {r.id: np.array(r.embedding, dtype=np.float32) for r in jobs.l2_normalize(spark, odd).collect()}
    assert set(got) == set(want)
    for i in want:
        assert len(got[i]) == len(want[i])
        assert np.allclose(got[i], want[i], atol=1e-7)
