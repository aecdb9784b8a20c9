import math
import re

import numpy as np
import pytest
from docweave.plans import index as jobs
from docweave.plans import retrieval as retrieval_jobs
from docweave.sources.tables import read_table
from tests.oracle import duck


def indexable_vectors(data_dir):
    rows = duck(data_dir).sql(
        "SELECT DISTINCT ON (id) id, chunk, embedding FROM chunk_vectors ORDER BY id").fetchall()
    out = {}
    for i, c, e in rows:
        if c is None or not re.search(r"\S", c) or e is None or len(e) != 1024:
            continue
        v = np.array(e, dtype=np.float64)
        if np.isnan(v).any() or not v.any():
            continue
        out[i] = v / math.sqrt(float(np.dot(v, v)))
    return out


def kmeans(vecs, rounds=10):
    ids = np.array(sorted(vecs))
    x = np.stack([vecs[i] for i in ids])
    nlist = min(max(1, len(x) // 10), math.ceil(4 * math.sqrt(len(x))))
    c = x[:nlist].copy()
    for _ in range(rounds):
        best = np.argmax(np.round(x @ c.T, 12), axis=1)
        for j in range(nlist):
            s = x[best == j].sum(axis=0)
            n = np.linalg.norm(s)
            if (best == j).any() and n > 0:
                c[j] = s / n
    best = np.argmax(np.round(x @ c.T, 12), axis=1)
    return ids, x, c, best


@pytest.fixture(scope="module")
def model(sf001):
    return kmeans(indexable_vectors(sf001))


def test_assign_every_vector_once(spark, sf001, model):
    ids, x, c, best = model
    got = {r.id: (r.list_id, np.array(r.embedding)) for r in jobs.assign_ivf(spark, sf001).collect()}
    assert sorted(got) == list(ids)
    for i, lst, v in zip(ids, best, x):
        assert got[i][0] == lst
        assert np.allclose(got[i][1], v, atol=1e-7)


def test_approx_knn_recall(spark, sf001):
    exact = retrieval_jobs.knn_exact(spark, sf001, 10).collect()
    approx = jobs.approx_knn(spark, sf001).collect()
    want, got = {}, {}
    for r in exact:
        want.setdefault(r.query_id, set()).add(r.id)
    for r in approx:
        got.setdefault(r.query_id, set()).add(r.id)
    recall = np.mean([len(want[q] & got.get(q, set())) / len(want[q]) for q in want])
    assert recall >= 0.9
    assert set(got) == set(want)


def test_index_reloads_and_refuses_other_embedder(spark, odd):
    import tempfile
    out = tempfile.mkdtemp(prefix="index-test-", dir=None)
    built = jobs.build_vector_index_at(spark, odd, out + "/ix")
    index = jobs.load_index(spark, out + "/ix")
    assert sorted(map(tuple, built.collect())) == sorted(map(tuple, index["chunks"].select(
        "id", "list_id", "path", "chunk").collect()))
    with pytest.raises(jobs.IndexMismatchError):
        jobs.load_index(spark, out + "/ix", embedder="another-model")
    with pytest.raises(jobs.IndexMismatchError):
        jobs.load_index(spark, out + "/ix", dim=768)
    with pytest.raises(jobs.IndexMismatchError):
        jobs.load_index(spark, out + "/missing")
