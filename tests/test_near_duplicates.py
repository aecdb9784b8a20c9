import re

import numpy as np

from docweave.plans import chunks as jobs
from tests.oracle import duck


def brute_force(data_dir, t=0.95):
    rows = duck(data_dir).sql("SELECT DISTINCT ON (id) id, chunk, embedding FROM chunk_vectors").fetchall()
    ids, vecs = [], []
    for i, c, e in rows:
        if c is None or not re.search(r"\S", c) or e is None or len(e) != 1024:
            continue
        v = np.array(e, dtype=np.float64)
        if np.isnan(v).any() or not v.any():
            continue
        ids.append(i)
        vecs.append(v)
    ids = np.array(ids)
    x = np.stack(vecs)
    n = np.linalg.norm(x, axis=1)
    s = (x @ x.T) / np.outer(n, n)
    dups = {}
    for a in range(len(ids)):
        older = [(ids[b], s[a, b]) for b in range(len(ids)) if ids[b] < ids[a] and s[a, b] >= t]
        if older:
            dups[int(ids[a])] = older
    return dups, dict(zip(ids.tolist(), x))


def test_near_duplicates_are_true_and_found(spark, sf01, odd):
    for data_dir in (sf01, odd):
        want, vecs = brute_force(data_dir)
        got = jobs.near_duplicate_chunks(spark, data_dir).collect()
        ids = [r.id for r in got]
        assert len(ids) == len(set(ids))
        for r in got:
            a, b = vecs[r.id], vecs[r.dup_of]
            exact = float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))
            assert r.dup_of < r.id and r.score >= 0.95 and abs(r.score - exact) < 1e-9
        assert want or data_dir == odd
        if want:
            assert len(set(ids) & set(want)) / len(want) >= 0.95
        assert set(ids) <= set(want)
