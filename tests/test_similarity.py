import numpy as np

from docweave.operators import similarity


def frames(spark, n=300, q=7, dim=8, seed=3):
    rng = np.random.default_rng(seed)
    corpus = [(int(i), rng.normal(size=dim).tolist()) for i in range(n)]
    corpus += [(5, corpus[5][1]), (9, corpus[9][1])]          # stored copies of rows
    corpus += [(1000, [0.0] * dim)]                             # a zero vector scores 0
    queries = [(int(100 + j), rng.normal(size=dim).tolist()) for j in range(q)] + [(200, [0.0] * dim)]
    c = spark.createDataFrame(corpus, "id bigint, vec array<double>").repartition(9)
    qd = spark.createDataFrame(queries, "query_id bigint, vec array<double>")
    return corpus, queries, c, qd


def brute(corpus, queries, k):
    ids = np.array(sorted({i for i, _ in corpus}))
    vec = {i: np.array(v) for i, v in corpus}
    x = np.stack([vec[i] for i in ids])
    n = np.linalg.norm(x, axis=1)
    out = {}
    for qid, v in queries:
        v = np.array(v)
        qn = np.linalg.norm(v)
        s = np.where((n > 0) & (qn > 0), (x @ v) / np.where(n > 0, n, 1) / (qn or 1), 0.0)
        order = np.lexsort((ids, -np.round(s, 12)))[:k]
        out[qid] = [int(ids[j]) for j in order]
    return out


def hits_of(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    return found


def test_knn_matches_brute_force_with_one_and_many_bunches_of_queries(spark):
    corpus, queries, c, qd = frames(spark)
    want = brute(corpus, queries, 5)
    assert c.rdd.getNumPartitions() == 9
    assert hits_of(similarity.knn(c, qd, 5, dim=8)) == want
    assert hits_of(similarity.knn(c, qd, 5, dim=8, query_bytes=8 * 8 * 3)) == want


def test_every_query_has_its_own_k(spark):
    corpus, queries, c, qd = frames(spark)
    sizes = {qid: size for (qid, _), size in zip(queries, [1, 5000, 3, 2, 2, 40, 7, 301])}
    table = spark.createDataFrame([(qid, v, sizes[qid]) for qid, v in queries], "query_id bigint, vec array<double>, k int")
    full = brute(corpus, queries, 5000)
    assert hits_of(similarity.knn(c, table, "k", dim=8)) == {qid: full[qid][:size] for qid, size in sizes.items()}


def test_question_vectors_stay_out_of_the_driver(spark):
    _, _, c, qd = frames(spark)
    plan = similarity.knn(c, qd, 3, dim=8)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "WindowGroupLimit" in plan
    assert similarity.knn(c, qd.limit(0), 3, dim=8).count() == 0 == similarity.knn(c.limit(0), qd, 3, dim=8).count()


def test_range_join_has_no_cap(spark):
    corpus, queries, c, qd = frames(spark)
    got = {(r.query_id, r.id) for r in similarity.range_join(c, qd, 0.2, dim=8).collect()}
    ids = sorted({i for i, _ in corpus})
    vec = {i: np.array(v) for i, v in corpus}
    want = set()
    for qid, v in queries:
        v = np.array(v)
        for i in ids:
            n = np.linalg.norm(vec[i]) * np.linalg.norm(v)
            if n > 0 and np.dot(vec[i], v) / n >= 0.2:
                want.add((qid, i))
    assert got == want


def test_a_task_holds_few_doubles_at_once():
    import tracemalloc

    import pyarrow as pa

    dim, n = 512, 10_000
    rng = np.random.default_rng(5)
    asked, held = rng.integers(-3, 4, (20, dim)).astype(float), rng.integers(-3, 4, (n, dim)).astype(np.float32)
    held[5000:] = held[5000]                                    # many ids tie

    def batch(is_vector, ids, vecs, kind):
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * dim), pa.array(vecs.reshape(-1), kind))
        zero, none = pa.array(np.zeros(len(ids), np.int32)), pa.nulls(len(ids), pa.list_(kind))
        return pa.RecordBatch.from_arrays(
            [zero, zero, zero, pa.array([is_vector] * len(ids)), pa.array(ids), pa.array(np.full(len(ids), 3, np.int32)),
             none if is_vector else lists, lists if is_vector else none],
            names=["group", "bunch", "part", "is_vector", "id", "k", "query", "vec"])

    asked[0] = held[5000]
    batches = [batch(False, np.arange(20), asked, pa.float64()), batch(True, np.arange(n), held, pa.float32())]
    for whole in (False, True):
        tracemalloc.start()
        found = pa.Table.from_batches(similarity._score_sorted(iter(batches), dim, None, True, whole)).to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert [r["id"] for r in found if r["query_id"] == 0] == [5000, 5001, 5002]
        assert len(found) == 60
        assert peak < n * dim * 8
