"""Web archives by an exact round trip, nearest neighbours by recall."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from docweave.llm import neighbours, warc
from docweave.session import new_run_dir


def test_archives_round_trip(spark):
    # made-up pages, one URL tries to add a header line
    same = "<p>" + "é" * 80 + "</p>"
    pages = [(1, "http://a.example/x y", same), (2, "http://b.example/\r\nWARC-Type: fake", same), (3, None, None),
             (4, "http://c.example", "tiny"), (5, "http://d.example", "tiny"), (6, "http://e.example", "a\r\n\r\nb\r\n\r\n" * 30)]
    path = new_run_dir(spark, "archive_test")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path, archive_bytes=1500)
    got = {r["page_id"]: r for r in warc.read_records(spark, path, index).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        body = (html or "").encode()
        assert got[page]["payload_digest"] == hashlib.sha256(body).hexdigest() and got[page]["payload_length"] == len(body)
        assert got[page]["payload"] == (None if page == 2 else body)
    assert (got[2]["record_type"], got[2]["refers_to"]) == ("revisit", 1)
    one = warc.read_records(spark, path, index.filter("page_id = 6")).collect()
    assert [r["page_id"] for r in one] == [6]


def test_empty_archive(spark):
    path = new_run_dir(spark, "archive_test")
    index = warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert index.count() == 0 == warc.read_records(spark, path, index).count()


def test_neighbours_find_nine_in_ten_and_break_ties(spark):
    x = np.random.default_rng(1).normal(size=(400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + k, x[0].tolist()) for k in range(30)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbours.search(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    ids, values = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    recall = []
    for query in ids[ids % 20 == 0]:
        scores = values @ values[ids == query][0]
        scores[ids == query] = -np.inf
        true = ids[np.lexsort((ids, -scores.round(9)))[:20]]
        recall.append(len({i for i, _ in found[query]} & set(true.tolist())) / 20)
    assert np.mean(recall) >= 0.9
    copies = [i for i, _ in found[0] if i >= 1000]
    assert copies and copies == list(range(1000, 1000 + len(copies)))
    assert not {i for i in found if i >= 2000}
