import tempfile

from docweave.sources.versioned import VersionedTable

SCHEMA = "path string, n int"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_merge_on_read_commits_deletes_replays_and_compaction(spark):
    t = VersionedTable(tempfile.mkdtemp(prefix="versioned-"), ["path"], SCHEMA)
    assert t.read(spark).count() == 0
    t.commit(rows(spark, [("a", 1), ("a", 2), ("b", 1)]), rows(spark, [("a", 0), ("b", 0)]), 0)
    t.commit(rows(spark, [("b", 5)]), rows(spark, [("b", 0), ("c", 0)]), 1)   # c deleted (absent)
    want = [("a", 1), ("a", 2), ("b", 5)]
    assert sorted(map(tuple, t.read(spark).collect())) == want
    t.commit(rows(spark, [("b", 6)]), rows(spark, [("a", 0), ("b", 0)]), 1)   # a replay changes nothing
    assert sorted(map(tuple, t.read(spark).collect())) == want
    assert sorted(map(tuple, t.read(spark, before=1).collect())) == [("a", 1), ("a", 2), ("b", 1)]
    base = t.compact(spark)
    assert base == 2
    assert sorted(map(tuple, t.read(spark).collect())) == want
    t.commit(rows(spark, []), rows(spark, [("a", 0)]), 3)                    # delete a after compaction
    assert sorted(map(tuple, t.read(spark).collect())) == [("b", 5)]
