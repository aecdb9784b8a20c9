import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
from docweave.plans import chunks as chunk_jobs
from docweave.plans import incremental
from docweave.sources.tables import read_table
from tests.oracle import assert_same, duck, spark_rows


def split_table(data_dir, name, parts, order_by=None, descending=False, repeat_last=False):
    """Write the table as several files into a fresh folder (arrival order)."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    if order_by:
        idx = np.argsort(table.column(order_by).to_numpy(zero_copy_only=False), kind="stable")
        if descending:
            idx = idx[::-1]
        table = table.take(idx)
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    for i in range(parts):
        piece = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if repeat_last and i == parts - 1:
            import pyarrow as pa
            # a later batch also repeats rows an earlier batch carried
            piece = pa.concat_tables([piece, table.slice(0, max(1, bounds[1] // 2))])
        pq.write_table(piece, os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_upsert_equals_current_chunks(spark, odd):
    got = incremental.upsert_changed_documents(spark, odd)
    want = spark_rows(chunk_jobs.chunk_documents(spark, odd))
    assert sorted(((r.path, r.chunk_index, r.chunk) for r in got.collect()), key=repr) == want


def test_read_landing_folder(spark):
    from docweave.sources.landing import read_landing_folder
    folder = tempfile.mkdtemp(prefix="landing-folder-")
    os.makedirs(os.path.join(folder, "kb", "a"))
    for name, data in [("kb/a/one.md", b"# One"), ("kb/a/two.txt", b"two"), ("kb/a/_skip.md", b"x"),
                       ("kb/a/empty.md", b"")]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    rows = {os.path.basename(r.path): r for r in read_landing_folder(spark, folder, "*.md").collect()}
    # the binary file source skips empty files and names starting with '_' or '.'
    assert set(rows) == {"one.md"}
    assert bytes(rows["one.md"].content) == b"# One" and rows["one.md"].length == 5
