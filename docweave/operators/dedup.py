"""Near-duplicate chunks: vectors almost in the same direction as an older
(smaller-id) chunk's.

1. Exact copies of a vector are grouped by a fingerprint of its values; every
   copy but the smallest id is a duplicate of that id. A boilerplate vector
   held by a third of the corpus is one grouped aggregate, not a pair search.
2. The distinct vectors are blocked by their two nearest coarse centroids
   (a few spherical k-means rounds). Two vectors with a cosine of 0.95 or
   more almost always share one of their two nearest lists.
3. Each list is cut into hash blocks of bounded size, and every pair of
   blocks of a list is one group, so no group exceeds two blocks however hot
   the list is; inside a group one matrix product finds, for each vector, a
   smaller id at or above the threshold. Only matches leave the task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions.vectors import EMBEDDING_DIM, list_matrix, squared_norm, unit_rows
from docweave.operators import ivf

BLOCK = 2048
LISTS_PER_VECTOR = 2
COARSE_ROUNDS = 3
MATCH_SCHEMA = "id bigint, dup_of bigint, score double"


def fingerprint(vec: str = "vec"):
    """SHA-256 of the vector's exact decimal values."""
    return F.sha2(F.concat_ws(",", F.transform(F.col(vec), lambda x: x.cast("string"))), 256)


def _top_lists(x: np.ndarray, centroids: np.ndarray, m: int) -> np.ndarray:
    m = min(m, len(centroids))
    s = x @ centroids.T
    if m == len(centroids):
        return np.argsort(-s, axis=1)[:, :m]
    return np.argpartition(-s, m - 1, axis=1)[:, :m]


def _assign_top(vectors: DataFrame, centroids: np.ndarray, m: int, dim: int) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def run(batches, _shared=shared):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            raw = list_matrix(batch.column("vec"), dim)
            lists = _top_lists(unit_rows(raw), _shared.value, m)
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(len(ids)), lists.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array(lists.reshape(-1).astype(np.int32)),
                 batch.column("vec").take(pa.array(rows))],
                names=["id", "list_id", "vec"])

    return vectors.select("id", "vec").mapInArrow(run, "id bigint, list_id int, vec array<double>")


def _match_fn(threshold: float, dim: int):
    def match(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(pdf["lo"].iloc[0]), int(pdf["hi"].iloc[0])
        a = pdf[pdf["blk"] == lo]
        b = pdf[pdf["blk"] == hi] if hi != lo else a
        if a.empty or b.empty:
            return pd.DataFrame({"id": [], "dup_of": [], "score": []})
        xa = np.stack(a["vec"].to_numpy()).astype(np.float64)
        xb = np.stack(b["vec"].to_numpy()).astype(np.float64)
        na, nb = np.sqrt(np.einsum("ij,ij->i", xa, xa)), np.sqrt(np.einsum("ij,ij->i", xb, xb))
        s = (xa @ xb.T) / np.outer(na, nb)
        ia, ib = a["id"].to_numpy(), b["id"].to_numpy()
        out = []
        qa, qb = np.nonzero(s >= threshold - 1e-9)
        for i, j in zip(qa, qb):
            if ia[i] == ib[j]:
                continue
            score = float(np.dot(xa[i], xb[j]) / (na[i] * nb[j]))
            if score < threshold:
                continue
            newer, older = (ia[i], ib[j]) if ia[i] > ib[j] else (ib[j], ia[i])
            out.append((int(newer), int(older), score))
        return pd.DataFrame(out, columns=["id", "dup_of", "score"])
    return match


def near_duplicates(vectors: DataFrame, work_dir: str, threshold: float = 0.95, dim: int = EMBEDDING_DIM,
                    block: int = BLOCK, lists_per_vector: int = LISTS_PER_VECTOR,
                    rounds: int = COARSE_ROUNDS) -> DataFrame:
    """(id, dup_of, score) for chunks with a smaller-id chunk at cosine >=
    ``threshold``. ``vectors`` are (id, vec) with distinct ids, well formed,
    with non-zero norms. ``dup_of`` is the smallest matching id found. The
    distinct vectors are written under ``work_dir`` once, since the coarse
    clustering reads them several times."""
    spark = vectors.sparkSession
    keyed = vectors.withColumn("fp", fingerprint())
    reps = keyed.groupBy("fp").agg(F.min("id").alias("rep"))
    with_rep = keyed.join(reps, "fp")
    sq = squared_norm("vec")
    exact = with_rep.filter(F.col("id") != F.col("rep")).select(
        "id", F.col("rep").alias("dup_of"), (sq / (F.sqrt(sq) * F.sqrt(sq))).alias("score"))
    with_rep.filter(F.col("id") == F.col("rep")).select("id", "vec") \
        .write.mode("overwrite").parquet(f"{work_dir}/distinct")
    distinct = spark.read.parquet(f"{work_dir}/distinct")
    n = distinct.count()
    if n < 2:
        return exact.groupBy("id").agg(F.min(F.struct("dup_of", "score")).alias("m")) \
            .select("id", "m.dup_of", "m.score")
    nlist = max(1, int(math.sqrt(n)))
    centroids, _ = ivf.train(distinct, nlist, rounds=rounds, dim=dim)
    members = _assign_top(distinct, centroids, lists_per_vector, dim)
    sizes = members.groupBy("list_id").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("size") / F.lit(float(block)))).cast("int")
    placed = (members.join(sizes, "list_id")
              .withColumn("nb", blocks)
              .withColumn("blk", F.pmod(F.xxhash64("id"), F.col("nb")).cast("int")))
    paired = placed.select(
        "list_id", "id", "vec", "blk",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("nb") - 1),
                              lambda j: F.struct(F.least(j, F.col("blk")).alias("lo"),
                                                 F.greatest(j, F.col("blk")).alias("hi")))).alias("p"))
    groups = paired.select("list_id", "id", "vec", "blk", "p.lo", "p.hi")
    near = groups.groupBy("list_id", "lo", "hi").applyInPandas(_match_fn(threshold, dim), MATCH_SCHEMA)
    both = exact.unionByName(near)
    return (both.groupBy("id").agg(F.min(F.struct("dup_of", "score")).alias("m"))
            .select("id", "m.dup_of", "m.score"))
