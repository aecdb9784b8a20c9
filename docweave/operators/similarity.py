"""Similarity joins between a query table and a vector corpus.

Vectors meet in cells. Each corpus vector belongs to one part of its group, by a
hash of its id, and each query goes to all parts of the groups it searches. If a
group has more queries than fit into a task's memory, they are split into
bunches, and the parts are repeated for each. Exact search has one group; an
inverted-file index has one per list.

Queries and vectors of a cell are shuffled and sorted together, queries first. A
task holds a cell's queries, streams the vectors past them in blocks with one
matrix product each, and keeps every query's own k best. Only these leave the
task, to be ranked per query.

Scores are cosines in double; a zero vector scores 0 with everything. Ranks
order by score descending, then id ascending; ranking uses the score rounded
to 12 decimals, so stored copies of a vector tie exactly even when the
matrix kernel rounds their last bit differently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions.vectors import EMBEDDING_DIM, list_matrix, unit_rows
from docweave.session import new_run_dir

# Bytes of query vectors that a task holds at once, if they are doubles; floats take half.
QUERY_BYTES = 64 * 1024 * 1024
# Query rows and corpus rows per matrix product inside a task.
QUERY_BLOCK = 512
CORPUS_BLOCK = 2048
RANK_DECIMALS = 12

CANDIDATE_SCHEMA = "group int, query_id bigint, id bigint, score double, rank_score double"


def _topk_merge(rows, ids, scores, ranks, k):
    """Keep the best ``k[row]`` distinct ids of each query row.

    Inputs are flat candidate arrays; output is the same, sorted by query row,
    rank score descending, id ascending.
    """
    order = np.lexsort((ids, -ranks, rows))
    rows, ids, scores, ranks = rows[order], ids[order], scores[order], ranks[order]
    if len(rows) == 0:
        return rows, ids, scores, ranks
    dup = np.zeros(len(rows), dtype=bool)
    dup[1:] = (rows[1:] == rows[:-1]) & (ids[1:] == ids[:-1])
    keep = ~dup
    rows, ids, scores, ranks = rows[keep], ids[keep], scores[keep], ranks[keep]
    starts = np.r_[0, np.flatnonzero(rows[1:] != rows[:-1]) + 1]
    first = np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
    keep = (np.arange(len(rows)) - first) < k[rows]
    return rows[keep], ids[keep], scores[keep], ranks[keep]


def _exact_ranks(dots: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Numbers in the order of the cosines of whole-number vectors with one query.

    The square of a cosine is in proportion to dot * dot / square. As a reduced
    fraction it gives equal cosines the same double.
    """
    top, bottom = np.rint(dots).astype(np.int64) ** 2, np.maximum(1, np.rint(squares).astype(np.int64))
    common = np.gcd(top, bottom)
    return np.sign(dots) * ((top // common) / (bottom // common))


def _kth_best(ranks: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The ``k[row]``-th greatest number of each row, or less than all if a row has no more than k."""
    n, least = ranks.shape[1], np.full(len(ranks), -np.inf)
    for size in np.unique(k[k < n]):
        # rows that want equally many are cut together
        least[k == size] = np.partition(ranks[k == size], n - size, axis=1)[:, n - size]
    return least


class _Queries:
    """Some queries of a cell and what they have found so far."""

    def __init__(self, group: int, ids: np.ndarray, k: np.ndarray, vecs: np.ndarray):
        self.group, self.ids, self.k, self.vecs = group, ids, k, vecs
        self.best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0)]

    def batch(self, rows, ids, scores, ranks) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(rows), self.group), pa.int32()), pa.array(self.ids[rows]), pa.array(ids),
             pa.array(scores), pa.array(ranks)], names=["group", "query_id", "id", "score", "rank_score"])

    def scores(self, block: np.ndarray, norms: np.ndarray, cosine: bool) -> np.ndarray:
        """Cosines with raw corpus rows (zero rows give 0), or plain dot
        products when ``cosine`` is false."""
        own = self.vecs.astype(np.float64)
        if not cosine:
            return own @ block.T
        scores = unit_rows(own) @ block.T
        scores /= np.where(norms > 0, norms, 1.0)
        scores[:, norms == 0] = 0.0
        return scores

    def keep_best(self, ids: np.ndarray, block: np.ndarray, norms: np.ndarray, s: np.ndarray, whole: bool) -> None:
        """Merge the k best of a block, whose ids are distinct and ascending, into those found."""
        r = np.round(s, RANK_DECIMALS)
        least = _kth_best(r, self.k)
        if whole:
            near = np.nonzero(r >= least[:, None] - 10.0 ** -RANK_DECIMALS * 2)
            dots = self.vecs.astype(np.float64) @ block.T
            r = np.full(r.shape, -np.inf)
            r[near] = _exact_ranks(dots[near], (norms ** 2)[near[1]])
            least = _kth_best(r, self.k)
        # of vectors that tie for the last places, those with the smallest ids
        keep = r > least[:, None]
        tied = r == least[:, None]
        keep |= tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= (self.k - keep.sum(axis=1))[:, None])
        qi, ci = np.nonzero(keep)
        found = [qi, ids[ci], s[qi, ci], r[qi, ci]]
        self.best = list(_topk_merge(*[np.concatenate([a, b]) for a, b in zip(self.best, found)], self.k))


def _score_sorted(batches: Iterator[pa.RecordBatch], dim: int, threshold: float | None,
                  cosine: bool, whole: bool) -> Iterator[pa.RecordBatch]:
    """Score rows sorted by cell, each cell's queries before its vectors.

    Beside the cell's queries, kept in the type they come in, only one block of
    vectors and its scores with one block of queries are held in double.
    """
    place, queries = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                         for c in ("group", "bunch", "part", "is_vector")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if tuple(keys[start, :3]) != place:
                yield from (q.batch(*q.best) for q in queries)
                place, queries = tuple(keys[start, :3]), []
            if keys[start, 3] and not queries:
                continue
            size = CORPUS_BLOCK if keys[start, 3] else QUERY_BLOCK
            for at in range(start, end, size):
                rows = batch.slice(at, min(size, end - at))
                ids = rows.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
                if not keys[start, 3]:
                    queries.append(_Queries(place[0], ids, rows.column("k").to_numpy(zero_copy_only=False).astype(np.int64),
                                            list_matrix(rows.column("query"), dim, None).copy()))
                    continue
                ids, first = np.unique(ids, return_index=True)
                block = list_matrix(rows.column("vec"), dim)[first]
                norms = np.sqrt(np.einsum("ij,ij->i", block, block))
                for q in queries:
                    s = q.scores(block, norms, cosine)
                    if threshold is None:
                        q.keep_best(ids, block, norms, s, whole)
                    else:
                        # pairs over a threshold leave at once
                        qi, ci = np.nonzero(s >= threshold)
                        yield q.batch(qi, ids[ci], s[qi, ci], np.round(s[qi, ci], RANK_DECIMALS))
    yield from (q.batch(*q.best) for q in queries)


def score_groups(corpus: DataFrame, queries: DataFrame, dim: int, threshold: float | None = None,
                 cosine: bool = True, whole: bool = False) -> DataFrame:
    """Candidates of every query among the vectors of its groups.

    ``corpus`` has group, id and vec; ``queries`` has group, query_id, k and vec.
    Both carry the group's numbers of ``parts`` and ``bunches``. Each query gets
    its k best of every part, or all pairs at or over ``threshold``.
    """
    def all_of(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))

    asked = (queries.withColumn("bunch", F.pmod(F.xxhash64("query_id"), "bunches").cast("int"))
             .select("group", "bunch", all_of("parts").alias("part"), F.lit(False).alias("is_vector"),
                     F.col("query_id").alias("id"), F.col("k").cast("int").alias("k"),
                     F.col("vec").alias("query"), F.lit(None).cast(corpus.schema["vec"].dataType).alias("vec")))
    held = (corpus.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
            .select("group", all_of("bunches").alias("bunch"), "part", F.lit(True).alias("is_vector"), "id",
                    F.lit(None).cast("int").alias("k"), F.lit(None).cast(queries.schema["vec"].dataType).alias("query"), "vec"))

    def run(batches):
        return _score_sorted(batches, dim, threshold, cosine, whole)

    cell = ["group", "bunch", "part"]
    return (asked.union(held).repartition(*cell).sortWithinPartitions(*cell, "is_vector")
            .mapInArrow(run, CANDIDATE_SCHEMA))


def n_bunches(n_queries: Column, dim: int, query_bytes: int = QUERY_BYTES) -> Column:
    """Into how many bunches so many queries are split."""
    return F.greatest(F.lit(1), F.ceil(n_queries * (8 * dim) / query_bytes)).cast("int")


def _one_group(corpus: DataFrame, queries: DataFrame, dim: int, threshold: float | None, cosine: bool,
               query_bytes: int, whole: bool = False) -> DataFrame:
    """Candidates of every query in the whole corpus, which has as many parts as partitions."""
    sizes = {"group": F.lit(0), "parts": F.lit(max(1, corpus.rdd.getNumPartitions())),
             "bunches": n_bunches(F.lit(queries.count()), dim, query_bytes)}
    return score_groups(corpus.select("id", "vec").withColumns(sizes), queries.withColumns(sizes), dim, threshold, cosine, whole)


def knn(corpus: DataFrame, queries: DataFrame, k: int | str, dim: int = EMBEDDING_DIM,
        query_bytes: int = QUERY_BYTES, cosine: bool = True, whole: bool = False) -> DataFrame:
    """Exact top-k: (query_id, rank, id, score).

    ``corpus`` has ``id`` and ``vec``, ``queries`` has ``query_id`` and
    ``vec``; all vectors must be ``dim`` long without NaN (filter first).
    ``k`` is a number for all queries or the name of a column of ``queries``.
    Rows of the corpus equal in id are treated as copies. The score is the
    cosine, or the plain dot product in double when ``cosine`` is false
    (for vectors that are already unit length). Vectors of ``whole`` numbers
    have their cosines compared exactly instead of to 12 decimals.
    """
    wanted = queries.select("query_id", "vec", (F.col(k) if isinstance(k, str) else F.lit(k)).alias("k"))
    found = _one_group(corpus, wanted, dim, None, cosine, query_bytes, whole)
    if isinstance(k, str):
        return rank_candidates(found.join(wanted.select("query_id", "k"), "query_id"), F.col("k")).drop("group")
    return rank_candidates(found, F.lit(k)).drop("group")


def rank_candidates(candidates: DataFrame, k: Column) -> DataFrame:
    """The k best candidates of each query: (query_id, rank, group, id, score)."""
    order = Window.partitionBy("query_id").orderBy(F.desc("rank_score"), F.asc("id"))
    return (candidates.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
            .select("query_id", "rank", "group", "id", "score"))


def range_join(corpus: DataFrame, queries: DataFrame, threshold: float, dim: int = EMBEDDING_DIM,
               query_bytes: int = QUERY_BYTES, cosine: bool = True) -> DataFrame:
    """Every (query_id, id, score) with score >= threshold, no per-query cap."""
    wanted = queries.select("query_id", "vec", F.lit(0).alias("k"))
    found = _one_group(corpus, wanted, dim, float(threshold), cosine, query_bytes)
    return found.dropDuplicates(["query_id", "id"]).select("query_id", "id", "score")


def attach_chunks(hits: DataFrame, chunks: DataFrame, cols=("path", "chunk")) -> DataFrame:
    """Join text and path to the winning hits only (late materialization).

    The hits are written once, so that the search does not run again for the
    join and the planner knows their size. Copies of a chunk row are dropped
    after the join, on the hit key.
    """
    path = new_run_dir(hits.sparkSession, "search_hits")
    hits.write.parquet(path)
    hits = hits.sparkSession.read.schema(hits.schema).parquet(path)
    return hits.join(chunks.select("id", *cols), "id", "inner").dropDuplicates(["query_id", "rank"])


def top_k(scored: DataFrame, k: int, group: str = "query_id", score: str = "score",
          tie: str = "id") -> DataFrame:
    """The k best rows per group by score descending, then ``tie`` ascending,
    numbered from 1 in ``rank``. Spark applies a partial WindowGroupLimit
    before the shuffle, so at most k rows per group leave each task."""
    w = Window.partitionBy(group).orderBy(F.desc(score), F.asc(tie))
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .withColumn("rank", F.col("rank").cast("int")))
