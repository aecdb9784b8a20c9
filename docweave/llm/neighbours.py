"""Approximate nearest neighbours by inner product over a neighbour graph.

The graph starts from exact neighbours inside blocks of vectors that fall on
the same side of random planes. NN-descent then improves it: neighbours of one
vector are likely neighbours of each other, so every vector brings its
neighbours together and tells each of closer ones. A query walks the graph from
a start node, always expanding the best nodes found, and the final candidates
are scored on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import staged

#: Neighbours kept per node, and nodes that point to it which take part in its joins.
NEIGHBOURS, REVERSE = 24, 16
#: Random partitions that the graph starts from, vectors per block, and neighbours taken from each.
PARTITIONS, BLOCK, PER_BLOCK = 36, 1500, 10
#: Rounds end when fewer than this share of the edges change.
SETTLED, MOST_ROUNDS = 0.03, 12
#: Nodes kept, and expanded at once, per query; expansions.
BEAM, FRONTIER, HOPS = 64, 10, 3


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with a finite, non-zero vector of the table's most frequent length."""
    v = F.col(vector_col)
    good = vectors.select(F.col(id_col).alias("vec_id"), v.cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    usual = good.agg(F.mode(F.size("vector"), True)).first()[0]
    return good.filter(F.size("vector") == F.lit(usual))


def quantize(nodes: DataFrame) -> DataFrame:
    """(node, code): a 4-byte scale and one byte per component."""
    top = F.array_max(F.transform("vector", F.abs))

    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        scale = np.abs(x).max(axis=1, keepdims=True) / 127
        return pa.array([s.astype("<f4").tobytes() + row.tobytes()
                         for s, row in zip(scale, np.rint(x / scale).astype(np.int8))], pa.binary())
    return nodes.filter(top > 0).select("node", encode("vector").alias("code"))


def decode(codes: pa.Array | list) -> np.ndarray:
    """Approximate vectors from ``quantize``'s codes."""
    data = np.frombuffer(b"".join(c if isinstance(c, bytes) else c.as_py() for c in codes), np.uint8).reshape(len(codes), -1)
    return data[:, 4:].copy().view(np.int8).astype(np.float32) * data[:, :4].copy().view("<f4")


def best_edges(edges: DataFrame, count: int, by: str = "node") -> DataFrame:
    """The ``count`` highest-scored rows of each node, each neighbour once."""
    order = Window.partitionBy(by).orderBy(F.desc("score"), "other")
    return (edges.groupBy(by, "other").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count))


def grouped_rows(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float32()))],
                                      names=["node", "other", "score"])


def first_graph(codes: DataFrame, total: int, dims: int) -> DataFrame:
    """Exact neighbours within blocks, over several random partitions."""
    bits = max(0, int(np.log2(max(1, total / BLOCK))))
    planes = np.random.default_rng(5).normal(size=(PARTITIONS, bits, dims)).astype(np.float32)

    @F.arrow_udf("array<bigint>")
    def sides(column: pa.Array) -> pa.Array:
        x = decode(column)
        keys = [((x @ p.T > 0) @ (1 << np.arange(bits, dtype=np.int64))) * PARTITIONS + k for k, p in enumerate(planes)]
        return pa.array(list(np.stack(keys, axis=1).astype(np.int64)), pa.list_(pa.int64()))

    rows = codes.select("node", "code", F.explode(sides("code")).alias("side"))
    sizes = codes.select(F.explode(sides("code")).alias("side")).groupBy("side").count()
    # a side that holds too many, such as a dense cluster, is dealt into several blocks
    blocks = rows.join(sizes, "side").withColumn("part", F.pmod(F.xxhash64("node", "side"), F.ceil(F.col("count") / (2 * BLOCK))))

    def compare(table: pa.Table) -> pa.Table:
        node, x = table["node"].to_numpy(), decode(table["code"].to_pylist())
        k = min(PER_BLOCK if bits else NEIGHBOURS, len(node) - 1)
        if k < 1:
            return pa.Table.from_batches([grouped_rows([], [], [])])
        out = []
        for at in range(0, len(node), 512):
            s = x[at:at + 512] @ x.T
            s[np.arange(len(s)), at + np.arange(len(s))] = -np.inf
            near = np.argpartition(-s, k - 1, axis=1)[:, :k]
            out.append(grouped_rows(np.repeat(node[at:at + 512], k), node[near].ravel(), np.take_along_axis(s, near, 1).ravel()))
        return pa.Table.from_batches(out)

    return best_edges(blocks.select("side", "part", "node", "code").groupBy("side", "part")
                      .applyInArrow(compare, "node bigint, other bigint, score float"), NEIGHBOURS)


def both_ways(graph: DataFrame) -> DataFrame:
    """Each node with its neighbours and the best of those that point to it."""
    back = Window.partitionBy("other").orderBy(F.desc("score"), "node")
    reverse = (graph.withColumn("back", F.row_number().over(back)).filter(F.col("back") <= REVERSE)
               .select(F.col("other").alias("node"), F.col("node").alias("other")))
    return graph.select("node", "other").union(reverse).distinct()


def descend(graph: DataFrame, codes: DataFrame) -> DataFrame:
    """One round of NN-descent: all neighbours of a node are compared with each other."""
    bar = graph.groupBy("node").agg(F.min("score").alias("bar"))
    member = codes.join(bar, "node", "left").select(F.col("node").alias("other"), "code", F.coalesce("bar", F.lit(-1e30)).alias("bar"))
    groups = both_ways(graph).join(member, "other").groupBy("node").agg(
        F.collect_list(F.struct("other", "bar", "code")).alias("members"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            members = batch.column(0)
            ends = members.offsets.to_numpy()
            flat = members.values
            node, bar = flat.field("other").to_numpy(), flat.field("bar").to_numpy()
            x = decode(flat.field("code").to_pylist())
            for a, b in zip(ends[:-1], ends[1:]):
                s = x[a:b] @ x[a:b].T
                np.fill_diagonal(s, -np.inf)
                # each hears of its closest few, if they beat its present neighbours
                k = min(8, b - a - 1)
                if k > 0:
                    near = np.argpartition(-s, k - 1, axis=1)[:, :k]
                    score = np.take_along_axis(s, near, 1)
                    i, j = np.nonzero(score > bar[a:b, None])
                    found.append((node[a:b][i], node[a:b][near[i, j]], score[i, j]))
            if found:
                yield grouped_rows(*map(np.concatenate, zip(*found)))

    new = groups.select("members").mapInArrow(meet, "node bigint, other bigint, score float")
    return best_edges(graph.select("node", "other", "score").union(new), NEIGHBOURS)


def build_graph(codes: DataFrame, total: int, dims: int) -> DataFrame:
    """Edges (node, other, score, place) of the approximate neighbour graph."""
    graph = staged(first_graph(codes, total, dims), "neighbour_graph")
    for _ in range(MOST_ROUNDS):
        better = staged(descend(graph, codes), "neighbour_graph")
        changed = better.join(graph, ["node", "other"], "left_anti").count()
        graph = better
        if changed <= SETTLED * NEIGHBOURS * total:
            break
    return graph


def walk(graph: DataFrame, codes: DataFrame, starts: DataFrame) -> DataFrame:
    """Greedy search: (query, other, score) of the best nodes found.

    ``starts`` has query, its ``code`` and the node it starts from, ``other``.
    """
    links = staged(both_ways(graph), "graph_links")
    known = starts.select("query", "code")
    targets = codes.select(F.col("node").alias("other"), F.col("code").alias("other_code"))

    @F.arrow_udf("float")
    def product(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", decode(left), decode(right)), pa.float32())

    def scored(pairs: DataFrame) -> DataFrame:
        return pairs.join(known, "query").join(targets, "other").select(
            "query", "other", product("code", "other_code").alias("score"))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "other")
    beam = scored(starts.select("query", "other")).withColumn("expanded", F.lit(False))
    for _ in range(HOPS + 1):
        ranked = beam.withColumn("turn", F.row_number().over(Window.partitionBy("query", "expanded").orderBy(F.desc("score"), "other")))
        marked = ranked.withColumn("now", ~F.col("expanded") & (F.col("turn") <= FRONTIER))
        reached = (marked.filter("now").select("query", F.col("other").alias("node")).join(links, "node")
                   .select("query", "other").distinct().join(beam.select("query", "other"), ["query", "other"], "left_anti"))
        beam = staged(marked.select("query", "other", "score", (F.col("expanded") | F.col("now")).alias("expanded"))
                      .union(scored(reached).withColumn("expanded", F.lit(False)))
                      .withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= BEAM).drop("turn"), "search_beam")
    return beam


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds.

    ``is_query`` is a condition on ``vec_id``. Returns query_id, rank, vec_id
    and score, the exact inner product; ties go to the smaller id. Equal
    vectors are one node of the graph and are told apart at the end. Vectors
    that are null, zero or hold null or non-finite parts take no part.
    """
    rows = staged(usable(vectors, id_col, vector_col).dropDuplicates(["vec_id"]), "search_vectors")
    nodes = staged(rows.groupBy("vector").agg(F.min("vec_id").alias("node")), "search_nodes")
    codes = staged(quantize(nodes), "search_codes")
    total, dims = codes.agg(F.count("*"), F.max(F.octet_length("code")) - 4).first()
    copies = Window.partitionBy("node").orderBy("vec_id")
    members = (rows.join(nodes, "vector").select("node", "vec_id")
               .withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"))
    graph = build_graph(codes, total, dims or 1)
    of = rows.filter(is_query).join(nodes, "vector").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    starts = of.select("query").distinct().join(codes.withColumnRenamed("node", "query"), "query").withColumn("other", F.col("query"))
    found = walk(graph, codes, starts).select("query", F.col("other").alias("node"))
    vector = nodes.select("node", "vector")
    exact = F.aggregate(F.zip_with("vector", "query_vector", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    scored = (found.join(vector, "node").join(vector.select(F.col("node").alias("query"), F.col("vector").alias("query_vector")), "query")
              .select("query", "node", exact.alias("score")))
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.join(members, "node").join(of, "query").filter("vec_id != query_id")
            .withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
