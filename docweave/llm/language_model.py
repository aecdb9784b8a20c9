"""Train a byte-level language model on a corpus and score documents with it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import staged
from docweave.llm.context_tree import Levels, contexts, count_nodes, log10_probabilities, normal_bytes
from docweave.llm.shingles import word_hashes

#: Bytes of context.
DEPTH = 4
#: At most so many of the most frequent contexts and words travel to every task;
#: the others are joined.
MAX_CONTEXTS, COMMON_WORDS = 4_000_000, 1 << 19
#: Contexts that a task fits together, unless more have the same last two bytes.
PIECE = 1 << 18
#: Values summed before they are merged.
CHUNK = 1 << 21


class Counter64:
    """Counts of 64-bit values, merged whenever many have come in."""

    def __init__(self):
        self.values, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.new, self.size = [], 0

    def add(self, values: np.ndarray) -> None:
        self.new.append(values)
        self.size += len(values)
        if self.size > CHUNK:
            self.merge()

    def merge(self) -> None:
        if self.new:
            values, counts = np.unique(np.concatenate(self.new), return_counts=True)
            both, where = np.unique(np.concatenate([self.values, values]), return_inverse=True)
            self.counts = np.bincount(where, np.concatenate([self.counts, counts]), len(both)).astype(np.int64)
            self.values, self.new, self.size = both, [], 0


def corpus_counts(docs: DataFrame) -> DataFrame:
    """(kind, value, n) of texts and whether they are for training: counts of the
    training texts' words and byte contexts, and of the ``other`` texts' contexts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {"word": Counter64(), "context": Counter64(), "other": Counter64()}
        for batch in batches:
            for text, training in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                if training:
                    found["word"].add(word_hashes(text))
                found["context" if training else "other"].add(contexts(normal_bytes(text), DEPTH))
        for kind, counter in found.items():
            counter.merge()
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(counter.values), pa.string()), pa.array(counter.values.view(np.int64)),
                 pa.array(counter.counts)], names=["kind", "value", "n"])
    return docs.mapInArrow(count, "kind string, value bigint, n bigint").groupBy("kind", "value").agg(F.sum("n").alias("n"))


def whole_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted codes, their counts and uses, in pieces that part no subtree; rows come sorted by subtree."""
    held, size, enough = [], 0, PIECE
    for batch in batches:
        held.append([batch.column(c).to_numpy() for c in ("subtree", "value", "n", "uses")])
        size += len(batch)
        if size > enough:
            rows = [np.concatenate(c) for c in zip(*held)]
            last = np.searchsorted(rows[0], rows[0][-1])
            if last:
                yield in_order(*(c[:last] for c in rows[1:]))
            held, size = [[c[last:] for c in rows]], size - last
            enough = max(PIECE, 2 * size)
    if size:
        yield in_order(*(np.concatenate(c) for c in list(zip(*held))[1:]))


def in_order(values: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Codes in ascending order, and the other columns in the same."""
    order = np.argsort(values)
    return values[order].view(np.uint64), *(c[order] for c in columns)


def context_probabilities(counts: DataFrame) -> DataFrame:
    """(value, uses, log): log10 probability of every byte after its context, for all
    contexts of training and other texts, under a model of the training texts.

    Contexts with the same last two bytes are fitted in one task. What lies above
    them are at most 65,536 nodes, which are put together in one place.
    """
    codes = (counts.filter("kind != 'word'").withColumn("subtree", F.shiftright("value", 8).bitwiseAND(0xFFFF))
             .repartition("subtree").groupBy("subtree", "value")
             .agg(F.sum(F.when(F.col("kind") == "context", F.col("n")).otherwise(0)).alias("n"), F.sum("n").alias("uses"))
             .sortWithinPartitions("subtree"))

    def fit(values: np.ndarray, n: np.ndarray) -> Levels:
        return Levels(*count_nodes(values[n > 0], n[n > 0]), None, range(DEPTH, 1, -1))

    def upward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, n, _ in whole_subtrees(batches):
            keys, *sums = fit(values, n).top
            yield pa.RecordBatch.from_arrays([pa.array((keys & np.uint64(0xFFFF)).view(np.int64)), *map(pa.array, sums)],
                                             names=["node", "zero", "one", "below"])

    nodes = (codes.mapInArrow(upward, "node bigint, zero double, one double, below double")
             .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zero", "one", "below"))).toArrow())
    keys, *sums = (c.to_numpy() for c in nodes.columns)
    top = Levels(keys.view(np.uint64), *sums, range(1, -1, -1))
    roots = len(top.top[0])
    shared = counts.sparkSession.sparkContext.broadcast(top.spread(np.zeros(roots), np.ones(roots)))

    def downward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above, sure, rest = shared.value
        for values, n, uses in whole_subtrees(batches):
            part = fit(values, n)
            at = np.searchsorted(above[-1][0], part.top[0] & np.uint64(0xFFFF))
            levels = above + part.spread(sure[at], rest[at])[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(uses), pa.array(log10_probabilities(values, levels), pa.float32())],
                names=["value", "uses", "log"])

    return codes.mapInArrow(downward, "value bigint, uses bigint, log float")


def least_common(sizes: list[tuple[int, int]], room: int) -> float:
    """The lowest power of two from which all more frequent values fit into every
    task; ``sizes`` are the numbers of values by the power of their frequency."""
    least, held = 64, 0
    for power, n in sorted(sizes, reverse=True):
        held += n
        if held > room:
            break
        least = power
    return 2.0 ** least


def lookup(table: DataFrame, columns: tuple[str, str]) -> tuple[np.ndarray, np.ndarray]:
    """Two columns of a table as arrays, in the order of the first."""
    keys, values = (c.to_numpy() for c in table.select(*columns).toArrow().columns)
    order = np.argsort(keys)
    return keys[order], values[order]


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value among sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts with a model of the rows for which ``training`` holds.

    Per row of ``docs``: id, ``n_tokens`` (words and one end), ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word frequencies) and ``score`` (log10
    probability under the context tree). Null texts count as empty.
    """
    marked = docs.select(text_col, F.coalesce(training, F.lit(False)).alias("training"))
    counts = staged(corpus_counts(marked), "corpus_counts")
    words = counts.filter("kind = 'word'").drop("kind")
    ends = docs.filter(training).count()
    sizes = words.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).collect()
    total, distinct = sum(r["tokens"] for r in sizes) + ends, sum(r["words"] for r in sizes) + (ends > 0)
    least = least_common([(r["power"], r["words"]) for r in sizes], COMMON_WORDS)
    known = staged(context_probabilities(counts), "context_probabilities")
    uses = known.groupBy(F.floor(F.log2("uses")).alias("power")).agg(F.count("*").alias("contexts")).collect()
    used = least_common([(r["power"], r["contexts"]) for r in uses], MAX_CONTEXTS)
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(lookup(words.filter(F.col("n") >= least), ("value", "n")))
    model = context.broadcast(lookup(known.filter(F.col("uses") >= used), ("value", "log")))
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (values, n), (codes, logs) = frequent.value, model.value
        row = TaskContext.get().partitionId() << 33
        for batch in (b.slice(at, 500) for b in batches for at in range(0, len(b), 500)):
            out, scores = [], []
            texts = batch.column(1).to_pylist()
            # sums do not depend on the order: sorted lookups, in one table after the other, stay in the cache
            for text in texts:
                places = np.sort(contexts(normal_bytes(text), DEPTH).view(np.int64))
                at, hit = find(codes, places)
                scores.append((float(logs[at].sum(where=hit, dtype=float)) if len(logs) else 0.0, places[~hit]))
            for text, (value, rare_contexts) in zip(texts, scores):
                tokens = np.sort(word_hashes(text).view(np.int64))
                at, hit = find(values, tokens)
                out.append((row, len(tokens) + 1, int(hit.sum()) + (ends > 0),
                            float(np.log10(n[at[hit]] + 0.1).sum() + np.log10(ends + 0.1)),
                            value, tokens[~hit], rare_contexts))
                row += 1
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))],
                names=["id", "row", "n_tokens", "known", "logs", "score", "rare", "rare_contexts"])

    # the written table fixes the row numbers
    rows = staged(docs.select(id_col, text_col).mapInArrow(
        score, f"id {kind}, row bigint, n_tokens bigint, known bigint, logs double, score double, "
               "rare array<bigint>, rare_contexts array<bigint>"), "text_scores")
    # rare words and contexts are looked up by joins; none of them is frequent enough to be a hot key
    rare = (rows.select("row", F.explode("rare").alias("value")).join(words, "value", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_logs")))
    deep = (rows.select("row", F.explode("rare_contexts").alias("value")).join(known.filter(F.col("uses") < used), "value")
            .groupBy("row").agg(F.sum("log").alias("rare_score")))
    scale = float(np.log10(total + 0.1 * (distinct + 1)))
    return rows.join(rare, "row", "left").join(deep, "row", "left").select(
        "id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))
