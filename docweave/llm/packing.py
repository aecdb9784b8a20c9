"""Pack tokenized documents into training sequences of fixed length.

Only the number of pieces of each length decides how to pack, and there are at
most ``capacity`` lengths. So the plan is made from that bounded histogram by
linear grouping: large lengths are split into groups with equally many pieces
and rounded up to the group's largest; a linear program over the few rounded
sizes picks how often each combination is used; real pieces take the places;
small ones fill the remaining space by best fit. Spark numbers the pieces of
each length, and each piece looks up its place in the plan by that number.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import staged

CAPACITY = 2048
#: Groups of large lengths; the plan's size and the linear program grow with it.
GROUPS = 160
#: Pieces of at most this share of a sequence count as small.
SMALL = 1 / 8
#: Words kept in a worker's table of known words before it starts anew.
KNOWN_WORDS = 600_000


class WordTokens(dict):
    """Token ids of words as little-endian unsigned 32-bit bytes, made on first use.

    Right for tokenizers that drop white space and never join across it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        self[word] = tokens = np.array(ids, "<u4").tobytes()
        return tokens

    def text(self, text: str | None) -> bytes:
        data = (text or "").encode()
        # special tokens are matched as written, all other text in lower case
        words = (data if b"<|" in data else data.lower()).split()
        if len(self) > KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One table per Python worker, kept from task to task."""
    return WordTokens(path)


def tokenize(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
             capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Cut each document's tokens, ended by ``end_id``, into pieces of ``capacity``.

    Returns the id, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit token ids). A null or empty text is the end
    token alone. ``tokenizer_path`` defaults to the word-level BPE file in the
    folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(path)
        # small parts keep few token arrays in memory at once
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
            keys, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                data = tokens.text(text.as_py()) + end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    keys.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(data[at:at + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keys, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], names=[id_col, "piece", "start", "length", "ids"])

    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids binary")


def best_combination(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put into one sequence for the largest sum of values."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for k, (size, value) in enumerate(zip(sizes, values)):
        for _ in range(capacity // size):  # each pass allows one more of this size
            better = best[:-size] + value > best[size:] + 1e-12
            if not better.any():
                break
            best[size:] = np.where(better, best[:-size] + value, best[size:])
            choice[size:][better] = k
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0 and choice[room] >= 0:
        counts[choice[room]] += 1
        room -= sizes[choice[room]]
    return counts


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 2000) -> list[tuple[np.ndarray, int]]:
    """Combinations of sizes and how often to use each, by column generation."""
    basis = np.diag(np.maximum(1, capacity // sizes)).astype(float)
    for _ in range(rounds):
        amounts = np.linalg.solve(basis, demand)
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = best_combination(sizes, prices, capacity)
        if prices @ new <= 1 + 1e-7:
            break
        rate = np.linalg.solve(basis, new)
        ratio = np.where(rate > 1e-9, np.maximum(amounts, 0) / np.where(rate > 1e-9, rate, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = new
    amounts = np.floor(np.linalg.solve(basis, demand) + 1e-6).astype(np.int64)
    return [(basis[:, j].astype(int), int(n)) for j, n in enumerate(amounts) if n > 0]


class Plan:
    """Places for all pieces: segments (length, first number, sequence, offset).

    Pieces of a length numbered from ``first`` on take consecutive sequences,
    each at the same offset. Open sequences are kept as runs by free space.
    """

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity, self.left = capacity, dict(histogram)
        self.used = {n: 0 for n in histogram}
        self.sequences, self.segments = 0, []
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def put(self, length: int, sequence: int, count: int, free: int) -> None:
        self.segments.append((length, self.used[length], sequence, self.capacity - free))
        self.used[length] += count
        self.left[length] -= count

    def place_combination(self, groups: list[list[int]], counts: np.ndarray, times: int) -> None:
        """Open ``times`` sequences and give each its pieces, largest first of each group."""
        runs = [(self.sequences, times, self.capacity)]
        self.sequences += times
        for group, slots in zip(groups, counts):
            for _ in range(slots):
                after, lengths = [], iter(group)
                length = next(lengths, None)
                for start, count, free in runs:
                    while count:
                        while length is not None and not self.left[length]:
                            length = next(lengths, None)
                        if length is None:  # the group is used up: these keep the space open
                            after.append((start, count, free))
                            break
                        n = min(count, self.left[length])
                        self.put(length, start, n, free)
                        after.append((start, n, free - length))
                        start, count = start + n, count - n
                runs = after
        for start, count, free in runs:
            self.open[free].append((start, count))

    def best_fit(self) -> None:
        """Put what is left, longest first, where the least space remains."""
        for length in sorted(self.left, reverse=True):
            free = length
            while self.left[length]:
                while free <= self.capacity and not self.open[free]:
                    free += 1
                if free > self.capacity:
                    per = self.capacity // length
                    n = -(-self.left[length] // per)
                    self.open[self.capacity].append((self.sequences, n))
                    self.sequences, free = self.sequences + n, self.capacity
                start, count = self.open[free].pop()
                n = min(count, self.left[length])
                self.put(length, start, n, free)
                if count > n:
                    self.open[free].append((start + n, count - n))
                self.open[free - length].append((start, n))
                free = length


def make_plan(histogram: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> np.ndarray:
    """Segments (length, first number, sequence, offset), sorted, for all pieces."""
    plan = Plan(histogram, capacity)
    large = sorted((n for n in histogram if capacity * SMALL < n), reverse=True)
    if large:
        share = np.cumsum([histogram[n] for n in large]) / sum(histogram[n] for n in large)
        of = np.minimum((share * groups - 1e-9).astype(int), groups - 1)
        members = [[n for n, g in zip(large, of) if g == k] for k in np.unique(of)]
        sizes = np.array([g[0] for g in members])
        demand = np.array([sum(histogram[n] for n in g) for g in members], float)
        for counts, times in combinations(sizes, demand, capacity):
            plan.place_combination(members, counts, times)
    plan.best_fit()
    return np.array(sorted(plan.segments), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; all other
    columns stay as they are. Sequences have no gaps: pieces stand one after
    another from offset 0. An empty table stays empty.
    """
    spark = pieces.sparkSession
    # pieces of one length may be a third of all rows, so each writing task's rows
    # are numbered apart; the written table fixes which rows those are
    rows = staged(pieces.select(F.struct("*").alias("row"), F.col("length").alias("size"),
                                F.spark_partition_id().alias("part")), "packing_pieces")
    parts = rows.groupBy("size", "part").count()
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    histogram = {r["size"]: r["n"] for r in rows.groupBy("size").agg(F.count("*").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(make_plan(histogram, capacity))

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        table = plan.value
        big = np.int64(1) << 42
        at = np.searchsorted(table[:, 0] * big + table[:, 1], size.to_numpy() * big + number.to_numpy(), "right") - 1
        found = table[at]
        return pd.DataFrame({"sequence_id": found[:, 2] + number.to_numpy() - found[:, 1], "offset": found[:, 3]})

    within = Window.partitionBy("size", "part").orderBy(F.xxhash64("row"))
    numbered = (rows.withColumn("in_part", F.row_number().over(within) - 1).join(firsts, ["size", "part"])
                .withColumn("place", place("size", (F.col("in_part") + F.col("before")).cast("long"))))
    return numbered.select("row.*", "place.sequence_id", "place.offset")
