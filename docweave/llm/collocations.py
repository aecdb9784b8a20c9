"""Phrases of two to four words that stand together more often than their parts explain.

Frequent words are ranked by how often they occur. A two-word phrase is a pair of
ranks, and pairs fall into square tiles of the rank table. Most occurrences fall
into few tiles, which are counted directly in a dense array; all other pairs are
sorted and counted as coordinates. The frequent pairs are ranked anew, and a phrase
of three words is again a pair: its first two words and its last two. Four words
are a pair of three. A phrase can only be frequent if both parts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import staged
from docweave.llm.shingles import BLOCK_BYTES, ODD, mix
from docweave.llm.spans import SpanHashes, blocks, byte_set, word_spans

#: Bytes that end a piece of text, which no phrase crosses, and those between words.
BREAKS = byte_set(*b".,;:!?\n\x0b\x0c\r")
GAPS = BREAKS | byte_set(*b" \t")
#: Ranks on each side of a tile, and from how many pairs on a tile is counted densely.
TILE, DENSE = 1024, 1 << 15
#: Pairs counted at once in a task, and bytes of text read at once.
CHUNK, SLICE_BYTES = 1 << 20, 1 << 21
#: At most so many phrases of one length are ranked in every task. Rarer ones are
#: counted by their hashes instead, so that none is lost.
RANKED = 1 << 21
MAX_WORDS = 4
UNKNOWN = "und"


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Key of the phrase whose first words are ``left`` and whose last are ``right``."""
    return mix(left + mix(right + ODD))


@dataclass
class Block:
    """Words of a stretch of text: ``keys`` tell words of one language apart,
    ``stops`` says whether a piece ends before a word, ``langs`` numbers ``names``."""

    keys: np.ndarray
    stops: np.ndarray
    langs: np.ndarray
    names: list[str]
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def texts(self, which: np.ndarray) -> pa.Array:
        """The bytes of the chosen words."""
        sizes = self.ends[which] - self.starts[which]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        taken = self.data[np.arange(offsets[-1]) + np.repeat(self.starts[which] - offsets[:-1], sizes)]
        return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The words of (lang, text) rows in order. Texts are read together and cut between words."""
    for batch in batches:
        langs, texts = batch.column(0).fill_null(UNKNOWN).to_pylist(), batch.column(1)
        names = sorted(set(langs))
        number = {name: k for k, name in enumerate(names)}
        salts = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in names], np.uint64)
        at = 0
        while at < len(texts):
            taken, owners, size = [], [], 0
            while at < len(texts) and size < SLICE_BYTES:
                taken.append((texts[at].as_py() or "").encode())
                owners.append(number[langs[at]])
                size, at = size + len(taken[-1]), at + 1
            data = np.frombuffer(b"\n".join(taken).lower(), np.uint8)
            begins = np.cumsum([0, *(len(t) + 1 for t in taken[:-1])])
            broken = True  # a piece has ended since the last word
            for start, end in blocks(data, GAPS, BLOCK_BYTES):
                part = data[start:end]
                starts, ends = word_spans(part, GAPS)
                marks = np.concatenate([[0], np.cumsum(BREAKS[part])])
                if not len(starts):
                    broken |= bool(marks[-1])
                    continue
                stops = marks[starts] > np.concatenate([[0], marks[ends[:-1]]])
                stops[0] |= broken
                broken = bool(marks[-1] > marks[ends[-1]])
                lang = np.array(owners)[np.searchsorted(begins, start + starts, "right") - 1]
                yield Block(SpanHashes(part).of(starts, ends) + salts[lang], stops, lang, names, part, starts, ends)


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, lang, word, n) of (lang, text) rows. A null word has the language's number of words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in word_blocks(batches):
            keys, first, n = np.unique(block.keys, return_index=True, return_counts=True)
            total = np.bincount(block.langs, minlength=len(block.names))
            names = pa.array(block.names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), names.take(pa.array(block.langs[first])), block.texts(first), pa.array(n)],
                names=["key", "lang", "word", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.zeros(len(names), np.int64)), names, pa.nulls(len(names), pa.string()), pa.array(total)],
                names=["key", "lang", "word", "n"])
    return (docs.mapInArrow(count, "key bigint, lang string, word string, n bigint")
            .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))


class Ranks:
    """Ranks of the most frequent phrases of one length, 0 the most frequent.

    ``whole`` says whether all frequent phrases are ranked, so that any other can be left out.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, whole: bool):
        self.by_rank = keys[np.lexsort((keys, -counts))]
        self.whole = whole
        order = np.argsort(self.by_rank)
        self.keys, self.ranks = self.by_rank[order], order

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)


def rank_phrases(phrases: DataFrame, limit: int = RANKED) -> Ranks:
    """Rank all phrases that occur at least so often that no more than ``limit`` do."""
    sizes = phrases.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()
    least, held = 64, 0
    for row in sorted(sizes, key=lambda r: -r["power"]):
        held += row["count"]
        if held > limit:
            break
        least = row["power"]
    table = phrases.filter(F.floor(F.log2("n")) >= least).select("key", "n").toArrow()
    return Ranks(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy(), held <= limit)


def tile_counts(left: np.ndarray, right: np.ndarray, n_ranks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and how often each occurs."""
    side = n_ranks // TILE + 1
    tile = (left // TILE) * side + right // TILE
    full = np.bincount(tile, minlength=1) >= DENSE
    dense, found = full[tile], []
    order = np.argsort(tile[dense], kind="stable")
    inner = ((left % TILE) * TILE + right % TILE)[dense][order]
    numbers, starts = np.unique(tile[dense][order], return_index=True)
    for number, first, last in zip(numbers, starts, [*starts[1:], len(inner)]):
        cells = np.bincount(inner[first:last], minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        found.append(((number // side) * TILE + used // TILE, (number % side) * TILE + used % TILE, cells[used]))
    codes, n = np.unique((left[~dense] << 32) | right[~dense], return_counts=True)
    found.append((codes >> 32, codes & 0xFFFFFFFF, n))
    return tuple(np.concatenate(part) for part in zip(*found))


def pair_counts(docs: DataFrame, ranks: Ranks, length: int) -> DataFrame:
    """(key, left, right, n) of the phrases of ``length`` words whose parts, one word shorter, may be frequent."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def batch_of(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (joined(left, right), left, right, n)],
                                          names=["key", "left", "right", "n"])

    def counted(pairs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        left, right = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.uint64)
        a, b = shared.value.of(left), shared.value.of(right)
        known = (a >= 0) & (b >= 0)
        a, b, n = tile_counts(a[known], b[known], len(shared.value.by_rank))
        yield batch_of(shared.value.by_rank[a], shared.value.by_rank[b], n)
        if not shared.value.whole:
            both = np.stack([left[~known], right[~known]], axis=1)
            both, n = np.unique(both, axis=0, return_counts=True)
            yield batch_of(both[:, 0].copy(), both[:, 1].copy(), n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, size = [], 0
        words, stops = np.zeros(0, np.uint64), np.zeros(0, bool)
        for block in word_blocks(batches):
            # phrases that reach into this block begin among the last words before it
            keys = np.concatenate([words, block.keys])
            broken = np.concatenate([stops, block.stops])
            words, stops = keys[len(keys) - min(len(keys), length - 1):], broken[len(keys) - min(len(keys), length - 1):]
            inside = ~broken[1:]
            for _ in range(length - 2):
                keys = joined(keys[:-1], keys[1:])
                inside = inside[:-1] & inside[1:]
            pairs.append(np.stack([keys[:-1][inside], keys[1:][inside]]))
            size += pairs[-1].shape[1]
            if size >= CHUNK:
                yield from counted(pairs)
                pairs, size = [], 0
        yield from counted(pairs)

    return (docs.mapInArrow(count, "key bigint, left bigint, right bigint, n bigint")
            .groupBy("key", "left", "right").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int, ranked: int = RANKED) -> list[DataFrame]:
    """For each length from 2 words on: key, left, right, lang, phrase, last word, n, and
    how often its first 1, 2, ... words and its last 1, 2, ... words occur."""
    shorter = words.select("key", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n",
                           F.array("n").alias("heads"), F.array("n").alias("tails"))
    levels = []
    for length in range(2, MAX_WORDS + 1):
        pairs = pair_counts(docs, rank_phrases(shorter, ranked), length).filter(F.col("n") >= least)
        left = shorter.select(F.col("key").alias("left"), "lang", F.col("phrase").alias("head"), "heads")
        right = shorter.select(F.col("key").alias("right"), "last", "tails")
        shorter = staged(pairs.join(left, "left").join(right, "right").select(
            "key", "left", "right", "lang", F.concat_ws(" ", "head", "last").alias("phrase"), "last", "n",
            F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails")), "phrases")
        levels.append(shorter)
    return levels


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30, top: int = 2000,
                 ranked: int = RANKED) -> DataFrame:
    """The ``top`` phrases of each language by how much they exceed their parts.

    Words are runs of bytes without blanks or ``.,;:!?`` and line ends, A-Z taken
    as a-z; phrases do not cross the latter. Candidates have 2 to 4 words and
    occur ``least`` times or more. Of all ways to cut a candidate in two, the one
    with the lowest floor(2000000 * a / (l + r)) gives its score: a, l and r say how
    often the phrase and its two parts occur. A phrase that stands inside a
    longer candidate in 80% of its uses or more is left out.

    Returns ``lang`` ('und' for null), ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words of the language) and ``score``. Null and empty texts have no
    words; an empty table gives no rows. Phrases are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counts = staged(word_counts(docs).filter((F.col("n") >= least) | F.col("word").isNull()), "frequent_words")
    levels = frequent_phrases(docs, counts.filter("word is not null"), least, ranked)
    kept = []
    for length, phrases, longer in zip(range(2, MAX_WORDS + 1), levels, [*levels[1:], None]):
        cuts = [F.struct(F.expr(f"cast(n as decimal(20, 0)) * 2000000 div (heads[{k - 1}] + tails[{length - k - 1}])").alias("score"),
                         F.lit(k).alias("k"), F.col("heads")[k - 1].alias("l"), F.col("tails")[length - k - 1].alias("r"))
                for k in range(1, length)]
        phrases = phrases.withColumn("cut", F.array_min(F.array(*cuts)))
        if longer is not None:
            # of all longer phrases around this one, one that is a word longer occurs most often
            around = (longer.select("n", F.explode(F.array("left", "right")).alias("key"))
                      .groupBy("key").agg(F.max("n").alias("around")))
            phrases = phrases.join(around, "key", "left").filter(
                F.coalesce(F.col("around").cast("decimal(20, 0)") * 100 < F.col("n").cast("decimal(20, 0)") * 80, F.lit(True)))
        kept.append(phrases.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = reduce(DataFrame.union, kept).withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return best.join(counts.filter("word is null").select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
