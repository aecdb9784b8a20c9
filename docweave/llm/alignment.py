"""Align the tokens of two tokenizers and measure how often each pair of ids ends together.

Texts are grouped by their full bytes first. Each distinct text is tokenized and
aligned once; its pairs count as often as the text occurs. The measures of a text
then go to all documents that hold it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import staged

#: How the byte-level vocabulary cuts text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Long runs of white space, which that pattern is too deep for, up to where it would end them.
SPACE, OTHER = r"[^\S\x1C-\x1F]", r"[\S\x1C-\x1F]"
LONG_SPACES = re.compile(f"({SPACE}{{9999,}}(?={SPACE}{OTHER})|{SPACE}{{9999,}}\\Z)")
#: The counts of at most so many of the most frequent id pairs travel to every task.
COMMON_PAIRS = 1 << 20


def byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: itself if
    it is printable, else the next free one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """The text of a sentence piece: U+2581 stands for a blank, <0xHH> for a byte."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Vocabulary:
    """The text of each id, its length, and its number as text before each separator."""

    def __init__(self, tokens: list[bytes], between: str, last: str):
        self.tokens, self.sizes = tokens, np.array([len(t) for t in tokens])
        self.inner, self.final = (np.array([f"{i}{mark}" for i in range(len(tokens))], object) for mark in (between, last))

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.sizes[ids])


class Aligner:
    """Both tokenizers. The byte-level one merges by the order of its ids."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        codes = byte_characters()
        vocabulary = Tokenizer.from_file(byte_level_path).get_vocab(with_added_tokens=False)
        ranks = {bytes(codes[c] for c in token): i for token, i in vocabulary.items() if all(c in codes for c in token)}
        # a special token's string is in the vocabulary but no merge leads to it
        ranks = {token: i for token, i in ranks.items() if not (token.startswith(b"<|") and token.endswith(b"|>"))}
        self.first = Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = Encoding("spaces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_file=pieces_path)
        names = {i: token for token, i in ranks.items()}
        self.a = Vocabulary([names.get(i, b"") for i in range(max(names) + 1)], ",", "|")
        self.b = Vocabulary([piece_bytes(self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())], ",", ";")

    def first_ids(self, text: str) -> list[int]:
        parts = LONG_SPACES.split(text) if len(text) >= 9999 else [text]
        return [i for k, part in enumerate(parts) for i in (self.unsplit if k % 2 else self.first).encode_ordinary(part)]

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray]:
        """The whole text's numbers of tokens of both kinds and of groups, the groups' digest, and linked ids."""
        if text:
            # the second tokenizer adds the first blank itself
            a_ids, b_ids = self.first_ids(" " + text), self.second.encode(text)
            both = (b"".join(map(v.tokens.__getitem__, ids)) for v, ids in ((self.a, a_ids), (self.b, b_ids)))
            if all(joined == (" " + text).encode() for joined in both):
                return self.groups(np.array(a_ids), np.array(b_ids))
        return 0, 0, 0, "", np.zeros(0, np.int64)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, str, np.ndarray]:
        a_ends, b_ends = self.a.ends(a), self.b.ends(b)
        marks = np.zeros((2, a_ends[-1] + 1), bool)
        marks[0, a_ends] = marks[1, b_ends] = True
        a_last, b_last = np.flatnonzero(marks[1, a_ends]), np.flatnonzero(marks[0, b_ends])
        # each group's first tokens stand behind all second ones of the groups before it, and the other way round
        a_names, b_names = self.a.inner[a], self.b.inner[b]
        a_names[a_last], b_names[b_last] = self.a.final[a[a_last]], self.b.final[b[b_last]]
        a_group, b_group = (np.repeat(np.arange(len(last)), np.diff(last, prepend=-1)) for last in (a_last, b_last))
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + np.concatenate([[0], b_last + 1])[a_group]] = a_names
        names[np.arange(len(b)) + (a_last + 1)[b_group]] = b_names
        digest = sha256("".join(names.tolist())[:-1].encode()).hexdigest()
        return len(a), len(b), len(a_last), digest, (a[a_last] << 32) | b[b_last]


@lru_cache(maxsize=1)
def aligner(byte_level_path: str, pieces_path: str) -> Aligner:
    """Loaded once per Python worker."""
    return Aligner(byte_level_path, pieces_path)


def text_keys(text: Column) -> list[Column]:
    """128 bits that name a text; null has a name of its own."""
    return [F.xxhash64(text).alias("key"), F.xxhash64(F.lit("second"), text).alias("key2")]


def align_texts(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """One row per distinct text: keys, number of ``copies``, token and group
    counts, digest of the groups, and ``links`` (first id << 32 | second id)."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = aligner(byte_level_path, pieces_path)
        for batch in (b.slice(at, 500) for b in batches for at in range(0, len(b), 500)):
            n_a, n_b, n_groups, digests, links = zip(*(table.align(t.as_py()) for t in batch.column(3)))
            offsets = np.cumsum([0, *map(len, links)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(links)))],
                names=["key", "key2", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    distinct = docs.groupBy("text").agg(F.count("*").alias("copies"))
    return distinct.select(*text_keys(F.col("text")), "copies", "text").mapInArrow(
        align, "key bigint, key2 bigint, copies bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>")


def pair_counts(texts: DataFrame) -> DataFrame:
    """(pair, n, best): links of each id pair in the corpus, and whether no other
    pair of the same second id has more."""
    pairs = (texts.select("copies", F.explode("links").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n"))
             .withColumn("second", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    most = pairs.groupBy("second").agg(F.max("n").alias("most"))
    # one row per id of the second vocabulary
    return pairs.join(F.broadcast(most), "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_measures(docs: DataFrame, byte_level_path: str | None = None, pieces_path: str | None = None,
                       id_col: str = "doc_id", text_col: str = "text", common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary align in each document.

    Both tokenize the text with a blank before it; special tokens in it are plain
    text. Places where tokens of both end cut them into groups, and the two last
    tokens of a group are linked. Per row of ``docs``: id, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent of
    its second id in the corpus), ``count_sum`` (the pairs' corpus counts, summed
    over the links) and ``groups_sha256``. Null and empty texts, and those that a
    tokenizer does not keep byte by byte, have zeros and an empty digest.

    The paths default to files in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = staged(align_texts(docs, byte_level_path or os.path.join(folder, "byte_bpe_50k.json"),
                               pieces_path or os.path.join(folder, "piece_bpe_32k.model")), "aligned_texts")
    pairs = staged(pair_counts(texts), "token_pairs")
    common = pairs.orderBy(F.desc("n"), "pair").limit(common_pairs).toArrow()
    order = np.argsort(common["pair"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(
        (common["pair"].to_numpy()[order], common["n"].to_numpy()[order], common["best"].to_numpy()[order]))

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint, rare: array<bigint>>")
    def measured(links: pa.Array) -> pa.Array:
        values, n, best = shared.value
        flat = links.flatten().to_numpy()
        rows = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy())
        at = np.minimum(np.searchsorted(values, flat), max(0, len(values) - 1))
        known = values[at] == flat if len(values) else np.zeros(len(flat), bool)
        sums = np.zeros((2, len(links)), np.int64)
        np.add.at(sums[0], rows[known], best[at[known]])
        np.add.at(sums[1], rows[known], n[at[known]])
        offsets = np.concatenate([[0], np.cumsum(np.bincount(rows[~known], minlength=len(links)))])
        rare = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat[~known]))
        return pa.StructArray.from_arrays([pa.array(sums[0]), pa.array(sums[1]), rare], names=["n_best", "count_sum", "rare"])

    texts = staged(texts.select("key", "key2", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"),
                                "groups_sha256", measured("links").alias("m")), "measured_texts")
    # pairs that are not listed in the tasks are looked up by a join; none of them is frequent
    rare = (texts.select("key", "key2", F.explode("m.rare").alias("pair")).join(pairs, "pair").groupBy("key", "key2")
            .agg(F.count_if("best").alias("rare_best"), F.sum("n").alias("rare_sum")))
    measures = texts.join(rare, ["key", "key2"], "left").select(
        "key", "key2", "n_a", "n_b", "n_groups", "n_links",
        (F.col("m.n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("m.count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
    return docs.select("id", *text_keys(F.col("text"))).join(measures, ["key", "key2"]).drop("key", "key2")
