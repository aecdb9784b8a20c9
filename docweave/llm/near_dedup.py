"""Near-duplicate documents by MinHash sketches, banding and exact verification.

Documents with equal shingle sets form one class at once. Classes that share a
band key are candidates. Instead of all pairs of a band, its members are first
compared with a hub, the member that shares bands with most others; what is
linked need not be compared again. After the hub rounds all pairs that are still
apart are compared, so no link between components is lost. Bit sums of the sets
first rule out pairs that differ in too many shingles; they never rule out a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import has_words, row_keys, staged
from docweave.llm.components import connect
from docweave.llm.shingles import band_keys, fast_sketch, shingle_set

#: 42 bands of 6 bins: a pair of similarity 0.85 is missed once in 4e8, one of 0.8 once in 3e5.
BANDS, ROWS = 42, 6
#: Rounds in which members are compared with hubs only, and hubs a large group has at once after the first.
HUB_ROUNDS, HUBS = 2, 4
#: 64-bit words of a set's bit sums. They tell sets of up to about 6,000 shingles apart;
#: folded into fewer words they settle most pairs of shorter texts faster.
BIT_WORDS, FOLDED_WORDS = 32, 8


def signatures(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per row: id, row keys, number of shingles, ``set_id`` and band keys.

    ``set_id`` is a 64-bit hash of the whole set; equal sets have equal ids.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, bands = [], [], []
            for text in batch.column(3):
                items = shingle_set(text.as_py(), width)
                sizes.append(len(items))
                ids.append(int(np.bitwise_xor.reduce(items * (items | np.uint64(1)), initial=len(items)).view(np.int64)))
                bands.append(band_keys(fast_sketch(items, BANDS * ROWS), ROWS).view(np.int64) if len(items) else [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "id_key", "text_key", "n_shingles", "set_id", "bands"])

    return docs.select(F.col(id_col).alias("id"), *row_keys(docs, id_col, text_col), F.col(text_col)).mapInArrow(
        sketch, f"id {kind}, id_key bigint, text_key bigint, n_shingles bigint, set_id bigint, bands array<bigint>")


def shingle_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """The shingles of the documents that ``wanted`` names (set_id, id_key, text_key).

    ``bits`` says for each remainder of the shingles whether an odd number of them has it.
    """
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                items = shingle_set(batch.column(1)[at].as_py(), width)
                odd = np.bincount((items % np.uint64(64 * BIT_WORDS)).view(np.int64), minlength=64 * BIT_WORDS) % 2
                lists = [pa.array([x.view(np.int64)], pa.list_(pa.int64())) for x in (items, np.packbits(odd.astype(bool)))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 1), *lists], names=["set_id", "items", "bits"])

    id_key, text_key = row_keys(docs, id_col, text_col)
    return (docs.join(wanted, (id_key == wanted["id_key"]) & (text_key == wanted["text_key"]))
            .select(wanted["set_id"], docs[text_col]).mapInArrow(expand, "set_id bigint, items array<bigint>, bits array<bigint>"))


def unlike_bits(left: str, right: str) -> Column:
    """In how many bits two arrays of bit sums differ: at most the number of
    shingles that only one of the two sets has."""
    return F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)


def folded(k: int) -> Column:
    """Word ``k`` of the bit sums for remainders by the smaller number of bits."""
    return reduce(Column.bitwiseXOR, [F.col("bits")[i] for i in range(k, BIT_WORDS, FOLDED_WORDS)])


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have 100 * shared >= percent * union."""
    left = sets.select(F.col("set_id").alias("a"), F.col("items").alias("a_items"))
    right = sets.select(F.col("set_id").alias("b"), F.col("items").alias("b_items"))
    shared = F.size(F.array_intersect("a_items", "b_items"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("shared", shared)
            .filter((100 + percent) * F.col("shared") >= percent * (F.size("a_items") + F.size("b_items")))
            .select("a", "b"))


def linked_rows(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``id_key``, ``text_key``,
    ``n_shingles``, ``set_id`` and ``root``, the smallest ``set_id`` reachable
    over links. It means nothing for texts without words."""
    rows = staged(signatures(docs, id_col, text_col, width), "minhash_signatures")
    full = rows.filter("n_shingles > 0")
    classes = full.groupBy("set_id").agg(F.min(F.struct("id_key", "text_key", "n_shingles", "bands")).alias("c"))
    members = classes.select("set_id", F.col("c.n_shingles").alias("n"), F.explode("c.bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    buckets = staged(members.join(shared, "band").withColumn("weight", F.sum("size").over(Window.partitionBy("set_id"))),
                     "minhash_buckets")
    wanted = (buckets.select("set_id").distinct()
              .join(full.groupBy("set_id").agg(F.min(F.struct("id_key", "text_key")).alias("source")), "set_id")
              .select("set_id", "source.*"))
    sets = staged(shingle_sets(docs, wanted, id_col, text_col, width).dropDuplicates(["set_id"]), "shingle_sets")


    roots = None
    near = (F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent) & (F.col("a_root") != F.col("b_root"))
    for turn in range(HUB_ROUNDS + 1):
        placed = buckets.withColumn("root", F.col("set_id"))
        if roots is not None:  # the first round has compared both members of a band of two
            placed = (buckets.filter("size > 2").join(roots.select(F.col("b").alias("set_id"), F.col("a").alias("known")), "set_id", "left")
                      .withColumn("root", F.coalesce("known", "set_id")).drop("known"))
        # bands of one group share their hub at first, and have a few different ones later
        draw = F.xxhash64("set_id", F.lit(turn), F.pmod("band", F.lit(HUBS)))
        # bands whose members are all connected are done
        open_bands = (placed.groupBy("band").agg(
            F.min("root").alias("low"), F.max("root").alias("high"),
            F.min(F.struct((draw if turn else -F.col("weight")).alias("draw"), "set_id", "root", "n")).alias("hub"))
            .filter("low != high").select("band", "hub"))
        if turn < HUB_ROUNDS:
            hubs = open_bands.select("band", F.col("hub.set_id").alias("a"), F.col("hub.root").alias("a_root"),
                                     F.col("hub.n").alias("a_n"))
            pairs = (placed.select("band", F.col("set_id").alias("b"), F.col("root").alias("b_root"), F.col("n").alias("b_n"))
                     .join(hubs, "band").filter(near))
        else:
            last = placed.join(open_bands.select("band"), "band", "left_semi").join(
                sets.select("set_id", "bits", *[folded(k).alias(f"f{k}") for k in range(FOLDED_WORDS)]), "set_id")
            own = ["root", "n", "bits", *[f"f{k}" for k in range(FOLDED_WORDS)]]
            left, right = (last.select("band", F.col("set_id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in own])
                           for side in "ab")
            # at the threshold, 100 - percent of 100 + percent shingles stand in one set only
            most = (F.col("a_n") + F.col("b_n")) * (100 - percent)
            unlike = sum((F.bit_count(F.col(f"a_f{k}").bitwiseXOR(F.col(f"b_f{k}"))) for k in range(FOLDED_WORDS)), F.lit(0))
            pairs = left.join(right, "band").filter(
                near & (F.col("a") < F.col("b")) & (unlike * (100 + percent) <= most)
                & (unlike_bits("a_bits", "b_bits") * (100 + percent) <= most))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        links = verified(staged(pairs, "candidate_pairs"), sets, percent)
        roots = connect(links if roots is None else links.union(roots.select("a", "b")))

    return (rows.drop("bands").join(roots.select(F.col("b").alias("set_id"), F.col("a").alias("known")), "set_id", "left")
            .withColumn("root", F.coalesce("known", "set_id")).drop("known"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    One row per row of ``docs``: ``id``, ``id_key``, ``text_key``,
    ``n_shingles``, ``set_id`` and ``component_id``, the smallest id reachable
    over links. Texts without words have no shingles and are linked with
    nothing. Null ids are never the smallest of a group that has others.
    """
    labelled = linked_rows(docs, id_col, text_col, width, percent)
    least = labelled.filter("n_shingles > 0").groupBy("root").agg(F.min("id").alias("least"))
    return (labelled.withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root"))).join(least, "root", "left")
            .withColumn("component_id", F.coalesce("least", "id")).drop("root", "least"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group, that with the smallest id.

    Columns do not change. Rows with a null id stay if their group has no other;
    which of several rows with one id stays is up to their texts' hashes. Rows
    without words are in no group and all stay.
    """
    rows = linked_rows(docs, id_col, text_col, width, percent).filter("n_shingles > 0")
    kept = (rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "text_key", "id_key")).alias("kept"))
            .select("kept.id_key", "kept.text_key"))
    worded = has_words(docs[text_col])
    # rows equal in id and text are merged before the shuffle, so that many of them do not meet in one task
    texts = (docs.filter(worded).select(F.struct("*").alias("doc"), *row_keys(docs, id_col, text_col))
             .dropDuplicates(["id_key", "text_key"]))
    return texts.join(kept, ["id_key", "text_key"], "left_semi").select("doc.*").union(docs.filter(~worded))
