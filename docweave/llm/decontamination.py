"""Benchmark decontamination through a positional inverted index.

The corpus index holds one posting (document, position) for every occurrence
of a word that some benchmark text uses. Each benchmark window is looked up by
its rarest word alone; the few places found are then compared word by word
with the document, so a match is always exact.

All steps are DataFrame expressions. Nothing of the corpus or the benchmark is
collected, and long documents are cut into blocks of ``BLOCK`` words, so one
very long document is many small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import row_keys, staged, words_of

#: Everything but ASCII digits and letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
BLOCK = 256
KEY = ["id_key", "text_key"]


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str,
                      window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Distinct benchmark texts as word arrays, and which items hold them.

    Texts without words are left out. Items that repeat a text share its row.
    """
    items = (benchmark.select(F.col(id_col).cast("string").alias("item_id"),
                              words_of(F.col(text_col), SEPARATORS).alias("item_words"))
             .filter(F.size("item_words") > 0)
             .withColumn("item_key", F.xxhash64("item_words")))
    texts = (items.select("item_key", "item_words").distinct()
             .withColumn("n", F.least(F.lit(window), F.size("item_words"))))
    return texts, items.select("item_key", "item_id").distinct()


def document_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Row keys and words of each document, computed once per row before words are exploded."""
    return docs.select(*row_keys(docs, id_col, text_col),
                       words_of(docs[text_col], SEPARATORS).alias("words"))


def build_index(docs: DataFrame, terms: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Postings (document, position, term) of every occurrence of ``terms``."""
    # the outer form spares a filter on the array size, which would split every text twice
    words = (document_words(docs, id_col, text_col)
             .select(*KEY, F.posexplode_outer("words").alias("at", "word")).filter("word is not null"))
    return words.select(*KEY, "at", F.xxhash64("word").alias("term")).join(terms, "term")


def lookup_terms(texts: DataFrame, index: DataFrame) -> DataFrame:
    """For each benchmark text, the words to look up and the windows each one covers.

    A window is looked up by its rarest word in the corpus (the leftmost of
    equals), so neighbouring windows share a lookup: rows hold the word's place
    ``anchor`` in the text and the first and last window start it serves.
    """
    counts = index.groupBy("term").count()
    places = (texts.select("item_key", "n", F.size("item_words").alias("size"),
                           F.posexplode("item_words").alias("anchor", "word"))
              .withColumn("term", F.xxhash64("word")))
    # a word that the corpus never uses sorts first, and its windows find nothing
    ranked = places.join(counts, "term", "left").withColumn(
        "rarity", F.struct(F.coalesce("count", F.lit(0)).alias("count"), "anchor", "term"))
    starts = ranked.select("item_key", "rarity", F.explode(F.sequence(
        F.greatest(F.lit(0), F.col("anchor") - F.col("n") + 1),
        F.least(F.col("anchor"), F.col("size") - F.col("n")))).alias("start"))
    return (starts.groupBy("item_key", "start").agg(F.min("rarity").alias("rarest"))
            .groupBy("item_key", F.col("rarest.term").alias("term"), F.col("rarest.anchor").alias("anchor"))
            .agg(F.min("start").alias("first"), F.max("start").alias("last")))


def find_occurrences(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                     window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """Every place where a benchmark window stands in a document.

    Returns (occurrences, items): occurrences have the document's two row keys,
    ``item_key``, the first word's position ``start`` and the length ``n``;
    items map ``item_key`` to ``item_id``. A text shorter than ``window`` words
    is one window. Null and empty texts on either side match nothing.
    """
    texts, items = benchmark_windows(benchmark, item_col, item_text_col, window)
    texts = staged(texts, "benchmark_texts")
    terms = staged(texts.select(F.explode("item_words").alias("word"))
                   .select(F.xxhash64("word").alias("term")).distinct(), "benchmark_terms")
    index = staged(build_index(docs, terms, id_col, text_col), "corpus_postings")
    lookups = staged(lookup_terms(texts, index), "benchmark_lookups")
    # rows equal in id and text are one document: their postings count once
    found = (index.join(lookups, "term").distinct().join(texts.drop("n"), "item_key")
             .withColumn("n", F.least(F.lit(window), F.size("item_words")))
             .withColumn("block", (F.col("at") / BLOCK).cast("int")).drop("term"))
    # each block also holds the words that a window can reach before and after it
    blocks = (document_words(docs, id_col, text_col).select(*KEY, "words", F.explode_outer(F.sequence(
                  F.lit(0), ((F.size("words") - 1) / BLOCK).cast("int"))).alias("block"))
              .withColumn("from", F.greatest(F.lit(0), F.col("block") * BLOCK - window + 1))
              .select(*KEY, "block", "from", F.array_join(F.slice(
                  "words", F.col("from") + 1, (F.col("block") + 1) * BLOCK + window - 1 - F.col("from")), " ")
                  .alias("block_text")))
    near = found.join(blocks, [*KEY, "block"])
    shift = F.col("at") - F.col("anchor")

    def equal_windows(block_words):
        return F.filter(F.sequence("first", "last"), lambda s: (shift + s >= 0) & (
            F.slice(block_words, F.greatest(shift + s - F.col("from"), F.lit(0)) + 1, F.col("n"))
            == F.slice("item_words", s + 1, F.col("n"))))

    # the block is split once, as the argument of the outer lambda
    matched = near.select(*KEY, "item_key", "n", shift.alias("shift"), F.explode(F.flatten(
        F.transform(F.array(F.split("block_text", " ")), equal_windows))).alias("start"))
    return matched.select(*KEY, "item_key", (F.col("shift") + F.col("start")).alias("start"), "n"), items


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  percent: int = 5) -> DataFrame:
    """How much of each document stands in the benchmark.

    One row per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside
    any occurrence of a benchmark window), ``n_items`` and ``items`` (ids of
    those items, sorted as text) and ``contaminated``: some word is hit, and
    at least ``percent`` in a hundred are. Null and empty texts have no words
    and are clean.
    """
    occurrences, items = find_occurrences(docs, benchmark, id_col, text_col, item_col, item_text_col, window)
    occurrences = staged(occurrences.distinct(), "benchmark_occurrences")
    before = Window.partitionBy(*KEY).orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n")
    hits = (occurrences.select(*KEY, "start", "n").distinct()
            .withColumn("covered_to", F.coalesce(F.max(end).over(before), F.lit(0)))
            .groupBy(*KEY).agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "covered_to"))).alias("n_hit")))
    named = (occurrences.select(*KEY, "item_key").distinct().join(items, "item_key")
             .groupBy(*KEY).agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    sizes = docs.select(F.col(id_col), *row_keys(docs, id_col, text_col),
                        F.size(words_of(docs[text_col], SEPARATORS)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (sizes.join(hits.join(named, KEY, "left"), KEY, "left")
            .select(F.col(id_col), "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
                    *KEY))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, all columns unchanged."""
    bad = contamination(docs, benchmark, **options).filter("contaminated").select(*KEY).distinct()
    id_key, text_key = row_keys(docs, options.get("id_col", "doc_id"), options.get("text_col", "text"))
    return docs.join(bad, (id_key == bad["id_key"]) & (text_key == bad["text_key"]), "left_anti")
