"""Remove passages of several lines that repeat across documents.

A rolling hash runs over every two neighbouring lines; blank lines do not count.
Where its value occurs at one place of the corpus only, no repeated passage goes
on, so a chunk ends there. These boundaries depend on nothing but the lines
themselves: a passage is found alike whatever stands before or after it. The
bytes behind equal values are compared. The first place keeps its lines, and
later ones lose theirs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import has_words, row_keys, staged

KEY = ["id_key", "text_key"]
#: A single line is a passage of its own if it has at least so many words.
MIN_WORDS = 50
#: Marks that make up more than this share of all places are joined by broadcast.
#: There are fewer than ``1 / HOT`` of them.
HOT = 1e-4


def line_marks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The hash ``mark`` of every two neighbouring lines and of every long line,
    with its document's keys and the numbers of its ``first`` and ``last`` line."""
    numbered = F.transform(F.split(docs[text_col], "\n"), lambda line, at: F.when(has_words(line), F.struct(
        at.alias("at"), F.xxhash64(line).alias("hash"),
        # fifty words take at least 99 characters
        F.when(F.length(line) >= 2 * MIN_WORDS - 1, F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")) >= MIN_WORDS)
        .otherwise(False).alias("long"))))
    lines = docs.select(F.struct(F.col(id_col)).alias("doc"), *row_keys(docs, id_col, text_col),
                        F.array_compact(numbered).alias("lines"))
    following = F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1)))
    both = lines.select("doc", *KEY, F.explode(F.zip_with("lines", following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("x"))

    def mark(last: str, value: Column, holds: Column) -> Column:
        return F.when(holds, F.struct(F.col("x.a.at").alias("first"), F.col(last).alias("last"), value.alias("mark")))
    pair = mark("x.b.at", F.xxhash64("x.a.hash", "x.b.hash"), F.col("x.b").isNotNull())
    alone = mark("x.a.at", F.xxhash64(F.lit("line"), "x.a.hash"), F.col("x.a.long"))
    return both.select("doc", *KEY, F.explode(F.array_compact(F.array(pair, alone))).alias("m")).select("doc", *KEY, "m.*")


def repeated_marks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Places of marks that occur elsewhere too, and whether the same lines stand
    earlier (by document id, then place)."""
    marks = staged(line_marks(docs, id_col, text_col), "line_marks")
    place = F.struct("doc", *KEY, "first")
    keepers = staged(marks.groupBy("mark").agg(F.count("*").alias("places"), F.min(place).alias("keeper"))
                     .filter("places > 1"), "repeated_marks")
    hot = F.col("places") > HOT * marks.count()
    frequent = F.broadcast(keepers.filter(hot))
    found = (marks.join(frequent, "mark")
             .unionByName(marks.join(frequent, "mark", "left_anti").join(keepers.filter(~hot), "mark")))
    return found.select(*KEY, "first", "last", "mark", (place != F.col("keeper")).alias("repeats"))


def by_document(docs: DataFrame, places: DataFrame, id_col: str, text_col: str, *fields: str) -> DataFrame:
    """``docs`` with an array ``places`` of their rows of that table, in order; null for none."""
    lists = places.groupBy(*KEY).agg(F.array_sort(F.collect_set(F.struct(*fields))).alias("places"))
    id_key, text_key = row_keys(docs, id_col, text_col)
    return docs.join(lists, (id_key == lists["id_key"]) & (text_key == lists["text_key"]), "left").select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "places")


def differing_marks(docs: DataFrame, found: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Marks that stand for lines of different bytes."""
    lines = F.split(F.col("doc")[text_col], "\n")
    texts = F.transform(F.array(lines), lambda text: F.transform("places", lambda p: F.struct(
        p["mark"].alias("mark"), F.concat_ws("\n", text[p["first"]], F.when(p["last"] > p["first"], text[p["last"]])).alias("lines"))))[0]
    return (by_document(docs, found, id_col, text_col, "first", "last", "mark").filter("places is not null")
            .select(F.explode(texts).alias("x")).groupBy("x.mark")
            .agg(F.min("x.lines").alias("low"), F.max("x.lines").alias("high")).filter("low != high").select("mark"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             keep_emptied: bool = True) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text_col``.

    A line goes if it and a neighbour stand side by side at an earlier place, or
    if it has ``MIN_WORDS`` words and stands there alone. Its first place in the
    corpus always stays. All columns stay. A document that only repeats others is
    left without words, or leaves the table if ``keep_emptied`` is false; all
    other rows stay. Null and empty texts do not change, nor do the order and the
    bytes of the lines that stay. Rows equal in id and text get equal results.
    Should two different pairs of lines share a hash, both stay.
    """
    found = staged(repeated_marks(docs, id_col, text_col), "repeated_places")
    differing = staged(differing_marks(docs, found, id_col, text_col), "differing_marks")
    repeats = found.filter("repeats").join(differing, "mark", "left_anti")

    @F.arrow_udf("string")
    def without(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, cuts in zip(texts, places):
            text, cuts = text.as_py(), cuts.as_py()
            if cuts:
                lines, kept, at = text.split("\n"), [], 0
                for cut in cuts:
                    kept += lines[at:cut["first"]]
                    at = max(at, cut["last"] + 1)
                text = "\n".join(kept + lines[at:])
            out.append(text)
        return pa.array(out, pa.string())

    text = F.col("doc")[text_col]
    # called non-deterministic, the cut is made once and not again for the filter
    cut = without.asNondeterministic()(text, F.col("places")).alias(text_col)
    rows = by_document(docs, repeats, id_col, text_col, "first", "last").select(
        F.struct(*[cut if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns]).alias("doc"),
        (F.col("places").isNotNull() & has_words(text)).alias("had_words"))
    if not keep_emptied:
        rows = rows.filter(~F.col("had_words") | has_words(F.col("doc")[text_col]))
    return rows.select("doc.*")
