"""Language of texts and pages from several kinds of evidence.

The text's likelihood under each language comes from counts of hashed
three-byte sequences. It is combined, by Bayes' rule, with the language that
the markup or the supplier declares and with a prior for the host, which is
smoothed towards its address suffix, and that towards all rows. Declared
languages and priors are learned from all rows by grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import row_keys, staged

SLOTS = 1 << 14
#: Neighbouring sequences overlap, so each counts for less than a whole observation.
TEXT_WEIGHT = 0.3
#: Rows that a smoothed prior counts for.
PRIOR_ROWS = 20.0
#: Text that fits no language better than random letters do.
UNKNOWN = "und"

#: Letters in lower case; everything that is no letter becomes a space.
FOLD = np.full(256, 32, np.uint32)
FOLD[97:123], FOLD[65:91], FOLD[128:] = np.arange(97, 123), np.arange(97, 123), np.arange(128, 256)


def sequences(text: str | None) -> np.ndarray:
    """Slots of the three-byte sequences of ``text`` that hold a letter."""
    data = FOLD[np.frombuffer((f" {text or ''} ").encode(), np.uint8)]
    data = data[np.r_[True, (data[1:] != 32) | (data[:-1] != 32)]]  # one space between words
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - 14)


def train_text_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities (slot, language) from all labelled rows.

    Each task sums what it reads, so Spark merges at most ``SLOTS`` counts per
    language and task. Language codes are a small closed set.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                slots = sequences(text.as_py())
                total = sums.setdefault(lang, np.zeros(SLOTS, np.int64))
                total += np.bincount(slots, minlength=SLOTS)
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(total[at], pa.int64())], names=["lang", "slot", "n"])

    counts = (docs.filter(F.col(lang_col).isNotNull()).select(lang_col, text_col)
              .mapInArrow(count, "lang string, slot int, n bigint")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts["lang"]))
    table = np.full((SLOTS, len(languages) + 1), 0.5)
    table[counts["slot"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    table[:, -1] = 1.0  # all sequences alike: no language
    return [*languages, UNKNOWN], np.log(table / table.sum(axis=0)).astype(np.float32)


def text_evidence(model: np.ndarray, column: Column) -> Column:
    """Weighted log-likelihood of each text under each language of ``model``."""
    @F.arrow_udf("array<double>")
    def likelihood(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            used = np.bincount(sequences(text.as_py()), minlength=SLOTS)
            at = np.flatnonzero(used)
            logs = TEXT_WEIGHT * (used[at] @ model[at].astype(float))
            logs[-1] += 0.0 if len(at) else 50.0  # no letters, no language
            rows.append(logs)
        return pa.array(rows, pa.list_(pa.float64()))
    return likelihood(column)


def posterior(logs: Column) -> Column:
    """Probabilities from unnormalised log values."""
    raised = F.transform(F.array(F.array_max(logs)), lambda top: F.transform(logs, lambda x: F.exp(x - top)))[0]
    return F.transform(F.array(raised), lambda all_: F.transform(
        all_, lambda x: x / F.aggregate(all_, F.lit(0.0), lambda a, b: a + b)))[0]


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text: Column, declared: Column, host: Column,
             suffix: Column, keep: list[Column]) -> DataFrame:
    """Language of every row of ``docs``: the columns ``keep``, ``language``,
    ``probability`` and ``accepted`` (a language was found).

    ``declared``, ``host`` and ``suffix`` may be null, and then say nothing.
    Texts without letters have no language of their own: they are rejected.
    """
    names, table = model
    known = F.lit(len(names) - 1)
    rows = docs.select(F.struct(*keep).alias("kept"), F.lower(F.substring_index(declared, "-", 1)).alias("declared"),
                       host.alias("host"), suffix.alias("suffix"), text_evidence(table, text).alias("text_logs"))
    rows = staged(rows.withColumn("text_only", posterior(F.col("text_logs"))), "language_evidence")

    def sums(by: list[str], name: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.array(*[F.sum(F.col("text_only")[k]) for k in range(len(names))]).alias(name))

    def smoothed(counts: Column, towards: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, towards, lambda c, p: (c + PRIOR_ROWS * p) / (total + PRIOR_ROWS))

    best = lambda logs: F.element_at(F.array(*map(F.lit, names)), F.array_position(logs, F.array_max(logs)).cast("int"))
    overall, agree = rows.agg(
        F.array(*[F.avg(F.col("text_only")[k]) for k in range(len(names))]),
        # how often a declared language agrees with the text
        F.avg((best(F.col("text_logs")) == F.col("declared")).cast("double"))).first()
    overall = [(p or 0.0) + 1e-6 for p in overall]
    agree = min(max(agree if agree is not None else 0.5, 0.5), 0.99)
    everywhere = F.array(*map(F.lit, overall))
    by_suffix = sums(["suffix"], "suffix_sums").filter("suffix is not null").withColumn(
        "suffix_prior", smoothed(F.col("suffix_sums"), everywhere)).drop("suffix_sums")
    by_host = sums(["host"], "host_sums").filter("host is not null")
    said = F.array(*[F.when(F.col("declared").isNull() | ~F.col("declared").isin(names[:-1]), 0.0)
                     .when(F.col("declared") == n, float(np.log(agree)))
                     .otherwise(float(np.log((1 - agree) / max(1, len(names) - 1)))) for n in names])
    joined = rows.join(by_suffix, "suffix", "left").join(by_host, "host", "left")
    # a row's own text must not count again through its host
    others = F.coalesce(F.zip_with("host_sums", "text_only", lambda a, b: F.greatest(a - b, F.lit(0.0))),
                        F.array_repeat(F.lit(0.0), len(names)))
    prior = smoothed(others, F.coalesce("suffix_prior", everywhere))
    logs = F.zip_with(F.zip_with("text_logs", said, lambda a, b: a + b), prior, lambda a, b: a + F.log(b))
    # whether there is any language is for the text alone to say
    found = joined.withColumn("fused", posterior(F.slice(logs, 1, known))).withColumn(
        "none", F.col("text_only")[len(names) - 1] >= 0.5)
    return found.select("kept.*", F.when(F.col("none"), UNKNOWN).otherwise(best(F.col("fused"))).alias("language"),
                        F.when(F.col("none"), F.col("text_only")[len(names) - 1]).otherwise(F.array_max("fused"))
                        .alias("probability"), (~F.col("none")).alias("accepted"))


def identify_documents(docs: DataFrame) -> DataFrame:
    """``identify`` for documents (doc_id, text, lang, source): the supplier's
    language is the declared one, and the source stands for the host."""
    nothing = F.lit(None).cast("string")
    return identify(docs, train_text_model(docs), F.col("text"), F.col("lang"), F.col("source"), nothing,
                    [F.col("doc_id"), *row_keys(docs, "doc_id", "text")])


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents that have a language, all columns unchanged."""
    rejected = identify_documents(docs).filter("not accepted").select("id_key", "text_key").distinct()
    id_key, text_key = row_keys(docs, "doc_id", "text")
    return docs.join(rejected, (id_key == rejected["id_key"]) & (text_key == rejected["text_key"]), "left_anti")


def identify_pages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``identify`` for pages (page_id, url, html): text without tags, the
    ``lang`` attribute of the markup, the host and its address suffix. The
    text model comes from ``docs``."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    lang = F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-zA-Z-]+)", 1)
    body = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    return identify(pages, train_text_model(docs), body, F.nullif(lang, F.lit("")), F.nullif(host, F.lit("")),
                    F.nullif(F.substring_index(host, ".", -1), F.lit("")), [F.col("page_id")])
