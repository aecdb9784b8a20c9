"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared storage and read it back.

    The written table cuts the lineage, survives lost executors and gives the
    planner true sizes for later joins.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def words_of(text: Column, separators: str) -> Column:
    """Lower-cased words of ``text`` between runs of ``separators``; null text has none."""
    words = F.array_remove(F.split(ascii_lower(text), separators), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def has_words(text: Column) -> Column:
    """Whether ``text`` holds anything but white space; null text does not."""
    return F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def row_keys(df: DataFrame, id_col: str, text_col: str) -> list[Column]:
    """Two hashes that name a row by its id and its text.

    Ids may repeat or be null; rows equal in both columns are one document.
    """
    return [F.xxhash64(df[id_col]).alias("id_key"),
            F.xxhash64(F.lit("text"), df[text_col]).alias("text_key")]
