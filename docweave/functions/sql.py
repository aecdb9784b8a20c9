"""Registering the pipeline's row functions for use in SQL.

* ``split_document(text, size, overlap)``: table function, one row per chunk
  (use with ``LATERAL``);
* ``parse_document(path, content)``: the parse struct of a file's bytes;
* ``generate_text(prompt)``: the model's answer struct (response, error,
  attempts), with bounded retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from docweave.operators import chunking
from docweave.operators.generation import generation_udf
from docweave.operators.parsing import OfflineParser, parse_blocks
from docweave.sources.parsed import PARSED_CONTENT


def _parse_udf(parser):
    @F.pandas_udf(PARSED_CONTENT)
    def parse_document(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        files = (pd.DataFrame({"path": paths, "content": contents}) for paths, contents in batches)
        for _, rows in parse_blocks(files, parser):
            yield pd.DataFrame({"document": [r["document"] for r in rows],
                                "error": [r["error"] for r in rows]})
    return parse_document


def register_sql_functions(spark: SparkSession, parser=None, model=None) -> None:
    """Register ``split_document``, ``parse_document`` and ``generate_text``."""
    chunking.register_sql_functions(spark)
    spark.udf.register("parse_document", _parse_udf(parser or OfflineParser()))
    spark.udf.register("generate_text", generation_udf(model))
