"""Score documents for quality with an additive model over text features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.additive import AdditiveModel, fit
from docweave.llm.common import staged
from docweave.llm.shingles import mix, word_hashes

FEATURES = ("log_words", "log_lines", "word_length", "letters", "capitals", "digits", "stops", "marks", "spaces",
            "top_mark", "distinct_words", "distinct_runs", "distinct_lines", "top_word", "words_per_line")
#: The model is fitted on at most so many labelled rows, spread evenly by a hash of their id.
MAX_TRAINING_ROWS = 30_000

KIND = np.zeros(256, np.int64)  # 0 other bytes, 1 small letters, 2 capitals, 3 digits, 4 stops, 5 marks, 6 spaces
KIND[33:128], KIND[48:58], KIND[65:91], KIND[97:123], KIND[128:] = 5, 3, 2, 1, 1
KIND[[ord(c) for c in ".,;:'-"]] = 4
KIND[[32, 9, 10, 11, 12, 13]] = 6


def features(text: str | None) -> np.ndarray:
    """Shape of the whole text in numbers; null and empty texts give zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    words = word_hashes(text)
    out = np.zeros(len(FEATURES))
    if not len(words):
        return out
    counts = np.bincount(data, minlength=256)
    kinds = np.bincount(KIND, counts, 7) / len(data)
    lines = text.split("\n")
    _, repeats = np.unique(words, return_counts=True)
    runs = mix(mix(words[:-2] + mix(words[1:-1])) + words[2:]) if len(words) > 2 else words[:1]
    out[:] = (np.log1p(len(words)), np.log1p(len(lines)), len(data) / len(words), kinds[1], kinds[2], kinds[3],
              kinds[4], kinds[5], kinds[6], counts[KIND == 5].max() / len(data), len(repeats) / len(words),
              len(np.unique(runs)) / len(runs), len(set(lines)) / len(lines), repeats.max() / len(words),
              np.log1p(len(words) / len(lines)))
    return out


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    """``FEATURES`` of each text."""
    return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))


def train(rows: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit to ``rows`` (id, features, label). Null labels are left out."""
    sample = (rows.filter("label is not null").select(F.xxhash64("id").alias("draw"), "features", "label")
              .orderBy("draw").limit(max_rows).toPandas())
    x = np.array(sample["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, sample["label"].to_numpy(float))


def score(model: AdditiveModel, column: Column) -> Column:
    """Probability of good quality from a column of features."""
    shared = model

    @F.arrow_udf("double")
    def apply(values: pa.Array) -> pa.Array:
        x = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
        return pa.array(shared.score(x), pa.float64())

    return apply(column)


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Train on labelled documents for which ``training`` holds and score all.

    Returns id and ``score`` (0 to 1, higher is better) for every row of
    ``docs``. ``training`` is a condition on a column named ``id``. Only texts
    enter the features. Repeated labels of an id count once, by their mean
    rounded to 0 or 1; ids without a label are scored as well.
    """
    rows = staged(docs.select(F.col(id_col).alias("id"), text_features(text_col).alias("features")), "text_features")
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.round(F.avg(label_col)).alias("label"))
    model = train(rows.filter(training).join(known, "id"))
    return rows.select("id", score(model, F.col("features")).alias("score"))
