"""Find toxic documents from confirmed examples and unlabelled text.

Only positives are confirmed; all other text is unlabelled and holds some toxic
documents too. The share of toxic documents in the population (the class prior)
corrects the risk for them: what unlabelled text costs as clean, less what the
positives among it would cost. That difference estimates the risk of clean text
and cannot be negative, so training steps back whenever it falls below zero.

Features are hashed words and beginnings of words. How many documents hold each
is counted over the whole corpus; those that set the positives apart most clearly
enter a linear classifier by their density in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.shingles import BLOCK_BYTES, SPACES, mix
from docweave.llm.spans import SpanHashes, blocks, byte_set, word_spans

GAPS = SPACES | byte_set(*b".,;:!?\"()*#&$%")
#: Bits of a feature's hash, and lengths in bytes of the beginnings of words.
BITS, BEGINNINGS = 20, (5, 7, 9)
#: Features of the classifier, and by how many standard errors each must set positives apart.
N_FEATURES, CLEAR = 1024, 4.0
#: At most so many confirmed positives are learned from, and the classifier is fitted on
#: as many unlabelled rows, both spread evenly by a hash of their id. How many documents
#: hold a feature is counted over all rows.
MAX_TRAINING_ROWS = 10_000


def text_features(text: str | None) -> tuple[np.ndarray, int]:
    """Hashed features of a whole text, repeats included, and its number of words."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    found, n_words = [], 0
    for start, end in blocks(data, GAPS, BLOCK_BYTES):
        starts, ends = word_spans(data[start:end], GAPS)
        hashes = SpanHashes(data[start:end])
        found.append(hashes.of(starts, ends))
        n_words += len(starts)
        for length in BEGINNINGS:
            at = starts[ends - starts >= length]
            found.append(mix(hashes.of(at, at + length)))
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64) if found else np.zeros(0, np.int64), n_words


def feature_counts(rows: DataFrame) -> DataFrame:
    """(feature, positives, documents): how many rows of (positive, text) hold each feature.

    The row with feature -1 counts the rows themselves.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, last = np.zeros((2, (1 << BITS) + 1), np.int64), np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for positive, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held, _ = text_features(text.as_py())
                # each feature keeps the place of one of its uses, which counts it once
                places = np.arange(len(held))
                last[held] = places
                once = np.append(held[last[held] == places], 1 << BITS)
                totals[1, once] += 1
                if positive:
                    totals[0, once] += 1
        used = np.flatnonzero(totals[1])
        names = np.where(used == 1 << BITS, -1, used)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names, totals[0, used], totals[1, used])],
                                         names=["feature", "positives", "documents"])
    return (rows.mapInArrow(count, "feature bigint, positives bigint, documents bigint")
            .groupBy("feature").agg(F.sum("positives").alias("positives"), F.sum("documents").alias("documents")))


def telling_features(counts: DataFrame) -> tuple[np.ndarray, int, int]:
    """Features that positives hold far more often than other text, and the
    numbers of positives and rows. At most 2**BITS counts reach the driver."""
    held = counts.filter("positives > 0 or feature = -1").toArrow()
    table = np.stack([held[name].to_numpy() for name in ("feature", "positives", "documents")], axis=1)
    table = table[np.argsort(table[:, 0])]
    if not len(table):
        return np.zeros(0, np.int64), 0, 0
    (_, positives, rows), table = table[0], table[1:]
    share, base = (table[:, 1] + 0.5) / (positives + 1), (table[:, 2] + 0.5) / (rows + 1)
    clear = (share - base) / np.sqrt(base * (1 - base) / max(1, positives) + 1e-12)
    best = np.argsort(-clear, kind="stable")[:N_FEATURES]
    return table[best[clear[best] > CLEAR], 0], int(positives), int(rows)


def densities(text: str | None, place: np.ndarray, size: int) -> np.ndarray:
    """How dense each chosen feature is in a text; ``place`` gives its column or -1."""
    held, n_words = text_features(text)
    at = place[held]
    return np.log1p(100 * np.bincount(at[at >= 0], minlength=size) / max(1, n_words))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearModel:
    """A column for each chosen feature (or -1), weights and the intercept."""

    place: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        return float(sigmoid(densities(text, self.place, len(self.weights)) @ self.weights + self.intercept))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
        ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of least non-negative risk under the logistic loss.

    The risk is ``prior`` times the loss of positives, plus the risk of clean
    text: the loss of unlabelled rows as clean less ``prior`` times that of
    positives as clean. Where the latter is negative, the step raises it again.
    """
    size = positive.shape[1]
    theta = np.append(np.zeros(size), np.log(prior / (1 - prior)))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        weights = theta[:-1].astype(np.float32)
        p, u = (x @ weights + theta[-1] for x in (positive, unlabelled))
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        as_clean_p, as_clean_u = -prior * sigmoid(p) / len(p), sigmoid(u) / len(u)
        if clean_risk >= 0:
            slope_p, slope_u = as_clean_p - prior * sigmoid(-p) / len(p), as_clean_u
        else:
            slope_p, slope_u = -as_clean_p, -as_clean_u
        slope = np.append(slope_p.astype(np.float32) @ positive + slope_u.astype(np.float32) @ unlabelled + ridge * theta[:-1], slope_p.sum() + slope_u.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        theta -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train(docs: DataFrame, positives: Column, prior: float, max_rows: int = MAX_TRAINING_ROWS) -> LinearModel:
    """Fit to rows of (id, text), all taken as unlabelled, and the ``positives`` among them.

    Without positives, or where nothing sets them apart, every text scores ``prior``.
    """
    rows = docs.select(F.coalesce(positives, F.lit(False)).alias("positive"), "text", F.xxhash64("id").alias("draw"))
    chosen, n_positive, n_rows = telling_features(feature_counts(rows.select("positive", "text")))
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(len(chosen))
    model = LinearModel(place, np.zeros(len(chosen)), float(np.log(prior / (1 - prior))))
    if not len(chosen):
        return model

    @F.arrow_udf("array<float>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([densities(t.as_py(), place, len(chosen)).astype(np.float32) for t in texts], pa.list_(pa.float32()))

    def sample(part: DataFrame, n: int) -> np.ndarray:
        # a little more than asked for is drawn by hash, so that few texts are measured
        share = min(1.0, 1.1 * max_rows / n)
        drawn = part.filter((F.pmod("draw", F.lit(1 << 30)) <= int(share * (1 << 30))))
        taken = drawn.select("draw", measured("text").alias("x")).orderBy("draw").limit(max_rows).toArrow()
        return taken["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(chosen))

    model.weights, model.intercept = fit(sample(rows.filter("positive"), n_positive), sample(rows, n_rows), prior)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", prior: float | None = None) -> DataFrame:
    """Train on the rows for which ``training`` holds and score all.

    Returns id and ``score`` (0 to 1, higher is more toxic) for every row of
    ``docs``. ``training`` is a condition on a column named ``id``. Of the labels,
    only the confirmed positives are learned from, and their share among labelled
    training rows as the class prior, unless ``prior`` gives it. Repeated labels
    of an id count once, by their mean rounded to 0 or 1. Null and empty texts
    have no features and get the score of a text without signs.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.groupBy(F.col(id_col).alias("id")).agg((F.round(F.avg(label_col)) == 1).alias("toxic"))
    if prior is None:
        seen = known.filter(training).agg(F.count("toxic"), F.count_if("toxic")).first()
        prior = (seen[1] + 1) / (seen[0] + 2)
    # few enough ids to be sent to every task, so that no text is shuffled
    confirmed = known.filter(training & F.col("toxic")).orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_ROWS).select("id", "toxic")
    model = train(rows.filter(training).join(F.broadcast(confirmed), "id", "left"), F.col("toxic"), prior)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return rows.select("id", score("text").alias("score"))
