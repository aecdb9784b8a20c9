"""Score searches against people's relevance labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.sources.tables import once_per_key

#: The thresholds compared: 0, 0.05, ..., 1.
THRESHOLDS = [i / 20 for i in range(21)]


def holding_labels(labels: DataFrame) -> DataFrame:
    """The judgement that holds for each question and chunk: (query_id, id, relevant).

    Skipped judgements do not count, and the latest of several does.
    """
    latest = F.max(F.struct("labeled_at", "label_id", "relevant")).alias("last")
    return (once_per_key(labels, "label_id").filter("relevant is not null")
            .groupBy("query_id", F.col("chunk_id").alias("id")).agg(latest)
            .select("query_id", "id", "last.relevant"))


def score_hits(hits: DataFrame, labels: DataFrame, questions: DataFrame) -> DataFrame:
    """Recall and reciprocal rank of ``hits`` for every question with a relevant chunk."""
    relevant = labels.filter("relevant").join(questions.select("query_id"), "query_id", "left_semi")
    return (relevant.join(hits.select("query_id", "id", "rank"), ["query_id", "id"], "left")
            .groupBy("query_id").agg(F.count("*").alias("n_relevant"), F.count("rank").alias("n_found"),
                                     F.min("rank").alias("first_rank"))
            .select("query_id", "n_relevant", "n_found", (F.col("n_found") / F.col("n_relevant")).alias("recall"), "first_rank",
                    F.coalesce(1 / F.col("first_rank"), F.lit(0.0)).alias("reciprocal_rank")))


def sweep_thresholds(hits: DataFrame, labels: DataFrame, questions: DataFrame) -> DataFrame:
    """What each threshold keeps, of the hits of all labelled questions.

    A hit's level is the number of thresholds that it reaches, a question's the
    level of its best hit. Both are counted by level in one pass; each threshold
    then adds up the few levels above or below it.
    """
    asked = labels.join(questions.select("query_id"), "query_id", "left_semi").groupBy("query_id").agg(
        F.bool_or("relevant").alias("answerable"))
    reached = F.filter(F.array(*map(F.lit, THRESHOLDS)), lambda t: (t <= F.col("score")) & ~F.isnan("score"))
    rated = (hits.join(asked.select("query_id"), "query_id", "left_semi").join(labels, ["query_id", "id"], "left")
             .select("query_id", F.size(reached).alias("level"), F.coalesce("relevant", F.lit(False)).alias("right")))
    kept = rated.groupBy("level").agg(F.count("*").alias("n_kept"), F.count_if("right").alias("n_right"))
    best = asked.join(rated.groupBy("query_id").agg(F.max("level").alias("level")), "query_id", "left")
    refused = best.groupBy(F.coalesce("level", F.lit(0)).alias("level")).agg(
        F.count("*").alias("n_refused"), F.count_if("answerable").alias("n_refused_wrongly"))
    last = F.lit(len(THRESHOLDS) - 1)
    below = kept.filter("level > 0").select(F.explode(F.sequence(F.lit(0), F.col("level") - 1)).alias("step"), "n_kept", "n_right")
    above = refused.filter(F.col("level") <= last).select(
        F.explode(F.sequence("level", last)).alias("step"), "n_refused", "n_refused_wrongly")
    counts = below.unionByName(above, allowMissingColumns=True)
    every = hits.sparkSession.range(len(THRESHOLDS)).select(F.col("id").cast("int").alias("step"))
    total = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_kept", "n_right", "n_refused", "n_refused_wrongly")}
    return (every.join(counts, "step", "left").groupBy("step").agg(*total.values())
            .select((F.col("step") / 20).alias("threshold"), "n_kept", "n_right",
                    F.when(F.col("n_kept") > 0, F.col("n_right") / F.col("n_kept")).alias("precision"),
                    "n_refused", "n_refused_wrongly"))
