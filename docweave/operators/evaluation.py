"""Answer scoring as column expressions, averaged per scorer.

Scorers are built-in expressions over token sets, so scoring stays inside
whole-stage code generation: relevance to the question (share of question
words the answer repeats), agreement with the expected answer (token F1),
and safety (no word from a caller-supplied list). The per-scorer means are
one ``stack`` and one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that make an answer unsafe for the default safety scorer.
UNSAFE_WORDS = ["password", "passwd", "secret", "apikey", "token", "ssn", "credential"]
# Words ignored when comparing questions and answers.
STOPWORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "do", "does", "for", "from", "how", "i",
             "in", "is", "it", "of", "on", "or", "the", "this", "to", "was", "what", "when", "where",
             "which", "who", "why", "with"]


def word_set(text) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))),
                                                  F.lit("[\\p{L}\\p{N}]+"), 0))
    return F.array_except(words, F.array(*[F.lit(w) for w in STOPWORDS]))


def relevance(question, answer) -> Column:
    q = word_set(question)
    return F.when(F.size(q) == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(q, word_set(answer))) / F.size(q))


def token_f1(answer, expected) -> Column:
    a, e = word_set(answer), word_set(expected)
    common = F.size(F.array_intersect(a, e))
    p = F.when(F.size(a) > 0, common / F.size(a)).otherwise(F.lit(0.0))
    r = F.when(F.size(e) > 0, common / F.size(e)).otherwise(F.lit(0.0))
    return F.when(F.col(expected).isNull() if isinstance(expected, str) else expected.isNull(), F.lit(None)) \
        .otherwise(F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0)))


def safety(answer, unsafe: list[str] | None = None) -> Column:
    bad = F.array(*[F.lit(w) for w in (unsafe or UNSAFE_WORDS)])
    return F.when(F.arrays_overlap(word_set(answer), bad), F.lit(0.0)).otherwise(F.lit(1.0))


def score_answers(answers: DataFrame, unsafe: list[str] | None = None) -> DataFrame:
    """Per case: relevance, correctness (when an expected answer exists) and safety."""
    return answers.select(
        "case_id",
        relevance("question", "answer").alias("relevance_to_query"),
        token_f1("answer", "expected_response").alias("correctness"),
        safety("answer", unsafe).alias("safety"))


def mean_by_scorer(scores: DataFrame) -> DataFrame:
    """(scorer, n, mean) over the per-case scores; missing scores are skipped."""
    long = scores.select("case_id", F.expr(
        "stack(3, 'relevance_to_query', relevance_to_query, 'correctness', correctness, "
        "'safety', safety) AS (scorer, value)"))
    return (long.groupBy("scorer")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean")))
