"""Retrieval operators: corpus and query preparation, hits, and the texts
built from hits (search tool answer, context blocks, citations, prompts).

Hits are ``(query_id, rank, id, score)`` rows, at most k per question, so
every per-question fold here (``collect_list`` then ``array_sort``) works on
a bounded group.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.embedder import embed_text
from docweave.functions.text import format_fixed, has_text, shortest_decimal, source_name
from docweave.functions.vectors import EMBEDDING_DIM, well_formed
from docweave.operators import similarity

DEFAULT_THRESHOLD = 0.65

# Text for a question whose search finds nothing over the threshold;
# {threshold} takes the threshold in shortest decimal form.
NO_RESULT_MESSAGE = ("Nothing in the documents reached the similarity threshold ({threshold}); "
                     "the question may be outside their scope.")

# Grounded-answer prompt; {context} and {question} are replaced literally.
DEFAULT_PROMPT_TEMPLATE = (
    'Answer only from the context below. If it does not hold the answer, reply exactly: '
    '"The documents do not contain this answer."\n\nContext:\n{context}\n\nQuestion:\n{question}\n\nAnswer:'
)
REFUSAL = "The documents do not contain this answer."


def stored_corpus(chunks: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Searchable stored chunks: non-blank text, well-formed embedding.

    Copies of a row (equal id) are left in; the similarity join treats them
    as one, which saves a shuffle of the whole corpus.
    """
    return (chunks.filter(has_text("chunk") & well_formed("embedding", dim))
            .select("id", F.col("embedding").alias("vec")))


def stored_queries(questions: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Questions with a well-formed stored embedding."""
    return (questions.filter(well_formed("embedding", dim))
            .select("query_id", F.col("embedding").alias("vec")))


def offline_corpus(chunks: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Non-blank chunks embedded from their text by the hashing embedder.

    The sums are whole numbers and stay unscaled: the search divides by the
    norm in double, so that equal scores stay equal."""
    return (chunks.filter(has_text("chunk"))
            .select("id", embed_text("chunk", dim).alias("vec")))


def offline_queries(questions: DataFrame, dim: int = EMBEDDING_DIM, id_col: str = "query_id",
                    text_col: str = "question") -> DataFrame:
    """Non-blank questions embedded like the chunks, unscaled."""
    return (questions.filter(has_text(text_col))
            .select(F.col(id_col).alias("query_id"), embed_text(text_col, dim).alias("vec")))


def knn_stored(chunks: DataFrame, questions: DataFrame, k: int) -> DataFrame:
    """Exact top-k by cosine between stored question and chunk embeddings."""
    return similarity.knn(stored_corpus(chunks), stored_queries(questions), k)


def knn_offline(chunks: DataFrame, questions: DataFrame, k: int, **kw) -> DataFrame:
    """Exact top-k by cosine of offline embeddings."""
    return similarity.knn(offline_corpus(chunks), offline_queries(questions, **kw), k)


def with_text(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Hits with the path and chunk text of their id."""
    return similarity.attach_chunks(hits, chunks)


def filter_by_score(hits: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Hits with score >= threshold (NaN never passes); ranks are kept."""
    return hits.filter((F.col("score") >= F.lit(float(threshold))) & ~F.isnan("score"))


def unanswered_queries(questions: DataFrame, kept: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Questions without a kept hit, with the reason: no usable embedding, or
    nothing over the threshold."""
    answered = kept.select("query_id").distinct()
    reason = F.when(well_formed("embedding", dim), F.lit("below_threshold")).otherwise(F.lit("no_embedding"))
    return (questions.join(answered, "query_id", "left_anti")
            .select("query_id", "question", reason.alias("reason")))


def _ordered_fold(hits: DataFrame, block: Column, sep: str, name: str) -> DataFrame:
    """Per question: blocks joined in rank order, and how many there are."""
    grouped = hits.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), block.alias("b")))).alias("blocks"))
    return grouped.select("query_id", F.size("blocks").cast("int").alias(f"n_{name}"),
                          F.array_join(F.transform("blocks", lambda x: x["b"]), sep).alias(name))


def format_search_results(questions: DataFrame, hits: DataFrame,
                          threshold: float = DEFAULT_THRESHOLD,
                          message: str = NO_RESULT_MESSAGE) -> DataFrame:
    """The search tool's text for every question: kept hits as
    '\\n[Source {rank}] (Score: {s}) - {file name}\\n{chunk}' joined with
    '\\n', or the no-result message."""
    kept = filter_by_score(hits, threshold)
    block = F.concat(F.lit("\n[Source "), F.col("rank").cast("string"), F.lit("] (Score: "),
                     format_fixed("score", 4), F.lit(") - "), source_name("path"), F.lit("\n"),
                     F.col("chunk"))
    folded = _ordered_fold(kept, block, "\n", "hits")
    none = message.replace("{threshold}", shortest_decimal(threshold))
    return (questions.select("query_id").join(folded, "query_id", "left")
            .select("query_id", F.coalesce("hits", F.lit(none)).alias("result"),
                    F.coalesce("n_hits", F.lit(0)).cast("int").alias("n_hits")))


def format_scores(hits: DataFrame) -> DataFrame:
    """Scores as prompt text (3 decimals) and tool text (4 decimals)."""
    return hits.select("query_id", "rank", format_fixed("score", 3).alias("score3"),
                       format_fixed("score", 4).alias("score4"))


def assemble_context(hits: DataFrame, with_scores: bool = True) -> DataFrame:
    """Numbered source blocks in rank order, joined with blank lines."""
    head = F.concat(F.lit("Source "), F.col("rank").cast("string"))
    if with_scores:
        head = F.concat(head, F.lit(" (Score: "), format_fixed("score", 3), F.lit(")"))
    folded = _ordered_fold(hits, F.concat(head, F.lit("\n"), F.col("chunk")), "\n\n", "context")
    return folded.select("query_id", F.col("n_context").alias("n_sources"), "context")


SOURCE_TYPE = "array<struct<rank:int,id:bigint,path:string,score:double,chunk:string>>"


def collect_sources(hits: DataFrame) -> DataFrame:
    """Ordered sources of each question and its citation lines
    '{rank}. {file name} (Score: {s})'."""
    grouped = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", "id", "path", "score", "chunk"))).alias("sources"))

    def line(s):
        return F.concat(s["rank"].cast("string"), F.lit(". "), source_name(s["path"]),
                        F.lit(" (Score: "), format_fixed(s["score"], 4), F.lit(")"))

    return grouped.select("query_id", "sources",
                          F.array_join(F.transform("sources", line), "\n").alias("citations"))


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Replace ``{name}`` placeholders literally with column values.

    The template is cut at its placeholders once, on the driver, and the
    pieces are concatenated with the columns, so text inside the values is
    never expanded again.
    """
    pattern = "|".join(re.escape("{" + k + "}") for k in values)
    parts, pos = [], 0
    for m in re.finditer(pattern, template):
        parts.append(F.lit(template[pos:m.start()]))
        parts.append(values[m.group(0)[1:-1]])
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def build_prompts(questions: DataFrame, contexts: DataFrame,
                  template: str = DEFAULT_PROMPT_TEMPLATE) -> DataFrame:
    """The prompt of every question with text: the template filled with its
    context ('' without hits) and the question as stored."""
    joined = (questions.filter(F.col("question").isNotNull()).select("query_id", "question")
              .join(contexts.select("query_id", "context"), "query_id", "left"))
    prompt = fill_template(template, {"context": F.coalesce("context", F.lit("")),
                                      "question": F.col("question")})
    return joined.select("query_id", "question", prompt.alias("prompt"))


def coverage_by_session(questions: DataFrame, kept: DataFrame) -> DataFrame:
    """Per session: questions asked, questions with a kept hit, and the share."""
    answered = kept.select("query_id").distinct().withColumn("answered", F.lit(1))
    return (questions.select("query_id", "session_id").join(answered, "query_id", "left")
            .groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("n_questions"),
                 F.count("answered").alias("n_answered"))
            .withColumn("share", F.col("n_answered") / F.col("n_questions")))
