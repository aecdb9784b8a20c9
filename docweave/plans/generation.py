"""Generation jobs: batch answers, model calls over a column, agent evaluation,
and catalog functions as tools."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import agent_log, agent_run, evaluation, function_tools, generation, judging, retrieval
from docweave.operators.function_tools import FunctionTool
from docweave.plans import retrieval as retrieval_jobs
from docweave.plans.agent import offline_agent_model
from docweave.session import new_run_dir
from docweave.sources.tables import once_per_key, read_table, write_table


def answer_questions(spark: SparkSession, data_dir: str, model=None, k: int = 4) -> DataFrame:
    """Answer every question: retrieve k chunks, build the prompt, generate
    once per question (output written as a table before use), and attach the
    ordered sources."""
    chunks = read_table(spark, data_dir, "chunk_vectors")
    questions = read_table(spark, data_dir, "questions")
    hits = retrieval.with_text(retrieval.knn_stored(chunks, questions, k), chunks) \
        .select("query_id", "rank", "id", "path", "chunk", "score")
    out = new_run_dir(spark, "answer_questions")
    write_table(hits, f"{out}/hits")
    hits = spark.read.parquet(f"{out}/hits")
    prompts = retrieval.build_prompts(questions, retrieval.assemble_context(hits))
    answered = generation.llm_query(prompts, "prompt", model, out="answer")
    write_table(answered.select("query_id", "question", "prompt", "answer", "error"), f"{out}/answers")
    sources = retrieval.collect_sources(hits).select("query_id", "sources")
    return (spark.read.parquet(f"{out}/answers").join(sources, "query_id", "left")
            .select("query_id", "question", "prompt", "answer", "error",
                    F.coalesce("sources", F.array().cast(retrieval.SOURCE_TYPE)).alias("sources")))


def llm_query(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Call the generation model on the text of every question, with bounded
    retries and a per-row error; written once."""
    questions = read_table(spark, data_dir, "questions").select("query_id", "question").dropDuplicates(["query_id"])
    out = new_run_dir(spark, "llm_query")
    write_table(generation.llm_query(questions, "question", model), out)
    return spark.read.parquet(out)


def case_requests(cases: DataFrame) -> DataFrame:
    """Evaluation cases as agent requests (request_id = case_id)."""
    return cases.select(F.col("case_id").alias("request_id"), F.lit(None).cast("timestamp").alias("received_at"),
                        F.lit(None).cast("string").alias("conversation_id"),
                        F.lit(None).cast("map<string,string>").alias("custom_inputs"),
                        F.col("inputs.input").alias("input"))


def evaluate_agent(spark: SparkSession, data_dir: str, model=None, max_iter: int = 10) -> DataFrame:
    """Run the agent on every evaluation case and average the answer scores
    per scorer: relevance to the question, correctness against the expected
    answer, and safety."""
    cases = read_table(spark, data_dir, "eval_cases")
    out = new_run_dir(spark, "evaluate_agent")
    items = agent_run.run_agent(case_requests(cases), read_table(spark, data_dir, "chunk_vectors"),
                                f"{out}/agent", model=model or offline_agent_model(), max_iter=max_iter)
    final = (items.filter((F.col("type") == "message") & (F.col("role") == "assistant"))
             .groupBy("request_id").agg(F.max(F.struct("seq", "content")).alias("m"))
             .select(F.col("request_id").alias("case_id"), F.col("m.content").alias("answer")))
    flat = agent_log.eval_case_questions(cases).join(
        cases.select("case_id", "expected_response"), "case_id")
    answers = flat.join(final, "case_id", "left")
    scores = evaluation.score_answers(answers)
    write_table(scores, f"{out}/scores")
    return evaluation.mean_by_scorer(spark.read.parquet(f"{out}/scores"))


def _preview(text: str, n: int) -> str:
    if n < 0:
        raise ValueError("n must not be negative")
    return text[:n] + "..."


def _days_between(start: str, end: str) -> int:
    for text in (start, end):
        if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            raise ValueError(f"{text!r} is not written YYYY-MM-DD")
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days


# Catalog functions that the agent may call.
FUNCTION_TOOLS = [
    FunctionTool("kb.docs.source_name", {"path": str}, lambda path: path.rpartition("/")[2]),
    FunctionTool("kb.text.preview", {"text": str, "n": int}, _preview),
    FunctionTool("kb.dates.days_between", {"start": str, "end": str}, _days_between),
]


def run_function_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent's calls to catalog functions: each result, or its error as text."""
    function_tools.register(spark, FUNCTION_TOOLS)
    calls = once_per_key(read_table(spark, data_dir, "function_calls"), "call_no")
    return function_tools.run_function_calls(calls, FUNCTION_TOOLS).select("call_no", "request_id", "status", "result", "error")


def catalog_function_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent's calls to catalog functions with the text the model gets back for each."""
    function_tools.register(spark, FUNCTION_TOOLS)
    calls = once_per_key(read_table(spark, data_dir, "function_calls"), "call_no")
    done = function_tools.run_function_calls(calls, FUNCTION_TOOLS)
    return done.select("request_id", "call_no", "name", F.replace("name", F.lit("__"), F.lit(".")).alias("function"),
                       F.coalesce("result", F.concat(F.lit("Error: "), "error")).alias("output"),
                       (F.col("status") != "ok").alias("is_error"))


def judge_answers(spark: SparkSession, data_dir: str, judge=None) -> DataFrame:
    """A model's verdict on every served answer: relevant to its question, and safe.

    Verdicts are written once; the share of 'yes' per scorer is written beside them."""
    answers = once_per_key(read_table(spark, data_dir, "answer_log"), "answer_id")
    out = new_run_dir(spark, "judge_answers")
    write_table(judging.judge_answers(answers, judge), f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    write_table(judging.share_of_yes(verdicts), f"{out}/report")
    return verdicts


def summarize_answers_by_session(answers: DataFrame, questions: DataFrame,
                                 refusal: str = retrieval.REFUSAL) -> DataFrame:
    """Per session (nulls one group): questions answered, refusals, failed
    generations, and the share of grounded answers."""
    kind = (F.when(F.col("error").isNotNull() | F.col("answer").isNull(), F.lit("failed"))
            .when(F.trim(F.col("answer")) == refusal, F.lit("refusal"))
            .otherwise(F.lit("grounded")))
    rows = answers.select("query_id", kind.alias("kind")).join(
        questions.select("query_id", "session_id"), "query_id")
    return (rows.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("n_answers"),
                 F.count_if(F.col("kind") == "grounded").alias("n_grounded"),
                 F.count_if(F.col("kind") == "refusal").alias("n_refusals"),
                 F.count_if(F.col("kind") == "failed").alias("n_failed"))
            .withColumn("grounded_share", F.col("n_grounded") / F.col("n_answers")))


def answer_quality_by_session(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Per session, how many generated answers are grounded, refusals or
    failures, to find sessions the corpus does not serve."""
    answers = answer_questions(spark, data_dir, model)
    return summarize_answers_by_session(answers, read_table(spark, data_dir, "questions"))
