"""Text generation over DataFrames with pluggable models.

A model is a picklable object with ``generate(prompt, max_tokens,
temperature) -> str``; agent models also have ``step(messages) -> items``.
Calls run in an iterator pandas UDF, so each task builds one client and
sends a batch of rows; every row is retried a bounded number of times with
exponential backoff, and a row whose calls all fail keeps ``error`` instead
of failing the job. Model output may not repeat, and Spark may re-run tasks,
so the UDF is marked nondeterministic and jobs write its output once.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import time
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.operators.retrieval import REFUSAL

MAX_TOKENS = 500
TEMPERATURE = 0.1
RETRIES = 3

_TOKEN = re.compile(r"[^\W_]+", re.UNICODE)
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
# Words too common to count as overlap between a question and a sentence.
STOPWORDS = frozenset(
    "a an and are as at be by do does for from how i in is it of on or the this to was what when "
    "where which who why with".split())


def _tokens(text: str) -> set[str]:
    return {t for t in _TOKEN.findall(text.lower()) if t not in STOPWORDS}


def best_sentence(question: str, context: str, min_overlap: int = 2) -> str | None:
    """The context sentence sharing the most words with the question."""
    q = _tokens(question or "")
    best, best_score = None, min_overlap - 1
    for sentence in _SENTENCE.split(context or ""):
        s = sentence.strip()
        if not s or s.startswith("Source ") or s.startswith("[Source "):
            continue
        score = len(q & _tokens(s))
        if score > best_score:
            best, best_score = s, score
    return best


class ExtractiveModel:
    """Offline model: answers with the context sentence that overlaps the
    question most, or the refusal when nothing overlaps enough. As an agent
    it searches once with the user's question, then answers from the search
    output."""

    name = "extractive-offline"

    def __init__(self, refusal: str = REFUSAL, tool: str = "search_documents",
                 search_threshold: float | None = None):
        self.refusal = refusal
        self.tool = tool
        self.search_threshold = search_threshold

    def generate(self, prompt: str, max_tokens: int = MAX_TOKENS, temperature: float = TEMPERATURE) -> str:
        question = prompt.rsplit("Question:", 1)[-1].split("Answer:", 1)[0] if "Question:" in prompt else prompt
        context = prompt.split("Context:", 1)[-1].rsplit("Question:", 1)[0] if "Context:" in prompt else ""
        answer = best_sentence(question, context) or self.refusal
        return " ".join(answer.split()[:max_tokens])

    def step(self, messages: list[dict]) -> list[dict]:
        last = messages[-1] if messages else {}
        users = [m for m in messages if m.get("type") == "message" and m.get("role") == "user"]
        question = (users[-1].get("content") or "") if users else ""
        if last.get("type") == "function_call_output":
            text = last.get("content") or ""
            found = None if text.startswith("Error:") else best_sentence(question, text)
            return [{"type": "message", "role": "assistant", "content": found or self.refusal}]
        if not question.strip():
            return [{"type": "message", "role": "assistant", "content": self.refusal}]
        call_id = "call_" + hashlib.md5(json.dumps(messages, sort_keys=True, default=str)
                                        .encode("utf-8")).hexdigest()[:20]
        args = {"query": question}
        if self.search_threshold is not None:
            args["threshold"] = self.search_threshold
        return [{"type": "function_call", "name": self.tool, "call_id": call_id,
                 "arguments": json.dumps(args)}]


class SearchOnceModel:
    """Offline agent: searches with the user's last question and answers with what the search returned."""

    def step(self, messages: list[dict]) -> list[dict]:
        if messages and messages[-1].get("type") == "function_call_output":
            return [{"type": "message", "role": "assistant", "content": messages[-1].get("content")}]
        asked = [m["content"] for m in messages if m.get("role") == "user" and (m.get("content") or "").strip()]
        if not asked:
            return [{"type": "message", "role": "assistant", "content": "No question."}]
        return [{"type": "function_call", "name": "search_documents", "call_id": f"call_{uuid.uuid4().hex}",
                 "arguments": json.dumps({"query": asked[-1]})}]


class MarkdownModel:
    """Offline model for parsed documents: writes the elements of the JSON at the
    end of the prompt as markdown, or the page texts if there are none."""

    def generate(self, prompt: str, max_tokens: int | None = None, temperature: float = TEMPERATURE) -> str:
        document = json.loads(prompt[prompt.index("\n\n{") + 2:])["document"] or {}
        pages: dict[int | None, list[str]] = {}
        for part in document.get("elements") or document.get("pages") or []:
            text = part.get("content") or part.get("text")
            if text:
                prefix = {"title": "# ", "section_header": "## "}.get(part.get("type"), "")
                pages.setdefault(part["page_num"], []).append(prefix + text)
        return "\n== page ==\n".join("\n\n".join(texts) for texts in pages.values())


def _call_with_retries(fn, retries: int, backoff: float):
    last_error = None
    for attempt in range(retries):
        try:
            return fn(), None, attempt + 1
        except Exception as err:
            last_error = f"{type(err).__name__}: {err}"
            if attempt + 1 < retries:
                time.sleep(backoff * (2 ** attempt))
    return None, last_error, retries


@functools.lru_cache(maxsize=None)
def _generation_udf(model, max_tokens: int, temperature: float, retries: int, backoff: float):
    @F.pandas_udf("struct<response:string,error:string,attempts:int>")
    def generate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for prompts in batches:
            rows = []
            for prompt in prompts:
                if prompt is None:
                    rows.append((None, "empty prompt", 0))
                    continue
                rows.append(_call_with_retries(
                    lambda p=prompt: model.generate(p, max_tokens, temperature), retries, backoff))
            yield pd.DataFrame(rows, columns=["response", "error", "attempts"])

    return generate.asNondeterministic()


def llm_query(df: DataFrame, prompt_col: str, model=None, max_tokens: int = MAX_TOKENS,
              temperature: float = TEMPERATURE, retries: int = RETRIES, backoff: float = 0.5,
              out: str = "response") -> DataFrame:
    """Generate for every row of ``prompt_col``: adds ``out``, ``error`` and
    ``attempts``. Write the result before reusing it."""
    udf = _generation_udf(model or ExtractiveModel(), max_tokens, temperature, retries, backoff)
    gen = udf(F.col(prompt_col))
    return df.withColumn("_gen", gen).select(
        "*", F.col("_gen.response").alias(out), F.col("_gen.error").alias("error"),
        F.col("_gen.attempts").alias("attempts")).drop("_gen")


def generation_udf(model=None, max_tokens: int = MAX_TOKENS, temperature: float = TEMPERATURE,
                   retries: int = RETRIES):
    """The generation UDF (prompt -> struct of response, error, attempts)."""
    return _generation_udf(model or ExtractiveModel(), max_tokens, temperature, retries, 0.5)


def generation_column(prompt: Column, model=None, max_tokens: int = MAX_TOKENS,
                      temperature: float = TEMPERATURE, retries: int = RETRIES) -> Column:
    """The generation UDF as a column (struct of response, error, attempts)."""
    return generation_udf(model, max_tokens, temperature, retries)(prompt)
