"""The tool-calling agent as bounded rounds of Spark jobs.

Every round advances every open conversation by one step: a conversation
whose latest item is a tool call gets its pending calls run (all searches of
the round form one similarity join); any other open conversation gets one
model step (a Python step over whole conversations, each bounded by the
step limit). An assistant message closes a conversation. Model and tool
steps both count toward ``max_iter``; conversations still open after it get
a fixed limit message. Each round's new items are written to the run folder
before the next round reads them, which cuts the plan's lineage and makes a
lost executor cost at most one round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.operators import agent_log, tools
from docweave.operators.generation import ExtractiveModel
from docweave.sources.tables import write_table

MAX_ITER = 10
LIMIT_MESSAGE = "I could not finish within the step limit; please narrow the question."

ITEM_COLUMNS = ["request_id", "seq", "type", "role", "content", "name", "call_id", "arguments"]
ITEM_SCHEMA = ("request_id bigint, seq int, type string, role string, content string, name string, "
               "call_id string, arguments string")
ITEM_ARROW = pa.schema([("request_id", pa.int64()), ("seq", pa.int32()), *((name, pa.string()) for name in ITEM_COLUMNS[2:])])
# Conversations that a task holds as Python objects at once.
STEP_BLOCK = 256


def _null():
    return F.lit(None).cast("string")


def history_items(requests: DataFrame, system_prompt: str = agent_log.DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Each request's messages as items, system prompt first (seq from 0)."""
    msgs = agent_log.prepare_conversations(requests, system_prompt)
    return msgs.select("request_id", "seq", F.lit("message").alias("type"), "role", "content",
                       _null().alias("name"), _null().alias("call_id"), _null().alias("arguments"))


def _is_answer(type_col, role_col):
    return (type_col == "message") & (role_col == "assistant")


def _last_items(history: DataFrame, produced: DataFrame) -> DataFrame:
    """Latest item of every conversation: the latest produced item, else the
    latest history message."""
    both = (history.withColumn("part", F.lit(0))
            .unionByName(produced.select(*ITEM_COLUMNS).withColumn("part", F.lit(1))))
    last = F.max(F.struct("part", "seq", "type", "role"))
    return both.groupBy("request_id").agg(last.alias("l")).select(
        "request_id", F.col("l.type").alias("type"), F.col("l.role").alias("role"))


def _model_step_fn(model):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # conversations become Python objects a few at a time, as these take much more memory
        some = (batch.slice(at, STEP_BLOCK) for batch in batches for at in range(0, batch.num_rows, STEP_BLOCK))
        for block in some:
            out = []
            for row in block.to_pylist():
                try:
                    produced = model.step(row["items"])
                except Exception as err:
                    produced = [{"type": "message", "role": "assistant",
                                 "content": f"Error: model call failed ({type(err).__name__})"}]
                for i, item in enumerate(produced):
                    out.append({"request_id": row["request_id"], "seq": row["base"] + i,
                                "type": item.get("type"), "role": item.get("role"),
                                "content": item.get("content"), "name": item.get("name"),
                                "call_id": item.get("call_id"), "arguments": item.get("arguments")})
            yield pa.RecordBatch.from_pylist(out, schema=ITEM_ARROW)
    return step


def _next_seq(produced: DataFrame) -> DataFrame:
    return produced.groupBy("request_id").agg((F.max("seq") + 1).alias("base"))


def run_agent(requests: DataFrame, chunks: DataFrame, work_dir: str, model=None,
              max_iter: int = MAX_ITER, system_prompt: str = agent_log.DEFAULT_SYSTEM_PROMPT,
              limit_message: str = LIMIT_MESSAGE, corpus: DataFrame | None = None,
              done: frozenset[int] = frozenset(), publish: Callable[[int], None] = lambda step: None) -> DataFrame:
    """Run the agent on every request; returns the produced items
    ``(request_id, seq, type, role, content, name, call_id, arguments, step)``
    with seq from 0 per request. A request whose input already ends with an
    assistant message produces nothing. The search corpus is embedded once
    per run (or passed in as ``corpus``), not once per round.

    ``publish`` is called with each step once its items are written. A run that
    broke off goes on from the steps in ``done``, whose items it reads again;
    the limit message counts as step ``max_iter``."""
    spark = requests.sparkSession
    model = model or ExtractiveModel()
    if corpus is None:
        write_table(tools.search_corpus(chunks), f"{work_dir}/corpus")
        corpus = spark.read.parquet(f"{work_dir}/corpus")
    write_table(history_items(requests, system_prompt), f"{work_dir}/history")
    history = spark.read.parquet(f"{work_dir}/history")
    produced = spark.createDataFrame([], ITEM_SCHEMA + ", step int")
    step_fn = _model_step_fn(model)
    for step in range(max_iter):
        if step not in done:
            new = _next_items(history, produced, chunks, corpus, step_fn)
            if new is None:
                break
            write_table(new.withColumn("step", F.lit(step)), f"{work_dir}/round={step}")
            publish(step)
        written = spark.read.parquet(f"{work_dir}/round={step}").select(*ITEM_COLUMNS, "step")
        produced = produced.unionByName(written)
    if max_iter not in done:
        last = _last_items(history, produced)
        unfinished = last.filter(~_is_answer(F.col("type"), F.col("role"))).select("request_id")
        limit = (unfinished.join(_next_seq(produced), "request_id", "left")
                 .select("request_id", F.coalesce("base", F.lit(0)).cast("int").alias("seq"),
                         F.lit("message").alias("type"), F.lit("assistant").alias("role"),
                         F.lit(limit_message).alias("content"), _null().alias("name"), _null().alias("call_id"),
                         _null().alias("arguments"), F.lit(max_iter).alias("step")))
        write_table(limit, f"{work_dir}/round=limit")
        publish(max_iter)
    return produced.unionByName(spark.read.parquet(f"{work_dir}/round=limit").select(*ITEM_COLUMNS, "step"))


def _next_items(history: DataFrame, produced: DataFrame, chunks: DataFrame, corpus: DataFrame, step_fn) -> DataFrame | None:
    """The next items of every open conversation, or None if all are closed."""
    last = _last_items(history, produced)
    open_ = last.filter(~_is_answer(F.col("type"), F.col("role")))
    is_tool = F.coalesce(F.col("type") == "function_call", F.lit(False))
    # one small action: how many conversations wait for tools, how many for the model
    counts = {bool(r[0]): r[1] for r in open_.groupBy(is_tool).count().collect()}
    bases, parts = _next_seq(produced), []
    if counts.get(True):
        parts.append(_tool_step(produced, open_.filter(is_tool).select("request_id"), bases, chunks, corpus))
    if counts.get(False):
        parts.append(_model_step(history, produced, open_.filter(~is_tool).select("request_id"), bases, step_fn))
    return reduce(DataFrame.unionByName, parts) if parts else None


def _tool_step(produced: DataFrame, tool_ids: DataFrame, bases: DataFrame, chunks: DataFrame,
               corpus: DataFrame) -> DataFrame:
    """Output items of every pending call of the given conversations."""
    calls = produced.join(tool_ids, "request_id", "left_semi")
    pending = agent_log.pending_tool_calls(calls.withColumn("item_id", F.xxhash64("request_id", "seq")))
    outputs = tools.run_search_calls(pending, chunks, corpus=corpus)
    call_seq = pending.select("request_id", "call_id", F.col("seq").alias("call_seq"))
    order = Window.partitionBy("request_id").orderBy("call_seq", "call_id")
    return (outputs.join(call_seq, ["request_id", "call_id"], "left")
            .join(bases, "request_id", "left")
            .withColumn("seq", (F.coalesce("base", F.lit(0)) + F.row_number().over(order) - 1).cast("int"))
            .select("request_id", "seq", F.lit("function_call_output").alias("type"),
                    _null().alias("role"), F.col("output").alias("content"), _null().alias("name"),
                    "call_id", _null().alias("arguments")))


def _model_step(history: DataFrame, produced: DataFrame, model_ids: DataFrame, bases: DataFrame,
                step_fn) -> DataFrame:
    """New items of one model step for each given conversation (whole
    conversation in, bounded by the step limit)."""
    convo = (history.withColumn("part", F.lit(0))
             .unionByName(produced.select(*ITEM_COLUMNS).withColumn("part", F.lit(1)))
             .join(model_ids, "request_id", "left_semi")
             .groupBy("request_id")
             .agg(F.array_sort(F.collect_list(F.struct("part", *ITEM_COLUMNS[1:]))).alias("items"))
             .join(bases, "request_id", "left")
             .select("request_id", F.coalesce("base", F.lit(0)).alias("base"),
                     F.transform("items", lambda m: F.struct(
                         m["type"].alias("type"), m["role"].alias("role"), m["content"].alias("content"),
                         m["name"].alias("name"), m["call_id"].alias("call_id"),
                         m["arguments"].alias("arguments"))).alias("items")))
    return convo.mapInArrow(step_fn, ITEM_SCHEMA)
