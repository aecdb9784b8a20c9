"""Operators over agent requests and the agent's item log.

A request carries its own message history; the item log holds one row per
produced item (assistant message, tool call, tool output) with the span that
produced it. All operators here are grouped aggregations or joins keyed by
``request_id``; they aggregate partially inside each task before shuffling,
so a request or session holding a large share of the log does not land
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.text import has_text

# Default system prompt put in front of every conversation.
DEFAULT_SYSTEM_PROMPT = (
    "Search the documents before answering, search again if needed, answer only "
    "from what the search returns, and say that the documents do not cover the "
    "topic when the search finds nothing."
)

SEARCH_TOOL = "search_documents"
DEFAULT_K = 3
DEFAULT_THRESHOLD = 0.65

_MESSAGE_TYPE = "array<struct<role:string,content:string>>"


def resolve_session(requests: DataFrame) -> DataFrame:
    """Session of each request: the caller's ``session_id`` option if the key
    is present (even when empty), else the conversation id. Empty becomes null.

    Columns: request_id, session_id, source ('custom_inputs',
    'conversation_id' or 'none').
    """
    has_key = F.coalesce(F.map_contains_key("custom_inputs", F.lit("session_id")), F.lit(False))
    session = F.when(has_key, F.try_element_at("custom_inputs", F.lit("session_id"))) \
        .otherwise(F.col("conversation_id"))
    source = (F.when(has_key, F.lit("custom_inputs"))
              .when(F.col("conversation_id").isNotNull(), F.lit("conversation_id"))
              .otherwise(F.lit("none")))
    return requests.select(
        "request_id",
        F.nullif(session, F.lit("")).alias("session_id"),
        source.alias("source"),
    )


def prepare_conversations(requests: DataFrame,
                          system_prompt: str = DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Messages as the model receives them: the system prompt at seq 0, then
    the input messages at seq 1, 2, ... in input order.

    One ``posexplode`` over the prompt prepended to the input array: a single
    scan, no union and no shuffle.
    """
    system = F.array(F.struct(F.lit("system").alias("role"), F.lit(system_prompt).alias("content")))
    messages = F.concat(system, F.coalesce(F.col("input"), F.array().cast(_MESSAGE_TYPE)))
    return (requests
            .select("request_id", F.posexplode(messages).alias("seq", "m"))
            .select("request_id", F.col("seq").cast("int").alias("seq"),
                    F.col("m.role").alias("role"), F.col("m.content").alias("content")))


def _latest_item() -> Column:
    """Greatest seq, ties broken by the smallest item_id."""
    return F.max(F.struct(
        F.col("seq"), (-F.col("item_id")).alias("neg_item_id"), F.col("item_id"),
        F.col("type"), F.col("role"), F.col("name"), F.col("call_id"), F.col("content"),
    ))


def last_message(items: DataFrame) -> DataFrame:
    """The latest item of every run (greatest seq, ties by smallest item_id).

    Exact copies of an item do not change a maximum, so no deduplication
    pass is needed.
    """
    return (items.groupBy("request_id").agg(_latest_item().alias("m"))
            .select("request_id", "m.item_id", "m.seq", "m.type", "m.role", "m.name",
                    "m.call_id", "m.content"))


def pending_tool_calls(items: DataFrame) -> DataFrame:
    """Tool calls without an output item under the same (request_id, call_id),
    every call of a parallel step included. A call with a null call_id can
    never be matched, so it stays pending."""
    calls = items.filter(F.col("type") == "function_call")
    outputs = (items.filter((F.col("type") == "function_call_output") & F.col("call_id").isNotNull())
               .select("request_id", "call_id").distinct())
    pending = calls.join(outputs, ["request_id", "call_id"], "left_anti")
    first = F.min(F.struct("item_id", "seq", "name", "arguments"))
    return (pending.groupBy("request_id", "call_id").agg(first.alias("c"))
            .select("request_id", "call_id", "c.item_id", "c.seq", "c.name", "c.arguments"))


def decode_search_arguments(calls: DataFrame, tool_name: str = SEARCH_TOOL,
                            default_k: int = DEFAULT_K,
                            default_threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Validate and decode the JSON arguments of search tool calls.

    Adds ``status`` (first failing check of: unknown_tool, bad_json,
    missing_query, bad_k, bad_threshold; else ok) and, for ok rows, ``query``
    (untrimmed), ``k`` (default 3) and ``threshold`` (default 0.65). JSON is
    parsed once into a variant, so the types of the values are checked as
    written: the text "5" is not an integer.
    """
    v = F.try_parse_json(F.col("arguments"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def field(name: str) -> Column:
        return F.try_variant_get(v, f"$.{name}", "variant")

    def kind(name: str) -> Column:
        return F.schema_of_variant(field(name))

    query = F.try_variant_get(v, "$.query", "string")
    query_ok = field("query").isNotNull() & (kind("query") == "STRING") & has_text(query)
    k_value = F.try_variant_get(v, "$.k", "bigint")
    k_ok = field("k").isNull() | ((kind("k") == "BIGINT") & (k_value >= 1) & (k_value <= 2147483647))
    thr_kind = kind("threshold")
    thr_ok = field("threshold").isNull() | (thr_kind == "BIGINT") | (thr_kind == "DOUBLE") \
        | thr_kind.startswith("DECIMAL")
    status = (F.when(~F.coalesce(F.col("name") == tool_name, F.lit(False)), F.lit("unknown_tool"))
              .when(~is_object, F.lit("bad_json"))
              .when(~F.coalesce(query_ok, F.lit(False)), F.lit("missing_query"))
              .when(~F.coalesce(k_ok, F.lit(False)), F.lit("bad_k"))
              .when(~F.coalesce(thr_ok, F.lit(False)), F.lit("bad_threshold"))
              .otherwise(F.lit("ok")))
    ok = F.col("status") == "ok"
    return (calls.withColumn("status", status)
            .withColumn("query", F.when(ok, query))
            .withColumn("k", F.when(ok, F.coalesce(k_value, F.lit(default_k)).cast("int")))
            .withColumn("threshold", F.when(ok, F.coalesce(
                F.try_variant_get(v, "$.threshold", "double"), F.lit(float(default_threshold))))))


def tool_call_arguments(items: DataFrame) -> DataFrame:
    """One row per logged tool call with its decoded search arguments."""
    calls = items.filter(F.col("type") == "function_call").dropDuplicates(["item_id"])
    return decode_search_arguments(calls).select(
        "item_id", "request_id", "call_id", "status", "query", "k", "threshold")


_ITEM_STRUCT = "struct<seq:int,type:string,role:string,content:string,name:string,call_id:string,arguments:string>"


def collect_responses(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Each request's produced items in order (seq, then item_id), with its
    custom inputs echoed back; an empty array when it produced nothing."""
    per_request = (items.dropDuplicates(["item_id"])
                   .groupBy("request_id")
                   .agg(F.array_sort(F.collect_list(F.struct(
                       "seq", "item_id", "type", "role", "content", "name", "call_id", "arguments",
                   ))).alias("sorted")))
    as_items = F.transform(F.col("sorted"), lambda s: F.struct(
        s["seq"].alias("seq"), s["type"].alias("type"), s["role"].alias("role"),
        s["content"].alias("content"), s["name"].alias("name"), s["call_id"].alias("call_id"),
        s["arguments"].alias("arguments")))
    return (requests.select("request_id", "custom_inputs")
            .join(per_request, "request_id", "left")
            .select("request_id", "custom_inputs",
                    F.coalesce(as_items, F.array().cast(f"array<{_ITEM_STRUCT}>")).alias("items")))


def span_latency_ms(start: str = "started_at", end: str = "ended_at") -> Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))).cast("double") / 1000.0


def span_types(items: DataFrame) -> DataFrame:
    """Each item as a span: 'tool' for tool outputs, 'model' otherwise."""
    return items.select(
        "item_id", "session_id",
        F.when(F.col("type") == "function_call_output", F.lit("tool")).otherwise(F.lit("model"))
        .alias("span_type"),
        span_latency_ms().alias("latency_ms"))


def summarize_spans(spans: DataFrame) -> DataFrame:
    return (spans.groupBy("session_id", "span_type")
            .agg(F.count(F.lit(1)).alias("n_spans"),
                 F.sum("latency_ms").alias("total_ms"),
                 F.avg("latency_ms").alias("avg_ms"),
                 F.max("latency_ms").alias("max_ms")))


def session_traces(items: DataFrame) -> DataFrame:
    """Per (session, span type): number of spans and their total, average and
    longest latency. A null session is its own group; late logging is irrelevant."""
    return summarize_spans(span_types(items.dropDuplicates(["item_id"])))


def step_times(items: DataFrame, steps: DataFrame) -> DataFrame:
    """Per run and step: items, calls, calls never answered, and the time from
    first start to last end beside the summed time of all items.

    ``steps`` names the step of an item (item_id, step); items without one form
    a group with a null step.
    """
    items = items.dropDuplicates(["item_id"])
    is_call = F.col("type") == "function_call"
    millis = lambda start, end: (F.unix_micros(end) - F.unix_micros(start)) / 1000
    answered = (items.filter((F.col("type") == "function_call_output") & F.col("call_id").isNotNull())
                .select("request_id", "call_id").distinct().withColumn("answered", F.lit(True)))
    return (items.join(steps.dropDuplicates(["item_id"]).select("item_id", "step"), "item_id", "left")
            .join(answered, ["request_id", "call_id"], "left")
            .groupBy("request_id", "step")
            .agg(F.count(F.lit(1)).alias("n_items"), F.count_if(is_call).alias("n_calls"),
                 F.count_if(is_call & F.col("answered").isNull()).alias("n_unanswered"),
                 F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum(millis("started_at", "ended_at")).alias("work_ms"))
            .select("request_id", "step", "n_items", "n_calls", "n_unanswered", "started_at", "ended_at",
                    millis("started_at", "ended_at").alias("wall_ms"), "work_ms"))


def agent_run_stats(items: DataFrame) -> DataFrame:
    """Per run: item, call and output counts, calls still pending, whether the
    latest item is a message, first start, last end and duration.

    Two aggregation levels: per (request_id, call_id) to match calls with
    outputs, then per request_id. Both aggregate partially before shuffling.
    """
    is_call = F.col("type") == "function_call"
    is_output = F.col("type") == "function_call_output"
    by_call = (items.dropDuplicates(["item_id"])
               .groupBy("request_id", "call_id")
               .agg(F.count(F.lit(1)).alias("n_items"),
                    F.count_if(is_call).alias("n_calls"),
                    F.count_if(is_output).alias("n_outputs"),
                    F.max(F.struct(F.col("seq"), (-F.col("item_id")).alias("neg_item_id"),
                                   F.col("type"))).alias("last"),
                    F.min("started_at").alias("first_start"),
                    F.max("ended_at").alias("last_end")))
    pending = F.when(F.col("call_id").isNull() | (F.col("n_outputs") == 0), F.col("n_calls")) \
        .otherwise(F.lit(0))
    stats = (by_call.groupBy("request_id")
             .agg(F.sum("n_items").alias("n_items"),
                  F.sum("n_calls").alias("n_calls"),
                  F.sum("n_outputs").alias("n_outputs"),
                  F.sum(pending).alias("n_pending"),
                  F.max("last").alias("last"),
                  F.min("first_start").alias("first_start"),
                  F.max("last_end").alias("last_end")))
    return stats.select(
        "request_id",
        F.col("n_items").cast("bigint"), F.col("n_calls").cast("bigint"),
        F.col("n_outputs").cast("bigint"), F.col("n_pending").cast("bigint"),
        (F.col("last.type") == "message").alias("ended_with_message"),
        "first_start", "last_end",
        span_latency_ms("first_start", "last_end").alias("duration_ms"))


def eval_case_questions(cases: DataFrame) -> DataFrame:
    """Flatten evaluation cases: the last user message as the question, message
    counts, whether a system message is present, and a link to the smallest
    earlier case with equal inputs and expected response (nulls equal)."""
    msgs = F.col("inputs.input")
    user_msgs = F.filter(msgs, lambda m: m["role"] == "user")
    flat = cases.select(
        "case_id", "inputs", "expected_response",
        F.try_element_at(user_msgs, F.lit(-1))["content"].alias("question"),
        F.coalesce(F.size(msgs), F.lit(0)).cast("int").alias("n_messages"),
        F.coalesce(F.exists(msgs, lambda m: m["role"] == "system"), F.lit(False)).alias("has_system"),
    )
    first = (cases.groupBy("inputs", "expected_response")
             .agg(F.min("case_id").alias("first_id"))
             .withColumnRenamed("inputs", "g_inputs")
             .withColumnRenamed("expected_response", "g_expected"))
    joined = flat.join(
        first,
        flat["inputs"].eqNullSafe(first["g_inputs"])
        & flat["expected_response"].eqNullSafe(first["g_expected"]),
        "left")
    return joined.select(
        "case_id", "question", "n_messages", "has_system",
        F.when(F.col("first_id") < F.col("case_id"), F.col("first_id")).alias("duplicate_of"))
