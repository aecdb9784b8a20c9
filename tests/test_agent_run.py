import json
import tempfile

import pyarrow as pa

from docweave.operators import agent_run

REQUEST_SCHEMA = ("request_id bigint, received_at timestamp, conversation_id string, "
                  "custom_inputs map<string,string>, input array<struct<role:string,content:string>>")
CHUNK_SCHEMA = "id bigint, path string, chunk string, embedding array<double>"


class SearchOnceThenAnswer:
    def step(self, messages):
        if messages[-1]["type"] == "function_call_output":
            return [{"type": "message", "role": "assistant", "content": "answer: " + messages[-1]["content"][:20]}]
        return [{"type": "function_call", "name": "search_documents", "call_id": "c1",
                 "arguments": json.dumps({"query": "alpha beta", "threshold": 0.1})}]


class AlwaysSearch:
    def step(self, messages):
        n = sum(1 for m in messages if m["type"] == "function_call")
        return [{"type": "function_call", "name": "search_documents", "call_id": f"c{n}",
                 "arguments": json.dumps({"query": "alpha"})}]


class TwoParallelCalls:
    def step(self, messages):
        if messages[-1]["type"] == "function_call_output":
            return [{"type": "message", "role": "assistant", "content": "done"}]
        return [{"type": "function_call", "name": "search_documents", "call_id": "a",
                 "arguments": json.dumps({"query": "alpha"})},
                {"type": "function_call", "name": "web_lookup", "call_id": "b", "arguments": "{}"}]


def frames(spark):
    # made-up requests and chunks for the test
    requests = spark.createDataFrame([
        (1, None, "conv-1", None, [("user", "what is alpha beta?")]),
        (2, None, None, {"session_id": "s"}, [("user", "hi"), ("assistant", "hello")]),
    ], REQUEST_SCHEMA)
    chunks = spark.createDataFrame([
        (10, "/kb/a/one.md", "Alpha beta gamma.", [1.0, 0.0]),
        (11, "/kb/a/two.md", "Delta.", [0.0, 1.0]),
    ], CHUNK_SCHEMA)
    return requests, chunks


def run(spark, model, max_iter=10):
    requests, chunks = frames(spark)
    out = agent_run.run_agent(requests, chunks, tempfile.mkdtemp(prefix="agent-test-"), model=model,
                              max_iter=max_iter)
    return sorted(out.collect(), key=lambda r: (r.request_id, r.seq))


def test_search_once_then_answer(spark):
    rows = run(spark, SearchOnceThenAnswer())
    assert [r.request_id for r in rows] == [1, 1, 1]
    assert [r.type for r in rows] == ["function_call", "function_call_output", "message"]
    assert rows[1].call_id == "c1" and rows[1].content.startswith("\n[Source 1]")
    assert [r.seq for r in rows] == [0, 1, 2]


def test_step_limit(spark):
    rows = run(spark, AlwaysSearch(), max_iter=10)
    types = [r.type for r in rows]
    assert types.count("function_call") == 5
    assert types.count("function_call_output") == 5
    assert rows[-1].type == "message" and rows[-1].content == agent_run.LIMIT_MESSAGE


def test_parallel_calls_all_run(spark):
    rows = run(spark, TwoParallelCalls())
    outputs = {r.call_id: r.content for r in rows if r.type == "function_call_output"}
    assert set(outputs) == {"a", "b"}
    assert outputs["b"] == "Error: unknown_tool"
    assert rows[-1].content == "done"


def test_model_steps_are_handed_on_before_all_are_made():
    class Counting:
        asked = 0

        def step(self, messages):
            self.asked += 1
            return [{"type": "message", "role": "assistant", "content": messages[-1]["content"]}]

    # made-up conversations of one message
    rows = [{"request_id": i, "base": 3, "items": [{"type": "message", "role": "user", "content": f"question {i}"}]} for i in range(1000)]
    model = Counting()
    steps = agent_run._model_step_fn(model)(iter([pa.RecordBatch.from_pylist(rows)]))
    first = next(steps).to_pylist()
    assert model.asked == len(first) < 1000
    items = first + [item for block in steps for item in block.to_pylist()]
    assert [(r["request_id"], r["seq"], r["content"]) for r in items] == [(i, 3, f"question {i}") for i in range(1000)]
