import json

from docweave.operators import function_tools
from docweave.operators.function_tools import FunctionTool
from docweave.plans import generation as jobs


def run(spark, rows, tools=jobs.FUNCTION_TOOLS):
    function_tools.register(spark, tools)
    calls = spark.createDataFrame(rows, "call_no bigint, name string, arguments string")
    return {r.call_no: r for r in function_tools.run_function_calls(calls, tools).collect()}


def test_each_status(spark):
    # made-up calls, some broken on purpose
    name, preview, days = (t.tool_name for t in jobs.FUNCTION_TOOLS)
    cases = [
        (name, {"path": "/kb/x/Report 1.md", "other": [1]}, "ok", "Report 1.md"),
        (name, {"path": "no slash"}, "ok", "no slash"), (name, {"path": "/kb/"}, "ok", ""),
        (preview, {"n": 2, "text": "😀éa"}, "ok", "😀é..."), (preview, {"text": "abc", "n": 0}, "ok", "..."),
        (preview, {"text": "abc", "n": -1}, "failed", None), (preview, {"text": "abc", "n": "2"}, "bad_arguments", None),
        (preview, {"text": "abc", "n": 2.0}, "bad_arguments", None), (preview, {"text": "abc", "n": True}, "bad_arguments", None),
        (days, {"start": "2026-02-27", "end": "2026-03-01"}, "ok", "2"), (days, {"end": "2026-01-01", "start": "2026-01-03"}, "ok", "-2"),
        (days, {"start": "2026-02-30", "end": "2026-03-01"}, "failed", None), (days, {"start": "20260227", "end": "2026-03-01"}, "failed", None),
        (name, {"path": None}, "bad_arguments", None), (name, {}, "bad_arguments", None), (name, ["a"], "bad_arguments", None),
        ("kb__none", {}, "unknown_function", None), (name.upper(), {"path": "a"}, "unknown_function", None), (None, {}, "unknown_function", None),
    ]
    rows = [(i, tool, json.dumps(args)) for i, (tool, args, _, _) in enumerate(cases)]
    rows += [(100, name, '{"path": "a'), (101, name, None), (102, name, '{"path": "a"} {}'), (103, name, '{"path": NaN}'), (104, name, "")]
    got = run(spark, rows)
    assert [(got[i].status, got[i].result) for i in range(len(cases))] == [(s, r) for _, _, s, r in cases]
    assert {got[i].status for i in range(100, 105)} == {"bad_arguments"}
    assert all((r.error is None) == (r.status == "ok") and r.error != "" for r in got.values())


def test_a_tool_that_breaks_fails_its_own_call_only(spark):
    def divide(a: int, b: int) -> float:
        return a / b

    tools = [FunctionTool("my.math.divide", {"a": int, "b": int}, divide)]
    got = run(spark, [(1, "my__math__divide", '{"a": 6, "b": 3}'), (2, "my__math__divide", '{"a": 6, "b": 0}')], tools)
    assert (got[1].result, got[2].status) == ("2.0", "failed") and "ZeroDivisionError" in got[2].error
    assert spark.sql("""SELECT my__math__divide('{"a": 1, "b": 4}').result""").first()[0] == "0.25"


def test_jobs_keep_one_row_per_call(spark, odd, sf001):
    for folder in (odd, sf001):
        n = spark.read.parquet(f"{folder}/function_calls.parquet").select("call_no").distinct().count()
        rows = jobs.run_function_calls(spark, folder).collect()
        assert len(rows) == len({r.call_no for r in rows}) == n
        assert {r.status for r in rows} == {"ok", "failed", "bad_arguments", "unknown_function"}
    texts = jobs.catalog_function_tools(spark, odd).collect()
    assert all(r.output.startswith("Error: ") == r.is_error for r in texts)
