"""Catalog functions as agent tools.

A tool is a function with typed parameters. Registering it puts a SQL function
under the tool's name into the session's catalog; that function takes the call's
JSON arguments and returns a status with the result or the error. Each call is
tried on its own, so one that fails never fails the job.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTCOME = "status string, result string, error string"


@dataclass(frozen=True)
class FunctionTool:
    """A function offered to the agent.

    ``name`` is its catalog name, ``params`` the Python type of each argument by
    name, in order. ``function`` refuses a call by raising an exception.
    """

    name: str
    params: dict[str, type]
    function: Callable

    @property
    def tool_name(self) -> str:
        """The name the model uses: '__' stands for '.'."""
        return self.name.replace(".", "__")

    def decode(self, arguments: str) -> list:
        """The arguments in order, from one JSON object; keys of no parameter are ignored."""
        def no_number(text):
            raise ValueError(f"{text} is not JSON")

        given = json.loads(arguments, parse_constant=no_number)
        if not isinstance(given, dict):
            raise TypeError("the arguments are not a JSON object")
        for name, kind in self.params.items():
            # an exact match, since True is an int to Python
            if type(given.get(name)) is not kind:
                raise TypeError(f"{name} must be given as {kind.__name__}")
        return [given[name] for name in self.params]

    def call(self, arguments: str | None) -> tuple[str, str | None, str | None]:
        """Status ('ok', 'bad_arguments' or 'failed'), result as text, and error."""
        status = "bad_arguments"
        try:
            values = self.decode(arguments)
            status = "failed"
            result = str(self.function(*values))
            result.encode()  # half a surrogate pair cannot be stored
            return "ok", result, None
        except Exception as err:
            return status, None, f"{type(err).__name__}: {err}".encode(errors="replace").decode()


def as_sql_function(tool: FunctionTool):
    """The tool as a SQL function of its JSON arguments."""
    @F.arrow_udf(OUTCOME)
    def run(calls: pa.Array) -> pa.Array:
        rows = [tool.call(c.as_py()) for c in calls]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names=["status", "result", "error"])

    return run


def register(spark: SparkSession, tools: list[FunctionTool]) -> None:
    """Put the tools into the session's catalog: ``SELECT <tool name>('<JSON arguments>')``."""
    for tool in tools:
        spark.udf.register(tool.tool_name, as_sql_function(tool))


def run_function_calls(calls: DataFrame, tools: list[FunctionTool]) -> DataFrame:
    """``calls`` (name, arguments and any other columns) with status, result and error.

    The tools must be registered. Names of no tool have status 'unknown_function'.
    All tools run in one pass; each sees only its own calls' arguments.
    """
    outcome = F.struct(F.lit("unknown_function").alias("status"), F.lit(None).cast("string").alias("result"),
                       F.concat(F.lit("no function is registered for "), F.coalesce("name", F.lit("a call without a name"))).alias("error"))
    for tool in tools:
        mine = F.coalesce(F.col("name") == tool.tool_name, F.lit(False))
        outcome = F.when(mine, F.call_function(tool.tool_name, F.when(mine, F.col("arguments")))).otherwise(outcome)
    return calls.withColumn("outcome", outcome).select(*calls.columns, "outcome.*")
