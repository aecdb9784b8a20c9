from docweave.functions.text import format_fixed, glob_to_regex, shortest_decimal
from docweave.operators.retrieval import fill_template


def test_fixed_decimals_round_half_up_without_negative_zero(spark):
    df = spark.createDataFrame([(0.0625,), (-0.0004,), (-0.0625,), (1.0,), (0.99995,), (-1.23456,)], "x double")
    got = [tuple(r) for r in df.select(format_fixed("x", 3), format_fixed("x", 4)).collect()]
    assert got == [("0.063", "0.0625"), ("0.000", "-0.0004"), ("-0.062", "-0.0625"), ("1.000", "1.0000"),
                   ("1.000", "1.0000"), ("-1.235", "-1.2346")]


def test_template_values_are_literal(spark):
    df = spark.createDataFrame([("a {question} \\\\1 $x", 'q "{context}"')], "context string, question string")
    out = df.select(fill_template("C:{context}|Q:{question}|", {
        "context": df["context"], "question": df["question"]}).alias("p")).first().p
    assert out == 'C:a {question} \\\\1 $x|Q:q "{context}"|'


def test_glob_and_shortest_decimal():
    import re
    assert re.match(glob_to_regex("*.md"), "notes.md") and not re.match(glob_to_regex("*.md"), "X.MD")
    assert re.match(glob_to_regex("a?c.txt"), "abc.txt") and not re.match(glob_to_regex("a?c.txt"), "a.c.txt.x")
    assert shortest_decimal(0.65) == "0.65" and shortest_decimal(1) == "1.0"
