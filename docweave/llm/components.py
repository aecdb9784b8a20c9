"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.common import staged


def connect(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has columns a and b; the result has b (a node) and a (its root),
    without the roots themselves. Each round ties the larger neighbours of
    every node to its least neighbour, then the smaller ones, until nothing
    changes; the rounds needed grow with the logarithm of the longest path.
    Node ids may be of any ordered type. Rows with equal ends are ignored.
    """
    def ties(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if not larger:  # each node with its smaller neighbours
            both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        joined = both.join(least, "a")
        tied = (joined.filter("b > a").select(F.col("least").alias("a"), "b") if larger else
                joined.select(F.col("least").alias("a"), "b").union(least.select(F.col("least").alias("a"), F.col("a").alias("b"))))
        return tied.filter("a != b").distinct()

    edges = staged(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        edges = staged(ties(ties(edges, larger=True), larger=False), "links")
