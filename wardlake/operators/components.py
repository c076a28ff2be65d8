"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.session import run_dir


def store(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read again, so that a lost executor repeats no earlier step."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _stars(edges: DataFrame) -> DataFrame:
    """Tie each node's neighbours, and the node itself, to the smallest of them all."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    tied = both.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low"))
    return tied.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it is tied to, for each id that ``links`` (two id columns) ties
    to a smaller one. Rounds go on until every such id is tied to its component's smallest id only; their number
    grows with the logarithm of the longest chain."""
    edges = store(links.toDF("a", "b").filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        tops = edges.select("b").distinct()
        settled = edges.groupBy("a").count().filter("count > 1").isEmpty() and edges.join(tops.toDF("a"), "a", "left_semi").isEmpty()
        if settled:
            return edges.toDF("id", "component")
        edges = store(_stars(edges), "links")
