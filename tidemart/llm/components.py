"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the cluster's shared folder and read back."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: link neighbours of each node to the least node around it.

    The least node comes from an aggregate with partial sums and is joined back,
    so a node with very many neighbours never has to fit in one task.
    """
    if larger_only:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    joined = edges.join(least, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return joined.select("b", "root").unionAll(least.select(F.col("a").alias("b"), "root")).select(
        F.col("b").alias("a"), F.col("root").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the undirected ``edges`` (a long, b long).

    The component is its least node. Large-star and small-star steps alternate
    until the edges are stars; each round is stored, so a lost executor costs
    one round at most. Loops, repeated edges and an empty table are fine.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    seen = None
    while True:
        edges = stored(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = _to_least(_to_least(edges, True).where("a != b").distinct(), False).where("a != b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
