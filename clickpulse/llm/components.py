"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each node that has an edge: ``node, root``.

    Every round hangs each node below the neighbour with the smallest hash,
    follows one more link, and contracts the graph to the nodes left on top.
    The hashes differ from round to round, so that a constant share of the nodes
    goes each time, in whatever order a chain runs.  Only per-node minima are
    gathered, never a node's whole neighbourhood.  Edges with a null end and
    self-loops are ignored; an edge may be given in either direction and more
    than once.
    """
    left = stored(_proper(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))), "edges")
    hooks = []
    while not left.isEmpty():
        ends = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = ends.groupBy(F.col("a").alias("node")).agg(F.min(_dealt("b", len(hooks))).alias("up"))
        nearest = nearest.select("node", F.least(_dealt("node", len(hooks)), "up")["node"].alias("up"))
        above = nearest.select(F.col("node").alias("up"), F.col("up").alias("top"))
        hook = stored(nearest.join(above, "up").select("node", F.col("top").alias("root")), "hooks")
        left = stored(_proper(_moved(_moved(left, "a", hook), "b", hook)), "edges")
        hooks.append(hook)
    if not hooks:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    tops = reduce(lambda low, high: _moved(low, "root", high), hooks)
    smallest = tops.groupBy(F.col("root").alias("node")).agg(F.min("node").alias("root"))
    return _moved(tops, "root", smallest)


def _dealt(node: str, seed: int) -> Column:
    """A node behind its hash, which puts the nodes in an order of their own for each seed."""
    return F.struct(F.xxhash64(node, F.lit(seed)).alias("hash"), F.col(node).alias("node"))


def _proper(edges: DataFrame) -> DataFrame:
    return (edges.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _moved(df: DataFrame, column: str, hook: DataFrame) -> DataFrame:
    """``df`` with the nodes in ``column`` replaced by what ``hook`` puts them under."""
    to = hook.select(F.col("node").alias(column), F.col("root").alias("_to"))
    return (df.join(to, column, "left")
            .withColumn(column, F.coalesce("_to", column)).drop("_to").select(*df.columns))
