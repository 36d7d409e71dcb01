"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.tables import stored


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, root) for every node that has an edge; root is the component's smallest node.

    Each round points every node at its smallest neighbour and contracts the
    edges, which at least halves the nodes that still have edges. The minimum is
    combined before the shuffle, so a node with very many edges stays cheap.
    """
    edges = stored(edges.where(F.col(left) != F.col(right)).select(F.col(left).alias("a"), F.col(right).alias("b"))
                   .distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        step = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
        steps.append(step)
        moved = (edges.join(step.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
                 .join(step.select(F.col("node").alias("b"), F.col("root").alias("y")), "b"))
        edges = stored(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("later"))
        found = found.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return found
