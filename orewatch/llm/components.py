"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orewatch.llm.tables import materialize


def _follow(points: DataFrame, later: DataFrame) -> DataFrame:
    """``points`` (node, root) with each root replaced by its own root in ``later``, if it has one."""
    later = later.select(F.col("node").alias("root"), F.col("root").alias("_next"))
    return points.join(later, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node, other); root is the smallest node of its component.

    Each pass points every node at its smallest neighbour, follows these pointers to
    their ends by repeated doubling, and replaces the nodes of each link by the ends. What
    remains are the links of a graph with at most half as many nodes. All tables
    stay on shared storage; none is gathered in one task or the driver.
    """
    links = materialize(links.where("node <> other").select("node", "other"))
    passes = []
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        points = materialize(both.groupBy("node").agg(F.min("other").alias("least"))
                             .select("node", F.least("node", "least").alias("root")))
        while True:
            inner = points.where("node <> root")
            if inner.join(inner.select(F.col("node").alias("root")), "root", "left_semi").isEmpty():
                break
            points = materialize(_follow(points, points))
        passes.append(points)
        left = points.select("node", F.col("root").alias("a"))
        right = points.select(F.col("node").alias("other"), F.col("root").alias("b"))
        links = materialize(links.join(left, "node").join(right, "other").where("a <> b")
                            .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    if not passes:
        return links.select("node", F.col("other").alias("root"))
    roots = passes.pop()
    while passes:
        roots = materialize(_follow(passes.pop(), roots))
    return roots
