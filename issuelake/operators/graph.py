"""Connected components of a graph held as DataFrames.

Every round makes two moves: each node's larger neighbours are tied to the
least node around it, then each node's smaller neighbours are. Paths shrink by
about half each time, so the number of rounds follows the logarithm of the
longest chain, not its length. A round is a few joins and aggregations keyed
by node, so a node with many neighbours is spread by adaptive skew handling,
and merge both sides, as a broadcast table would pass through the driver in
every round. Its links are written as a table in the cluster's checkpoint folder: the
plan never grows, and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake.session import written


def _state(links: DataFrame) -> tuple:
    """Row count and hash sum of the links, equal from one round to the next once they are settled."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every node that has a link to the least node of its component.

    ``edges`` has columns (a, b) of one orderable type, undirected; repeated
    links, links of a node to itself and links with a null end do no harm.
    Returns (node, root).
    """
    proper = edges.where(F.col("a") != F.col("b"))
    links = written(proper.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "components")
    state = _state(links)
    while state[0]:
        around = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = around.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        tied = around.where(F.col("other") > F.col("node")).join(least.hint("merge"), "node")
        tied = tied.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = tied.groupBy("high").agg(F.min("low").alias("least"))
        below = tied.join(least.hint("merge"), "high").where(F.col("low") != F.col("least"))
        links = written(
            below.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select("high", F.col("least").alias("low")))
            .distinct(),
            "components",
        )
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, group: str, node: str) -> DataFrame:
    """Label every node with the least node value of its component.

    ``nodes`` has columns (group, node); ``edges`` has (group, src, dst),
    both ends within the same group (for example a repository). Edges are
    undirected. Returns (group, node, component).
    """

    def place(end: str) -> Column:
        return F.struct(F.col(group).alias("group"), F.col(end).alias("value"))

    roots = component_roots(edges.select(place("src").alias("a"), place("dst").alias("b")))
    roots = roots.select(F.col("node.group").alias(group), F.col("node.value").alias(node), F.col("root.value").alias("component"))
    return (
        nodes.select(group, node)
        .distinct()
        .join(roots.hint("merge"), [group, node], "left")
        .withColumn("component", F.coalesce("component", node))
    )
