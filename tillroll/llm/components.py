"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def _stars(edges: DataFrame, outward: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them and itself.

    ``outward`` moves only larger neighbours, from edges in both directions; otherwise
    every neighbour moves, from edges that run from the larger to the smaller node.
    Both keep the components and flatten the graph.
    """
    if outward:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written out first, so that the join below can split a node with very many edges.
    edges = stored(edges.distinct(), "edges")
    centre = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "centres")
    moved = edges.join(centre, "a")
    if outward:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (
        moved.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(centre.where("a != m").select("a", F.col("m").alias("b")))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that has an edge; root is its smallest reachable node.

    ``edges`` holds two columns ``a`` and ``b`` of one ordered type, in any direction;
    self-loops, repeats and nulls are ignored. Large-star and small-star steps alternate
    until nothing moves, which takes a number of rounds that grows with the logarithm
    of the graph, not with its longest path. No component is ever gathered in one task.
    """
    larger = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = stored(larger.distinct(), "links")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before = mark(now)
    while before[0]:
        now = stored(_stars(_stars(now, outward=True), outward=False).distinct(), "stars")
        after = mark(now)
        if after == before:
            break
        before = after
    members = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
