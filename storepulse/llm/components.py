"""Connected components of an edge table by randomised contraction.

In each round every node picks, among itself and its neighbours, the node with the smallest hash under that
round's salt, and the graph is rewritten in terms of the picked nodes. A constant share of the nodes
disappears per round, so long chains and large stars alike end after a logarithmic number of rounds. Only
grouped minima and joins on node keys are used, and each round is landed, so no component is ever gathered
in one task and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import land


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node, component`` for every node of an edge; the component is its smallest node.

    Edges have no direction. Repeated edges change nothing, an edge from a node to itself makes a component
    of its own, and an edge with a null end is ignored. No edges give an empty table.
    """
    links = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = land(links.distinct(), "edges")
    labels = land(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                  .withColumn("rep", F.col("node")), "labels")
    links, salt = links.where("a != b"), 0
    while not links.isEmpty():
        salt += 1
        picked = land(_pick(links, salt), "picked")
        labels = land(labels.join(picked.withColumnRenamed("node", "rep"), "rep", "left")
                      .select("node", F.coalesce("pick", "rep").alias("rep")), "labels")
        start, end = (picked.select(F.col("node").alias(c), F.col("pick").alias(f"{c}_pick")) for c in ("a", "b"))
        links = land(links.join(start, "a").join(end, "b").where("a_pick != b_pick")
                     .select(F.least("a_pick", "b_pick").alias("a"), F.greatest("a_pick", "b_pick").alias("b"))
                     .distinct(), "edges")
    smallest = land(labels.groupBy("rep").agg(F.min("node").alias("component")), "components")
    return labels.join(smallest, "rep").select("node", "component")


def _pick(links: DataFrame, salt: int) -> DataFrame:
    """For each node the one with the smallest salted hash among itself and its neighbours."""
    def ranked(node: str):
        return F.struct(F.xxhash64(F.lit(salt), F.col(node)).alias("rank"), F.col(node).alias("node"))

    both = links.select("a", "b").union(links.select("b", "a"))
    return both.groupBy(F.col("a").alias("node")).agg(F.min(ranked("b")).alias("near")).select(
        "node", F.least("near", ranked("node"))["node"].alias("pick"))
