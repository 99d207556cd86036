"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ioclake.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one comparable type without nulls, one row per
    undirected link. Returns ``node, root`` for every node that occurs in a link
    to another node; no links give no rows. Alternates two steps until nothing
    changes: each node hands its larger neighbours, then its smaller ones, to
    the smallest neighbour it knows. Links never leave the cluster, nor are they
    broadcast by way of the driver; a node with very many links costs one row per link.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(),
        "links",
    )
    state = _summary(edges)
    while state[0]:
        edges = stored(_to_smaller(_to_larger(edges)), "links")
        state, before = _summary(edges), state
        if state == before:
            break
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)


def _summary(edges: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return (
        both.where("root > node").join(least.hint("merge"), "node")
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least.hint("merge"), "node").where("root != least")
    return (
        moved.select(F.col("root").alias("node"), F.col("least").alias("root"))
        .unionByName(least.withColumnRenamed("least", "root"))
        .distinct()
    )
