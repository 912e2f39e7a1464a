"""Connected components of a large graph by alternating star operations.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Every
step is a minimum per node and a join, so a node with very many neighbours is
pre-aggregated before its shuffle and never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.toDF("node", "other")
    least = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    larger = around.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    smaller = edges.join(least, "high").where("low > least").select("low", "least")
    return smaller.union(least).toDF("high", "low").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest node.

    `links` holds two columns of comparable ids; nulls and self-links are
    ignored. Each step is written under `folder`, a shared folder, so that lost
    executors re-read it instead of repeating earlier steps.
    """
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    edges, seen, step = materialize(edges, f"{folder}/start"), None, 0
    while True:
        # the edge set as a number: equal before and after a step only when nothing moved
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen, step = mark, step + 1
        edges = materialize(_small_star(_large_star(edges)), f"{folder}/step_{step}")
    roots = edges.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
