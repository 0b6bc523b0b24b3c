"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.sources.storage import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node: ``node, component``.

    ``links`` has two columns of one sortable type; direction, repeats and links of a node to itself don't matter. Nodes
    without a link to another are not returned.

    Alternates two steps until nothing changes (a logarithmic number of times): each node's larger neighbours are linked
    to its smallest neighbour instead, then its smaller neighbours are. No step makes more links than it was given, and
    each result is checkpointed, so a lost executor costs one step.
    """
    shared_folder(links.sparkSession)
    left, right = links.columns
    graph = (
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(F.col("high") != F.col("low"))
        .distinct()
        .checkpoint()
    )
    state = _state(graph)
    while True:
        both = graph.union(graph.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        graph = (
            both.where(F.col("near") > F.col("node"))
            .join(least, "node")
            .select(F.col("near").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        least = graph.groupBy("high").agg(F.min("low").alias("least"))
        moved = graph.join(least, "high").where(F.col("low") != F.col("least"))
        graph = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least).distinct().checkpoint()
        if state == (state := _state(graph)):
            return graph.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(graph: DataFrame) -> tuple:
    """Tells whether two steps gave the same links: their number and an order-free sum of their hashes."""
    return tuple(graph.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
