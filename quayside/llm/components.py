"""Connected components of a large graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (columns a and b).

    Links are replaced in turns by links to the smallest neighbour, until every id points
    straight at the smallest id of its component. The number of links never grows, no neighbour
    list is collected, and every round is stored in the shared folder.
    """
    ordered = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).where("id != to").distinct()
    edges, before = materialize(ordered, "links"), None
    while True:
        both = edges.union(edges.select("to", "id"))
        least = both.groupBy("id").agg(F.min("to").alias("least"))
        larger = both.join(least, "id").where(F.col("to") > F.col("id"))
        edges = larger.select(F.col("to").alias("id"), F.least("id", "least").alias("to")).distinct()

        least = edges.groupBy("id").agg(F.min("to").alias("least"))
        moved = edges.join(least, "id").where(F.col("to") != F.col("least")).select(F.col("to").alias("id"), F.col("least").alias("to"))
        edges = materialize(moved.union(least).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("id", F.col("to").alias("component")).union(
                edges.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
            )
        before = state
