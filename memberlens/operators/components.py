"""Connected components of a graph held in a DataFrame, by alternating star operations.

Each round reads the links once or twice and joins them with one row per node, so
a node with very many links is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) for every node of ``links`` (``a``, ``b``).

    Repeated links, both directions and links to oneself are allowed; no links give no rows.
    """
    edges = materialize(_tidy(links))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours move to the smallest node around each node ...
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        # ... then smaller neighbours, and the node itself, do.
        down = materialize(_tidy(moved))
        lowest = down.groupBy("a").agg(F.min("b").alias("root"))
        moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        following = materialize(_tidy(moved.unionByName(lowest.select("a", F.col("root").alias("b")))))
        if _signature(following) == _signature(edges):
            break
        edges = following
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _tidy(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
