"""Connected components of a large graph, by repeated joins to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.session import checkpoint_dir


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """One row per node of ``edges``: ``node`` and ``component``, the smallest node it is connected with.

    Every pass links each node's larger neighbours to its smallest one, then its smaller neighbours to
    the smallest, which turns each component into a star after a number of passes that grows with the
    logarithm of its size.  The passes end when the edges no longer change.  Each pass is written to the
    shared checkpoint folder.  NULL nodes and self-links are left out; an empty input gives no rows.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    links = links.where("high > low").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.union(links.select("low", "high")).toDF("node", "other")
        links = _to_smallest(both, "other > node")
        links = _to_smallest(links.toDF("node", "other"), "true").checkpoint()
    return links.toDF("node", "component").union(links.select("low", "low").distinct())


def _to_smallest(pairs: DataFrame, chosen: str) -> DataFrame:
    """Link the chosen neighbours of each node, and the node itself, to its smallest neighbour."""
    smallest = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    moved = pairs.where(chosen).join(smallest, "node").select(F.col("other").alias("high"), "low")
    return moved.union(smallest.select("node", "low")).where("high > low").distinct()
