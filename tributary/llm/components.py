"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with edges (``a``, ``b``), as (``node``, ``component``).

    A component is named after its smallest node; only nodes with an edge to
    another node are returned. Each round links the neighbours of a node to
    the smallest among them, which keeps the number of edges bounded and ends
    after about log(n) rounds. Rounds are checkpointed to the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (state := _fingerprint(links)) != before:
        before = state
        both = links.union(links.select("b", "a"))
        larger = _to_smallest(both).where("a > b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = (larger.join(smallest, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                   F.col("least").alias("b")).distinct().checkpoint())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _to_smallest(both: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
