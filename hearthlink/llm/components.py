"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

No step collects a node's neighbours or increases the edge count. Each iteration is materialized to
shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlink.relational import lookup_join
from hearthlink.storage.scratch import drop_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has columns ``high`` and ``low``, where ``high`` is the larger node.
    """
    edges = materialize(edges.select("high", "low").distinct(), "links")
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)), "links")
        drop_materialized(previous_edges)
    return edges.toDF("node", "root")


def _find_parents(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_col)).agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(edges, _find_parents(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _find_parents(edges, "high"), ["high"])
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(child.alias("high"), F.col("parent").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("n") > 1)).count() == 0
