"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with component size, whereas label propagation would need one
iteration per edge of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.frames import join_groups
from pricelake.sources.scratch import materialize, replace_materialized


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its parent's minimum neighbour, if that is smaller than the parent."""
    min_grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    return join_groups(edges, min_grandparents, ["parent"], "left").select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and reattach its other parents to that minimum."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = join_groups(edges, _smallest_parents(edges), ["node"])
    return with_min_parent.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node of its component.

    Root nodes have no output row. Adjacency lists are never collected: neighbours are only
    aggregated to their minimum or joined to it, so high-degree nodes are not a bottleneck.
    """
    parent_edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    parent_edges = materialize(
        parent_edges.filter("node != parent").distinct(), "links"
    )
    while not _is_star_forest(parent_edges):
        parent_edges = replace_materialized(
            parent_edges, _small_star(_large_star(parent_edges)), "links"
        )
    return parent_edges.withColumnRenamed("parent", "root")
