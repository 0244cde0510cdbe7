"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from claimbook.operators.joins import lookup
from claimbook.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Link each non-root node to its component's minimum, given undirected ``node, parent`` edges.

    Implements the large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count is logarithmic in path length, and the edge
    count never grows. Each iteration is materialized as a table to truncate the lineage.
    """
    node, parent = col("node"), col("parent")
    directed_edges = edges.select(greatest(node, parent), least(node, parent)).toDF(
        "node", "parent"
    )
    while True:
        current_edges = materialize(
            directed_edges.filter(node != parent).distinct(), "components"
        )
        if _is_star_forest(current_edges):
            return current_edges
        directed_edges = _small_star(_large_star(current_edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that node's own minimum parent, if it has one."""
    min_parents = edges.groupBy(col("node").alias("lower")).agg(
        F.min("parent").alias("least")
    )
    joined = lookup(
        edges.withColumnRenamed("parent", "lower"), min_parents, ["lower"], "left"
    )
    return joined.select("node", coalesce("least", "lower").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return lookup(edges, min_parents, ["node"]).select(
        explode(array("node", "parent")).alias("node"), col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()
