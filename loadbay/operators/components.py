"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Both steps rewire edges to smaller nodes without adding edges, until each component is a star
centred on its minimum node. The number of iterations is logarithmic in the path length. Adjacency
lists are never collected, so a high-degree node costs only a partial aggregation and a join whose
skewed partitions can be split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import join_on, lookup
from loadbay.operators.tables import project
from loadbay.sources.scratch import materialize


def connected_components(
    nodes: DataFrame, edges: DataFrame, name: str = "component"
) -> DataFrame:
    """Label each node with the minimum node ID in its component, which may be its own.

    Args:
        nodes: DataFrame whose first column is the node ID.
        edges: DataFrame with two node ID columns, in either order.
    """
    edges = project(edges, high=F.greatest(*edges.columns), low=F.least(*edges.columns))
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    node_column = nodes.columns[0]
    joined = lookup(nodes, edges, {node_column: "high"})
    return joined.withColumn(name, F.coalesce("low", node_column)).drop("low")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup(edges, _min_neighbours(edges), {"low": "high"})
    return project(joined, "high", low=F.coalesce("least", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = join_on(edges, _min_neighbours(edges), "high")
    return project(
        joined, high=F.expr("if(low = least, high, low)"), low="least"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    ends = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    degrees = ends.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf = 1 AND edges > 1").isEmpty()
