"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.frames import explode_structs, named_struct
from earshot.operators.lanes import with_group_aggregates
from earshot.sources.scratch import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of the same orderable type and is treated as undirected. Duplicate edges,
    self-loops and edges with a null endpoint are ignored. No row is emitted for a root itself. Each iteration
    is materialized in shared storage, never increases the edge count, and roughly halves the longest path.
    """
    valid_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    graph = staged(
        valid_edges.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(graph):
        graph = staged(_small_star(_large_star(graph)))
    return graph.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    return edges.select(
        explode_structs(
            named_struct(node=high, other=low), named_struct(node=low, other=high)
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    return (
        with_group_aggregates(
            _symmetrize_edges(edges), "node", "other", least=F.min("other")
        )
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        with_group_aggregates(edges, "high", "low", least=F.min("low"))
        .select(source_node.alias("high"), F.col("least").alias("low"))
        .distinct()
    )
