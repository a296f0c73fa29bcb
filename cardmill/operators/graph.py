"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never increases
the number of edges, and each iteration shortens a path by a constant factor.
"""

from pyspark.sql import DataFrame

from cardmill.functions.sql_text import named_columns
from cardmill.operators.joins import join_null_safe
from cardmill.workspace import materialize_as_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, identified by its minimum node id.

    The minimum node of each component is omitted from the result.
    """
    canonical_edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize_as_table(canonical_edges.distinct())
    while True:
        edges = materialize_as_table(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = _with_lowest_neighbour(edges, "low")
    return _deduplicate_edges(
        edges_with_min.selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    return _deduplicate_edges(
        _with_lowest_neighbour(edges, "high").selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
    )


def _with_lowest_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = (
        edges.groupBy("high")
        .agg(*named_columns(lowest="min(low)"))
        .toDF(endpoint_col, "lowest")
    )
    return join_null_safe(edges, min_neighbours, [endpoint_col], "left")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(*named_columns(moved="any(moved)"))
