"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and together they reduce each component to a star centred on
its smallest node, in a number of iterations roughly logarithmic in its size. To handle skew, the
neighbours of a high-degree node are split into slices, so no single task collects them all.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, struct, when

from gavel.llm.groups import Grouping
from gavel.runtime import materialize, create_small_df


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest id in its ``component``, omitting that smallest node.

    ``input_edges`` has two columns of node ids. Direction, duplicates, self-loops and nulls are
    ignored. Each iteration is materialized to shared storage, so losing an executor only requires
    rerunning its active tasks.
    """
    # Invariant: every edge points from a node to a smaller neighbour.
    edges = materialize(
        input_edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    )
    grouping = Grouping("node", "neighbour", 2 * edges.count())
    while True:
        node_stats = grouping.tally(_symmetrize_edges(edges))
        needs_iteration, skewed_nodes = node_stats.select(
            expr("bool_or(lowest < node AND lowest < highest)"),
            collect_list(when(col("slices") > 1, struct(node_stats.columns))),
        ).first()
        if not needs_iteration:
            return edges.groupBy("node").agg(F.min("neighbour").alias("component"))
        skewed_nodes = create_small_df(
            input_edges.sparkSession, skewed_nodes, node_stats.schema
        )
        edges = materialize(
            _small_star(
                _large_star(edges, grouping, skewed_nodes), grouping, skewed_nodes
            )
        )


def _large_star(
    edges: DataFrame, grouping: Grouping, skewed_nodes: DataFrame
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    return (
        grouping.with_range(_symmetrize_edges(edges), skewed_nodes)
        .where("neighbour > node")
        .selectExpr("neighbour AS node", "least(node, lowest) AS neighbour")
    )


def _small_star(
    edges: DataFrame, grouping: Grouping, skewed_nodes: DataFrame
) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    A high-degree node is processed per slice, which leaves it few edges for the next iteration.
    """
    unbounded_nodes = skewed_nodes.withColumns(
        dict.fromkeys(["lowest", "highest"], lit(None))
    )
    return grouping.with_range(edges.distinct(), unbounded_nodes).selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
