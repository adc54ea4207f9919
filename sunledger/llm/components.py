"""Connected components of an edge list, each labelled by its smallest node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from sunledger.llm.skew import salted_join
from sunledger.sources.folders import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Takes ``node, root`` edges with ``root < node``. Returns one ``node, root`` row per node, except
    for the smallest node of each component, which appears only as ``root``.

    Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Both use only aggregations and
    joins, so no task collects all neighbours of a node. The number of iterations is logarithmic in
    the length of the longest path.
    """
    edges = edges.select("node", "root")
    while True:
        node_stats = materialize(
            edges.select(
                inline(
                    array(
                        _endpoint_struct("node", col("root")),
                        _endpoint_struct("root", lit(None)),
                    )
                )
            )
            .groupBy("node")
            .agg(
                F.min("below").alias("lowest"),
                count("below").alias("n_below"),
                count_if(col("below").isNull()).alias("n_above"),
            )
            .filter(col("n_below") > 0)
        )
        active_nodes = node_stats.filter((col("n_below") > 1) | (col("n_above") > 0))
        if active_nodes.isEmpty():
            return node_stats.select("node", col("lowest").alias("root"))
        edges = materialize(_contract_edges(edges, active_nodes))


def _endpoint_struct(node_col: str, smaller_neighbour):
    return struct(
        col(node_col).alias("node"), smaller_neighbour.cast("long").alias("below")
    )


def _contract_edges(edges: DataFrame, active_nodes: DataFrame) -> DataFrame:
    """Reconnect each node's other roots to its smallest root, with one step of pointer jumping."""

    def join_min_neighbour(
        df: DataFrame, endpoint_col: str, degree_col: str
    ) -> DataFrame:
        min_neighbours = active_nodes.select(
            col("node").alias(endpoint_col),
            col("lowest").alias(f"{endpoint_col}_lowest"),
        )
        degrees = active_nodes.select("node", degree_col)
        return salted_join(
            df, min_neighbours, [endpoint_col], ["node", "root"], degrees, "left"
        )

    joined_edges = join_min_neighbour(
        join_min_neighbour(edges, "node", "n_below"), "root", "n_above"
    )
    is_min_root = col("root") == coalesce("node_lowest", "root")
    src = when(is_min_root, col("node")).otherwise(col("node_lowest"))
    dst = coalesce("root_lowest", "root")
    new_edges = joined_edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return new_edges.filter(col("node") != col("root")).distinct()
