"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from spotcast.llm.staging import StagingArea


def find_connected_components(edges_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` must have the same two columns, with ``root < node``. Neighbours are only ever
    aggregated to their minimum, so a high-degree node does not overload a single task.
    """
    while not _is_star_forest(edges_df):
        edges_df = staging.step(_small_star(_large_star(edges_df)))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    edges_by_node = _symmetrise_edges(edges_df).groupBy("node")
    node_stats_df = edges_by_node.agg(
        count("*").alias("degree"), F.min("root").alias("lowest")
    )
    return node_stats_df.filter("lowest < node AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = edges_df.join(min_neighbours_df, "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    new_edges_df = edges_df.join(_min_neighbours(edges_df), "node").select(
        source_node, "lowest"
    )
    return new_edges_df.toDF("node", "root").distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select("node", "root").union(edges_df.select("root", "node"))
