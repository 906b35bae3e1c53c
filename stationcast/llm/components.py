"""Connected components by alternating small-star and large-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and no step collects all of a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from stationcast.operators.lookup import salted_join
from stationcast.storage.scratch import Materializer


def find_connected_components(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root `node` to its component's smallest id (`root`), given undirected edges
    (`left_id`, `right_id`). `materialize` writes each step's result to shared storage.
    """
    id_cols = ("left_id", "right_id")
    directed = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = materialize(directed.filter("node != root"))
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_neighbours(edges, "node"), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, hangs)")
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.filter("hangs AND degree > 1").count() == 0
