"""Connected components of a graph stored as a DataFrame of edges.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neighbours are only
aggregated to their minimum and never collected, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.rows import prepare_join_side
from segmentkit.sources.workspace import checkpoint_to_parquet


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_join_side(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    root_minima = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(root_minima, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum node among them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    flagged_nodes = endpoints.groupBy("node").agg(
        (F.max("is_leaf") & (F.count("*") > 1)).alias("crowded")
    )
    return flagged_nodes.filter("crowded").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its component's minimum node, `root`. Roots get no row."""
    src, dst = edges.columns
    oriented = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    stars = checkpoint_to_parquet(oriented.filter("node != root").distinct(), "links")
    while not _is_star_forest(stars):
        stars = checkpoint_to_parquet(
            _small_star(_large_star(stars)).distinct(), "links"
        )
    return stars
