"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourcube.llm.frames import Materialiser


def connected_components(pairs: DataFrame, materialise: Materialiser) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `pairs` is an edge list with two integer columns. Neighbour lists are never collected: each step
    takes the minimum neighbour, which is partially aggregated, and joins it back. Spark splits that
    join when a high-degree node causes skew.
    """
    edges = pairs.select(F.greatest(*pairs.columns), F.least(*pairs.columns)).toDF(
        "node", "root"
    )
    edges = materialise(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = _large_star(_small_star(edges, materialise), materialise)
    return edges


def with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component `root` of each row's `node`, defaulting to the node itself."""
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _small_star(edges: DataFrame, materialise: Materialiser) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialise(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return materialise(
        edges.join(min_neighbours, "node")
        .select(source_node, "smallest")
        .toDF("node", "root")
    )


def _large_star(edges: DataFrame, materialise: Materialiser) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialise(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    )
    edges = edges.join(min_neighbours, "root", "left")
    return materialise(
        edges.select("node", F.coalesce("smallest", "root").alias("root")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("edges")
    )
    return degrees.filter("is_node = 1 AND edges > 1").isEmpty()
