"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskbook.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node on an edge, the smallest node of its component: columns node, root.

    ``edges`` has the comparable columns a and b. Each round links all larger neighbours of a node
    to its smallest one, then every node to its smallest neighbour, until the graph is a set of
    stars. The number of rounds grows with the logarithm of the component size, edges are never
    multiplied, and each round is written to the shared folder.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges, "components")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
        stars = both.join(smallest, F.col("a") == F.col("n")).where("b > a") \
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = stars.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("root"))
        linked = stars.join(smallest, F.col("a") == F.col("n"))
        edges = written(linked.select("a", F.col("root").alias("b")).union(
            linked.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))).distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(edges.select("b", "b").distinct())
