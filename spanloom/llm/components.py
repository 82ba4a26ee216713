"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from spanloom.llm.tables import settle
from spanloom.operators.distribution import shuffle_join, salted_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, where ``root`` is the smallest node in its component.

    ``edges`` is a materialized DataFrame with two columns of the same orderable type. Each iteration links a node's
    smaller neighbours to the smallest of them and then applies pointer jumping, so path lengths halve and the edge
    count never grows. A salted join handles skew by spreading the edges into a large component's root across tasks.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("target"),
    )
    edges = edges.where(col("node") != col("target"))
    while True:
        roots = settle(edges.groupBy("node").agg(F.min("target").alias("root")))
        needs_relink = col("target") != col("root")
        relinked_edges = shuffle_join(edges, roots, "node").select(
            when(needs_relink, col("target")).otherwise(col("node")).alias("node"),
            col("root").alias("target"),
            needs_relink.alias("changed"),
        )
        compressed_edges = salted_join(
            relinked_edges, roots.toDF("target", "above"), "target", "node", "left"
        ).select(
            "node",
            coalesce("above", "target").alias("target"),
            (col("changed") | col("above").isNotNull()).alias("changed"),
        )
        edges = settle(compressed_edges)
        if edges.where("changed").isEmpty():
            return roots


def add_component_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root`` from ``find_connected_components``. Unmatched nodes are their own root."""
    return shuffle_join(nodes, roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
