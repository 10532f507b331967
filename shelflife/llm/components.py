"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least, lit

from shelflife.operators.joins import estimate_hot_keys, lookup_join
from shelflife.sources.scratch import materialize


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    """Deduplicate edges, drop self-loops, and direct each edge from the larger `node` to the smaller `parent`."""
    grouped_edges = pairs_df.filter("one != other").groupBy(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    )
    return materialize(grouped_edges.agg(bool_or("moved").alias("moved")), "edges")


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest reachable id, as `component`.

    The smallest node of each component is omitted. In each iteration, a node keeps its smallest parent and
    reassigns its other edges to that parent, and every edge advances to the grandparent (pointer jumping).
    Even a long chain converges to a star in roughly O(log n) iterations, and the edge count never grows.
    Each iteration is materialized.
    """
    edges_df = _orient_edges(
        pairs_df.toDF("one", "other").withColumn("moved", lit(True))
    )
    while not edges_df.filter("moved").isEmpty():
        min_parent_df = edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))
        hot_keys = estimate_hot_keys(edges_df, ["parent"])
        with_min_parent_df = lookup_join(edges_df, min_parent_df, ["node"], "inner")
        with_grandparent_df = lookup_join(
            with_min_parent_df,
            min_parent_df.toDF("parent", "grandparent"),
            ["parent"],
            hot=hot_keys,
        )
        edges_df = _orient_edges(
            with_grandparent_df.selectExpr(
                "IF(parent = smallest, node, smallest) AS one",
                "COALESCE(grandparent, parent) AS other",
                "parent != smallest OR grandparent IS NOT NULL AS moved",
            )
        )
    return edges_df.selectExpr("node", "parent AS component")
