"""Local (union-find) and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from topicsieve.operators.joins import join_by_key
from topicsieve.runtime.sizing import broadcast_if_small, compact_partitions


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, `roots` maps every item to the smallest item in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in the connected component, to materialized rows with a unique `node`.

    Also adds `root`, the component's minimum node, which identifies it even when ids are null or duplicated.
    """
    roots = broadcast_if_small(
        _contract_to_stars(edges).withColumnRenamed("parent", "root")
    )
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_nodes")
    )
    labelled = join_by_key(
        with_roots, components.filter("n_nodes > 1").drop("n_nodes"), ["root"], "left"
    )
    return labelled.withColumn("component_id", coalesce("component_id", "first_id"))


def _contract_to_stars(input_edges: DataFrame) -> DataFrame:
    """Contract (`node`, `neighbour`) edges until each node's only `parent` is the minimum node of its component.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a chain of n nodes converges in about log n iterations.
    """
    edges = input_edges.filter("node != neighbour")
    edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS parent"
    )
    while True:
        edges = compact_partitions(edges.distinct())
        unconverged = compact_partitions(
            edges.unionByName(
                edges.selectExpr("parent AS node", "bigint(NULL) AS parent")
            )
            .groupBy("node")
            .agg(
                F.min("parent").alias("least"),
                expr("count(parent) + max(int(parent IS NULL)) AS n_roles"),
            )
            .filter("n_roles > 1")
        )
        if unconverged.count() == 0:
            return edges
        reparented = join_by_key(
            edges, unconverged.selectExpr("node AS parent", "least"), ["parent"], "left"
        )
        reparented = reparented.selectExpr("node", "coalesce(least, parent) AS parent")
        parent_range = reparented.groupBy("node").agg(
            F.min("parent").alias("least"), F.max("parent").alias("greatest")
        )
        edges = join_by_key(
            reparented, parent_range.filter("least < greatest"), ["node"], "left"
        ).selectExpr(
            "if(parent > least, parent, node) AS node",
            "coalesce(least, parent) AS parent",
        )
