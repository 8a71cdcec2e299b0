"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from equipoise.operators.common.kernels import label_components
from equipoise.operators.common.skew import ROWS_PER_TASK, salted_join
from equipoise.sources.scratch import materialize


def connected_components(
    input_edges: DataFrame,
    source_col: str,
    target_col: str,
    edges_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Label each ``node`` of an undirected graph with the smallest node in its ``component``.

    Each iteration merges every node into the lowest-hash node in its neighbourhood. This shrinks
    the graph by a constant factor, so even a long chain takes a logarithmic number of iterations.
    Once the remaining edges fit in a single task, they are labelled with union-find. Nodes must be
    strings or integers. The result is materialized.
    """
    edges = materialize(
        _build_undirected_edges(input_edges, source_col, target_col), "edges"
    )
    merges = []
    while edges.count() > edges_per_task:
        merges.append(
            materialize(_find_merge_targets(edges, seed=len(merges)), "merges")
        )
        contracted = _relabel(
            _relabel(edges, "a", "b", merges[-1]), "b", "edge", merges[-1]
        )
        edges = materialize(
            _build_undirected_edges(contracted.where("a != b"), "a", "b"), "edges"
        )

    labels = materialize(_union_find(edges), "components")
    if not merges:
        return labels
    for merge in reversed(merges):
        labels = materialize(_relabel(merge, "component", "node", labels), "components")
    min_nodes = labels.groupBy(col("component").alias("label")).agg(F.min("node"))
    relabelled = _relabel(
        labels, "component", "node", min_nodes.toDF("node", "component")
    )
    return materialize(relabelled, "components")


def _build_undirected_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return distinct edges with ``a`` <= ``b``, plus an edge hash for salting high-degree nodes."""
    edges = df.select(least(src, dst).alias("a"), greatest(src, dst).alias("b"))
    return edges.distinct().withColumn("edge", xxhash64("a", "b"))


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-hash node among itself and its neighbours."""

    def build_sort_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("hash"), col(node).alias("name"))

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("bid"),
    )
    return endpoints.groupBy("node").agg(F.min("bid")["name"].alias("component"))


def _relabel(df: DataFrame, column: str, salt_col: str, labels: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with their components from ``labels``, keeping unmatched nodes."""
    lookup = labels.select(col("node").alias(column), col("component").alias("label"))
    joined = salted_join(df, lookup, [column], salt_col, "left")
    return joined.withColumn(column, coalesce("label", column)).select(*df.columns)


def _union_find(edges: DataFrame) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if batches := list(batches):
            graph = pd.concat(batches)
            yield label_components(graph["a"], graph["b"])

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInPandas(
        label_partition, f"node {node_type}, component {node_type}"
    )
