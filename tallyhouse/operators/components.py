"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import discard_staged, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``(left, right)`` edges to a representative node, its ``component``.

    Each iteration merges every node into the minimum of itself and its neighbours, then continues
    with the edges left between merged nodes. Each node ordering is used for two iterations, which
    collapses a star graph of any size. The first ordering is by id and later ones use a reseeded
    hash, so even a long chain shrinks by a constant factor each time (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Nodes with only self-loops are omitted.
    """
    edges = stage(_deduplicate_edges(edges))
    mappings = []
    for iteration in count():
        mappings.append(stage(_find_min_neighbours(edges, order=iteration // 2)))
        edges = _stage_and_discard_inputs(
            [edges], _deduplicate_edges(_contract_edges(edges, mappings[-1]))
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.toDF("component", "merged_into")
        relabeled = lookup(mapping, parent_labels, ["component"], spread_by=["node"])
        relabeled = relabeled.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
        labels = _stage_and_discard_inputs([labels, mapping], relabeled)
    return labels


def _stage_and_discard_inputs(inputs: list[DataFrame], df: DataFrame) -> DataFrame:
    staged_df = stage(df)
    for input_df in inputs:
        discard_staged(input_df)
    return staged_df


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return edges.where(col("left") != col("right")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, order: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return xxhash64(node_col, lit(order)) if order else col(node_col)

    min_endpoint = when(sort_key("left") <= sort_key("right"), col("left"))
    candidates = edges.select(
        explode(array("left", "right")).alias("node"),
        min_endpoint.otherwise(col("right")).alias("first"),
    )
    return candidates.groupBy("node").agg(
        min_by("first", sort_key("first")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint, other_endpoint in (("left", "right"), ("right", "left")):
        endpoint_mapping = mapping.toDF(endpoint, f"new_{endpoint}")
        contracted = lookup(
            contracted,
            endpoint_mapping,
            [endpoint],
            spread_by=[other_endpoint],
            counted_in=edges,
        )
    return contracted.select("new_left", "new_right").toDF("left", "right")
