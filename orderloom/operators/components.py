"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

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

from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with an arbitrary representative of its ``component``.

    Nodes with only self-loops are omitted. Each iteration merges every node into the neighbour with
    the lowest hash, which shrinks any graph by a constant factor: a chain of n nodes takes about
    log n iterations, and fully contracted components drop out of later ones. Each iteration is
    materialised to shared storage, and no node's adjacency list is ever collected in one place.
    """
    edges = edges.toDF("a", "b")
    contractions = []
    for seed in count():
        edges = materialize(_simplify_edges(edges), "edges")
        if edges.isEmpty():
            break
        contractions.append(materialize(_contract_nodes(edges, seed), "merges"))
        edges = _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    while contractions:
        labels = _relabel(contractions.pop(), "component", labels)
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    without_loops = edges.filter(col("a") != col("b"))
    return without_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its grandparent, where a parent is the lowest-hash node among a node and its neighbours."""

    def hash_node(node: Column | str) -> Column:
        return xxhash64(lit(seed), node)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    parents = endpoints.groupBy("node").agg(
        min_by("lower", hash_node("lower")).alias("component")
    )
    return _relabel(parents, "component", parents)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup(df, labels.toDF(column, "label"), column, "left")
    return labelled.withColumn(column, coalesce("label", column)).drop("label")
