"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration merges
every node into the neighbour with the smallest hash, which shrinks any graph by a constant factor. The number of
iterations is therefore logarithmic in the size of the largest component, regardless of its diameter.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import fits_broadcast, lookup_join
from tillbook.operators.staging import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph given as a two-column edge list.

    Returns ``node`` and ``component`` for every node that has an edge to another node. Each component is
    identified by one of its nodes.
    """
    edges = stage(_normalise_edges(edge_list.toDF("a", "b")))
    merge_history = []
    while not edges.isEmpty():
        merges = stage(_choose_neighbours(edges, seed=len(merge_history)))
        edges = stage(_contract_edges(edges, merges))
        merge_history.append(merges)
    if not merge_history:
        return edges.toDF("node", "component")
    # Composing the merges in reverse order shuffles each large table once. Small ones are chained as broadcast joins.
    merge_chain: list[DataFrame] = []
    for merges in reversed(merge_history):
        merge_chain = (
            [merges, *merge_chain]
            if fits_broadcast(merges)
            else [stage(reduce(_update_labels, merge_chain, merges))]
        )
    return (
        stage(reduce(_update_labels, merge_chain))
        if len(merge_chain) > 1
        else merge_chain[0]
    )


def _update_labels(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply the merges from a later iteration to the component labels."""
    joined = lookup_join(
        labels, merges.toDF("component", "merged"), ["component"], spread_by=["node"]
    )
    return joined.select("node", F.coalesce("merged", "component").alias("component"))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    hashed_nodes = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("node"))
        for name in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_nodes).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each endpoint with its merged node, dropping self-loops and duplicate edges."""
    joined_on_a = lookup_join(
        edges, merges.toDF("a", "merged_a"), ["a"], spread_by=["b"]
    )
    degrees = edges.groupBy("b").count()
    joined = lookup_join(
        joined_on_a,
        merges.toDF("b", "merged_b"),
        ["b"],
        spread_by=["a"],
        key_counts=degrees,
    )
    return _normalise_edges(
        joined.select(F.col("merged_a").alias("a"), F.col("merged_b").alias("b"))
    )
