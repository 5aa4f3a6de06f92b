"""Near-duplicate detection for embeddings, using range search in a robust-pruned proximity graph.

1. Identical vectors are collapsed into one *node*. Each node is assigned to the shards of its nearest few clusters.
2. Each shard is partitioned into *cells* of bounded size. Each cell builds a graph and sends every edge to all shards
   that contain both endpoints, where each node's adjacency lists are merged.
3. For each *cell pair* in a shard (the ``meeting`` column; cells also pair with themselves), every node is queried
   starting from the medoid. Build and search reuse one shuffle of the vectors; only edges are shuffled between them.
4. Candidate pairs are verified in double precision. A pair is counted only in the first shard that contains both
   nodes, so a task emits one count and one link per node, never the pairs themselves.
5. A recall audit compares a sample's counts with brute force. If recall is too low, shard overlap is increased.

A dense group that holds a large share of all rows becomes a *core*. By the triangle inequality its members are all
linked, so those links are counted directly instead of being searched for.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    label_connected_components,
)
from tillbook.llm.groups import propagate_component_min
from tillbook.llm.proximity_graph import (
    find_medoid,
    pair_cosines,
    range_search,
    build_proximity_graph,
)
from tillbook.llm.sampling import sample_rows
from tillbook.llm.vector_shards import NO_CORE, Clusters, normalise_rows
from tillbook.operators.joins import lookup_join
from tillbook.operators.staging import stage

log = logging.getLogger(__name__)

ROWS_PER_BATCH = 1024
# The search runs in single precision, so candidates within this margin of the threshold are also verified.
SEARCH_MARGIN = 1e-3
GROUP_KEYS = ["shard", "core"]
ADJACENCY_SCHEMA = "node long, draw long, core long, shard long, neighbours array<long>"
SEARCH_RESULT_SCHEMA = "node long, linked_nodes long, linked_rows long, partner long"


@dataclass(frozen=True)
class GraphSettings:
    """Index parameters that trade cost against recall. No setting can produce a false positive.

    :param overlap: the initial number of shards per vector. Both it and ``beam`` double after a failed recall audit.
    :param sample_rows: the maximum size of the sample used to fit the clusters.
    :param audit_rows: the number of sampled vectors compared with all others to measure recall.
    """

    cell_rows: int = 2048
    overlap: int = 3
    max_overlap: int = 24
    degree: int = 16
    beam: int = 12
    sample_rows: int = 16_384
    audit_rows: int = 2048
    min_recall: float = 0.9


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link and group rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` to other rows, ``component_id`` (the smallest id in the
    connected component), ``kept`` (whether that is the row's own id) and ``audited_recall`` (the mean fraction of true
    links found per audited vector).

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or does not have the most
    common dimension. Duplicate rows link to each other, and all rows with the smallest id are kept. ``component_id`` is
    null only if every id in the component is null. Other columns are ignored. Empty input gives an empty result.
    """
    vector = F.col("vector")
    vector_hash = F.struct(
        F.xxhash64(vector).alias("draw"), F.xxhash64(F.lit(1), vector).alias("check")
    )
    df = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    dim_counts = df.where(is_valid).groupBy(F.size(vector).alias("size")).count()
    most_common_dim = dim_counts.orderBy(F.desc("count"), "size").first()
    if most_common_dim is None:
        return df.selectExpr(
            "vec_id",
            "0L n_links",
            "vec_id component_id",
            "true kept",
            "1D audited_recall",
        )
    df = df.withColumn(
        "identity",
        F.when(is_valid & (F.size(vector) == most_common_dim["size"]), vector_hash),
    )
    nodes = stage(
        df.where(F.col("identity").isNotNull())
        .groupBy("identity")
        .agg(
            F.first(vector).alias("vector"),
            F.count("*").alias("count"),
            F.min("vec_id").alias("smallest_id"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    n_nodes = nodes.count()
    sample = sample_rows(
        nodes.select("node", "vector"), n_nodes, settings.sample_rows, by=["vector"]
    ).toArrow()
    sample = sample.sort_by("draw")
    true_counts = _count_by_brute_force(
        nodes, sample.slice(0, settings.audit_rows), threshold
    )
    while True:
        matches = _search_neighbours(
            nodes, n_nodes, _to_unit_vectors(sample["vector"]), threshold, settings
        )
        recall = _compute_recall(matches, true_counts)
        log.info(
            "With %d shards per vector, the audited recall is %.3f",
            settings.overlap,
            recall,
        )
        if recall >= settings.min_recall:
            break
        if 2 * settings.overlap > settings.max_overlap:
            raise RuntimeError(
                f"Recall is {recall:.3f} with {settings.overlap} shards per vector; raise max_overlap"
            )
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )

    groups = propagate_component_min(
        nodes.drop("vector"), matches.select("node", "partner"), "smallest_id"
    )
    linked_rows = matches.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    groups = stage(groups.join(linked_rows, "node", "left"))
    component_id = F.coalesce("smallest_id", "vec_id")
    numbered_rows = stage(
        df.select("vec_id", "identity", F.monotonically_increasing_id().alias("row_no"))
    )
    return lookup_join(
        numbered_rows, groups, ["identity"], spread_by=["row_no"]
    ).select(
        "vec_id",
        (F.zeroifnull("linked_rows") + F.coalesce("count", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _search_neighbours(
    nodes: DataFrame,
    n_nodes: int,
    sample: np.ndarray,
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Return partial ``linked_nodes`` and ``linked_rows`` counts by ``node``, with a ``partner`` in its component."""
    # Target half a cell per shard so that few shards need to be split.
    n_clusters = math.ceil(2 * settings.overlap * n_nodes / settings.cell_rows)
    clusters = Clusters.fit(
        sample, n_clusters, threshold, min_core_share=settings.cell_rows / 4 / n_nodes
    )
    schema = f"node long, draw long, count long, vector {nodes.schema['vector'].dataType.simpleString()}"
    assign_shards = partial(_place, clusters=clusters, overlap=settings.overlap)
    sharded = nodes.select("node", "identity.draw", "count", "vector")
    sharded = stage(
        sharded.mapInArrow(assign_shards, f"{schema}, shards array<long>, core long")
    )

    group_sizes = stage(
        sharded.select(F.explode("shards").alias("shard"), "core")
        .groupBy(*GROUP_KEYS)
        .count()
    )
    cell_counts = group_sizes.select(
        *GROUP_KEYS, F.ceil(F.col("count") / settings.cell_rows).alias("pieces")
    )
    group_pairs = stage(_build_group_pairs(cell_counts, clusters))

    def build_cell_graph(cells: pa.Table) -> pa.Table:
        return (
            _build_graph(cells.sort_by("draw"), settings.degree)
            if cells["alone"][0].as_py()
            else pa.table({})
        )

    def search_cell_pair(cells: pa.Table, adj_lists: pa.Table) -> pa.Table:
        within_core = cells["alone"][0].as_py() and cells["core"][0].as_py() != NO_CORE
        return (
            pa.table({})
            if within_core
            else _search_cells(
                cells.sort_by("draw"), adj_lists, threshold, settings.beam
            )
        )

    replicated = _replicate_to_cell_pairs(
        sharded.withColumn("shard", F.explode("shards")), group_pairs, group_sizes
    )
    cell_pairs = replicated.select(
        *sharded.columns, "shard", "side", "alone", "meeting"
    ).repartition("meeting")
    adj_lists = cell_pairs.groupBy("meeting").applyInArrow(
        build_cell_graph, ADJACENCY_SCHEMA
    )
    adj_lists = _replicate_to_cell_pairs(adj_lists, group_pairs, group_sizes).select(
        "meeting", "node", "neighbours"
    )
    search_matches = (
        cell_pairs.groupBy("meeting")
        .cogroup(adj_lists.groupBy("meeting"))
        .applyInArrow(search_cell_pair, SEARCH_RESULT_SCHEMA)
    )
    core_nodes = sharded.where(F.col("core") != NO_CORE)
    totals = core_nodes.groupBy("core").agg(
        *map(F.expr, ("count(*) nodes", "sum(count) rows", "min(node) partner"))
    )
    core_matches = core_nodes.join(F.broadcast(totals), "core").selectExpr(
        "node", "nodes - 1", "rows - count", "partner"
    )
    return stage(search_matches.union(core_matches))


def _build_group_pairs(cell_counts: DataFrame, clusters: Clusters) -> DataFrame:
    """Self-join the groups within each shard, excluding pairs of cores that are too far apart to match."""
    cores_adjacent = F.concat_ws(" ", "core", "other_core").isin(
        [f"{a} {b}" for a, b in clusters.touching_cores()]
    )
    pairs = cell_counts.join(
        cell_counts.toDF("shard", "other_core", "other_pieces"), "shard"
    )
    return pairs.where(
        (F.least("core", "other_core") == NO_CORE)
        | F.expr("core = other_core")
        | cores_adjacent
    )


def _replicate_to_cell_pairs(
    df: DataFrame, group_pairs: DataFrame, group_sizes: DataFrame
) -> DataFrame:
    """Replicate each node's row to every cell pair (``meeting``) that includes its cell.

    ``alone`` flags a cell paired with itself, and ``side`` identifies the row's cell within the pair. Different cells
    of the same core are not paired.
    """
    same_core_pieces = F.when(
        F.expr(f"core = other_core AND core != {NO_CORE}"), F.array("cell.piece")
    )
    return (
        lookup_join(
            df,
            group_pairs,
            GROUP_KEYS,
            "inner",
            spread_by=["node"],
            key_counts=group_sizes,
        )
        .withColumn("cell", F.struct("core", F.pmod("draw", "pieces").alias("piece")))
        .withColumn(
            "other_piece",
            F.explode(
                same_core_pieces.otherwise(
                    F.sequence(F.lit(0), F.col("other_pieces") - 1)
                )
            ),
        )
        .withColumn("other", F.expr("struct(other_core AS core, other_piece AS piece)"))
        .withColumns({"side": F.expr("cell > other"), "alone": F.expr("cell = other")})
        .withColumn(
            "meeting",
            F.struct(
                "shard", F.least("cell", "other"), F.greatest("cell", "other")
            ).cast("string"),
        )
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalise_rows(_to_matrix(vectors))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, ROWS_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), ROWS_PER_BATCH)
    )


def _place(
    batches: Iterator[pa.RecordBatch], clusters: Clusters, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        unit_vectors = _to_unit_vectors(batch["vector"])
        with_shards = batch.append_column(
            "shards", pa.array(list(clusters.nearest(unit_vectors, overlap)))
        )
        yield with_shards.append_column(
            "core", pa.array(clusters.core_of(unit_vectors))
        )


def _build_graph(cell: pa.Table, degree: int) -> pa.Table:
    """Build a cell's proximity graph and return, per node and shard, the ``neighbours`` that are also in that shard."""
    adjacency = build_proximity_graph(
        _to_unit_vectors(cell["vector"]).astype(np.float32), degree
    )
    shards = _to_matrix(cell["shards"])
    # Axes: (node, shard, neighbour).
    in_shard = (shards[:, :, None, None] == shards[adjacency][:, None]).any(axis=3) & (
        adjacency >= 0
    )[:, None]
    neighbours = cell["node"].to_numpy()[
        np.broadcast_to(adjacency[:, None], in_shard.shape)[in_shard]
    ]
    degrees = in_shard.sum(axis=2).ravel()
    return (
        cell.select(["node", "draw", "core"])
        .take(np.repeat(np.arange(len(cell)), shards.shape[1]))
        .append_column("shard", pa.array(shards.ravel()))
        .append_column(
            "neighbours",
            pa.ListArray.from_arrays(
                lengths_to_offsets(degrees).astype(np.int32), neighbours
            ),
        )
        .filter(degrees > 0)
    )


def _merge_adjacency_lists(nodes: np.ndarray, adj_lists: pa.Table) -> np.ndarray:
    """Return the union of each node's adjacency lists, dropping neighbours that are not in ``nodes``."""
    neighbours = adj_lists["neighbours"].combine_chunks()
    endpoints = (
        adj_lists["node"].take(pc.list_parent_indices(neighbours)),
        neighbours.flatten(),
    )
    sources, targets = (
        pc.index_in(ids, pa.array(nodes)).fill_null(-1).to_numpy().astype(np.int64)
        for ids in endpoints
    )
    sources, targets = np.divmod(
        np.unique((sources * len(nodes) + targets)[targets >= 0]), len(nodes)
    )
    degrees = np.bincount(sources, minlength=len(nodes))
    adjacency = np.full((len(nodes), max(1, degrees.max())), -1)
    adjacency[sources, concat_ranges(0 * degrees, degrees)] = targets
    return adjacency


def _search_cells(
    cells: pa.Table, adj_lists: pa.Table, threshold: float, beam_width: int
) -> pa.Table:
    """Run a range search within one cell, or in both directions between two cells distinguished by ``side``."""
    unit_vectors = _to_unit_vectors(cells["vector"])
    shards = _to_matrix(cells["shards"])
    node, count, core, side = (
        cells[name].to_numpy() for name in ("node", "count", "core", "side")
    )
    adjacency = _merge_adjacency_lists(node, adj_lists)
    entry_points = np.full(len(node), find_medoid(unit_vectors))
    if side.any() and not side.all():
        for target_mask in (side, ~side):
            entry_points[~target_mask] = np.flatnonzero(target_mask)[
                find_medoid(unit_vectors[target_mask])
            ]
    candidates = range_search(
        unit_vectors.astype(np.float32),
        adjacency,
        entry_points,
        beam_width,
        threshold - SEARCH_MARGIN,
    )

    left, right = np.triu(candidates | candidates.T, 1).nonzero()
    verified = pair_cosines(unit_vectors, left, right) >= threshold
    left, right = left[verified], right[verified]
    partner = node[label_connected_components(len(node), left, right)]

    should_count = (core[left] != core[right]) | (core[left] == NO_CORE)
    if not cells["alone"][0].as_py():
        should_count &= side[left] != side[right]
    for earlier_shard in np.where(shards < cells["shard"][0].as_py(), shards, -1).T:
        should_count &= (earlier_shard[left, None] != shards[right]).all(axis=1)
    sources, targets = (
        np.concatenate([a[should_count], b[should_count]])
        for a, b in ((left, right), (right, left))
    )
    linked_nodes = np.bincount(sources, minlength=len(node))
    linked_rows = np.bincount(sources, count[targets], len(node)).astype(np.int64)
    matches = pa.table(
        {
            "node": node,
            "linked_nodes": linked_nodes,
            "linked_rows": linked_rows,
            "partner": partner,
        }
    )
    return matches.filter((linked_nodes > 0) | (partner != node))


def _count_by_brute_force(
    nodes: DataFrame, audit_sample: pa.Table, threshold: float
) -> DataFrame:
    """Count each audited node's exact neighbours (``true_nodes``) in one full scan, omitting nodes with none."""
    queries = nodes.sparkSession.sparkContext.broadcast(
        (audit_sample["node"].to_numpy(), _to_unit_vectors(audit_sample["vector"]))
    )

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_vectors = queries.value
        counts = np.zeros(len(query_ids), np.int64)
        for batch in _split_batches(batches):
            is_match = (
                _to_unit_vectors(batch["vector"]) @ query_vectors.T >= threshold
            ) & (batch["node"].to_numpy()[:, None] != query_ids)
            counts += is_match.sum(axis=0)
        yield pa.record_batch({"node": query_ids, "true_nodes": counts}).filter(
            counts > 0
        )

    partial_counts = nodes.select("node", "vector").mapInArrow(
        count_neighbours, "node long, true_nodes long"
    )
    return stage(
        partial_counts.groupBy("node").agg(F.sum("true_nodes").alias("true_nodes"))
    )


def _compute_recall(matches: DataFrame, true_counts: DataFrame) -> float:
    audited = matches.join(F.broadcast(true_counts), "node")
    (recall_sum,) = audited.agg(
        F.zeroifnull(F.sum(F.col("linked_nodes") / F.col("true_nodes")))
    ).first()
    n_audited = true_counts.count()
    return round(recall_sum / n_audited, 9) if n_audited else 1.0
