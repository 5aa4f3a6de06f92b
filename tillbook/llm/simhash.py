"""Near-duplicate detection using SimHash fingerprints and BK-trees.

When split into k + 1 bit blocks, two fingerprints within Hamming distance k match on at least one block. Distinct
fingerprints are therefore sharded by each block's value, and oversized shards are split recursively on their remaining
bits. No matches are missed and tree size stays bounded, regardless of corpus or near-duplicate cluster size.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import slice_by_budget, label_connected_components
from tillbook.llm.bk_trees import Forest
from tillbook.llm.documents import (
    document_key,
    doc_id_sort_key,
    filter_retained_documents,
    configure_arrow_batch_size,
    to_utf8_bytes,
)
from tillbook.llm.groups import propagate_component_min
from tillbook.operators.joins import fits_broadcast, lookup_join
from tillbook.operators.staging import stage

SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 60_000
# Bounds search memory in the worst case, where every probe visits every node.
NODE_VISITS_PER_BATCH = 500_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash as a signed integer, by strict per-bit majority vote over its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_tree_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the component's
    minimum ID), ``kept`` and ``document_key``. ``max_tree_size`` limits BK-tree size and does not affect the result.

    Null and empty texts have fingerprint 0 and are matched normally; long texts are not truncated. ``component_id`` is
    null only if all IDs in the component are null. Among rows tied for the minimum ID, including duplicate rows,
    exactly one is ``kept``. Other columns are ignored, regardless of name. Empty input produces an empty result.
    """
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprinted = docs.select(
        "doc_id",
        document_key().alias("document_key"),
        fingerprint_udf(to_utf8_bytes("text")).alias("node"),
    )
    indexed_docs = stage(
        fingerprinted.withColumn("row_no", F.monotonically_increasing_id())
    )
    nodes = stage(
        indexed_docs.groupBy("node").agg(
            F.count("*").alias("count"), F.min(doc_id_sort_key()).alias("winner")
        )
    )
    edges = link_similar_fingerprints(
        nodes.select(F.col("node").alias("fingerprint")), max_distance, max_tree_size
    )
    components = propagate_component_min(nodes, edges, "winner")
    key_counts = components.select("node", "count")
    representative = F.coalesce("winner", doc_id_sort_key())
    return lookup_join(
        indexed_docs, components, ["node"], spread_by=["row_no"], key_counts=key_counts
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        representative["doc_id"].alias("component_id"),
        (representative["row_no"] == F.col("row_no")).alias("kept"),
        "document_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, retaining one unmodified row per :func:`simhash_groups` component."""
    return filter_retained_documents(
        docs, simhash_groups(docs, shingle_words, max_distance)
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_tree_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that yield the same components as all pairs within ``max_distance``.

    The per-shard trees are broadcast-joined to the probes if their staged size is within the session's broadcast
    threshold. Otherwise they are searched in place, since each tree's probes are its own nodes. Each search emits only
    a spanning forest of its matching pairs, so a dense cluster produces no more edges than it has members.
    """
    shards = stage(_build_shards(fingerprints, max_distance, max_tree_size))
    trees = shards.mapInArrow(
        _build_trees, "mask long, bits long, nodes array<long>, parents array<int>"
    )
    if fits_broadcast(shards) and fits_broadcast(trees := stage(trees)):
        trees_with_probes = shards.withColumnRenamed("nodes", "probes").join(
            F.broadcast(trees), ["mask", "bits"]
        )
    else:
        trees_with_probes = trees.withColumn("probes", F.col("nodes"))
    return trees_with_probes.mapInArrow(
        partial(_search_trees, radius=max_distance), "fingerprint long, partner long"
    )


def _build_shards(
    fingerprints: DataFrame, max_distance: int, max_tree_size: int
) -> DataFrame:
    """Collect fingerprints into ``nodes`` by shard key (``mask`` and masked ``bits``), dropping singleton shards."""
    shard_keys = ["mask", "bits"]
    members = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    masks = [0]
    finalized = []
    while masks:
        members = members.withColumn(
            "mask", F.explode(_expand_masks(masks, max_distance + 1))
        )
        members = members.withColumn("bits", F.expr("fingerprint & mask"))
        is_splittable = 64 - F.bit_count("mask") > max_distance
        oversized = stage(
            members.groupBy(*shard_keys)
            .count()
            .where((F.col("count") > max_tree_size) & is_splittable)
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if masks:
            flagged = stage(
                lookup_join(
                    members,
                    oversized,
                    shard_keys,
                    spread_by=["fingerprint"],
                    key_counts=oversized,
                )
            )
            finalized.append(flagged.where("count IS NULL").drop("count"))
            members = flagged.where("count IS NOT NULL").drop("count")
    grouped = reduce(DataFrame.unionByName, finalized, members).groupBy(*shard_keys)
    return grouped.agg(F.collect_set("fingerprint").alias("nodes")).where(
        F.size("nodes") > 1
    )


def _expand_masks(masks: list[int], n_blocks: int) -> Column:
    """Map the ``mask`` column (one of ``masks``) to an array of child masks, each adding one block of unset bits."""

    def get_child_masks(mask: int) -> list[int]:
        bits = np.int64(1) << np.arange(64)
        blocks = np.array_split(bits[(bits & mask) == 0], n_blocks)
        return [mask | int(np.bitwise_or.reduce(block)) for block in blocks]

    entries = chain(
        *(
            (
                f"{mask}L",
                f"array({', '.join(f'{child}L' for child in get_child_masks(mask))})",
            )
            for mask in masks
        )
    )
    return F.expr(f"map({', '.join(entries)})[mask]")


def _flatten_with_lengths(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shards in batches:
        offsets = shards["nodes"].offsets.to_numpy()
        parents = Forest.grow(*_flatten_with_lengths(shards["nodes"])).parents
        yield shards.append_column(
            "parents", pa.ListArray.from_arrays(offsets - offsets[0], parents)
        )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_budget(
            _flatten_with_lengths(batch["nodes"])[1]
            * _flatten_with_lengths(batch["probes"])[1],
            NODE_VISITS_PER_BATCH,
        ):
            sub_batch = batch[chunk]
            (nodes, tree_sizes), (probes, n_probes) = _flatten_with_lengths(
                sub_batch["nodes"]
            ), _flatten_with_lengths(sub_batch["probes"])
            forest = Forest(
                nodes, sub_batch["parents"].flatten().to_numpy(), tree_sizes
            )
            probe_idx, node_idx = forest.search(
                probes, np.repeat(np.arange(len(tree_sizes)), n_probes), radius
            )
            fingerprints, vertex_ids = np.unique(
                np.concatenate([probes, nodes]), return_inverse=True
            )
            roots = fingerprints[
                label_connected_components(
                    len(fingerprints),
                    vertex_ids[probe_idx],
                    vertex_ids[len(probes) + node_idx],
                )
            ]
            yield pa.record_batch(
                {"fingerprint": fingerprints, "partner": roots}
            ).filter(roots != fingerprints)
