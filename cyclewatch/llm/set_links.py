"""Verify near-duplicate candidates in each neighbourhood using exact Jaccard similarity on full shingle sets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cyclewatch.llm.batches import find_run_offsets, flatten_lists, rebatch_by_group
from cyclewatch.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_edge_batch,
    build_star_edges,
)
from cyclewatch.llm.frames import repartition_and_sort, sort_merge_join, materialize
from cyclewatch.operators.frames import union_by_name

# Approximate weight limit for a tile, the group of documents a task compares at once. A document's weight
# is its shingle count plus a fixed overhead, which also caps the number of short documents per tile.
MAX_TILE_WEIGHT = 1_500_000
_DOCUMENT_WEIGHT = 500
_MATRIX_CELLS = 1 << 21


def document_weight(n_shingles: Column) -> Column:
    """Return a document's weight: its shingle count plus a fixed overhead."""
    return n_shingles + _DOCUMENT_WEIGHT


def find_similarity_components(
    shingle_sets: DataFrame, threshold_pct: int, tile_weight: int = MAX_TILE_WEIGHT
) -> DataFrame:
    """Return connected components (``vertex``, ``root``) of pairs with Jaccard similarity of at least ``threshold_pct``.

    ``shingle_sets`` has ``doc_id``, ``shingles``, the ``neighbourhood`` and its ``total_weight``. All
    edges within a neighbourhood are considered, regardless of its size. A neighbourhood that fits in
    one tile is processed by a single task.
    """
    shingle_sets = materialize(shingle_sets)
    fits_in_tile = col("total_weight") <= tile_weight
    local_components = _compare_tiles(
        shingle_sets.filter(fits_in_tile).withColumnRenamed("neighbourhood", "tile"),
        threshold_pct,
    )
    large_neighbourhoods = shingle_sets.filter(~fits_in_tile)
    if not large_neighbourhoods.count():
        return local_components
    return local_components.unionByName(
        connected_components(
            _link_large_neighbourhoods(large_neighbourhoods, threshold_pct, tile_weight)
        )
    )


def _link_large_neighbourhoods(
    shingle_sets: DataFrame, threshold_pct: int, tile_weight: int
) -> DataFrame:
    """Build similarity edges for neighbourhoods too large for one task.

    Two linear passes handle the common cases. Documents that only share boilerplate are pruned, as
    they have too many unique shingles to meet the threshold. Near duplicates of the most
    representative member (the pivot) form the core: they are linked to the pivot and need no pairwise
    comparison. The rest are split into blocks, each compared with every other block in a tile.
    """
    members = _filter_by_shared_shingles(shingle_sets, threshold_pct)
    pivot = max_by(struct("doc_id", "shingles"), struct("typicality", "doc_id")).alias(
        "pivot"
    )
    members = sort_merge_join(
        members,
        materialize(members.groupBy("neighbourhood").agg(pivot)),
        "neighbourhood",
    )
    overlap = F.size(array_intersect("shingles", "pivot.shingles")).cast("bigint")
    in_core = _meets_jaccard_threshold(
        overlap,
        F.size("shingles").cast("bigint") + F.size("pivot.shingles"),
        threshold_pct,
    ).alias("in_core")
    members = materialize(
        members.select(
            "neighbourhood",
            "doc_id",
            "shingles",
            col("pivot.doc_id").alias("hub"),
            in_core,
        )
    )
    core_members = members.filter("in_core AND doc_id <> hub")
    star_edges = core_members.selectExpr(
        "greatest(doc_id, hub) AS vertex", "least(doc_id, hub) AS root"
    )
    return union_by_name(
        [
            star_edges,
            _compare_tiles(_assign_tiles(members, tile_weight // 2), threshold_pct),
        ]
    )


def _filter_by_shared_shingles(
    shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep members with enough shared shingles, adding those shingles' mean document frequency as ``typicality``."""
    postings = shingle_sets.select(
        "doc_id", "neighbourhood", explode("shingles").alias("shingle")
    )
    postings = postings.select(
        "doc_id", xxhash64("neighbourhood", "shingle").alias("shingle")
    )
    shared_shingles = sort_merge_join(
        postings,
        postings.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )
    doc_stats = shared_shingles.groupBy("doc_id").agg(
        count("*").alias("n_shared"), avg("count").alias("typicality")
    )
    can_meet_threshold = 100 * col("n_shared") >= threshold_pct * F.size(
        "shingles"
    ).cast("bigint")
    return shingle_sets.join(materialize(doc_stats).hint("merge"), "doc_id").filter(
        can_meet_threshold
    )


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member to its block's tiles. Core blocks are numbered last and never paired with each other."""

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, document_weight(F.size("shingles"))).otherwise(0))
            / block_weight
        )

    in_core = col("in_core")
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    block_counts = members.groupBy("neighbourhood").agg(
        count_blocks(~in_core).alias("outer_blocks"),
        count_blocks(in_core).alias("core_blocks"),
    )
    members = sort_merge_join(
        members, materialize(block_counts.filter(n_outer > 0)), "neighbourhood", "inner"
    )
    doc_hash = xxhash64("doc_id")
    block = when(in_core, n_outer + pmod(doc_hash, n_core)).otherwise(
        pmod(doc_hash, n_outer)
    )
    partner_blocks = sequence(
        lit(0).cast("bigint"), when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    replicated = members.select(
        "*", block.alias("block"), explode(partner_blocks).alias("partner")
    )
    tile_key = xxhash64(
        "neighbourhood", least("block", "partner"), greatest("block", "partner")
    )
    return replicated.withColumn("tile", tile_key)


def _compare_tiles(members: DataFrame, threshold_pct: int) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            doc_ids = batch["doc_id"].to_numpy()
            shingles, offsets = flatten_lists(batch["shingles"])
            sizes, star_edges = np.diff(offsets), []
            for start, end in pairwise(find_run_offsets(batch["tile"].to_numpy())):
                adjacency = _build_adjacency_matrix(
                    shingles[offsets[start] : offsets[end]],
                    sizes[start:end],
                    threshold_pct,
                )
                star_edges.append(build_star_edges(doc_ids[start:end], adjacency))
            yield build_edge_batch(star_edges)

    return repartition_and_sort(
        members.select("tile", "doc_id", "shingles"), "tile"
    ).mapInArrow(compare_batches, EDGE_SCHEMA)


def _build_adjacency_matrix(
    shingles: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Flag pairs that meet the threshold, computing intersection sizes from blockwise incidence matrix products."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_offsets(shingles[order]))
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs), dtype=np.int32), doc_freqs)
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    block_width = _MATRIX_CELLS // len(sizes)
    for start, end in pairwise(find_run_offsets(columns // block_width)):
        block = np.zeros((len(sizes), columns[end - 1] % block_width + 1), np.float32)
        block[rows[start:end], columns[start:end] % block_width] = 1
        np.add(overlaps, block @ block.T, out=overlaps, casting="unsafe")
    return np.array(
        [
            _meets_jaccard_threshold(row.astype(int), size + sizes, threshold_pct)
            for row, size in zip(overlaps, sizes, strict=True)
        ]
    )


def _meets_jaccard_threshold[Numbers: (Column, np.ndarray)](
    overlap: Numbers, size_sum: Numbers, threshold_pct: int
) -> Numbers:
    return (100 + threshold_pct) * overlap >= threshold_pct * size_sum
