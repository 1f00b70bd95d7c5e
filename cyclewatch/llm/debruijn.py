"""Find spans duplicated from earlier documents by compacting the corpus's De Bruijn graph.

Every window of k words is an edge from the node of its first k - 1 words to the node of its last
k - 1. A document is a walk along these edges, and an edge is repeated if two documents traverse it.
A node is non-branching if the walks that enter by one edge are exactly those that leave by one
other edge. A unitig is a maximal path of repeated edges through such nodes. Every walk that enters
a unitig follows it to its end, so one source coordinate, its earliest occurrence, covers all its edges.

As in BCALM 2 (Chikhi, Limasset and Medvedev, 2016), edges are bucketed by their minimizer, the
minimum hash of the shorter word n-grams they contain. Buckets are compacted independently and then
merged with joins. Only buckets shared by multiple documents are ever expanded into individual edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    lead,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cyclewatch.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    sum_segments,
    flatten_lists,
    rebatch_by_group,
)
from cyclewatch.llm.frames import repartition_and_sort, sort_merge_join, materialize
from cyclewatch.llm.words import Words, mix64, rolling_hashes, rolling_min
from cyclewatch.operators.frames import split_by_candidate_keys, union_by_name

# Buckets with more edge occurrences than this use aggregations and joins instead of single-task compaction.
MAX_LOCAL_EDGES = 200_000
ORIGIN_STRIDE = 1 << 32

_STEP_SCHEMA = "bucket bigint, edge bigint, doc_id bigint, start bigint, n_edges int"


def text_origin() -> Column:
    """Assign each text its own coordinate range, so different texts that share an id do not collide."""
    return (shiftrightunsigned(xxhash64("text"), 34) * ORIGIN_STRIDE).alias("origin")


def coordinate_to_origin(coordinate_col: str) -> Column:
    """Return the origin of the text that contains a coordinate."""
    return (col(coordinate_col) - col(coordinate_col) % ORIGIN_STRIDE).alias("origin")


def find_repeated_walks(
    texts: DataFrame, k: int, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Find each occurrence of a unitig whose source is in a document with a smaller id.

    ``texts`` has ``doc_id``, ``text`` and ``origin``, the coordinate of the text's first word.
    Returns ``doc_id``, ``start``, ``n_edges``, ``source_id`` and ``source_start``. Edges are
    compared by their hashes, so the caller should verify the spans against their sources.
    """
    steps = materialize(_build_walk_steps(texts, k, max_local_edges))
    walks = sort_merge_join(
        steps.drop("n_edges"), _build_unitigs(steps), ["bucket", "edge"], "inner"
    )
    return walks.filter("source_id < doc_id").select(
        "doc_id", "start", "n_edges", "source_id", "source_start"
    )


def _build_unitigs(steps: DataFrame) -> DataFrame:
    """Merge repeated edges into unitigs, each keyed by its first ``bucket`` and ``edge``.

    A node is identified by a checksum of the coordinates of the walks through it, so two edges
    share a node id only if the node is non-branching. Joining the edges on their nodes leaves
    only the heads and tails of unitigs unmatched. A unitig is contiguous in its source document,
    so in source order each head is followed by its own tail.
    """
    edges = steps.groupBy("bucket", "edge", "n_edges").agg(
        F.min(
            struct(col("doc_id").alias("source_id"), col("start").alias("source_start"))
        ).alias("source"),
        F.max("doc_id").alias("last_id"),
        _node_checksum(col("start")).alias("from_node"),
        _node_checksum(col("start") + col("n_edges")).alias("to_node"),
    )
    edges = materialize(
        edges.filter("source.source_id < last_id")
        .select("*", "source.*")
        .drop("source", "last_id")
    )
    join_keys = ["source_id", "position", "node"]
    outgoing = edges.selectExpr(
        "source_id", "source_start AS position", "from_node AS node", "bucket", "edge"
    )
    incoming = edges.selectExpr(
        "source_id",
        "source_start + n_edges AS position",
        "to_node AS node",
        "true AS arrives",
    )
    endpoints = outgoing.join(incoming, join_keys, "full").filter(
        "edge IS NULL OR arrives IS NULL"
    )
    source_window = Window.partitionBy("source_id").orderBy(
        "position", col("arrives").asc_nulls_last()
    )
    endpoints = endpoints.withColumn(
        "n_edges", lead("position").over(source_window) - col("position")
    )
    heads = endpoints.filter("arrives IS NULL")
    return heads.selectExpr(
        "bucket", "edge", "n_edges", "source_id", "position AS source_start"
    )


def _node_checksum(position: Column) -> Column:
    """Compute an order-independent checksum of coordinates; the sum captures duplicate rows, which cancel in the XOR."""
    return xxhash64(
        bit_xor(xxhash64("doc_id", position)), F.sum(F.hash("doc_id", position))
    )


def _build_walk_steps(texts: DataFrame, k: int, max_local_edges: int) -> DataFrame:
    """Return each document's steps along locally compacted edges, for buckets shared with another document.

    If all runs in a bucket follow the same path, that path is used directly as one compacted edge.
    """
    runs = materialize(_split_minimizer_runs(texts, k))
    bucket_stats = runs.groupBy("bucket").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("edge") < F.max("edge")).alias("forks"),
        (F.sum("n_edges") > max_local_edges).alias("hot"),
    )
    runs = materialize(
        sort_merge_join(runs, bucket_stats.filter("shared"), "bucket", "inner")
    )
    branching_runs = materialize(_expand_runs_to_edges(texts, runs.filter("forks"), k))
    hot_bucket_edges = branching_runs.filter("hot").select(
        "*", posexplode("edges").alias("offset", "edge")
    )
    return union_by_name(
        [
            runs.filter("NOT forks").select(
                "bucket", "edge", "doc_id", "start", "n_edges"
            ),
            repartition_and_sort(branching_runs.filter("NOT hot"), "bucket").mapInArrow(
                _compact_buckets, _STEP_SCHEMA
            ),
            hot_bucket_edges.selectExpr(
                "bucket", "edge", "doc_id", "start + offset AS start", "1 AS n_edges"
            ),
        ]
    )


def _split_minimizer_runs(texts: DataFrame, k: int) -> DataFrame:
    """Split each walk into runs of edges with the same minimizer; ``edge`` is a hash of the whole run."""
    minimizer_length = max(2 * k // 5, 1)

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            hashes = words.hashes()
            window_starts, offsets = words.windows(k)
            text_idx = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            buckets = rolling_min(
                rolling_hashes(hashes, minimizer_length), k - minimizer_length + 1
            )[window_starts]
            run_offsets = find_run_offsets(text_idx, buckets)
            run_starts = run_offsets[:-1]
            lengths = np.diff(run_offsets)
            positional_hashes = rolling_hashes(hashes, k)[
                window_starts
            ] + concat_ranges(np.zeros_like(run_starts), lengths).view(np.uint64)
            run_hashes = sum_segments(mix64(positional_hashes), run_offsets, np.uint64)
            starts = (
                window_starts[run_starts]
                + (batch["origin"].to_numpy() - words.offsets[:-1])[
                    text_idx[run_starts]
                ]
            )
            yield _build_step_batch(
                buckets[run_starts],
                run_hashes,
                batch["doc_id"].to_numpy()[text_idx[run_starts]],
                starts,
                lengths,
            )

    return texts.mapInArrow(split_runs, _STEP_SCHEMA)


def _expand_runs_to_edges(texts: DataFrame, runs: DataFrame, k: int) -> DataFrame:
    """Join runs back to their texts to compute the hashes of their individual ``edges``."""

    def hash_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            flat_runs, text_idx = (
                batch["runs"].flatten(),
                batch["runs"].value_parent_indices().to_numpy(),
            )
            lengths = flat_runs.field("n_edges").to_numpy()
            window_starts = concat_ranges(
                words.offsets[text_idx]
                + flat_runs.field("start").to_numpy() % ORIGIN_STRIDE,
                lengths,
            )
            edges = to_list_array(
                rolling_hashes(words.hashes(), k)[window_starts].view(np.int64),
                lengths_to_offsets(lengths),
            )
            passthrough_columns = {
                name: flat_runs.field(name) for name in ("bucket", "hot", "start")
            }
            yield pa.record_batch(
                passthrough_columns
                | {"doc_id": batch["doc_id"].take(text_idx), "edges": edges}
            )

    runs_by_text = runs.groupBy("doc_id", coordinate_to_origin("start"))
    runs_by_text = runs_by_text.agg(
        collect_set(struct("bucket", "hot", "start", "n_edges")).alias("runs")
    )
    schema = (
        "bucket bigint, hot boolean, start bigint, doc_id bigint, edges array<bigint>"
    )
    candidates, _ = split_by_candidate_keys(texts, runs.select("doc_id"), col("doc_id"))
    return sort_merge_join(
        candidates, runs_by_text, ["doc_id", "origin"], "inner"
    ).mapInArrow(hash_edges, schema)


def _compact_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop edges that occur in only one document, and merge consecutive edges traversed by the same walks."""
    for batch in rebatch_by_group(batches, "bucket"):
        edges, offsets = flatten_lists(batch["edges"])
        run_idx = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        doc_ids = batch["doc_id"].to_numpy()[run_idx]
        order = np.argsort(edges)
        bounds = find_run_offsets(edges[order])
        edge_ids = np.empty_like(order)
        edge_ids[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        is_repeated = np.minimum.reduceat(
            doc_ids[order], bounds[:-1]
        ) < np.maximum.reduceat(doc_ids[order], bounds[:-1])
        coordinates = order + run_idx[order]
        from_node, to_node = (
            sum_segments(mix64(coordinates + shift), bounds, np.uint64)[edge_ids]
            for shift in (0, 1)
        )
        split_points = np.flatnonzero(
            np.concatenate([[True], from_node[1:] != to_node[:-1], [True]])
        )
        keep_mask = is_repeated[edge_ids[split_points[:-1]]]
        heads = split_points[:-1][keep_mask]
        lengths = np.diff(split_points)[keep_mask]
        starts = (
            batch["start"].to_numpy()[run_idx[heads]] + heads - offsets[run_idx[heads]]
        )
        yield _build_step_batch(
            batch["bucket"].to_numpy()[run_idx[heads]],
            edges[heads],
            doc_ids[heads],
            starts,
            lengths,
        )


def _build_step_batch(
    buckets: np.ndarray,
    edges: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> pa.RecordBatch:
    columns = [
        buckets.view(np.int64),
        edges.view(np.int64),
        doc_ids,
        starts,
        lengths.astype(np.int32),
    ]
    return pa.record_batch(columns, ["bucket", "edge", "doc_id", "start", "n_edges"])
