"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

Each tree node selects MinHash tokens using a hash of its path, and partitions its documents into
child nodes by their values for those tokens. Similar documents tend to follow the same path.
Nodes are split until they are small enough for all-pairs comparison. Splitting uses shuffles
until a node fits in a single task, which then builds the rest of the subtree locally.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
)

from cyclewatch.llm.batches import flatten_strings, find_run_offsets, rebatch_by_group
from cyclewatch.llm.components import EDGE_SCHEMA, build_edge_batch, build_star_edges
from cyclewatch.llm.frames import repartition_and_sort, sort_merge_join, materialize
from cyclewatch.llm.shingles import SKETCH_TOKENS, TOKEN_DTYPE
from cyclewatch.llm.words import mix64
from cyclewatch.operators.frames import union_by_name

# Number of tokens a node splits on at each tree level.
BRANCHING_FACTORS = (3, 2, 2)
SMALL_NODE_SIZE = 64
MAX_TASK_NODE_SIZE = 20_000


@dataclass(frozen=True)
class Forest:
    """Search parameters: the number of trees and the minimum matching tokens for a candidate pair."""

    trees: int
    agreement: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float) -> "Forest":
        """Size the forest to find a pair at exactly ``similarity`` with probability ``recall``, even at maximum depth."""
        if not (0.5 <= similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "similarity must be from 0.5 to 1, and recall between 0 and 1"
            )
        match_counts = np.arange(SKETCH_TOKENS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SKETCH_TOKENS, n_matches)) for n_matches in match_counts]
        )
        pmf = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** match_counts[::-1]
        )
        min_matches = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 10_000))
        tree_miss_prob = np.where(
            match_counts < min_matches,
            1,
            1 - (match_counts / SKETCH_TOKENS) ** sum(BRANCHING_FACTORS),
        )
        return cls(
            next(
                n_trees
                for n_trees in count(1)
                if pmf @ tree_miss_prob**n_trees <= 1 - recall
            ),
            min_matches,
        )


def find_candidate_edges(
    sketches: DataFrame,
    forest: Forest,
    small_node_size: int = SMALL_NODE_SIZE,
    max_task_node_size: int = MAX_TASK_NODE_SIZE,
) -> DataFrame:
    """Return edges that connect every candidate pair of documents, directly or transitively.

    A small node yields a spanning forest of the pairs with enough matching sketch tokens. A node
    that is still large at maximum depth holds mutually similar documents and yields a star graph.
    No step emits all pairs or collects more than ``max_task_node_size`` documents.
    """
    root_node = explode(sequence(lit(1), lit(forest.trees))).alias("node")
    pending = sketches.select("doc_id", "sketch", root_node)
    subtrees = []
    for depth, n_tokens in enumerate(BRANCHING_FACTORS, start=1):
        members = pending.select("doc_id", _child_node_hash(n_tokens).alias("node"))
        node_stats = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("root")
        )
        members = materialize(
            sort_merge_join(members, node_stats.filter("size > 1"), "node", "inner")
        )
        subtrees.append(
            members.filter(col("size") <= max_task_node_size).withColumn(
                "depth", lit(depth)
            )
        )
        oversized = members.filter(col("size") > max_task_node_size)
        if not oversized.count():
            break
        pending = oversized.join(sketches.hint("merge"), "doc_id")
    star_edges = oversized.filter("doc_id <> root").selectExpr(
        "doc_id AS vertex", "root"
    )
    return _grow_subtrees(
        union_by_name(subtrees), sketches, forest.agreement, small_node_size
    ).unionByName(star_edges)


def _child_node_hash(n_tokens: int) -> Column:
    token_indices = [
        pmod(F.hash("node", lit(i)), lit(SKETCH_TOKENS)) for i in range(n_tokens)
    ]
    width = TOKEN_DTYPE.itemsize
    return xxhash64(
        "node",
        *(substring("sketch", index * width + 1, width) for index in token_indices),
    )


def _grow_subtrees(
    members: DataFrame, sketches: DataFrame, min_matches: int, small_node_size: int
) -> DataFrame:
    """Build each node's subtree within a task, deduplicating small nodes with identical members across trees."""

    def expand_node(
        ids: np.ndarray, tokens: np.ndarray, node: int, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(ids) <= small_node_size:
            yield build_star_edges(
                ids, (tokens[:, None] == tokens).sum(axis=2) >= min_matches
            )
        elif depth == len(BRANCHING_FACTORS):
            non_root_ids = ids[ids != ids.min()]
            yield non_root_ids, np.full_like(non_root_ids, ids.min())
        else:
            child_hashes = np.full(len(ids), node, np.int64).view(np.uint64)
            for index in (
                mix64(
                    child_hashes[0]
                    + np.arange(BRANCHING_FACTORS[depth], dtype=np.uint64)
                )
                % SKETCH_TOKENS
            ):
                child_hashes = mix64(child_hashes ^ tokens[:, index])
            order = np.argsort(child_hashes)
            for start, end in pairwise(find_run_offsets(child_hashes[order])):
                if len(child_rows := order[start:end]) > 1:
                    yield from expand_node(
                        ids[child_rows],
                        tokens[child_rows],
                        child_hashes.view(np.int64)[child_rows[0]],
                        depth + 1,
                    )

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "node"):
            ids, nodes, depths = (
                batch[name].to_numpy() for name in ("doc_id", "node", "depth")
            )
            tokens = (
                flatten_strings(batch["sketch"])[0]
                .view(TOKEN_DTYPE)
                .reshape(-1, SKETCH_TOKENS)
            )
            yield build_edge_batch(
                star_edges
                for start, end in pairwise(find_run_offsets(nodes))
                for star_edges in expand_node(
                    ids[start:end], tokens[start:end], nodes[start], depths[start]
                )
            )

    nodes = members.groupBy("node", "depth").agg(
        sort_array(collect_list("doc_id")).alias("ids")
    )
    node_key = when(size("ids") <= small_node_size, xxhash64("ids")).otherwise(
        col("node")
    )
    distinct_nodes = nodes.groupBy(node_key.alias("node"), "ids").agg(
        F.min("depth").alias("depth")
    )
    distinct_members = distinct_nodes.select(
        "node", "depth", explode("ids").alias("doc_id")
    )
    return repartition_and_sort(
        distinct_members.join(sketches.hint("merge"), "doc_id"), "node"
    ).mapInArrow(expand_partition, EDGE_SCHEMA)
