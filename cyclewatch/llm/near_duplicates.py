"""Group near-duplicate documents by the Jaccard similarity of their word shingles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from cyclewatch.llm.chosen_path import (
    SMALL_NODE_SIZE,
    MAX_TASK_NODE_SIZE,
    Forest,
    find_candidate_edges,
)
from cyclewatch.llm.components import connected_components
from cyclewatch.llm.frames import sort_merge_join, materialize
from cyclewatch.llm.set_links import (
    MAX_TILE_WEIGHT,
    find_similarity_components,
    document_weight,
)
from cyclewatch.llm.shingles import sketch, with_shingles
from cyclewatch.operators.frames import split_by_candidate_keys
from cyclewatch.operators.ordering import first_per_key


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    There are no false positives. ``recall`` is the minimum probability of finding a pair exactly at the
    threshold; it is much higher for more similar pairs and for pairs that share a small node before
    maximum depth. The other fields limit the size of all-pairs comparisons and the data held per task.
    """

    percent: int = 80
    shingle_words: int = 5
    recall: float = 0.999
    small_node: int = SMALL_NODE_SIZE
    task_node: int = MAX_TASK_NODE_SIZE
    tile_weight: int = MAX_TILE_WEIGHT


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the minimum id in the connected component, and that document is the one kept.
    Identical shingle sets are deduplicated before the search, so large duplicate groups have linear cost.

    Null texts and texts without words have no shingles or links. A row with a null id has no links,
    gets a null component, and is kept. Rows that share an id are treated as one document with the
    links of all their texts. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(sketch(texts, config.shingle_words))
    first_doc = F.min(struct("doc_id", "n_shingles", "sketch")).alias("first")
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(
        valid_sketches.groupBy("fingerprint")
        .agg(first_doc)
        .select("fingerprint", "first.*")
    )
    roots = (
        _find_class_roots(texts, representatives, config)
        .groupBy("vertex")
        .agg(F.min("root").alias("root"))
    )
    fingerprint_roots = representatives.selectExpr(
        "fingerprint", "doc_id AS vertex"
    ).join(roots.hint("merge"), "vertex", "left")
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "vertex", "doc_id"))
    return sort_merge_join(sketches, fingerprint_roots, "fingerprint").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per group, preserving all columns; rows with the same id and text are deduplicated."""
    groups = find_near_duplicate_groups(docs, config)
    id_stats = groups.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    duplicate_ids = materialize(
        id_stats.filter("doc_id IS NOT NULL AND (NOT kept OR n > 1)")
    )
    candidates, non_candidates = split_by_candidate_keys(
        docs, duplicate_ids.select("doc_id"), col("doc_id")
    )
    keyed_rows = candidates.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS content", "struct(*) AS row"
    )
    retained_rows = sort_merge_join(
        keyed_rows, duplicate_ids.filter("NOT kept"), "doc_id", "anti"
    )
    return non_candidates.union(
        first_per_key(retained_rows, ["doc_id", "content"], ["content"]).select("row.*")
    )


def _find_class_roots(
    texts: DataFrame, representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find candidate components from the sketches, then fetch only their members' texts to verify similarity."""
    forest = Forest.for_recall(config.percent / 100, config.recall)
    sketches = representatives.select("doc_id", "sketch")
    candidate_components = connected_components(
        find_candidate_edges(sketches, forest, config.small_node, config.task_node)
    )
    members = candidate_components.selectExpr(
        "explode(array(vertex, root)) AS doc_id", "root AS neighbourhood"
    ).distinct()
    members = materialize(
        members.join(
            representatives.select("doc_id", "n_shingles").hint("merge"), "doc_id"
        )
    )
    component_weights = members.groupBy("neighbourhood").agg(
        F.sum(document_weight(col("n_shingles"))).alias("total_weight")
    )
    weighted_members = materialize(
        sort_merge_join(members.drop("n_shingles"), component_weights, "neighbourhood")
    )
    candidates, _ = split_by_candidate_keys(
        texts, weighted_members.select("doc_id"), col("doc_id")
    )
    shingle_sets = with_shingles(
        sort_merge_join(candidates, weighted_members, "doc_id", "inner"),
        config.shingle_words,
    )
    return find_similarity_components(shingle_sets, config.percent, config.tile_weight)
