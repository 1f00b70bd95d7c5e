"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from cyclewatch.llm.chosen_path import Forest, find_candidate_edges
from cyclewatch.llm.components import EDGE_SCHEMA, connected_components
from cyclewatch.llm.frames import materialize
from cyclewatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cyclewatch.llm.shingles import TOKEN_DTYPE, sketch
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import find_connected_components, build_shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    text,
    with_conflicting_columns,
)


def build_corpus():
    rng = Random(0)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice("xy")
        return text(words)

    dense_cluster = [
        apply_random_edits(random_words(1, 120), rng.randrange(4)) for _ in range(150)
    ]
    transitive_chain = [
        text(random_words(2, 400)[start : start + 100]) for start in range(0, 200, 5)
    ]
    threshold_cases = [
        text(random_words(3, 104)),
        text(random_words(3, 89)),
        text(random_words(4, 104)),
        text(random_words(4, 88)),
    ]
    boilerplate = [
        text(random_words(5, 80), random_words(100 + n, 16)) for n in range(40)
    ]
    normalization_cases = [
        "Two Words",
        "two\n words",
        "words two",
        "É a",
        "é a",
        *[text(random_words(6, 30))] * 80,
    ]
    long_texts = [
        text(random_words(7, 30_000)),
        text(random_words(8, 500), random_words(7, 30_000)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *dense_cluster,
        *transitive_chain,
        *threshold_cases,
        *boilerplate,
        *normalization_cases,
        *long_texts,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "bounds",
    [{}, {"small_node": 4, "task_node": 20, "tile_weight": 12_000}],
    ids=["in one task", "in tiles"],
)
def test_groups_match_brute_force(spark, like_a_cluster, bounds):
    docs = build_corpus()
    roots = find_connected_components(docs, 85)
    expected = sorted(
        (doc_id, len(build_shingles(content)), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, content in docs
    )
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(
                table(spark, docs), SimilarityConfig(percent=85, **bounds)
            )
        )
        == expected
    )


@pytest.mark.parametrize("task_node", [1, 2], ids=["by shuffles", "in tasks"])
def test_pairs_at_threshold_meet_target_recall_at_full_depth(spark, task_node):
    docs = [
        (2 * pair + side, text(random_words(pair, 24 - 4 * side)))
        for pair in range(1000)
        for side in range(2)
    ]
    sketches_df = materialize(sketch(table(spark, docs), 5))
    tokens = np.array(
        [
            np.frombuffer(row.sketch, TOKEN_DTYPE)
            for row in sketches_df.orderBy("doc_id").collect()
        ]
    )
    assert (tokens[::2] == tokens[1::2]).mean() == pytest.approx(0.8, abs=0.005)
    candidates_df = find_candidate_edges(
        sketches_df.select("doc_id", "sketch"),
        Forest.for_recall(0.8, 0.9),
        1,
        task_node,
    )
    assert 875 <= candidates_df.distinct().count() <= 950


def test_connected_components_on_long_paths_and_large_stars(spark):
    path = Random(1).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in pairwise(path)] + [
        (999, leaf) for leaf in range(500, 600)
    ]
    expected = [(vertex, 0) for vertex in range(1, 300)] + [
        (vertex, 500) for vertex in [*range(501, 600), 999]
    ]
    assert (
        collect_sorted_rows(connected_components(table(spark, edges, EDGE_SCHEMA)))
        == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    first_text = text(random_words(0, 60))
    second_text = text(random_words(1, 60))
    docs = [
        (1, first_text),
        (1, first_text),
        (2, f"{first_text} more"),
        (None, first_text),
        (3, second_text),
        (3, "other"),
    ]
    docs += [(4, None), (5, None)]
    docs_df = with_conflicting_columns(
        table(spark, docs), "kept", "component_id", "content"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"), key=repr
    ) == sorted([docs[0], *docs[3:]], key=repr)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
