"""Tests for substring deduplication against a brute-force sliding-window lookup."""

from random import Random

import pytest

from cyclewatch.llm.debruijn import ORIGIN_STRIDE, find_repeated_walks, text_origin
from cyclewatch.llm.substrings import remove_repeated_spans, find_repeated_spans
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import get_remaining_words, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    text,
    with_conflicting_columns,
)


def assert_equals_brute_force(spark, docs, window_size, **options):
    indexed_df = table(
        spark,
        [(*doc, n) for n, doc in enumerate(docs)],
        "doc_id bigint, text string, n int",
    )
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(indexed_df, "spans", "origin", "n_removed"),
        window_size,
        **options,
    )
    rows = deduplicated_df.orderBy("n").collect()
    assert [split_words(row.text) for row in rows] == get_remaining_words(
        docs, window_size
    )
    for row, (_, original) in zip(rows, docs, strict=True):
        assert row.n_removed == len(split_words(original)) - len(split_words(row.text))
        assert (row.n_removed or row.text == original) and (row.spans, row.origin) == (
            "my spans",
            "my origin",
        )


def test_removes_long_repeated_spans_from_all_but_first_document(spark):
    passage = random_words(0, 200)
    other_passage = random_words(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        text(passage),
        text(random_words(2, 20), passage[10:59], random_words(3, 20)),
        text(random_words(4, 20), passage[10:60], random_words(5, 20)),
        "\n\t".join(passage),
        text(passage).upper(),
        text(other_passage, other_passage),
        text(random_words(6, 80_000), other_passage),
        *(
            text(random_words(10 + n, n), passage[n : n + 90], random_words(100 + n, 5))
            for n in range(40)
        ),
        *(text(["la"] * count) for count in (49, 70, 50, 300)),
    ]
    duplicate_id_docs = [
        (7, text(passage)),
        (9, text(random_words(7, 70))),
        (9, text(random_words(7, 70))),
        (900, text(random_words(7, 55))),
    ]
    assert_equals_brute_force(
        spark, [*enumerate(texts), *duplicate_id_docs, (None, text(passage))], 50
    )


@pytest.mark.parametrize(
    "local_edges", [100_000, 300], ids=["compacted in tasks", "hot buckets"]
)
def test_graph_with_branches_and_cycles_matches_brute_force(
    spark, like_a_cluster, local_edges
):
    rng = Random(local_edges)
    docs = [
        (rng.randrange(150), text(rng.choices("aab", k=rng.randrange(60))))
        for _ in range(120)
    ]
    assert_equals_brute_force(spark, docs + docs[:10], 12, local_edges=local_edges)


def test_unitigs_split_at_walk_boundaries_and_spans_reference_source(spark):
    passage = random_words(0, 300)
    docs_df = table(
        spark,
        [
            (1, text(random_words(1, 7), passage)),
            (2, text(passage)),
            (3, text(["x"], passage[100:200])),
        ],
    )
    walks_df = find_repeated_walks(docs_df.select("*", text_origin()), 50)
    walks_df = walks_df.selectExpr(
        "doc_id", f"start % {ORIGIN_STRIDE} AS start", "n_edges"
    )
    assert collect_sorted_rows(walks_df) == [
        (2, 0, 100),
        (2, 100, 51),
        (2, 151, 100),
        (3, 1, 51),
    ]
    assert collect_sorted_rows(find_repeated_spans(docs_df).drop("origin")) == [
        (2, 0, 300, 1, 7),
        (3, 1, 100, 1, 107),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(table(spark, [])).collect() == []
