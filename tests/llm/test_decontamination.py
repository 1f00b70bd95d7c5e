"""Tests for alignment (against the full DP table) and leak detection, using synthetic benchmark items."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclewatch.llm import decontamination
from cyclewatch.llm.alignment import align
from cyclewatch.llm.decontamination import decontaminate, find_leaks, mark_contaminated
from tests.helpers import collect_sorted_rows
from tests.llm.brute_force import alignment_score
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=20)


@settings(database=None, max_examples=300)
@given(item=SEQUENCES, passage=SEQUENCES)
def test_alignment_matches_brute_force(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == alignment_score(item, passage)
        == alignment_score(item, passage[start:end])
    )


def test_flags_edited_copies_but_not_clean_documents(spark, like_a_cluster):
    item = random_words(0, 40)
    template = random_words(1, 20)
    copies = [
        item,
        [f"“{word.upper()}”," for word in item],
        [word if n % 4 else "other" for n, word in enumerate(item)],
        [word for n, word in enumerate(item) if n % 5],
        [f"{word} indeed" if n % 5 == 0 else word for n, word in enumerate(item)],
        item[20:] + item[:20],
        item[5:18],
    ]
    clean = [
        [],
        item[5:15],
        item[:3] + random_words(2, 30) + item[20:23],
        item[::-1],
        template,
    ]
    texts = [
        text(random_words(10 + n, 200), part, random_words(30 + n, 50))
        for n, part in enumerate(copies + clean)
    ]
    docs = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (100, text(random_words(3, 120_000), item)),
    ]
    items = [
        (7, text(item)),
        (8, text(item)),
        *((100 + n, text(template, random_words(50 + n, 20))) for n in range(30)),
    ]
    benchmark_df = table(
        spark, [*items, (9, None), (10, ""), (11, "one")], ITEMS_SCHEMA
    )

    marked_df = mark_contaminated(
        with_conflicting_columns(table(spark, docs), "score", "item_id"), benchmark_df
    )
    assert marked_df.count() == len(docs)
    flagged = collect_sorted_rows(
        marked_df.filter("contaminated"), "doc_id", "n_items", "item_id"
    )
    assert flagged == [(doc_id, 2, 7) for doc_id in [*range(len(copies)), 100]]
    exact_matches_df = find_leaks(table(spark, docs), benchmark_df).filter(
        "score = 1 AND item_id = 7"
    )
    assert collect_sorted_rows(exact_matches_df, "doc_id", "first_word", "n_words") == [
        (0, 200, 40),
        (1, 200, 40),
        (100, 120_000, 40),
    ]


def test_detects_copy_with_no_shared_trigrams(spark):
    item = random_words(0, 39)
    edited = [word if n % 3 < 2 else "other" for n, word in enumerate(item)]
    docs = [
        (1, text(random_words(1, 300), edited, random_words(2, 300))),
        (2, text(random_words(1, 300), edited[:12])),
    ]
    benchmark_df = table(
        spark, [(7, text(item)), (8, text(random_words(3, 5000)))], ITEMS_SCHEMA
    )
    leaks_df = find_leaks(table(spark, docs), benchmark_df)
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "first_word", "n_words"
    ) == [(1, 7, 300, 38)]


def test_aligns_only_spans_around_clustered_seeds(spark, monkeypatch):
    def align_with_length_check(items: pa.Array, passages: pa.Array) -> pa.Array:
        if max(map(len, passages)) > 200:
            raise ValueError("a stretch reaches from one stray seed to another")
        return original_align_all(items, passages)

    original_align_all = decontamination._align_all
    item = random_words(0, 40)
    monkeypatch.setattr(decontamination, "_align_all", align_with_length_check)
    isolated_seed_passage = [
        *item[:3],
        *random_words(1, 3000),
        *item[20:23],
        *random_words(2, 3000),
    ]
    docs = [
        (1, text(isolated_seed_passage)),
        (2, text(isolated_seed_passage, item[:20], random_words(3, 1000), item)),
    ]
    benchmark_df = table(
        spark, [(7, text(item)), (8, text(random_words(4, 5000)))], ITEMS_SCHEMA
    )
    leaks_df = find_leaks(table(spark, docs), benchmark_df)
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "score", "first_word", "n_words"
    ) == [(2, 7, 1, 7026, 40)]


def test_identical_items_are_deduplicated_before_matching(spark):
    item = text(random_words(0, 20))
    docs_df = spark.range(300).selectExpr("id AS doc_id", f"'{item}' AS text")
    benchmark_df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS item_id", f"'{item}' AS text"
    )
    marked_df = mark_contaminated(docs_df, benchmark_df)
    assert collect_sorted_rows(
        marked_df.groupBy("n_items", "score", "item_id").count()
    ) == [(100_000, 1, 1, 300)]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    item = text(random_words(0, 5))
    docs_df = with_conflicting_columns(
        table(
            spark,
            [(None, item), (None, "clean"), (1, item), (1, item), (1, None), (1, None)],
        )
    )
    clean_df = decontaminate(
        docs_df, table(spark, [(None, item), (None, item)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == [(None, "clean"), (1, None), (1, None)]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, docs, items):
    marked_df = mark_contaminated(table(spark, docs), table(spark, items, ITEMS_SCHEMA))
    assert marked_df.collect() == [(1, False, 0, 0, None)] * len(docs)
