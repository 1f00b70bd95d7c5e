"""Tests for bin completion (against exhaustive search) and sequence packing (against tokenizer output)."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclewatch.llm.bin_completion import best_fit_decreasing, count_bins, plan_bins
from cyclewatch.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tests.llm.brute_force import min_bin_count, encode_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def count_packed_lengths(plan):
    return sum(
        (Counter({length: n_bins}) for pattern, n_bins in plan for length in pattern),
        Counter(),
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    lengths=st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=11),
    capacity=st.integers(30, 41),
)
def test_search_finds_optimal_packing(lengths, capacity):
    plan = plan_bins(Counter(lengths), capacity)
    assert count_packed_lengths(plan) == Counter(lengths) and all(
        sum(pattern) <= capacity for pattern, _ in plan
    )
    assert count_bins(plan) == min_bin_count(lengths, capacity)


def test_search_outperforms_best_fit_with_large_counts():
    histogram = {5: 10**9, 4: 10**9, 3: 3 * 10**9, 2: 10**9}
    assert (
        count_bins(plan_bins(histogram, 10))
        == 2 * 10**9
        < count_bins(best_fit_decreasing([histogram.get(n, 0) for n in range(11)]))
    )


@pytest.mark.parametrize("steps", [0, 50, 500])
def test_step_limited_search_packs_all_items(steps):
    counts = [0] * 20 + [length % 7 + 1 for length in range(20, 45)] + [0] * 56
    plan = plan_bins(dict(enumerate(counts)), 100, steps)
    assert count_packed_lengths(plan) == Counter(
        dict(enumerate(counts))
    ) and count_bins(plan) <= count_bins(best_fit_decreasing(counts))


def test_packs_all_documents_and_splits_only_those_over_capacity(spark, like_a_cluster):
    texts = [
        *EDGE_CASE_TEXTS,
        text(random_words(0, 3000)),
        text(["a"] * 63),
        text(["a"] * 64),
        *[text(random_words(1, 5))] * 40,
    ]
    docs = [
        *enumerate(texts + [text(random_words(n, n)) for n in range(30)]),
        (3, "one"),
        (None, "no id"),
    ]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(table(spark, docs), "piece", "ids"),
        end_id=0,
        capacity=64,
    )
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df, "position", "offset", "place"), capacity=64
    )
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    rows = packed_df.orderBy("piece").collect()
    chunks_by_doc = defaultdict(dict)
    for row in rows:
        assert (row.position, row.place) == ("my position", "my place") and (
            row.piece == 0 or row.length == 64
        )
        chunks_by_doc[row.doc_id][row.start] = sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert {
        doc_id: sum(chunks.values(), []) for doc_id, chunks in chunks_by_doc.items()
    } == {doc_id: encode_text(t, 0) for doc_id, t in docs}
    token_counts = [len(encode_text(content, 0)) for _, content in docs]
    assert len(rows) == sum(-(-count // 64) for count in token_counts) and sum(
        map(len, sequences.values())
    ) == sum(token_counts)
    assert (
        max(map(len, sequences.values())) == 64
        and len(sequences) <= sum(token_counts) // 64 + 2
    )


def test_empty_input_returns_no_chunks(spark):
    assert pack_chunks(tokenize_and_chunk(table(spark, []), end_id=0)).collect() == []


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(table(spark, [(1, 0, length), (2, 0, 5)], PIECES_SCHEMA))
