"""Compute word shingle sets and MinHash sketches over full texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cyclewatch.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
    sum_segments,
)
from cyclewatch.llm.words import Words, mix64, rolling_hashes

SKETCH_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u2")

_ASCII_LOWER = bytes(range(256)).lower()
_MULTIPLIERS = mix64(np.arange(SKETCH_TOKENS)).astype(np.uint32) | 1


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields a single
    shingle of all its words, and a text with no words yields none.
    """
    words = Words(texts, _ASCII_LOWER)
    word_hashes = words.hashes()
    window_starts, offsets = words.windows(shingle_size)
    is_short = (words.counts > 0) & (words.counts < shingle_size)
    short_text_ranges = zip(
        words.offsets[:-1][is_short], words.offsets[1:][is_short], strict=True
    )
    short_text_hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(word_hashes[start:end])
            for start, end in short_text_ranges
        ],
        np.uint64,
    )
    shingles = np.insert(
        rolling_hashes(word_hashes, shingle_size)[window_starts],
        offsets[:-1][is_short],
        short_text_hashes,
    )
    offsets = lengths_to_offsets(np.diff(offsets) + is_short)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return shingles[is_first_occurrence[:-1]], lengths_to_offsets(
        sum_segments(is_first_occurrence[:-1], offsets)
    )


def with_shingles(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Replace the ``text`` column with a ``shingles`` array column."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
            yield batch.drop_columns("text").append_column(
                "shingles", to_list_array(shingles.view(np.int64), offsets)
            )

    return docs.mapInArrow(
        shingle_batches, f"{docs.drop('text').schema.toDDL()}, shingles array<bigint>"
    )


def sketch(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Compute ``n_shingles``, a 128-bit shingle set ``fingerprint`` and a MinHash ``sketch`` for each ``doc_id``.

    A sketch has one token per hash function: 16 bits of the minimum hash over all shingles. Two
    sets match on a token with a probability of at least their Jaccard similarity.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "sketch": to_binary_array(
                        _compute_minhash_tokens(shingles, offsets),
                        np.arange(len(offsets)) * SKETCH_TOKENS,
                    ),
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, fingerprint binary, sketch binary",
    )


def _compute_minhash_tokens(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    hashes = mix64(shingles).astype(np.uint32)
    starts = offsets[non_empty_idx]
    tokens = np.zeros((len(offsets) - 1, SKETCH_TOKENS), TOKEN_DTYPE)
    tokens[non_empty_idx] = np.transpose(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ]
    )
    return tokens.ravel()
