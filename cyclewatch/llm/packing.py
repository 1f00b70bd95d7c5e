"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

import logging
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from cyclewatch.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from cyclewatch.llm.bin_completion import (
    MAX_SEARCH_STEPS,
    PackingPlan,
    count_bins,
    plan_bins,
)
from cyclewatch.llm.frames import materialize
from cyclewatch.llm.tokenizing import ENCODE_BYTES, distribute_encoder
from cyclewatch.operators.ordering import with_position

logger = logging.getLogger(__name__)

SEQUENCE_TOKENS = 2048


def tokenize_and_chunk(
    docs: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, ``start`` within the document,
    ``length`` and ``ids`` as little-endian 32-bit integers. Only a document's first chunk can be
    shorter than ``capacity``. Null or empty text yields just ``end_id``. Each row is treated as a
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODE_BYTES):
            token_ids, doc_offsets = get_encoder().encode(batch["text"], end_id)
            doc_lengths = np.diff(doc_offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_lengths = np.where(
                chunk_idx == 0, (doc_lengths[doc_idx] - 1) % capacity + 1, capacity
            )
            chunk_offsets = lengths_to_offsets(chunk_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_offsets[:-1] - doc_offsets[doc_idx],
                    "length": chunk_lengths,
                    "ids": to_binary_array(token_ids, chunk_offsets),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    search_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, using the fewest sequences the search finds.

    Only the length histogram (at most ``capacity`` entries) is collected to the driver. Bin
    completion turns it into a global packing plan, and each chunk is mapped to a slot by its rank in
    a range sort, which also spreads skewed lengths across partitions. Ties are broken by ``doc_id``
    and ``piece``; duplicate rows each get a slot. Other columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan = plan_bins(histogram, capacity, search_steps)
    n_tokens = sum(length * count for length, count in histogram.items())
    logger.info(
        "%d sequences hold %d tokens, which need at least %d",
        count_bins(plan),
        n_tokens,
        -(-n_tokens // capacity),
    )
    ranked = with_position(
        chunks.select(struct("*").alias("row")),
        ["row.length", "row.doc_id", "row.piece"],
    )
    return ranked.withColumn(
        "place", _placement_for_rank(plan, col("position") - 1)
    ).select("row.*", "place.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with its token ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _placement_for_rank(plan: PackingPlan, rank: Column) -> Column:
    """Map a chunk's rank by length to its slot. A run is all slots of one length in bins with the same pattern."""
    runs, first_sequence = [], 0
    for pattern, n_bins in plan:
        offset = 0
        for length, slots_per_bin in Counter(pattern).items():
            runs.append((length, first_sequence, offset, slots_per_bin, n_bins))
            offset += length * slots_per_bin
        first_sequence += n_bins
    length, first_sequence, offset, slots_per_bin, n_bins = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_rank = lengths_to_offsets(slots_per_bin * n_bins)

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        run_idx = np.searchsorted(first_rank, ranks.to_numpy(), "right") - 1
        sequence_idx, slot_idx = np.divmod(
            ranks.to_numpy() - first_rank[run_idx], slots_per_bin[run_idx]
        )
        fields = [
            first_sequence[run_idx] + sequence_idx,
            offset[run_idx] + slot_idx * length[run_idx],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return assign_slots(rank)
