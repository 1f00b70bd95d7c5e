"""Exact substring deduplication: remove long spans that also occur in an earlier document."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from cyclewatch.llm.batches import (
    to_binary_array,
    interval_mask,
    lengths_to_offsets,
    slice_batches,
    sum_segments,
)
from cyclewatch.llm.debruijn import (
    MAX_LOCAL_EDGES,
    ORIGIN_STRIDE,
    coordinate_to_origin,
    find_repeated_walks,
    text_origin,
)
from cyclewatch.llm.frames import sort_merge_join, materialize
from cyclewatch.llm.words import Words
from cyclewatch.operators.frames import split_by_candidate_keys

WINDOW_WORDS = 50


def find_repeated_spans(
    docs: DataFrame, window_size: int = WINDOW_WORDS, local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Find spans covering every run of ``window_size`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``first_word``, ``n_words``, and the span's first occurrence as ``source_id``
    and ``source_first_word``; ``origin`` distinguishes texts that share an id. Spans can overlap.
    Each is verified against its source by comparing SHA-256 digests of the words.

    Words must match exactly; whitespace between them is ignored. Null, empty and short texts have
    no windows. Rows with a null id are skipped, and rows that share an id are not matched against
    each other. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), "text", text_origin()
    )
    spans = materialize(
        _merge_adjacent_unitigs(
            find_repeated_walks(texts, window_size, local_edges), window_size
        )
    )
    span_keys = ["doc_id", "start", "n_words"]
    source_keys = ["source_id", "source_start", "n_words"]
    digests = materialize(
        _hash_spans(texts, spans.select(span_keys).union(spans.select(source_keys)))
    )
    hashed_spans = sort_merge_join(spans, digests, span_keys, "inner")
    hashed_spans = sort_merge_join(
        hashed_spans, digests.toDF(*source_keys, "source_digest"), source_keys, "inner"
    )
    return hashed_spans.filter("digest = source_digest").select(
        "doc_id",
        (col("start") % ORIGIN_STRIDE).alias("first_word"),
        "n_words",
        "source_id",
        (col("source_start") % ORIGIN_STRIDE).alias("source_first_word"),
        coordinate_to_origin("start"),
    )


def remove_repeated_spans(
    docs: DataFrame, window_size: int = WINDOW_WORDS, local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Remove the ``find_repeated_spans`` matches from ``text``, and count the removed words in ``n_removed``.

    Each word is removed with its trailing whitespace; the rest of the text is unchanged, and null
    text stays null. All rows and columns are preserved, but an existing ``n_removed`` is overwritten.
    """
    spans = find_repeated_spans(docs, window_size, local_edges).groupBy(
        "doc_id", "origin"
    )
    spans = materialize(
        spans.agg(collect_list(struct("first_word", "n_words")).alias("spans"))
    )
    candidate_docs, unaffected_docs = split_by_candidate_keys(
        docs, spans.select("doc_id"), col("doc_id")
    )
    keyed_docs = candidate_docs.select(
        col("doc_id").cast("bigint"), text_origin(), struct("*").alias("row")
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, n_removed bigint"
    ).asNondeterministic()
    has_spans = col("spans").isNotNull()
    keyed_docs = sort_merge_join(keyed_docs, spans, ["doc_id", "origin"])
    keyed_docs = keyed_docs.withColumn(
        "cut", remove_spans_udf(when(has_spans, col("row.text")), "spans")
    )
    text = when(has_spans, col("cut.text")).otherwise(col("row.text"))
    updated_row = (
        col("row").withField("text", text).withField("n_removed", col("cut.n_removed"))
    )
    return unaffected_docs.withColumn("n_removed", lit(0)).union(
        keyed_docs.select(updated_row.alias("row")).select("row.*")
    )


def _merge_adjacent_unitigs(walks: DataFrame, window_size: int) -> DataFrame:
    """Merge unitigs that are consecutive in both the document and its source, so that each is read once."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    shift = col("start") - col("source_start")
    expected = lag(array("source_id", shift, col("start") + col("n_edges"))).over(
        doc_window
    )
    with_boundaries = walks.withColumn(
        "breaks", ~expected.eqNullSafe(array("source_id", shift, "start"))
    )
    return (
        with_boundaries.withColumn("span", count_if("breaks").over(doc_window))
        .groupBy("doc_id", "span", "source_id")
        .agg(
            F.min("start").alias("start"),
            F.min("source_start").alias("source_start"),
            (
                F.max(col("start") + col("n_edges")) - F.min("start") + window_size - 1
            ).alias("n_words"),
        )
        .drop("span")
    )


def _hash_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute the SHA-256 digest of the words in each distinct span."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = []
            for doc in batch.to_pylist():
                words = doc["text"].encode().split()
                for span in doc["places"]:
                    first_word = span["start"] % ORIGIN_STRIDE
                    content = b" ".join(
                        words[first_word : first_word + span["n_words"]]
                    )
                    rows.append(
                        {
                            "doc_id": doc["doc_id"],
                            **span,
                            "digest": hashlib.sha256(content).digest(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows)

    spans_by_text = spans.groupBy("doc_id", coordinate_to_origin("start"))
    spans_by_text = spans_by_text.agg(
        collect_set(struct("start", "n_words")).alias("places")
    )
    candidate_texts, _ = split_by_candidate_keys(
        texts, spans.select("doc_id"), col("doc_id")
    )
    texts_with_spans = sort_merge_join(
        candidate_texts, spans_by_text, ["doc_id", "origin"], "inner"
    )
    return texts_with_spans.mapInArrow(
        hash_batches, "doc_id bigint, start bigint, n_words bigint, digest binary"
    ).distinct()


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for batch in slice_batches([pa.record_batch({"text": texts, "spans": spans})]):
        words = Words(batch["text"])
        flat_spans = batch["spans"].flatten()
        span_starts = (
            words.offsets[batch["spans"].value_parent_indices().to_numpy()]
            + flat_spans.field("first_word").to_numpy()
        )
        is_removed = interval_mask(
            span_starts,
            span_starts + flat_spans.field("n_words").to_numpy(),
            len(words.starts),
        )
        text_end = np.repeat(words.byte_offsets[1:], words.counts)
        next_start = np.minimum(np.append(words.starts, len(words.data))[1:], text_end)
        keep_mask = ~interval_mask(
            words.starts[is_removed], next_start[is_removed], len(words.data)
        )
        cleaned_texts = to_binary_array(
            words.data[keep_mask],
            lengths_to_offsets(sum_segments(keep_mask, words.byte_offsets)),
        ).view(pa.string())
        results.append(
            pa.StructArray.from_arrays(
                [cleaned_texts, sum_segments(is_removed, words.offsets)],
                ["text", "n_removed"],
            )
        )
    return pa.concat_arrays(results)
