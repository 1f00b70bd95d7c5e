"""Detect exact and edited copies of benchmark items in training documents by seeded alignment.

Seeds are rare word n-grams from the items, either contiguous or spaced to skip one word
(Ma, Tromp and Li, 2002). They are joined to corpus passages, and each span that shares seeds
with an item is aligned against it using word-level Smith-Waterman. Case and punctuation are
ignored throughout.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    rank,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from cyclewatch.llm.alignment import MATCH, align
from cyclewatch.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    flatten_lists,
)
from cyclewatch.llm.frames import row_key, materialize, exclude_documents
from cyclewatch.llm.words import Words, mix64, rolling_hashes
from cyclewatch.operators.frames import join_lookup

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
# Address width of the Bloom filter that tasks use to skip text without seeds (8 MiB for any benchmark).
_BLOOM_ADDRESS_BITS = 26
# Minimum number of seeds a span must share with an item to be aligned against it.
_MIN_SEEDS = 2
# Search radius around the seeds, as a multiple of the item's length.
_SEARCH_RADIUS_FACTOR = 2


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    A seed is ``seed_words`` consecutive words, or two runs of ``seed_words - 1`` separated by any word.
    It is rare if it occurs in at most ``rare_items`` items; an item's rarest seeds are always used.
    The alignment must reach ``share`` of an exact match's score, with that threshold clamped between
    the scores of ``least_words`` and ``enough_words`` consecutive matching words. Items shorter than
    ``least_words`` must match in full, and items too short for two seeds are skipped.
    """

    seed_words: int = 3
    rare_items: int = 20
    share: float = 0.4
    least_words: int = 8
    enough_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best match for each benchmark item in each document that contains it.

    The columns are ``doc_id``, ``item_id``, ``score`` (1 for an exact match), the match's
    ``first_word`` and ``n_words`` (counted after removing punctuation), and ``row_key``.
    Null or empty texts on either side never match, and duplicate rows count once. Null ids are
    treated like any other id. Other columns are ignored; if either input is empty, so is the result.
    """
    matches = _find_item_matches(docs, benchmark, config).join(
        _item_ids(benchmark), "item"
    )
    best_matches = matches.groupBy("row_key", "doc_id", "item_id").agg(
        F.max("copy").alias("copy")
    )
    return best_matches.select("doc_id", "item_id", "copy.*", "row_key")


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, and the best ``score`` with its ``item_id`` for every row.

    A clean document scores 0. ``n_items`` counts distinct (id, text) pairs; items with identical
    text are deduplicated for matching. Ties go to the lowest item id, with nulls last. Edge cases
    are handled as in ``find_leaks``, so a null text is clean, as is every row when the benchmark
    is empty.
    """
    item_stats = materialize(
        _item_ids(benchmark)
        .groupBy("item")
        .agg(count("*").alias("ids"), F.min("item_id").alias("item_id"))
    )
    matches = (
        _find_item_matches(docs, benchmark, config)
        .groupBy("row_key", "item")
        .agg(F.max("copy.score").alias("score"))
    )
    best_item = expr(
        "min_by(item_id, struct(-score, item_id IS NULL, item_id)) AS item_id"
    )
    leaks = join_lookup(matches, item_stats, "item", "inner").groupBy("row_key")
    leaks = materialize(
        leaks.agg(
            F.sum("ids").alias("n_items"), F.max("score").alias("score"), best_item
        )
    )
    scored_docs = join_lookup(
        docs.select("doc_id", row_key()), leaks, "row_key"
    ).fillna(0, ["n_items", "score"])
    return scored_docs.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "score", "item_id"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, preserving all columns."""
    return exclude_documents(
        docs, _find_item_matches(docs, benchmark, config).select("row_key"), row_key()
    )


def _find_item_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each match (``copy``) of a distinct ``item`` text in a passage, with its ``row_key`` and ``doc_id``."""
    items = materialize(_prepare_benchmark_items(benchmark, config.seed_words))
    seeds = materialize(_filter_rare_seeds(items, config.rare_items))
    max_radius = seeds.agg(F.max("reach")).first()[0] or 0
    passages = materialize(
        _extract_passages(
            docs, _build_bloom_filter(seeds), config.seed_words, max_radius
        )
    )
    candidates = join_lookup(
        _find_candidate_spans(passages, seeds),
        items.select("item", "item_words"),
        "item",
        "inner",
    )
    align_udf = arrow_udf(
        _align_all, "points bigint, start bigint, end bigint"
    ).asNondeterministic()
    aligned = candidates.withColumn("found", align_udf("item_words", "words"))
    match_struct = struct(
        (col("found.points") / (MATCH * size("item_words"))).alias("score"),
        (col("first_word") + col("found.start")).alias("first_word"),
        (col("found.end") - col("found.start")).alias("n_words"),
    )
    matches = aligned.filter(col("found.points") >= _min_alignment_score(config))
    return matches.select("row_key", "doc_id", "item", match_struct.alias("copy"))


def _find_candidate_spans(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join passages to items on their seeds, and trim ``words`` to each item's search radius.

    Seeds with non-overlapping search ranges cannot belong to the same match. Each starts a new span,
    so distant hits in a long text are not counted together and the words between them are not all aligned.
    """
    candidate_seeds = passages.selectExpr(
        "passage", "inline(arrays_zip(seeds, places)) AS (seed, place)"
    )
    hit_window = Window.partitionBy("passage", "item").orderBy("place")
    hits = join_lookup(candidate_seeds, seeds, "seed", "inner")
    hits = hits.withColumn(
        "apart", col("place") - lag("place").over(hit_window) > 2 * col("reach")
    )
    spans = (
        hits.withColumn("stretch", count_if("apart").over(hit_window))
        .groupBy("passage", "item", "stretch")
        .agg(
            count("*").alias("shared"),
            expr("greatest(min(place - reach), 0) AS start"),
            expr("max(place + reach) AS stop"),
        )
    )
    spans = join_lookup(
        passages.drop("seeds", "places"),
        spans.filter(col("shared") >= _MIN_SEEDS),
        "passage",
        "inner",
    )
    span_exprs = (
        "first_word + start AS first_word",
        "slice(words, start + 1, stop - start) AS words",
    )
    return spans.selectExpr("row_key", "doc_id", "item", *span_exprs)


def _min_alignment_score(config: MatchConfig) -> Column:
    item_length = size("item_words")
    required_words = greatest(config.share * item_length, lit(config.least_words))
    return MATCH * least(required_words, item_length, lit(config.enough_words))


def _normalize_words(texts: pa.Array) -> Words:
    return Words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
        ),
        _PUNCTUATION_TO_SPACE,
    )


def _hash_seeds(hashes: np.ndarray, seed_length: int) -> dict[int, np.ndarray]:
    """Hash the contiguous and spaced seeds starting at each word, keyed by the number of words they span."""
    run_length = max(seed_length - 1, 1)
    run_hashes = rolling_hashes(hashes, run_length)
    return {
        seed_length: rolling_hashes(hashes, seed_length),
        2 * run_length
        + 1: mix64(run_hashes[: -run_length - 1])
        + run_hashes[run_length + 1 :],
    }


def _item_ids(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(xxhash64("text").alias("item"), "item_id").distinct()


def _prepare_benchmark_items(benchmark: DataFrame, seed_length: int) -> DataFrame:
    """Return one ``item`` per distinct text, with its hashed ``item_words`` and ``seeds``."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _normalize_words(batch["text"])
            hashes = words.hashes()
            columns = [
                batch["item"],
                to_list_array(hashes.view(np.int64), words.offsets),
            ]
            for span, seed_hashes in _hash_seeds(hashes, seed_length).items():
                starts, offsets = words.windows(span)
                columns.append(
                    to_list_array(seed_hashes[starts].view(np.int64), offsets)
                )
            yield pa.record_batch(columns, ["item", "item_words", "unbroken", "spaced"])

    texts = benchmark.select(xxhash64("text").alias("item"), "text").distinct()
    schema = "item bigint, item_words array<bigint>, unbroken array<bigint>, spaced array<bigint>"
    return texts.mapInArrow(hash_items, schema).select(
        "item", "item_words", concat("unbroken", "spaced").alias("seeds")
    )


def _filter_rare_seeds(items: DataFrame, max_items_per_seed: int) -> DataFrame:
    radius = (_SEARCH_RADIUS_FACTOR * size("item_words")).alias("reach")
    seeds = items.select("item", radius, explode(array_distinct("seeds")).alias("seed"))
    seeds_with_counts = join_lookup(seeds, seeds.groupBy("seed").count(), "seed")
    ranked = seeds_with_counts.withColumn(
        "rarity", rank().over(Window.partitionBy("item").orderBy("count"))
    )
    return ranked.filter(
        (col("count") <= max_items_per_seed) | (col("rarity") <= _MIN_SEEDS)
    ).drop("count", "rarity")


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter, using each seed's high bits as its bit address."""
    addresses = seeds.select(
        shiftrightunsigned("seed", 64 - _BLOOM_ADDRESS_BITS).alias("address")
    )
    blocks = addresses.groupBy(shiftright("address", 6)).agg(
        expr("bit_or(shiftleft(1L, int(address & 63)))")
    )
    index, bits = (column.to_numpy() for column in blocks.toArrow().columns)
    bitmap = np.zeros(1 << _BLOOM_ADDRESS_BITS - 6, "<i8")
    bitmap[index] = bits
    return bitmap


def _find_candidate_seeds(
    words: Words, hashes: np.ndarray, bloom_filter: np.ndarray, seed_length: int
) -> np.ndarray:
    """Return two rows, sorted start positions and hashes, for seeds within one text that pass the Bloom filter."""
    hit_arrays = []
    for span, seed_hashes in _hash_seeds(hashes, seed_length).items():
        addresses = (seed_hashes >> np.uint64(64 - _BLOOM_ADDRESS_BITS)).view(np.int64)
        starts = np.flatnonzero(
            bloom_filter.take(addresses >> 6) >> (addresses & 63) & 1
        )
        starts = starts[words.text_of(starts) == words.text_of(starts + span - 1)]
        hit_arrays.append([starts, seed_hashes[starts].view(np.int64)])
    hits = np.concatenate(hit_arrays, axis=1)
    return hits[:, np.argsort(hits[0], kind="stable")]


def _extract_passages(
    docs: DataFrame, bloom_filter: np.ndarray, seed_length: int, radius: int
) -> DataFrame:
    """Extract each cluster of candidate seeds at most ``radius`` words apart, padded by ``radius`` words on each side."""
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _normalize_words(batch["text"])
            hashes = words.hashes()
            hits, seed_hashes = _find_candidate_seeds(
                words, hashes, bloom_broadcast.value, seed_length
            )
            bounds = find_run_offsets(
                words.text_of(hits), np.cumsum(np.diff(hits, prepend=0) > radius)
            )
            clusters = np.flatnonzero(np.diff(bounds) >= _MIN_SEEDS)
            first_hit = bounds[clusters]
            n_hits = np.diff(bounds)[clusters]
            text_idx = words.text_of(hits[first_hit])
            starts = np.maximum(hits[first_hit] - radius, words.offsets[text_idx])
            lengths = (
                np.minimum(
                    hits[first_hit + n_hits - 1] + radius, words.offsets[text_idx + 1]
                )
                - starts
            )
            hit_idx = concat_ranges(first_hit, n_hits)
            hit_offsets = lengths_to_offsets(n_hits)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "row_key": batch["row_key"].take(text_idx),
                    "first_word": starts - words.offsets[text_idx],
                    "words": to_list_array(
                        hashes[concat_ranges(starts, lengths)].view(np.int64),
                        lengths_to_offsets(lengths),
                    ),
                    "seeds": to_list_array(seed_hashes[hit_idx], hit_offsets),
                    "places": to_list_array(
                        (hits[hit_idx] - np.repeat(starts, n_hits)).astype(np.int32),
                        hit_offsets,
                    ),
                }
            )

    array_fields = "words array<bigint>, seeds array<bigint>, places array<int>"
    schema = f"doc_id bigint, row_key bigint, first_word bigint, {array_fields}"
    passages = docs.select(col("doc_id").cast("bigint"), row_key(), "text").mapInArrow(
        extract_from_batches, schema
    )
    return passages.withColumn("passage", xxhash64("row_key", "first_word"))


def _align_all(items: pa.Array, passages: pa.Array) -> pa.Array:
    def iter_lists(list_array: pa.Array) -> Iterator[np.ndarray]:
        values, offsets = flatten_lists(list_array)
        return (values[start:end] for start, end in pairwise(offsets))

    alignments = np.array(
        list(map(align, iter_lists(items), iter_lists(passages))), np.int64
    ).reshape(-1, 3)
    return pa.StructArray.from_arrays(list(alignments.T), ["points", "start", "end"])
