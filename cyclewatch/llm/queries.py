"""Queries that run each operator with its production parameters on full tables from a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    trim,
    when,
)

from cyclewatch.llm import (
    chat,
    decontamination,
    language,
    near_duplicates,
    packing,
    quality,
    substrings,
    token_shards,
    toxicity,
    warc,
)
from cyclewatch.session import new_run_folder

PACKING_END_ID = 0
SHARD_END_ID = 2


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every chunk of ``documents`` to a sequence of at most 2048 tokens."""
    return packing_layout(read_input(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents and return each chunk's placement, with a checksum instead of its token ids."""
    chunks = packing.tokenize_and_chunk(docs, PACKING_END_ID)
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ``documents`` against quality rules calibrated per language on ``labels``."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.evaluate_quality(docs, labels)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ``documents`` whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    docs = read_input(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        docs, near_duplicates.SimilarityConfig(percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` for toxicity with a lexicon trained on 80% of ``labels``."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold_id(5) == 0
    scored = toxicity.score_toxicity(
        docs, toxicity.learn_lexicon(docs, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ``documents`` that contain an exact or edited copy of a ``benchmark`` item."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contaminated(docs, benchmark)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all ``documents`` with a network trained on two thirds of them."""
    docs = read_input(spark, data_dir, "documents")
    held_out = _fold_id(3) == 1
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles of ``conversations`` and render them as ChatML."""
    return chat.format_chats(read_input(spark, data_dir, "conversations"))


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``documents`` as token shards, and read back each document's start offset, length and checksum."""
    shard_dir = out_dir or new_run_folder(spark)
    token_shards.write_token_shards(
        read_input(spark, data_dir, "documents"), shard_dir, SHARD_END_ID
    )
    return (
        token_shards.read_documents(spark, shard_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 50 words from ``documents``, and hash the remaining words."""
    deduplicated = substrings.remove_repeated_spans(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized = deduplicated.withColumn(
        "text", trim(regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " "))
    )
    n_spaces = octet_length("text") - octet_length(replace("text", lit(" ")))
    n_words = when(col("text") == "", 0).otherwise(n_spaces + 1) + col("n_removed")
    return normalized.select(
        "doc_id",
        n_words.alias("n_words"),
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``pages`` as deduplicated WARC files, read them back, and resolve each revisit to its response."""
    archive_dir = out_dir or new_run_folder(spark)
    records = warc.build_response_records(
        read_input(spark, data_dir, "pages"), f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    warc.write_archives(warc.deduplicate(records), archive_dir)
    unprefixed_digest = substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    resolved = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return resolved.select(
        "page_id", "payload_bytes", unprefixed_digest, "record_type", "refers_to"
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
