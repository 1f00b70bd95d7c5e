"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input columns. See the operators' docstrings for edge cases; empty input produces empty
output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cyclewatch.llm.decontamination import decontaminate
from cyclewatch.llm.frames import lean_steps
from cyclewatch.llm.near_duplicates import drop_near_duplicates
from cyclewatch.llm.quality import filter_by_quality
from cyclewatch.llm.queries import packing_layout, read_input
from cyclewatch.llm.substrings import remove_repeated_spans
from cyclewatch.session import scratch
from cyclewatch.sources.warehouse import open_output


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules calibrated on ``labels``, or have null or empty text."""
    return filter_by_quality(docs, read_input(spark, sf_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (at least 80% similar), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans repeated from earlier documents, update ``n_chars``, and drop documents that lose every word."""
    is_unchanged = col("n_removed") == 0
    deduped = remove_repeated_spans(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    deduped = deduped.filter(is_unchanged | col("text").rlike(r"\S"))
    n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("text"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return deduped.select(
        [
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item; null and empty texts are kept."""
    return decontaminate(docs, read_input(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 2048 tokens."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as a Parquet table for the next to read.

    Tables are named after their stages and written to ``out_dir``, by default a new directory in
    shared storage. If some already exist, the run resumes from the first missing one. A stage's
    intermediate tables are released as soon as its result is written.
    """
    output = open_output(spark, sf_dir, out_dir)
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in output.written_tables():
            with scratch(spark), lean_steps(spark), output.transaction() as transaction:
                transaction.overwrite(name, stage(spark, docs, sf_dir))
        docs = output.read(name)
    return docs
