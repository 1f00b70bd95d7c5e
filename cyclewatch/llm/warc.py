"""Write and read web archives (WARC) with deduplicated payloads.

Records are held in DataFrames that follow ``RECORD_SCHEMA``. They are built from a table of pages
or read from archives, and can be deduplicated, written, and resolved.
"""

import gzip
import io
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    isnull,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cyclewatch.llm.files import (
    commit_manifest,
    creating,
    make_unique_filename,
    resolve_new_output_uri,
    opening,
    read_manifest,
    repartition_manifest,
)
from cyclewatch.llm.frames import materialize
from cyclewatch.llm.warc_format import (
    WARC_FIELD_BY_COLUMN,
    serialize_record,
    parse_records,
)
from cyclewatch.operators.frames import (
    join_lookup,
    split_by_candidate_keys,
    union_by_name,
)
from cyclewatch.sources.folders import Folder

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(WARC_FIELD_BY_COLUMN, pa.string())
    | {"page_id": pa.int64(), "http_head": pa.binary(), "payload": pa.binary()}
)
MAX_ARCHIVE_BYTES = 1 << 30

_GZIP_LEVEL = 4
_RECORDS_PER_BATCH = 256
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_response_records(pages: DataFrame, date: str) -> DataFrame:
    """Build a response record for each row of ``page_id``, ``url`` and ``html``, captured at the ISO 8601 ``date``.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Null ids stay null.
    Rows that match on all three columns get the same record id. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("bigint"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("sha1"),
    )
    record_hash = md5(concat_ws(" ", "sha1", lit(date), "page_id", "url"))
    name_based_uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    columns = {
        "record_type": lit("response"),
        "record_id": name_based_uuid,
        "date": lit(date),
        "payload_digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "http_head": format_string(_HTTP_HEADER_TEMPLATE, length("payload")).cast(
            "binary"
        ),
    }
    null_references = {
        name: lit(None).cast("string")
        for name in RECORD_SCHEMA.names
        if name.startswith("original_")
    }
    return pages.withColumns(columns | null_references).select(RECORD_SCHEMA.names)


def deduplicate(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Keep one response per payload of at least ``least_bytes``, and convert its duplicates to revisit records.

    The original is the first response ordered by page id (nulls last), date and record id. Existing
    revisits are also updated to refer to the original, or left unchanged if it is not in the input.
    Records are deduplicated by record id, and empty input produces empty output.

    Only headers are shuffled by digest, after partial aggregation to one row per payload in each task.
    Payloads are not shuffled unless the key prefilter flags the record as a possible revisit or duplicate.
    """
    headers = materialize(records.withColumn("size", length("payload")).drop("payload"))
    first_response = F.min(
        struct(
            isnull("page_id").alias("unnumbered"), "page_id", "date", "record_id", "url"
        )
    )
    eligible_responses = headers.where(
        f"record_type = 'response' AND size >= {int(least_bytes)}"
    )
    originals = eligible_responses.groupBy("payload_digest").agg(
        first_response.alias("first")
    )
    revisits = join_lookup(headers, originals, "payload_digest", "inner").where(
        "record_id <> first.record_id"
    )
    references = {
        f"original_{name}": col("first")[name] for name in ("record_id", "url", "date")
    }
    revisits = materialize(
        revisits.withColumns(references | {"record_type": lit("revisit")}).drop(
            "size", "first"
        )
    )
    key = xxhash64("record_id")
    duplicate_keys = (
        headers.groupBy(key.alias("key")).count().where("count > 1").select("key")
    )
    candidates, non_candidates = split_by_candidate_keys(
        records, materialize(duplicate_keys.union(revisits.select(key))), key
    )
    unchanged = join_lookup(
        candidates, revisits.select("record_id"), "record_id", "anti"
    )
    return union_by_name(
        [
            non_candidates,
            union_by_name([unchanged, revisits]).dropDuplicates(["record_id"]),
        ]
    ).select(RECORD_SCHEMA.names)


def write_archives(
    records: DataFrame, folder: str, archive_bytes: int = MAX_ARCHIVE_BYTES
) -> DataFrame:
    """Write ``.warc.gz`` files of up to about ``archive_bytes``, one gzip member per record; return the manifest."""
    folder = resolve_new_output_uri(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_RECORDS_PER_BATCH)
        )
        pending_records = (record for chunk in chunks for record in chunk.to_pylist())
        for file_number, first_record in enumerate(pending_records):
            filename = make_unique_filename("pages", file_number, "warc.gz")
            n_records = 0
            with creating(f"{folder}/{filename}") as stream:
                for record in chain([first_record], pending_records):
                    stream.write(
                        gzip.compress(serialize_record(record), _GZIP_LEVEL, mtime=0)
                    )
                    n_records += 1
                    if stream.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"file": [filename], "n_records": [n_records]})

    return commit_manifest(
        records.mapInArrow(write_partition, "file string, n_records bigint"), folder
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records that ``write_archives`` wrote to a folder."""
    paths = read_manifest(spark, folder).select(
        concat(lit(f"{Folder(spark, folder).uri}/"), "file").alias("path")
    )
    return read_warc_files(paths)


def read_warc_files(paths: DataFrame) -> DataFrame:
    """Stream response and revisit records from the ``.warc`` or ``.warc.gz`` URIs in the ``path`` column."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(opening(path), 1 << 20) as stream:
                for records in batched(parse_records(stream), _RECORDS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return repartition_manifest(paths.select("path"), files_per_task=1).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's headers with the full payload size, ``payload_bytes``, and ``refers_to`` for revisits.

    Revisits are joined to responses on payload digest, and ``refers_to`` is the smallest matching
    page id. Both columns are null if no response has that digest.
    """
    records_with_size = records.withColumn(
        "payload_bytes", length("payload").cast("bigint")
    )
    headers = materialize(records_with_size.drop("payload", "http_head"))
    responses = headers.where("record_type = 'response'")
    originals = responses.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    revisits = headers.where("record_type = 'revisit'").drop("payload_bytes")
    return union_by_name(
        [responses, join_lookup(revisits, originals, "payload_digest")]
    )


def _hex_to_base32(hex_digits: Column) -> Column:
    """Convert a 160-bit hex string to RFC 4648 base32, 40 bits at a time."""
    groups = [
        lpad(conv(substring(hex_digits, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
