"""Store a tokenized corpus as wavelet matrices, one compressed file per shard, and query it in that form.

A shard is a single Zstandard frame of little-endian values: the header (magic and the plane,
document and token counts), document ids as int64, a null mask with one byte per document id,
document offsets as int64, and the bit planes. A document is never split across shards.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cyclewatch.llm.batches import to_binary_array, lengths_to_offsets, slice_batches
from cyclewatch.llm.files import (
    commit_manifest,
    creating,
    make_unique_filename,
    resolve_new_output_uri,
    opening,
    read_manifest,
    repartition_manifest,
)
from cyclewatch.llm.tokenizing import ENCODE_BYTES, Encoder, distribute_encoder
from cyclewatch.llm.wavelet import BitPlane, WaveletMatrix
from cyclewatch.sources.folders import Folder

SHARD_TOKENS = 1 << 21

_MAGIC = b"WVM1"
_HEADER_FORMAT = "<4sIQQ"
_SHARDS_PER_TASK = 8


class Shard(NamedTuple):
    """Consecutive documents, where document ``i`` spans the token range ``[offsets[i], offsets[i + 1])``."""

    doc_ids: pa.Int64Array
    offsets: np.ndarray
    tokens: WaveletMatrix


def write_token_shards(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer_file: str | None = None,
    tokens_per_shard: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize documents in ascending ``doc_id`` order and write shards of about ``tokens_per_shard`` tokens.

    Each document ends with ``eos_id``; a null or empty text produces only that token. Every row is
    a document: null ids sort first, and ties are broken by text. Other columns are ignored, and
    empty input produces no shards. Returns the manifest, one row per file.
    """
    folder = resolve_new_output_uri(docs.sparkSession, folder)
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for shard_number, shard in enumerate(
            _build_shards(batches, get_encoder(), eos_id, tokens_per_shard)
        ):
            filename = make_unique_filename("tokens", shard_number, "wvm")
            with creating(f"{folder}/{filename}") as stream:
                stream.write(serialize_shard(shard))
            entry = {
                "file": filename,
                "part": partition_id,
                "start_in_part": token_offset,
                "n_tokens": shard.tokens.size,
            }
            yield pa.RecordBatch.from_pylist([entry])
            token_offset += shard.tokens.size

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    manifest = sorted_texts.mapInArrow(
        write_partition,
        "file string, part bigint, start_in_part bigint, n_tokens bigint",
    )
    return commit_manifest(manifest, folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

    def decode_documents(shard: Shard, shard_start: int) -> dict:
        return {
            "doc_id": shard.doc_ids,
            "start": shard_start + shard.offsets[:-1],
            "n_tokens": np.diff(shard.offsets),
            "ids": to_binary_array(shard.tokens.decode(), shard.offsets),
        }

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _query_shards(
        _read_shard_index(spark, folder), folder, decode_documents, schema
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the ``token`` at each ``position`` in ``[start, end)``, opening only the shards that overlap the range."""

    def read_tokens(shard: Shard, shard_start: int) -> dict:
        positions = np.arange(
            max(start, shard_start), min(end, shard_start + shard.tokens.size)
        )
        return {
            "position": positions,
            "token": shard.tokens.access(positions - shard_start),
        }

    overlapping_shards = _read_shard_index(spark, folder).filter(
        (col("start") < end) & (col("start") + col("n_tokens") > start)
    )
    return _query_shards(
        overlapping_shards, folder, read_tokens, "position bigint, token bigint"
    )


def count_tokens(spark: SparkSession, folder: str, tokens: Sequence[int]) -> DataFrame:
    """Count the ``occurrences`` of each given ``token`` in the corpus."""
    tokens = sorted(set(tokens))

    def count_in_shard(shard: Shard, _shard_start: int) -> dict:
        counts = [shard.tokens.count(token) for token in tokens]
        return {
            "token": np.array(tokens, np.int64),
            "occurrences": np.array(counts, np.int64),
        }

    shard_counts = _query_shards(
        _read_shard_index(spark, folder),
        folder,
        count_in_shard,
        "token bigint, occurrences bigint",
    )
    return shard_counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Return the ``doc_id``, in-document ``offset`` and corpus ``position`` of every occurrence of ``token``."""

    def find_in_shard(shard: Shard, shard_start: int) -> dict:
        positions = shard.tokens.select(token, np.arange(shard.tokens.count(token)))
        doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
        return {
            "doc_id": shard.doc_ids.take(doc_indices),
            "offset": positions - shard.offsets[doc_indices],
            "position": shard_start + positions,
        }

    return _query_shards(
        _read_shard_index(spark, folder),
        folder,
        find_in_shard,
        "doc_id bigint, offset bigint, position bigint",
    )


def serialize_shard(shard: Shard) -> bytes:
    """Serialize a shard to compressed bytes."""
    sections = [
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(shard.tokens.planes),
            len(shard.doc_ids),
            shard.tokens.size,
        ),
        shard.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
        shard.doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
        shard.offsets.astype("<i8").tobytes(),
        *(plane.packed for plane in shard.tokens.planes),
    ]
    return zstandard.ZstdCompressor(write_checksum=True).compress(b"".join(sections))


def deserialize_shard(content: bytes) -> Shard:
    """Deserialize a shard from compressed bytes, raising if they are corrupt or in another format."""
    stream = pa.BufferReader(zstandard.decompress(content))
    magic, n_planes, n_docs, n_tokens = struct.unpack(
        _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
    )
    if magic != _MAGIC:
        raise ValueError("not a token shard")
    doc_ids = pa.array(
        np.frombuffer(stream.read(8 * n_docs), "<i8"),
        mask=np.frombuffer(stream.read(n_docs), bool),
    )
    offsets = np.frombuffer(stream.read(8 * (n_docs + 1)), "<i8")
    return Shard(
        doc_ids,
        offsets,
        WaveletMatrix(
            [
                BitPlane(stream.read(-(-n_tokens // 8)), n_tokens)
                for _ in range(n_planes)
            ]
        ),
    )


def _build_shards(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    eos_id: int,
    tokens_per_shard: int,
) -> Iterator[Shard]:
    def build_shard(chunks: list[tuple]) -> Shard:
        doc_ids, lengths, ids = zip(*chunks, strict=True)
        tokens = WaveletMatrix.of(np.concatenate(ids))
        return Shard(
            pa.concat_arrays(doc_ids),
            lengths_to_offsets(np.concatenate(lengths)),
            tokens,
        )

    chunks, n_buffered = [], 0
    for batch in slice_batches(batches, min(tokens_per_shard, ENCODE_BYTES)):
        ids, offsets = encoder.encode(batch["text"], eos_id)
        chunks.append((batch["doc_id"], np.diff(offsets), ids))
        n_buffered += len(ids)
        if n_buffered >= tokens_per_shard:
            yield build_shard(chunks)
            chunks, n_buffered = [], 0
    if chunks:
        yield build_shard(chunks)


def _read_shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each shard's corpus offset ``start``. The unpartitioned window has only one row per write task."""
    manifest = read_manifest(spark, folder)
    partitions = manifest.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partitions = partitions.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("part_start"),
    )
    return manifest.join(partitions, "part").selectExpr(
        "file", "part_start + start_in_part AS start", "n_tokens"
    )


def _query_shards(
    shards: DataFrame, folder: str, query_fn: Callable[[Shard, int], dict], schema: str
) -> DataFrame:
    """Load each shard on an executor and return the columns produced by ``query_fn(shard, shard_start)``."""
    folder = Folder(shards.sparkSession, folder).uri

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with opening(f"{folder}/{entry['file']}") as stream:
                    shard = deserialize_shard(stream.read())
                yield pa.record_batch(query_fn(shard, entry["start"]))

    return repartition_manifest(shards, _SHARDS_PER_TASK).mapInArrow(
        query_partition, schema
    )
