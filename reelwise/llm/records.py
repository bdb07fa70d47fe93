"""Store token ids as length-delimited binary records with an offset index for random access.

All numbers are little-endian. A directory contains shards, each covering a range of document ids:

    <shard>.records   for each document, in ascending id order:
                          uint64  payload length
                          uint32  masked checksum of the length
                          payload: int64 doc_id, uint8 bytes per id (2 or 4), token ids
                          uint32  masked checksum of the payload
    <shard>.index     for each record: int64 doc_id, int64 offset, int64 size
    manifest/         a Parquet table listing the shards

Records use TFRecord framing, with zlib's CRC-32 as the checksum. Each task attempt writes its own
files, and readers only use those listed in the manifest. Spark commits the manifest, so a failed
or retried task never exposes duplicate or partially written documents.

Tasks access the directory through PyArrow file systems (shared mounts, HDFS, S3, GCS, Azure).
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from reelwise.llm.corpus import iter_blocks, deduplicate_by_id
from reelwise.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    run_offsets,
    slice_by_weight,
    to_binary,
)
from reelwise.llm.tokenizing import Encoder
from reelwise.session import get_parallelism
from reelwise.sources.files import Location

_LENGTH = "<Q"
_CHECKSUM = "<I"
_PAYLOAD_HEAD = "<qB"
_HEAD_BYTES, _TAIL_BYTES = 12, 4
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("size", "<i8")])

# Added to the rotated checksum so that it stays effective on data with embedded checksums.
_MASK_DELTA = 0xA282EAD8

_MANIFEST_SCHEMA = "shard string, first_doc_id bigint, last_doc_id bigint, records bigint, tokens bigint"
_BUFFER_BYTES = 2**22


class CorruptRecordError(ValueError):
    """Raised when a record or index fails validation against its checksums or the manifest."""


def write_records(
    docs: DataFrame, path: str, encode: Encoder, shard_bytes: int = 2**28
) -> None:
    """Encode each document and write it as one record under ``path``, which must have no manifest.

    Null texts are treated as empty, and long texts are never truncated. Rows are deduplicated by
    id (see ``deduplicate_by_id``). Empty input produces an empty manifest. A shard is closed after
    the record that brings its size to at least ``shard_bytes``.
    """
    location = Location(docs.sparkSession, path)
    location.make_folder()
    uri = location.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = chain.from_iterable(
            _encode_documents(block, encode) for block in iter_blocks(batches)
        )
        for shard_number, first_doc in enumerate(documents):
            shard_name = f"shard-{TaskContext.get().partitionId():06d}-{shard_number:04d}-{uuid4().hex}"
            entry = _write_shard(
                uri, shard_name, chain([first_doc], documents), shard_bytes
            )
            yield pa.RecordBatch.from_pylist([entry])

    sorted_docs = (
        deduplicate_by_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{uri}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return (shard, first_doc_id, last_doc_id, records, tokens) for each shard under ``path``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, ids) for every record, verifying all checksums.

    ``ids`` holds unsigned 32-bit integers. ``start`` is the token count of all preceding documents.
    """
    uri = Location(spark, path).uri()

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            index = _read_index(uri, entry)
            start = entry["start"]
            with _open(uri, f"{entry['shard']}.records") as file:
                for rows in slice_by_weight(index["size"], _BUFFER_BYTES):
                    token_ids = _read_adjacent(file, index[rows])
                    *starts, start = start + lengths_to_offsets(
                        list(map(len, token_ids))
                    )
                    columns = [
                        np.array(index["doc_id"][rows]),
                        starts,
                        _as_binary(token_ids),
                    ]
                    yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    # The unpartitioned window is small: one row per shard, not per document.
    token_offset = F.sum("tokens").over(Window.orderBy("first_doc_id")) - col("tokens")
    shards = (
        read_manifest(spark, uri)
        .withColumn("start", token_offset)
        .repartition(get_parallelism(spark))
    )
    return shards.mapInArrow(scan_shards, "doc_id bigint, start bigint, ids binary")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return (shard, doc_id, offset, size) for every record, without opening the record files."""
    uri = Location(spark, path).uri()

    def scan_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            index = _read_index(uri, entry)
            columns = {name: np.array(index[name]) for name in _INDEX_ENTRY_DTYPE.names}
            yield pa.record_batch(
                {"shard": pa.repeat(entry["shard"], len(index)), **columns}
            )

    shards = read_manifest(spark, uri).repartition(get_parallelism(spark))
    return shards.mapInArrow(
        scan_indexes, "shard string, doc_id bigint, offset bigint, size bigint"
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Return (doc_id, ids) for every record, in an order determined by ``seed`` and the doc_ids.

    Only the index is shuffled. Each record is then fetched by its offset.
    """
    uri = Location(spark, path).uri()

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_weight(batch["size"].to_numpy(), _BUFFER_BYTES):
                token_ids = _read_scattered(uri, batch[rows])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "ids": _as_binary(token_ids)}
                )

    shuffled_index = read_index(spark, uri).orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id"
    )
    return shuffled_index.mapInArrow(fetch_records, "doc_id bigint, ids binary")


def serialize_record(doc_id: int, token_ids: np.ndarray) -> bytes:
    """Serialize a document's token ids as a length-delimited record with checksums."""
    bytes_per_id = 2 if token_ids.max(initial=0) < 2**16 else 4
    payload = (
        struct.pack(_PAYLOAD_HEAD, doc_id, bytes_per_id)
        + token_ids.astype(f"<u{bytes_per_id}").tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def deserialize_record(record: bytes | memoryview) -> tuple[int, np.ndarray]:
    """Return a record's doc_id and token ids, or raise ``CorruptRecordError`` if it is corrupt."""
    payload = record[_HEAD_BYTES:-_TAIL_BYTES]
    length = struct.pack(_LENGTH, len(payload))
    expected_header = length + _masked_checksum(length)
    if record[:_HEAD_BYTES] != expected_header or record[
        -_TAIL_BYTES:
    ] != _masked_checksum(payload):
        raise CorruptRecordError("A record does not match its length or checksums")
    doc_id, bytes_per_id = struct.unpack_from(_PAYLOAD_HEAD, payload)
    return doc_id, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEAD)
    )


def _masked_checksum(data: bytes | memoryview) -> bytes:
    checksum = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((checksum >> 15 | checksum << 17) + _MASK_DELTA) % 2**32
    )


def _encode_documents(
    block: pa.RecordBatch, encode: Encoder
) -> Iterator[tuple[int, np.ndarray]]:
    token_ids, offsets = from_lists(encode(block["text"]))
    return zip(
        block["doc_id"].to_numpy().tolist(),
        np.split(token_ids, offsets[1:-1]),
        strict=True,
    )


def _write_shard(
    uri: str,
    shard_name: str,
    documents: Iterable[tuple[int, np.ndarray]],
    shard_bytes: int,
) -> dict:
    """Write documents until the shard is full, and return its manifest entry."""
    fs, path = _resolve_file_system(uri)
    index, bytes_written, n_tokens = [], 0, 0
    with fs.open_output_stream(
        f"{path}/{shard_name}.records", buffer_size=_BUFFER_BYTES
    ) as file:
        for doc_id, token_ids in documents:
            record = serialize_record(doc_id, token_ids)
            file.write(record)
            index.append((doc_id, bytes_written, len(record)))
            bytes_written, n_tokens = bytes_written + len(record), n_tokens + len(
                token_ids
            )
            if bytes_written >= shard_bytes:
                break
    with fs.open_output_stream(f"{path}/{shard_name}.index") as file:
        file.write(np.array(index, _INDEX_ENTRY_DTYPE).tobytes())
    return {
        "shard": shard_name,
        "first_doc_id": index[0][0],
        "last_doc_id": index[-1][0],
        "records": len(index),
        "tokens": n_tokens,
    }


def _read_index(uri: str, entry: dict) -> np.ndarray:
    with _open(uri, f"{entry['shard']}.index") as file:
        data = file.read()
    if len(data) != entry["records"] * _INDEX_ENTRY_DTYPE.itemsize:
        raise CorruptRecordError(
            f"The index of {entry['shard']} does not list all its records"
        )
    return np.frombuffer(data, _INDEX_ENTRY_DTYPE)


def _read_adjacent(file: pa.NativeFile, index: np.ndarray) -> list[np.ndarray]:
    offsets = lengths_to_offsets(index["size"]).tolist()
    data = memoryview(file.read_at(offsets[-1], index["offset"][0]))
    spans = zip(index["doc_id"].tolist(), pairwise(offsets), strict=True)
    return [
        _parse_token_ids(doc_id, data[start:stop]) for doc_id, (start, stop) in spans
    ]


def _read_scattered(uri: str, entries: pa.RecordBatch) -> list[np.ndarray]:
    """Read the token ids for each index entry, opening each shard only once."""
    entry_list = entries.to_pylist()
    tokens_by_doc = {}
    shard_codes = entries["shard"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((entries["offset"].to_numpy(), shard_codes))
    for start, stop in pairwise(run_offsets(shard_codes[order])):
        with _open(uri, f"{entry_list[order[start]]['shard']}.records") as file:
            for entry in (entry_list[row] for row in order[start:stop]):
                record = file.read_at(entry["size"], entry["offset"])
                tokens_by_doc[entry["doc_id"]] = _parse_token_ids(
                    entry["doc_id"], record
                )
    return [tokens_by_doc[entry["doc_id"]] for entry in entry_list]


def _parse_token_ids(expected_doc_id: int, record: bytes | memoryview) -> np.ndarray:
    actual_doc_id, token_ids = deserialize_record(record)
    if actual_doc_id != expected_doc_id:
        raise CorruptRecordError(
            f"The index entry of document {expected_doc_id} leads to {actual_doc_id}"
        )
    return token_ids


def _as_binary(token_ids: list[np.ndarray]) -> pa.Array:
    values = np.concatenate(token_ids, dtype="<u4")
    return to_binary(values, lengths_to_offsets(list(map(len, token_ids)))).cast(
        pa.binary()
    )


def _open(uri: str, filename: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(uri)
    return fs.open_input_file(f"{path}/{filename}")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    # Hadoop uses the s3a scheme for S3, while PyArrow expects s3.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
