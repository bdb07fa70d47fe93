"""Test binary records: lossless round trips, on-disk format and corruption detection."""

import shutil
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest

from reelwise.llm import records
from tests.llm.samples import (
    collect_by_doc_id,
    create_documents_df,
    generate_mixed_texts,
)

ROWS = [
    ((i * 7919) % 1009 * 2**33 - 2**40, text)
    for i, text in enumerate(generate_mixed_texts())
]


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "with space"
    records.write_records(
        create_documents_df(spark, ROWS), str(path), encoder, shard_bytes=9_000
    )
    return path


def test_round_trip_preserves_all_documents_in_doc_id_order(
    spark, folder, document_ids
):
    actual = collect_by_doc_id(records.read_records(spark, str(folder)))
    expected = {doc_id: document_ids(text) for doc_id, text in sorted(ROWS)}
    assert {doc_id: decode_token_ids(row) for doc_id, row in actual.items()} == expected
    offsets = list(accumulate(map(len, expected.values()), initial=0))
    assert [actual[doc_id].start for doc_id in expected] == offsets[:-1]
    assert records.read_manifest(spark, str(folder)).count() > 5


def test_shards_match_documented_binary_format(folder):
    def compute_masked_crc(data: bytes) -> bytes:
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", ((crc >> 15) + (crc % 2**15 << 17) + 0xA282EAD8) % 2**32
        )

    doc_ids = []
    for shard in sorted(folder.glob("*.records")):
        data, index, pos = (
            shard.read_bytes(),
            shard.with_suffix(".index").read_bytes(),
            0,
        )
        for doc_id, offset, size in struct.iter_unpack("<qqq", index):
            (length,) = struct.unpack_from("<Q", data, pos)
            payload = data[pos + 12 : pos + 12 + length]
            assert (offset, size) == (pos, length + 16)
            assert data[pos + 8 : pos + 12] == compute_masked_crc(data[pos : pos + 8])
            assert data[pos + size - 4 : pos + size] == compute_masked_crc(payload)
            assert struct.unpack_from("<qB", payload) == (doc_id, 2)
            doc_ids.append(doc_id)
            pos += size
        assert pos == len(data)
    assert doc_ids == sorted(doc_id for doc_id, _ in ROWS)


def test_read_shuffled_is_complete_and_deterministic_per_seed(
    spark, folder, document_ids
):
    rows, same_seed_rows, other_seed_rows = (
        records.read_shuffled(spark, str(folder), seed).collect() for seed in (1, 1, 2)
    )
    assert rows == same_seed_rows != other_seed_rows
    assert {row.doc_id: decode_token_ids(row) for row in other_seed_rows} == {
        doc_id: document_ids(text) for doc_id, text in ROWS
    }


def test_ignores_orphan_files_from_failed_task_attempts(spark, folder, tmp_path):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    shard = min(copy_dir.glob("*.records"))
    (copy_dir / "shard-000000-0000-lost.records").write_bytes(shard.read_bytes()[:100])
    assert records.read_records(spark, str(copy_dir)).count() == len(ROWS)


def test_read_fails_on_corrupt_shard(spark, folder, tmp_path):
    # Truncate the shard to simulate corruption.
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    shard = min(copy_dir.glob("*.records"))
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="CorruptRecordError"):
        records.read_records(spark, str(copy_dir)).collect()


def test_serialization_preserves_large_token_ids_and_detects_corrupt_bytes():
    record = records.serialize_record(-5, np.array([0, 70_000, 1]))
    doc_id, ids = records.deserialize_record(record)
    assert (doc_id, ids.tolist()) == (-5, [0, 70_000, 1])
    for pos in range(len(record)):
        with pytest.raises(records.CorruptRecordError):
            records.deserialize_record(
                record[:pos] + bytes([record[pos] ^ 1]) + record[pos + 1 :]
            )


@pytest.mark.parametrize(
    "rows, doc_ids", [([], []), ([(4, "a"), (4, "a"), (None, "b")], [4])]
)
def test_write_handles_empty_input_duplicates_and_null_ids(
    spark, encoder, tmp_path, rows, doc_ids
):
    records.write_records(create_documents_df(spark, rows), str(tmp_path), encoder)
    assert [
        row.doc_id for row in records.read_records(spark, str(tmp_path)).collect()
    ] == doc_ids


def test_write_does_not_overwrite_committed_output(spark, encoder, folder):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        records.write_records(
            create_documents_df(spark, [(1, "a")]), str(folder), encoder
        )
