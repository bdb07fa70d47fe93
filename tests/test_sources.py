"""Tests for CSV and document collection sources."""

import gzip
from reelwise.sources import documents
from tests.support import assert_rows, create_df


def test_schema_inference_handles_rare_and_duplicate_fields(spark, tmp_path):
    lines = ['{"id": 1}'] * 500 + [
        '{"id": "2", "ID": 9, "rare": "x", "twice": 1, "twice": 1}'
    ]
    documents.write_json_lines(
        create_df(spark, "line string", zip(lines)), str(tmp_path), "c"
    )
    collection = documents.read_collection(
        spark, str(tmp_path), "c", expected=["absent"]
    )
    assert collection.columns == [
        "absent",
        "id",
        "ID#2",
        "rare",
        "twice",
        documents.OTHER_FIELDS,
    ]
    typed_df = collection.select(
        documents.integer_field("id"), documents.text_field("rare")
    )
    assert_rows(typed_df.distinct(), [(1, None), (2, "x")])


def test_read_collection_supports_orc(spark, tmp_path):
    df = create_df(spark, "id string, rating double", [("7", 3.5), ("x", None)])
    df.write.orc(str(tmp_path / "c"))
    collection = documents.read_collection(spark, str(tmp_path), "c", "orc")
    typed_df = collection.select(
        documents.integer_field("id"), documents.number_field("rating")
    )
    assert_rows(typed_df, [(7, 3.5), (None, None)])
