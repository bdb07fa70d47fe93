"""Tests for the table store and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from reelwise.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
)
from reelwise.sources.store import MissingTableError, TableStore
from tests.support import assert_rows, create_df

SCHEMA = "key bigint, value string"


@pytest.mark.parametrize(
    ("file_format", "options"),
    [
        ("parquet", {}),
        ("orc", {}),
        ("json", {"compression": "gzip"}),
        ("csv", {"sep": ";"}),
    ],
)
def test_replace_and_upsert_overwrite_existing_rows(
    spark, tmp_path, file_format, options
):
    store = TableStore(spark, tmp_path, file_format, options)
    rows = [(2**40, "a;b"), (None, "é"), (3, None)]
    store.replace("t", create_df(spark, SCHEMA, [(1, "old")]))
    store.replace("t", create_df(spark, SCHEMA, rows))
    assert_rows(TableStore(spark, tmp_path, file_format, options).read("t"), rows)
    store.replace("keyed", create_df(spark, SCHEMA, [(3, "old")]), keys=["key"])
    store.upsert("keyed", create_df(spark, SCHEMA, rows), ["key"])
    assert_rows(store.read("keyed"), rows)


def test_replace_from_same_table_preserves_reader_snapshot(spark, store):
    snapshot = store.replace("t", create_df(spark, SCHEMA, [(1, "a")]))
    store.replace("t", snapshot.withColumn("key", col("key") + 1))
    assert_rows(snapshot, [(1, "a")])
    assert_rows(store.read("t"), [(2, "a")])


def test_failed_write_preserves_previous_version(spark, store):
    store.replace("t", spark.range(1), {"batch": 0})
    failing_df = spark.range(8, numPartitions=4).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        store.replace("t", failing_df, {"batch": 1})
    assert_rows(store.read("t"), [(0,)])
    assert store.version("t").marks == {"batch": 0}


def test_upserts_match_null_keys_and_survive_compaction(spark, tmp_path):
    store = TableStore(spark, tmp_path, buckets=1)
    expected = {}
    for step in range(11):
        updates = {step: "new", step // 2: f"changed {step}", None: f"null {step}"}
        store.upsert(
            "t", create_df(spark, SCHEMA, updates.items()), ["key"], {"step": step}
        )
        expected.update(updates)
        if step in (1, 3, 8, 10):
            assert_rows(store.read("t"), expected.items())
    assert len(store.version("t").upserts) == 2
    assert store.version("t").marks == {"step": 10}


def test_upsert_replaces_all_rows_for_matching_key(spark, store):
    store.upsert("t", create_df(spark, SCHEMA, [(1, "a"), (1, "b"), (2, "c")]), ["key"])
    store.upsert("t", create_df(spark, SCHEMA, [(1, "d"), (3, "e"), (3, "f")]), ["key"])
    assert_rows(store.read("t"), [(1, "d"), (2, "c"), (3, "e"), (3, "f")])
    assert_rows(store.read("t", narrow=lambda df: df.filter("key = 1")), [(1, "d")])


def test_append_adds_rows_and_enforces_schema(spark, store):
    store.append("t", create_df(spark, SCHEMA, [(1, "a")]))
    store.append("t", create_df(spark, SCHEMA, [(1, "a")]))
    assert_rows(store.read("t"), [(1, "a"), (1, "a")])
    with pytest.raises(ValueError, match="Table 't' is struct<key"):
        store.append("t", spark.range(1))


def test_appends_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelwise.sources.store._APPENDS_PER_MERGE", 3)
    store = TableStore(spark, tmp_path, retention=0)
    for i in range(14):
        store.append("t", spark.range(i, i + 1, numPartitions=1))
    assert_rows(store.read("t"), zip(range(14)))
    folders = store.version("t").folders
    assert [spark.read.parquet(f"{tmp_path}/t/{name}").count() for name in folders] == [
        9,
        3,
        1,
        1,
    ]
    assert {path.name for path in (tmp_path / "t").glob("rows-*")} == set(folders)


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingTableError, match="no table 'absent'"):
        store.read("absent")


def test_store_prevents_path_traversal(spark, store):
    store.replace("../outside", spark.range(1))
    assert [path.name for path in Path(store.root).parent.iterdir()] == ["store"]
    assert_rows(store.read("../outside"), [(0,)])
    with pytest.raises(ValueError, match="not a table name"):
        store.replace("..", spark.range(1))


def test_cleanup_removes_only_superseded_folders_from_current_run(spark, tmp_path):
    TableStore(spark, tmp_path).replace("t", spark.range(1))
    store = TableStore(spark, tmp_path, retention=0)
    previous_run_folders = store.version("t").folders
    store.replace("t", spark.range(2))
    store.replace("t", spark.range(3))
    remaining_folders = {path.name for path in (tmp_path / "t").glob("rows-*")}
    assert remaining_folders == {*previous_run_folders, *store.version("t").folders}


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope():
        scoped_folder = Path(create_scratch_folder(spark).removeprefix("file:"))
        assert scoped_folder.is_dir()
    assert not scoped_folder.exists() and scoped_folder.parent.is_dir()
    assert unscoped_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        shared_folder(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
