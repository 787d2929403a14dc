from types import SimpleNamespace
from unittest import mock

import pytest

from tests.support.compare import assert_same_rows, physical_plan
from tests.support.stops import stopped_before_commit
from tillroll.errors import StorageError
from tillroll.storage import files
from tillroll.storage import table as stored_tables
from tillroll.storage.table import StoredTable
from tillroll.storage.workspace import output_folder, shared_folder


def make_entries(spark, *values):
    return spark.createDataFrame(
        values, "month string, key string, value int"
    ).coalesce(1)


def test_loads_are_idempotent_and_rewrite_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by="month")
    initial_df = make_entries(
        spark, ("2023-01", "a", 1), ("2023-02", "b", 2), (None, None, 3)
    )
    table.append(initial_df, "first")
    table.append(initial_df, "first")
    february_files = table.read(["2023-02"]).inputFiles()

    table.upsert(
        make_entries(spark, ("2023-01", "c", 4), (None, None, 5)), "second", ["key"]
    )

    expected = [
        ("2023-01", "a", 1),
        ("2023-02", "b", 2),
        ("2023-01", "c", 4),
        (None, None, 5),
    ]
    assert_same_rows(table.read(), expected)
    assert table.read(["2023-02"]).inputFiles() == february_files
    assert table.loads() == ["first", "second"]


def test_uncommitted_load_is_invisible_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(make_entries(spark, ("2023-01", "a", 1)), 0)
    with stopped_before_commit():
        table.replace(make_entries(spark, ("2023-01", "a", 2)), 1)
    assert_same_rows(table.read(), [("2023-01", "a", 1)])
    assert (table.has(0), table.has(1), len(table.unused_folders())) == (True, False, 1)

    table.replace(make_entries(spark, ("2023-01", "a", 2)), 1)
    assert_same_rows(table.read(), [("2023-01", "a", 2)])
    assert len(table.unused_folders()) == 2


@pytest.mark.parametrize("partition_by", ["month", None])
def test_compaction_preserves_rows_and_committed_batch_ids(
    spark, tmp_path, partition_by
):
    table = StoredTable(spark, tmp_path, partition_by)
    expected = [("2023-01", "a", batch_id) for batch_id in range(3)]
    for batch_id, row in enumerate(expected):
        table.append(make_entries(spark, row), batch_id)

    table.compact()

    assert_same_rows(table.read(), expected)
    assert len(table.read().inputFiles()) == 1
    assert table.has(2) and not table.has(3)


def test_cleanup_bounds_directories_and_commits_but_keeps_earlier_run_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "_FOLDERS_PER_MERGE", 3)
    monkeypatch.setattr(stored_tables, "_KEPT_COMMITS", 1)
    earlier_run = StoredTable(spark, tmp_path, "month")
    earlier_run.append(make_entries(spark, ("2023-01", "a", 0)), 0)
    initial_files = earlier_run.read().inputFiles()

    table = StoredTable(spark, tmp_path, "month")
    for batch_id in range(1, 11):
        table.append(
            spark.sql(f"select '2023-01' month, 'a' key, {batch_id} value"), batch_id
        )

    assert sorted(row.value for row in earlier_run.read().collect()) == list(range(11))
    assert (
        len(list((tmp_path / "data").iterdir())) == len(table.read().inputFiles()) == 3
    )
    assert len(list((tmp_path / "commits").glob("*.json"))) == 2
    for batch_id in (11, 12):
        table.replace(make_entries(spark, ("2023-01", "a", batch_id)), batch_id)
    assert (
        len(table.unused_folders()) == 2
        and spark.read.parquet(*initial_files).count() == 1
    )


def test_reader_sees_commits_from_another_instance(spark, tmp_path):
    reader = StoredTable(spark, tmp_path)
    writer = StoredTable(spark, tmp_path)
    assert not reader.exists()
    for batch_id in range(3):
        writer.append(make_entries(spark, ("2023-01", "a", batch_id)), batch_id)
    assert reader.read().count() == 3


def test_first_upsert_join_is_optimized_away(spark, tmp_path):
    updates = make_entries(spark, ("2023-01", "a", 1))
    target = StoredTable(spark, tmp_path).read(like=updates)
    assert "Join" not in physical_plan(target.join(updates, "key", "left_anti"))


def test_reading_table_without_loads_raises(spark, tmp_path):
    with pytest.raises(StorageError, match="No load"):
        StoredTable(spark, tmp_path).read()


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    assert files.publish_text(spark, path, "é") and not files.publish_text(
        spark, path, "other"
    )
    assert files.read_text(spark, path) == "é"
    assert files.list_names(spark, str(tmp_path)) == ["commit.json"]


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark):
    first, second = (output_folder(spark, None, "report") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = mock.Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
