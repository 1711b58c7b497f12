from pathlib import Path
from types import SimpleNamespace

import pytest

from tenderlake.sources.published import (
    PartitionedTable,
    get_current_release,
    new_release,
    list_superseded_folders,
)
from tenderlake.sources.scratch import materialize, get_shared_folder, create_local_df
from tenderlake.sources.warehouse import Warehouse
from tests.compare import assert_same_rows


def months(spark, *rows):
    return create_local_df(spark, rows, "value string, period string")


def open_table(spark, folder):
    return PartitionedTable(spark, str(folder), months(spark).schema, "period")


def test_partitions_are_overwritten_cleared_or_appended_independently(spark, tmp_path):
    assert open_table(spark, tmp_path).read().collect() == []
    open_table(spark, tmp_path).write(
        months(spark, ("a", "01"), ("b", "02"), ("c", "a/b c"))
    )
    open_table(spark, tmp_path).write(
        months(spark, ("x", "01"), ("y", "02")),
        replace=["01", "a/b c"],
        notes={"batch": 4},
    )
    table = open_table(spark, tmp_path)
    assert_same_rows(table.read().collect(), [("x", "01"), ("b", "02"), ("y", "02")])
    assert table.read(["01"]).collect() == [("x", "01")]
    assert table.notes == {"batch": 4}
    superseded = [
        Path(folder).name for folder in list_superseded_folders(spark, str(tmp_path))
    ]
    assert superseded == ["period=01", "period=a%2Fb c"]


def test_reader_keeps_its_snapshot_after_overwrite(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.write(months(spark, ("old", "01")))
    snapshot_df = table.read()
    table.write(months(spark, ("new", "01")), replace=["01"])
    assert snapshot_df.collect() == [("old", "01")]


def test_concurrent_writer_cannot_overwrite_first_commit(spark, tmp_path):
    first_writer = open_table(spark, tmp_path)
    second_writer = open_table(spark, tmp_path)
    first_writer.write(months(spark, ("first", "01")))
    with pytest.raises(FileExistsError):
        second_writer.write(months(spark, ("second", "01")))
    assert open_table(spark, tmp_path).read().collect() == [("first", "01")]


def test_failed_release_keeps_previous_release_current(spark, tmp_path):
    with new_release(spark, str(tmp_path)) as release:
        release.write("table", months(spark, ("kept", "01")))
    with pytest.raises(RuntimeError), new_release(spark, str(tmp_path)) as release:
        release.write("table", months(spark, ("lost", "01")))
        raise RuntimeError("stopped")
    assert get_current_release(spark, str(tmp_path)).read("table").collect() == [
        ("kept", "01")
    ]


def test_superseded_folders_are_listed_and_not_removed(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    old_df = warehouse.publish("report", months(spark, ("old", "01")))
    warehouse.publish("report", months(spark, ("new", "01")))
    (folder,) = list_superseded_folders(spark, str(tmp_path))
    assert folder in old_df.inputFiles()[0] and Path(folder).exists()
    assert warehouse.read("report").collect() == [("new", "01")]


def test_release_can_inherit_partitions(spark, tmp_path):
    with new_release(spark, str(tmp_path)) as first:
        first.write_partitions(
            "table", months(spark, ("a", "01"), ("b", "02")), "period"
        )
    with new_release(spark, str(tmp_path)) as second:
        second.inherit("table", first, without=["02"])
        second.write_partitions("table", months(spark, ("c", "02")), "period")
    release = get_current_release(spark, str(tmp_path))
    assert_same_rows(release.read("table").collect(), [("a", "01"), ("c", "02")])
    assert release.read("table", lambda period: period > "01").collect() == [
        ("c", "02")
    ]
    assert list_superseded_folders(spark, str(tmp_path)) == [
        f"{first.folder}/table/part=02"
    ]


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
