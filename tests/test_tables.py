"""Test that table writes apply only the requested changes, even when a job is interrupted."""

from types import SimpleNamespace

import pytest

from orderloom import workspace
from orderloom.errors import SettingsError, TableStateError
from orderloom.sources.tables import (
    PartitionedTable,
    Table,
    partition_by_hash,
    partition_by_integer,
)
from tests.helpers import multiset, collect_multiset

SCHEMA = "Shelf INT, Units BIGINT"


@pytest.fixture
def stock(spark):
    def make_stock(*rows):
        return spark.sql(f"VALUES {', '.join(map(str, rows))} AS stock(shelf, units)")

    return make_stock


@pytest.fixture
def shelves(spark, tmp_path) -> PartitionedTable:
    return PartitionedTable(spark, str(tmp_path), SCHEMA, partition_by_integer("Shelf"))


def add_up(stored, changes):
    return stored.union(changes).groupBy("shelf").sum("units").toDF("shelf", "units")


def test_columns_are_matched_by_name_or_by_position(spark, stock, tmp_path):
    table = Table(spark, f"{tmp_path}/table", SCHEMA)
    assert table.read().isEmpty()
    reordered_df = stock((1, 2)).select("units", "shelf")
    table.append(reordered_df)
    table.append(table.by_position(reordered_df))

    assert spark.read.parquet(table.path).dtypes == [
        ("Shelf", "int"),
        ("Units", "bigint"),
    ]
    assert collect_multiset(table.read()) == multiset((1, 2), (2, 1))
    with pytest.raises(ValueError, match="Units"):
        table.append(reordered_df.drop("units"))


def test_append_once_skips_committed_batch_and_rewrites_incomplete_batch(
    spark, stock, tmp_path
):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append_once(stock((1, 1)), "complete")
    table.append_once(stock((2, 1)), "incomplete")
    (tmp_path / "batch=incomplete" / "_SUCCESS").unlink()
    for batch_name in ("complete", "incomplete"):
        table.append_once(stock((3, 1)), batch_name)
    assert collect_multiset(table.read()) == multiset((1, 1), (3, 1))


def test_unrelated_data_is_never_overwritten(spark, stock, shelves, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    spark.range(1).write.parquet(f"{tmp_path}/other")
    for path in (tmp_path, tmp_path / "notes.txt", tmp_path / "other"):
        with pytest.raises(TableStateError, match="other data"):
            Table(spark, str(path), SCHEMA).replace(stock((1, 1)))
    with pytest.raises(TableStateError, match="not divided by Shelf"):
        shelves.replace_partitions(stock((1, 1)))
    assert (tmp_path / "notes.txt").exists()
    assert spark.read.parquet(f"{tmp_path}/other").count() == 1


def test_read_rejects_mismatched_bucket_count(spark, stock, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), SCHEMA, partition_by_hash("Shelf", 2)
    )
    table.upsert(stock((1, 1)), ["Shelf"])
    with pytest.raises(TableStateError, match="bucket_of_4"):
        PartitionedTable(
            spark, str(tmp_path), SCHEMA, partition_by_hash("Shelf", 4)
        ).read()


def test_upsert_rewrites_only_affected_partitions(stock, shelves):
    shelves.upsert(stock((1, 1), (2, 1)), ["Shelf"])
    unaffected_files = shelves.read(["1"]).inputFiles()
    shelves.upsert(stock((2, 5), (3, 5)), ["Shelf"])
    assert shelves.read(["1", "9"]).inputFiles() == unaffected_files
    assert collect_multiset(shelves.read()) == multiset((1, 1), (2, 5), (3, 5))


def test_upsert_restores_rows_lost_by_interrupted_upsert(
    spark, stock, tmp_path, monkeypatch
):
    table = PartitionedTable(
        spark, str(tmp_path), SCHEMA, partition_by_hash("Shelf", 1)
    )
    table.upsert(stock((1, 1), (2, 1)), ["Shelf"])
    original_write = PartitionedTable._write

    def write_partially_then_fail(self, df, mode):
        original_write(self, df.filter("shelf = 2"), mode)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_write", write_partially_then_fail)
        table.upsert(stock((2, 5)), ["Shelf"])
    table.upsert(stock((3, 1)), ["Shelf"])
    assert collect_multiset(table.read()) == multiset((1, 1), (2, 1), (3, 1))


@pytest.mark.parametrize("stopped", ["first", "second"])
def test_merge_is_idempotent_when_interrupted_after_write(
    stock, shelves, monkeypatch, stopped
):
    original_write = PartitionedTable._write

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    for batch_name in ("first", "second"):
        if batch_name == stopped:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(PartitionedTable, "_write", write_then_fail)
                shelves.merge(stock((1, 1)), add_up, batch_name)
            with pytest.raises(TableStateError, match=f"unfinished merge {batch_name}"):
                shelves.merge(stock((1, 1)), add_up, "another")
        shelves.merge(stock((1, 1)), add_up, batch_name)
    shelves.merge(stock((1, 1)), add_up, "first")
    assert collect_multiset(shelves.read()) == multiset((1, 2))


def test_scratch_path_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    fake_sc = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    fake_spark = SimpleNamespace(
        sparkContext=fake_sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.new_scratch_path(fake_spark, "job").startswith(
        "hdfs:///shared/job-"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_requires_shared_checkpoint_dir():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=fake_sc, conf={}))
