"""Tests for staged writes: a sink overwrites its previous output only after the write succeeds."""

from functools import partial

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from spanloom.plans import steps
from spanloom.sources import files, staging, storage
from spanloom.sources.corpus import read_corpus
from tests.helpers import as_tuples, write_shard

SINKS = {
    "parquet": files.write_corpus,
    "splits": files.write_splits,
    "jsonl": files.export_jsonl,
    "csv": partial(files.export_csv, partition_by=["split"]),
}


def make_range_df(spark, num_rows):
    return spark.range(0, num_rows, 1, 3).withColumn("split", lit("train"))


def read_folder_contents(folder):
    return {
        path.relative_to(folder): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def read_ids(spark, path):
    return [
        row_id for (row_id,) in as_tuples(spark.read.parquet(str(path)).select("id"))
    ]


@pytest.mark.parametrize("sink", SINKS)
def test_rerun_with_failed_task_leaves_files_unchanged(spark, tmp_path, sink):
    SINKS[sink](make_range_df(spark, 3), tmp_path / "table")
    contents_before = read_folder_contents(tmp_path)
    failing_expr = when(col("id") < 8, col("id")).otherwise(raise_error("on purpose"))
    with pytest.raises(Exception, match="on purpose"):
        SINKS[sink](
            make_range_df(spark, 9).withColumn("id", failing_expr), tmp_path / "table"
        )
    assert read_folder_contents(tmp_path) == contents_before


def test_can_overwrite_source_table(spark, tmp_path):
    files.write_corpus(make_range_df(spark, 4), path := tmp_path / "table")
    files.write_corpus(spark.read.parquet(str(path)).where("id % 2 = 1"), path)
    assert read_ids(spark, path) == [1, 3]


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    files.write_splits(
        {"train": spark.range(2), "validation": spark.range(5, 6)}, tmp_path / "table"
    )
    files.write_splits({"train": spark.range(1)}, tmp_path / "table")
    assert read_ids(spark, tmp_path / "table") == [0]


def test_replaced_versions_are_hidden_from_readers_and_restorable(spark, tmp_path):
    path = tmp_path / "table"
    with pytest.raises(FileNotFoundError, match="no earlier version"):
        staging.restore(spark, path)
    for num_rows in (1, 2, 3):
        files.write_corpus(make_range_df(spark, num_rows), path)
    assert [
        read_ids(spark, version)
        for version in staging.list_replaced_versions(spark, path)
    ] == [[0], [0, 1]]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 3
    staging.restore(spark, path)
    assert read_ids(spark, path) == [0, 1]
    assert [
        read_ids(spark, version)
        for version in staging.list_replaced_versions(spark, path)
    ] == [[0], [0, 1, 2]]


@pytest.mark.parametrize("stop", [OSError, KeyboardInterrupt])
def test_failure_between_renames_rolls_back_to_previous_version(
    spark, tmp_path, monkeypatch, stop
):
    def fail_on_staged_move(session, source, target):
        if "_staged" in str(source):
            raise stop("on purpose")
        original_move(session, source, target)

    files.write_corpus(make_range_df(spark, 1), path := tmp_path / "table")
    original_move = storage.move
    monkeypatch.setattr(storage, "move", fail_on_staged_move)
    with pytest.raises(stop):
        files.write_corpus(make_range_df(spark, 2), path)
    assert read_ids(spark, path) == [0]


def simulate_crash_during_swap(df, path):
    """Simulate an overwrite that is killed after moving the old table to its backup path, so it cannot roll back."""

    def exit_unless_backup_move(session, source, target):
        if "_replaced" not in str(target).split("/"):
            raise SystemExit
        original_move(session, source, target)

    original_move = storage.move
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(storage, "move", exit_unless_backup_move)
        files.write_corpus(df, path)


def test_merge_rejects_base_table_with_incomplete_swap(spark, tmp_path):
    corpus_df = spark.read.parquet(
        str(write_shard(tmp_path / "corpus_rows.parquet", 1, 2))
    )
    files.write_corpus(corpus_df, base_path := tmp_path / "base_rows.parquet")
    expected = as_tuples(steps.merge_shards(spark, tmp_path))
    simulate_crash_during_swap(corpus_df.limit(1), base_path)
    with pytest.raises(staging.IncompleteSwapError, match="restore"):
        steps.merge_shards(spark, tmp_path)
    staging.restore(spark, base_path)
    assert as_tuples(steps.merge_shards(spark, tmp_path)) == expected


def test_incomplete_swap_blocks_reads_until_rerun_succeeds(spark, tmp_path):
    files.write_corpus(make_range_df(spark, 1), path := tmp_path / "table")
    simulate_crash_during_swap(make_range_df(spark, 2), path)
    with pytest.raises(Exception, match="on purpose"):
        files.write_corpus(
            spark.range(0, 1, 1, 1).select(
                raise_error("on purpose").cast("long").alias("id")
            ),
            path,
        )
    with pytest.raises(staging.IncompleteSwapError):
        read_corpus(spark, path, missing_ok=True)
    files.write_corpus(make_range_df(spark, 2), path)
    assert as_tuples(read_corpus(spark, path, missing_ok=True).select("id")) == [
        (0,),
        (1,),
    ]


def test_manually_moved_table_reads_as_empty_after_crash_recovery(spark, tmp_path):
    files.write_corpus(make_range_df(spark, 1), path := tmp_path / "table")
    simulate_crash_during_swap(make_range_df(spark, 2), path)
    staging.restore(spark, path)
    files.write_corpus(make_range_df(spark, 3), path)
    path.rename(tmp_path / "archived")
    assert read_corpus(spark, path, missing_ok=True).count() == 0
