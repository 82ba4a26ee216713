"""Tests that interrupted and restarted jobs produce the same results as uninterrupted runs."""

import os
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from spanloom.models.tokenizers import VocabularyTokenizer
from spanloom.operators.answers import latest_answers
from spanloom.plans import (
    corpus,
    corpus_sql,
    inference,
    inference_sql,
    refresh,
    sequences,
    streams,
    streams_sql,
    training,
)
from spanloom.sources.corpus import load
from spanloom.sources.versioned import VersionedTable
from tests.brute_force import Expected, cut
from tests.helpers import (
    arrow_table,
    as_tuples,
    assert_same_rows,
    corpus_row,
    read_rows,
    run_sql,
    write_tables,
)
from tests.stops import list_part_files, stopped_at


@pytest.mark.parametrize(
    "job", [sequences.prepare_training_blocks, inference.batch_inference]
)
def test_task_retries_do_not_change_results(unfriendly_spark, folders, tmp_path, job):
    class CrashOnceTokenizer(VocabularyTokenizer):
        batches_seen = Counter()

        def encode_arrow(self, texts):
            task_context = TaskContext.get()
            self.batches_seen[task_context.taskAttemptId()] += 1
            if (
                task_context.attemptNumber() == 0
                and self.batches_seen[task_context.taskAttemptId()] == 2
            ):
                (tmp_path / "died").touch()
                os._exit(1)
            return super().encode_arrow(texts)

    data_dir = folders["awkward"]
    result_df = job(
        unfriendly_spark,
        data_dir,
        tokenizer=CrashOnceTokenizer.from_table(
            load(unfriendly_spark, data_dir, "vocab_tokens")
        ),
    )
    assert_same_rows(result_df, getattr(Expected(data_dir), job.__name__)())
    assert (tmp_path / "died").exists()


def test_refresh_skips_completed_stages_and_reruns_incomplete_stage(
    spark, folders, tmp_path
):
    data_dir = folders["awkward"]
    with stopped_at("tokens/_FINISHED"):
        refresh.refresh_training_data(spark, data_dir, tmp_path)
    files_before = {
        stage: list_part_files(tmp_path / stage)
        for stage in ("merged", "records", "rejected", "tokens")
    }
    assert_same_rows(
        refresh.refresh_training_data(spark, data_dir, tmp_path),
        Expected(data_dir).refresh_training_data(),
    )
    assert [
        stage
        for stage, files in files_before.items()
        if files != list_part_files(tmp_path / stage)
    ] == ["tokens"]

    blocks_df = spark.read.parquet(str(tmp_path / "blocks")).select(
        "split", "block_id", "input_ids"
    )
    assert as_tuples(blocks_df) == [
        (split, block_id, block)
        for split, _, _, token_ids in Expected(data_dir).refreshed_streams()
        for block_id, block in enumerate(cut(token_ids, 2048)[: len(token_ids) // 2048])
    ]


def test_refresh_detects_missing_files_and_changed_input(spark, folders, tmp_path):
    def refresh_and_count_train_records(rows=None):
        if rows:
            write_tables(tmp_path / "data", {"corpus_rows": rows, "vocab_tokens": []})
        counts_df = refresh.refresh_training_data(spark, tmp_path / "data", tmp_path)
        return counts_df.where("split = 'train'").first().n_records

    assert refresh_and_count_train_records([corpus_row(1)]) == 1
    list_part_files(tmp_path / "records").pop().unlink()
    assert refresh_and_count_train_records() == 1
    assert refresh_and_count_train_records([corpus_row(1), corpus_row(2)]) == 2


def test_interrupted_upsert_leaves_previous_version_readable(spark, folders, tmp_path):
    data_dir = folders["awkward"]
    with stopped_at("_COMMITTED", nth=2):
        inference.upsert_predictions(spark, data_dir, tmp_path)
    table = VersionedTable(spark, tmp_path / "current_answers", latest_answers)
    expected = run_sql(data_dir, inference_sql.UPSERT_PREDICTIONS)
    assert table.version() == 1
    assert (
        0
        < table.read().count()
        == table.read().select("model", "sample_id").distinct().count()
        < expected.num_rows
    )
    assert_same_rows(
        inference.upsert_predictions(spark, data_dir, tmp_path, batches=2), expected
    )


@pytest.mark.parametrize("nth", [1, 2], ids=["storing the base", "replacing the files"])
def test_shard_redelivery_is_idempotent_after_interruption(
    spark, folders, tmp_path, nth
):
    data_dir = folders["awkward"]
    with stopped_at("_COMMITTED", nth):
        corpus.replace_redelivered_shards(spark, data_dir, tmp_path)
    for _ in range(2):
        result_df = corpus.replace_redelivered_shards(spark, data_dir, tmp_path)
        assert_same_rows(
            result_df, run_sql(data_dir, corpus_sql.REPLACE_REDELIVERED_SHARDS)
        )


def test_redelivered_shard_replaces_only_its_own_rows(spark, tmp_path):
    def deliver(*rows):
        data_dir = write_tables(
            tmp_path / "data",
            {"base_rows": [{"row_id": 1, "shard_file": "a"}], "corpus_rows": rows},
        )
        return as_tuples(
            corpus.replace_redelivered_shards(spark, data_dir, tmp_path).select(
                "shard_file", "row_id"
            )
        )

    assert deliver(corpus_row(2, shard_file="b"), corpus_row(3, shard_file="c")) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]
    assert deliver(corpus_row(4, shard_file="b"), corpus_row(5, shard_file="a")) == [
        ("a", 5),
        ("b", 4),
        ("c", 3),
    ]
    assert deliver(corpus_row(6, shard_file="c", task_name_in_eng="other")) == [
        ("a", 5),
        ("b", 4),
    ]


def test_update_writes_only_delta_and_preserves_reader_snapshots(spark, tmp_path):
    table = VersionedTable.create_if_absent(
        spark, tmp_path, spark.range(1).schema, lambda df: df.distinct()
    )
    table.overwrite(spark.range(3))
    snapshot_df = table.read()
    assert as_tuples(table.update(spark.range(2, 4))) == [(2,), (3,)]
    assert as_tuples(table.read()) == [(0,), (1,), (2,), (3,)]
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())
    assert not table.obsolete_folders()
    with pytest.raises(ValueError, match="resolve"):
        VersionedTable(spark, tmp_path).read()

    table.compact()
    assert as_tuples(VersionedTable(spark, tmp_path).read()) == [(0,), (1,), (2,), (3,)]
    assert snapshot_df.count() == 3
    obsolete_dirs = table.obsolete_folders()
    assert obsolete_dirs and not any(
        folder in path for folder in obsolete_dirs for path in table.read().inputFiles()
    )


def test_auto_compaction_bounds_file_count(spark, tmp_path):
    table = VersionedTable.create_if_absent(
        spark, tmp_path, spark.range(1).schema, lambda df: df.distinct()
    )
    for n in range(8):
        table.update(spark.range(n, n + 1, 1, 1))
    assert len(table.read().inputFiles()) < 5
    assert as_tuples(table.read()) == [(n,) for n in range(8)]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        ("stream_source_profile", "corpus_rows"),
        ("stream_loss_monitor", "loss_logs"),
        ("stream_model_scores", "predictions"),
        ("stream_completion_windows", "completions"),
    ],
)
def test_stream_counts_batch_exactly_once_after_crash_before_or_after_publish(
    spark, folders, tmp_path, job, name
):
    data_dir = folders["awkward"]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for part in range(2):
        pq.write_table(
            arrow_table(name, read_rows(data_dir, name)[part::2]),
            inbox / f"{part}.parquet",
        )
    run_stream = partial(
        getattr(streams, job),
        spark,
        data_dir,
        tmp_path / "out",
        inbox=inbox,
        batch_bytes=1,
    )
    expected = run_sql(data_dir, getattr(streams_sql, job.upper()))
    with stopped_at("published/0", nth=2):
        run_stream()
    assert_same_rows(run_stream(), expected)

    for commit_file in (tmp_path / "out/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    assert_same_rows(run_stream(), expected)


def test_classifier_resumes_from_last_epoch_checkpoint(spark, folders, tmp_path):
    data_dir = folders["small"]
    with stopped_at("epoch-003/_FINISHED"):
        training.type_classifier_epochs(spark, data_dir, tmp_path)
    checkpoint_files = list_part_files(tmp_path / "checkpoints/epoch-002")
    assert_same_rows(
        training.type_classifier_epochs(spark, data_dir, tmp_path),
        Expected(data_dir).type_classifier_epochs(),
    )
    assert list_part_files(tmp_path / "checkpoints/epoch-002") == checkpoint_files
    assert_same_rows(
        pq.read_table(tmp_path / "model"),
        pq.read_table(tmp_path / "checkpoints/epoch-005"),
    )
