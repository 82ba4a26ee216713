"""Tests for streaming jobs with file sources. All test data is synthetic."""

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spanloom.plans import streams, streams_sql
from spanloom.schemas import TABLE_SCHEMAS
from spanloom.sources.files import read_splits
from spanloom.streaming import monitors
from spanloom.streaming.folders import await_queries, read_parquet_stream
from spanloom.streaming.ingest import ingest_records, ingest_shards
from tests.helpers import (
    arrow_table,
    as_tuples,
    assert_same_rows,
    corpus_row,
    read_rows,
    rows_moved,
    run_sql,
    table,
    write_tables,
)

NOON = datetime(2026, 3, 1, 12)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def land_file(inbox, table_name, *rows):
    path = inbox / f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(arrow_table(table_name, list(rows)), inbox / ".landing")
    return (inbox / ".landing").rename(path)


def test_ingests_each_file_exactly_once_including_late_files(spark, inbox, tmp_path):
    def ingest_and_read_ids():
        await_queries(
            [ingest_shards(spark, inbox, tmp_path / "table", tmp_path / "checkpoint")]
        )
        return as_tuples(spark.read.parquet(str(tmp_path / "table")).select("row_id"))

    land_file(inbox, "corpus_rows", corpus_row(1), corpus_row(2, task_name_in_eng=None))
    assert ingest_and_read_ids() == [(1,)]
    assert ingest_and_read_ids() == [(1,)]
    os.utime(land_file(inbox, "corpus_rows", corpus_row(0)), (86_400, 86_400))
    assert ingest_and_read_ids() == [(0,), (1,)]


@pytest.mark.parametrize(
    ("job", "name", "key"),
    [
        ("stream_loss_monitor", "loss_logs", "run_id"),
        ("stream_model_scores", "predictions", "sample_id"),
        ("stream_completion_windows", "completions", "completed_at"),
    ],
)
def test_reads_directory_in_place_and_preserves_keys_outside_micro_batch(
    spark, folders, tmp_path, job, name, key
):
    data_dir = write_tables(
        tmp_path / "data",
        {"eval_samples": read_rows(folders["awkward"], "eval_samples")},
    )
    source_dir = tmp_path / "data" / f"{name}.parquet"
    source_dir.mkdir()
    rows = sorted(read_rows(folders["awkward"], name), key=lambda row: row[key])
    chunk_size = len(rows) // 3
    land_file(source_dir, name, *rows[chunk_size : 2 * chunk_size])
    getattr(streams, job)(spark, data_dir, tmp_path / "out")
    land_file(source_dir, name, *rows[:chunk_size])
    land_file(source_dir, name, *rows[2 * chunk_size :])
    land_file(source_dir, name)
    result_df = getattr(streams, job)(spark, data_dir, tmp_path / "out", batch_bytes=1)
    assert_same_rows(
        result_df, run_sql(folders["awkward"], getattr(streams_sql, job.upper()))
    )
    assert len(list((tmp_path / "out/checkpoint/commits").glob("[0-9]*"))) == 4


def test_ingests_published_shards_incrementally(spark, tmp_path):
    def publish_and_ingest(file_name, *passages):
        shard = arrow_table(
            "corpus_rows", [corpus_row(0, input=passage) for passage in passages]
        )
        pq.write_table(
            shard.drop_columns(["row_id", "split", "shard_file"]),
            tmp_path / "shards" / file_name,
        )
        ingested_df = streams.stream_shard_ingest(spark, tmp_path, tmp_path / "out")
        return [
            row[1:] for row in as_tuples(ingested_df.select("row_id", "split", "input"))
        ]

    (tmp_path / "shards").mkdir()
    assert publish_and_ingest("train-00001-of-00002.parquet", "b", "c") == [
        ("train", "b"),
        ("train", "c"),
    ]
    assert publish_and_ingest("train-00000-of-00002.parquet", "a") == [
        ("train", "a"),
        ("train", "b"),
        ("train", "c"),
    ]


def test_inference_resumes_after_failure_and_keeps_committed_answers(spark, tmp_path):
    def run_inference(response):
        def make_predictor():
            return lambda prompts, max_new_tokens: [response] * len(prompts)

        answers_df = streams.stream_inference(
            spark, data_dir, tmp_path / "out", make_predictor
        )
        return as_tuples(answers_df.select("sample_id", "answer"))

    data_dir = write_tables(tmp_path, {"vocab_tokens": []})
    source_dir = tmp_path / "eval_samples.parquet"
    source_dir.mkdir()
    land_file(source_dir, "eval_samples", {"sample_id": 1})
    assert run_inference("first") == [(1, "first")]
    land_file(source_dir, "eval_samples", {"sample_id": 2})
    with pytest.raises(StreamingQueryException, match="one text for each"):
        run_inference(None)
    assert run_inference("resumed") == [(1, "first"), (2, "resumed")]


def test_inference_rejects_resume_with_different_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"vocab_tokens": [], "eval_samples": [{"sample_id": 1}]}
    )
    streams.stream_inference(spark, data_dir, tmp_path / "out")
    for overrides in (
        {"model_name": "v2"},
        {"make_predictor": lambda: None},
        {"max_new_tokens": 5},
    ):
        with pytest.raises(ValueError, match="model has changed"):
            streams.stream_inference(spark, data_dir, tmp_path / "out", **overrides)


def test_single_file_source_is_ingested_once_and_rejected_if_modified(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"corpus_rows": [corpus_row(n) for n in range(9)]}
    )
    for _ in range(2):
        assert (
            streams.stream_shard_ingest(spark, data_dir, tmp_path / "out").count() == 9
        )
    write_tables(tmp_path, {"corpus_rows": [corpus_row(1)]})
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_shard_ingest(spark, data_dir, tmp_path / "out")


def test_replaying_uncommitted_batch_is_idempotent(spark, inbox, tmp_path):
    def ingest():
        await_queries(
            ingest_records(
                read_parquet_stream(
                    spark, inbox, TABLE_SCHEMAS["corpus_rows"], batch_bytes=1
                ),
                tmp_path,
            )
        )

    land_file(
        inbox, "corpus_rows", corpus_row(1), corpus_row(2, input=None, output=None)
    )
    ingest()
    for commit_file in tmp_path.glob("checkpoints/*/commits/*0*"):
        commit_file.unlink()
    land_file(inbox, "corpus_rows", corpus_row(3, split="validation"))
    ingest()
    splits = {
        name: as_tuples(df.select("row_id"))
        for name, df in read_splits(spark, tmp_path / "records").items()
    }
    assert splits == {"train": [(1,)], "validation": [(3,)]}
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 1


def test_running_monitor_retracts_score_on_retry(spark, inbox, tmp_path):
    samples_df = table(
        spark,
        "eval_samples",
        [{"sample_id": 1, "entities": [{"type": "time", "entity": "9"}]}],
    )
    predictions_df = read_parquet_stream(spark, inbox, TABLE_SCHEMAS["predictions"])
    query = monitors.score_answers(
        predictions_df, samples_df, tmp_path, every="100 milliseconds"
    )

    def score_prediction(minute, predicted):
        prediction = {
            "prediction_id": minute,
            "model": "m",
            "sample_id": 1,
            "predicted": predicted,
        }
        land_file(
            inbox,
            "predictions",
            {**prediction, "predicted_at": NOON + timedelta(minutes=minute)},
        )
        query.processAllAvailable()
        return as_tuples(
            monitors.published(spark, tmp_path).select("n_samples", "micro_f1")
        )

    try:
        assert monitors.published(spark, tmp_path).isEmpty()
        assert score_prediction(5, "{{time:9}}") == [(1, 1.0)]
        assert score_prediction(9, None) == [(1, 0.0)]
        assert score_prediction(7, "{{time:9}}") == [(1, 0.0)]
    finally:
        query.stop()


def test_deduplicates_late_requests_and_keeps_state_off_heap(spark, inbox, tmp_path):
    def process_requests(*requests):
        rows = [
            {"completion_id": i, "model": "m", "prompt_tokens": 0, "completed_at": ts}
            for i, ts in requests
        ]
        land_file(inbox, "completions", *rows)
        await_queries(
            [
                monitors.monitor_completions(
                    read_parquet_stream(spark, inbox, TABLE_SCHEMAS["completions"]),
                    tmp_path,
                )
            ]
        )

    later_ts = NOON + timedelta(days=20)
    process_requests((1, NOON), (2, later_ts))
    for commit_file in tmp_path.glob("checkpoint/commits/*0*"):
        commit_file.unlink()
    process_requests((1, NOON), (2, later_ts), (3, NOON))
    hourly_df = monitors.published(spark, tmp_path).select("hour_start", "n_requests")
    assert as_tuples(hourly_df) == [(NOON, 2), (later_ts, 1)]
    state_file_suffixes = {
        path.suffix for path in (tmp_path / "checkpoint/state").rglob("[0-9]*.*")
    }
    assert ".changelog" in state_file_suffixes and ".delta" not in state_file_suffixes


def test_relogged_step_retracts_best_loss_in_long_run(spark, inbox, tmp_path):
    def process_logs(minute, *logs):
        ts = NOON + timedelta(minutes=minute)
        land_file(
            inbox,
            "loss_logs",
            *(
                {"run_id": 1, "step": s, "eval_loss": loss, "logged_at": ts}
                for s, loss in logs
            ),
        )
        state_df = streams.stream_loss_monitor(spark, tmp_path, tmp_path / "out", inbox)
        return as_tuples(
            state_df.select(
                "last_step", "best_step", "best_eval_loss", "evals_since_best"
            )
        )

    initial_logs = (10, 0.5), (9000, 0.2), (9001, 0.7), (50_000, 0.5), (10**12, None)
    assert process_logs(5, *initial_logs) == [(10**12, 9000, 0.2, 2)]
    assert process_logs(9, (9000, float("nan"))) == [(10**12, 10, 0.5, 2)]
    assert process_logs(7, (9000, 0.1), (-1, 0.6)) == [(10**12, 10, 0.5, 2)]


MONITORS = [
    ("stream_loss_monitor", "loss_logs"),
    ("stream_model_scores", "predictions"),
    ("stream_completion_windows", "completions"),
]


def seed_monitor_state(spark, data_dir, job, table_name, num_keys):
    """Seed a monitor with `num_keys` keys and return a function that runs an update batch and returns its I/O metrics."""

    def make_row(key, attempt):
        timestamps = dict.fromkeys(
            ["logged_at", "predicted_at", "completed_at"], NOON + timedelta(hours=key)
        )
        ids = {
            "run_id": key,
            "sample_id": key,
            "prediction_id": 2 * key + attempt,
            "completion_id": 2 * key + attempt,
        }
        return {
            **timestamps,
            **ids,
            "step": attempt,
            "model": "m",
            "predicted": "{{a:b}}" * attempt,
            "prompt_tokens": 0,
        }

    def run_batch(keys, attempt=1):
        land_file(
            data_dir / "inbox", table_name, *(make_row(key, attempt) for key in keys)
        )
        with rows_moved(spark) as metrics:
            getattr(streams, job)(spark, data_dir, data_dir / "out", data_dir / "inbox")
        return metrics

    gold_samples = [
        {"sample_id": key, "entities": [{"type": "a", "entity": "b"}]}
        for key in range(num_keys)
    ]
    write_tables(data_dir, {"eval_samples": gold_samples})
    (data_dir / "inbox").mkdir()
    run_batch(range(num_keys), attempt=0)
    return run_batch


@pytest.mark.parametrize(("job", "name"), MONITORS)
def test_batch_cost_does_not_grow_with_state_size(spark, tmp_path, job, name):
    num_keys = 200_000
    run_small, run_large = (
        seed_monitor_state(spark, tmp_path / str(n), job, name, n)
        for n in (num_keys // 10, num_keys)
    )
    boundary_metrics = run_large([0, num_keys - 1])
    assert 0 < boundary_metrics["read"] < 100
    assert 0 < boundary_metrics["written"] <= 4

    small_metrics = run_small(range(1, num_keys // 10, num_keys // 10_000))
    large_metrics = run_large(range(1, num_keys, num_keys // 1000))
    assert 1000 <= large_metrics["read"] <= 1.1 * small_metrics["read"] < 3000
    assert 0 < large_metrics["written"] <= small_metrics["written"] <= 1000
    assert large_metrics["shuffled"] <= 3000
