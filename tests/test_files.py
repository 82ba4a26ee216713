"""Tests for readers, sinks and job output files. The synthetic texts exercise edge cases in the file formats."""

import csv
import json
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from spanloom.operators.scoring import SCORE_COLUMNS
from spanloom.plans import (
    corpus,
    dataset,
    evaluation,
    inference,
    profiles,
    refresh,
    sequences,
    steps,
)
from spanloom.schemas import MissingColumnsError
from spanloom.sources import files, storage
from spanloom.sources.corpus import load
from spanloom.sources.workspace import computed_once, materialize, get_shared_root
from tests.helpers import (
    arrow_table,
    as_tuples,
    corpus_row,
    read_rows,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def hard_texts(spark):
    rng = random.Random(0)
    alphabet = [
        "a",
        "字",
        "😀",
        " ",
        "\t",
        "\n",
        "\r",
        '"',
        "\\",
        ",",
        "#",
        "'",
        "\0",
        "\x85",
        "\N{BYTE ORDER MARK}",
    ]

    def random_text():
        return (
            None
            if rng.random() < 0.05
            else "".join(rng.choices(alphabet, k=rng.randint(0, 5)))
        )

    return spark.createDataFrame(
        [(random_text(), i, random_text()) for i in range(5000)],
        "first string, id long, last string",
    )


def read_lines(directory, pattern):
    return [
        line
        for part in sorted(Path(directory).glob(pattern))
        for line in part.read_text("utf-8").split("\n")[:-1]
    ]


def test_jsonl_round_trip_preserves_text_and_nulls(spark, hard_texts, tmp_path):
    files.export_jsonl(hard_texts, tmp_path)
    assert as_tuples(files.read_jsonl(spark, tmp_path, hard_texts.schema)) == as_tuples(
        hard_texts
    )
    lines = read_lines(tmp_path, "*.json")
    assert all(json.loads(line).keys() == {"first", "id", "last"} for line in lines)
    assert any("字" in line for line in lines) and any("😀" in line for line in lines)


def test_csv_round_trip_preserves_text_in_spark_and_stdlib_readers(
    spark, hard_texts, tmp_path
):
    files.export_csv(hard_texts, tmp_path)
    expected = as_tuples(hard_texts.fillna(""))
    assert as_tuples(files.read_csv(spark, tmp_path, hard_texts.schema)) == expected
    rows = []
    for part in tmp_path.glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as stream:
            rows += [
                (row["first"], int(row["id"]), row["last"])
                for row in csv.DictReader(stream)
            ]
    assert sorted(rows) == expected


def test_sink_overwrites_existing_table_but_not_unrelated_files(spark, tmp_path):
    files.write_corpus(spark.range(5), tmp_path / "table")
    assert files.save_table(spark.range(2), tmp_path, "table").count() == 2
    (tmp_path / "notes.txt").write_text("mine")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            files.write_corpus(spark.range(1), target)
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("place", ["notes.txt", "part=0/notes.txt", "a=b.txt"])
def test_overwrite_fails_and_preserves_unrelated_file_in_table_directory(
    spark, tmp_path, place
):
    df = spark.range(2).selectExpr("id", "id AS part")
    files.write_corpus(df, tmp_path, ["part"])
    (tmp_path / place).write_text("mine")
    with pytest.raises(FileExistsError, match=place):
        files.write_corpus(df, tmp_path, ["part"])
    assert (tmp_path / place).read_text() == "mine"


def test_list_names_includes_names_with_special_characters(spark, tmp_path):
    assert (
        storage.list_names(spark, tmp_path)
        == storage.list_names(spark, tmp_path / "missing")
        == []
    )
    names = ["_mark", "a, b", "k=%41", "x y"]
    for name in names:
        (tmp_path / name).touch()
    assert storage.list_names(spark, tmp_path) == names


def publish(data_dir, name, rows):
    path = data_dir / "shards" / name
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table("corpus_rows", rows).drop_columns(
            ["row_id", "split", "shard_file"]
        ),
        path,
    )
    return name, True, path.stat().st_size


def test_jobs_read_published_shards_directly(spark, tmp_path):
    last_train_shard = publish(
        tmp_path, "train-00010-of-00011-aa.parquet", [corpus_row(0, input="third")]
    )
    first_train_shard = publish(
        tmp_path,
        "train-00002-of-00011.parquet",
        [corpus_row(0, input=t) for t in ("first", "second")],
    )
    validation_shard = publish(
        tmp_path,
        "valid-00002-of-00004-bb.parquet",
        [corpus_row(0), corpus_row(0, task_name_in_eng="x")],
    )
    empty_shard = publish(tmp_path, "valid-00003-of-00004-cc.parquet", [])
    assert [
        row[2] for row in as_tuples(dataset.sample_records_jsonl(spark, tmp_path))
    ] == ["first", "second", "third"]
    assert as_tuples(profiles.split_summary(spark, tmp_path).select("split", "n")) == [
        ("train", 3),
        ("validation", 1),
    ]
    inventory = as_tuples(profiles.shard_inventory(spark, tmp_path))
    assert inventory == [
        (*first_train_shard, 2, 2),
        (*last_train_shard, 1, 1),
        (*validation_shard, 2, 1),
        (*empty_shard, 0, 0),
    ]
    assert load(spark, tmp_path, "corpus_rows").select("row_id").distinct().count() == 5


@pytest.mark.parametrize(
    "name", ["extra.parquet", "train-00001-of-00002-again.parquet"]
)
def test_shard_with_missing_or_duplicate_index_is_rejected(spark, tmp_path, name):
    publish(tmp_path, "train-00001-of-00002-first.parquet", [])
    publish(tmp_path, name, [])
    with pytest.raises(ValueError, match=name):
        load(spark, tmp_path, "corpus_rows")


def test_missing_optional_column_reads_as_null(spark, tmp_path):
    pq.write_table(
        arrow_table("corpus_rows", [corpus_row(1)]).drop_columns("domain"),
        tmp_path / "corpus_rows.parquet",
    )
    assert as_tuples(
        load(spark, tmp_path, "corpus_rows").select("row_id", "domain")
    ) == [(1, None)]


@pytest.mark.parametrize(
    "job",
    [
        corpus.extract_task_corpus,
        dataset.build_instruction_dataset,
        refresh.refresh_training_data,
    ],
)
def test_missing_required_column_fails_job_before_any_write(spark, tmp_path, job):
    pq.write_table(
        arrow_table("corpus_rows", [corpus_row(1)]).drop_columns("output"),
        tmp_path / "corpus_rows.parquet",
    )
    with pytest.raises(MissingColumnsError, match="output"):
        job(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_merge_treats_missing_base_as_empty_and_is_idempotent(spark, tmp_path):
    rows = [corpus_row(1, other="feed"), corpus_row(2, task_name_in_eng="x")]
    data_dir = write_tables(tmp_path / "data", {"corpus_rows": rows})
    for _ in range(2):
        assert as_tuples(
            corpus.incremental_merge(spark, data_dir, tmp_path).select(
                "origin", "row_id"
            )
        ) == [("shard", 1)]
    assert as_tuples(steps.merge_shards(spark, data_dir)) == [("shard", "s", 1)]
    assert as_tuples(pq.read_table(tmp_path / "counts")) == [(0, 2, 1, 1)]
    assert as_tuples(pq.read_table(tmp_path / "sources", columns=["source", "n"])) == [
        ("feed", 1)
    ]


def test_chained_merges_accept_base_file_without_row_ids(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "first", {"corpus_rows": [corpus_row(0, input="c")]}
    )
    base_table = arrow_table("base_rows", [{"input": "b"}, {"input": "a"}]).select(
        ["instruction", "input", "output"]
    )
    pq.write_table(base_table, tmp_path / "first/base_rows.parquet")
    corpus.next_base_table(spark, first_dir, tmp_path / "second")
    second_dir = write_tables(
        tmp_path / "second", {"corpus_rows": [corpus_row(0, input="d")]}
    )
    merged_df = corpus.next_base_table(spark, second_dir, tmp_path / "third")
    assert as_tuples(merged_df.select("row_id", "input")) == list(enumerate("bacd"))


def test_job_does_not_overwrite_its_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"corpus_rows": [corpus_row(7)]})
    files.save_table(
        table(spark, "base_rows", [{"row_id": 1}]), data_dir, "base_rows.parquet"
    )
    with pytest.raises(FileExistsError, match="input"):
        corpus.next_base_table(spark, data_dir, f"file:{data_dir}/")
    assert len(read_rows(data_dir, "base_rows")) == 1


@pytest.mark.parametrize("shards", ["missing", "empty folder", "no task column"])
def test_merge_without_usable_shards_returns_base_and_writes_nothing(
    spark, tmp_path, shards
):
    data_dir = write_tables(tmp_path, {"base_rows": [{"row_id": 5}]})
    path = tmp_path / "corpus_rows.parquet"
    if shards == "empty folder":
        path.mkdir()
    elif shards == "no task column":
        pq.write_table(
            arrow_table("corpus_rows", [corpus_row(1)]).drop_columns(
                "task_name_in_eng"
            ),
            path,
        )
    merged_df = corpus.incremental_merge(spark, data_dir, tmp_path / "out")
    assert as_tuples(merged_df.select("origin", "row_id")) == [("base", 5)]
    assert not (tmp_path / "out").exists()


def test_saved_dataset_reconciles_row_counts_and_can_be_packed(
    spark, folders, tmp_path, caplog
):
    data_dir = folders["small"]
    n_records = dataset.build_instruction_dataset(spark, data_dir, tmp_path).count()
    n_task_rows = sum(
        row["task_name_in_eng"] == "named_entity_recognition"
        for row in read_rows(data_dir, "corpus_rows")
    )
    assert n_records + pq.read_table(tmp_path / "rejected").num_rows == n_task_rows
    split_sizes = {
        name: split_df.count()
        for name, split_df in files.read_splits(spark, tmp_path / "dataset").items()
    }
    assert (
        dict(as_tuples(pq.read_table(tmp_path / "split_sizes", columns=["split", "n"])))
        == split_sizes
    )
    assert len(list((tmp_path / "sample").glob("*.json"))) == 1
    sample_lines = read_lines(tmp_path / "sample", "*.json")
    assert [list(json.loads(line)) for line in sample_lines] == [
        ["instruction", "input", "output", "text"]
    ] * 10

    caplog.clear()
    sequences.prepare_training_blocks(
        spark, data_dir, tmp_path / "packed", dataset_dir=tmp_path / "dataset"
    )
    assert (tmp_path / "packed/blocks/split=train").is_dir()
    assert "fewer than 10000" in caplog.text


def test_packing_raises_clear_error_without_completed_dataset(spark, folders, tmp_path):
    with pytest.raises(FileNotFoundError, match="build_instruction_dataset"):
        sequences.prepare_training_blocks(
            spark, folders["small"], tmp_path / "out", dataset_dir=tmp_path
        )


def test_evaluation_writes_score_csv_per_model(spark, folders, tmp_path):
    evaluation.strict_evaluation(spark, folders["small"], tmp_path)
    model_folders = dict(as_tuples(pq.read_table(tmp_path / "models")))
    assert model_folders.keys() == {
        row["model"] for row in read_rows(folders["small"], "predictions")
    }
    for folder in model_folders.values():
        assert read_lines(tmp_path / f"scores/folder={folder}", "*.csv")[0] == ",".join(
            SCORE_COLUMNS
        )


@pytest.mark.parametrize(
    "job", [evaluation.strict_evaluation, inference.pending_inference]
)
def test_arbitrary_model_names_round_trip_with_unique_partition_directories(
    spark, tmp_path, job
):
    names = ["", "../x", "M", "m", "模型" * 100]
    prediction = {
        "prediction_id": 1,
        "sample_id": 1,
        "predicted_at": datetime(2026, 1, 1),
    }
    predictions = [{**prediction, "model": name} for name in names]
    data_dir = write_tables(
        tmp_path, {"eval_samples": [{"sample_id": 1}], "predictions": predictions}
    )
    assert as_tuples(job(spark, data_dir, tmp_path / "out").select("model")) == [
        (name,) for name in names
    ]
    assert len(
        {folder.name.lower() for folder in tmp_path.glob("out/*/folder=*")}
    ) == len(names)


def test_validation_report_is_written_as_text(spark, tmp_path):
    rows = [
        corpus_row(1),
        corpus_row(2),
        corpus_row(3, split="validation", shard_file="v1", domain="体育", output="x"),
    ]
    shard_files = [{"shard_file": "v0", "split": "validation", "size_bytes": 3 << 19}]
    profiles.validation_report(
        spark,
        write_tables(tmp_path, {"corpus_rows": rows, "shard_files": shard_files}),
        tmp_path,
    )
    report = read_lines(tmp_path / "report", "*.txt")
    assert report[:4] == [
        "Validation set report",
        "",
        "Files that hold the task",
        "  with_task: 1 of 2 (50.0%)",
    ]
    assert {
        "  体育: 1 of 1 (100.0%)",
        "  output: 0 of 1 (0.0%)",
        "  train: 1 of 2 (50.0%)",
    } <= set(report)
    assert report[-5:] == [
        "  v1: 1",
        "",
        "Files",
        "  v0 (1.5 MB)",
        "  v1 (size unknown)",
    ]


def test_materialize_writes_under_session_shared_root(spark):
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_computed_once_unpersists_on_failure(spark):
    with pytest.raises(ZeroDivisionError), computed_once(spark.range(3)) as df:
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk
    assert df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
