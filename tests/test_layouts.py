"""Tests for directories whose files have different schemas. All test data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spanloom.plans import corpus, dataset, refresh, streams
from spanloom.schemas import TABLE_SCHEMAS, MissingColumnsError, required_columns
from spanloom.sources.layouts import find_missing_columns
from tests.helpers import arrow_table, as_tuples, corpus_row, rows_moved

FOLDERS = ["corpus_rows.parquet", "shards"]


def shard_name(number):
    return f"train-0000{number}-of-00003.parquet"


def write_numbered_shard(directory, number, missing_columns=(), **extra_columns):
    table = arrow_table("corpus_rows", [corpus_row(number)]).drop_columns(
        list(missing_columns)
    )
    if directory.name == "shards":
        table = table.drop_columns(["row_id", "split", "shard_file"])
    for name, value in extra_columns.items():
        table = table.append_column(name, pa.array([value]))
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, directory / shard_name(number))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    ("odd", "column"), [(0, "task_name_in_eng"), (1, "output"), (2, "input")]
)
def test_shard_missing_required_column_is_reported_before_any_write(
    spark, tmp_path, folder, odd, column
):
    for number in range(3):
        write_numbered_shard(tmp_path / folder, number, [column] * (number == odd))
    for job in (
        corpus.extract_task_corpus,
        dataset.build_instruction_dataset,
        refresh.refresh_training_data,
    ):
        with pytest.raises(
            MissingColumnsError,
            match=f"^[^ ]*{shard_name(odd)} lacks required columns: {column}$",
        ):
            job(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("folder", "mended"), [(FOLDERS[0], True), (FOLDERS[1], False)]
)
def test_shard_missing_required_column_fails_stream_until_fixed_or_removed(
    spark, tmp_path, folder, mended
):
    write_numbered_shard(tmp_path / folder, 0)
    write_numbered_shard(tmp_path / folder, 1, ["task_name_in_eng"])
    with pytest.raises(
        StreamingQueryException,
        match=f"{shard_name(1)} lacks the required column task_name_in_eng",
    ):
        streams.stream_shard_ingest(spark, tmp_path, tmp_path / "out")
    (tmp_path / folder / shard_name(1)).unlink()
    if mended:
        write_numbered_shard(tmp_path / folder, 1)
    assert (
        streams.stream_shard_ingest(spark, tmp_path, tmp_path / "out").count()
        == 1 + mended
    )


@pytest.mark.parametrize("name", ["eval_samples", "completions", "loss_logs"])
def test_distinguishes_missing_column_from_all_null_column(spark, tmp_path, name):
    null_table = arrow_table(name, [{}] * 3)
    required = required_columns(name)
    pq.write_table(null_table, tmp_path / "sound")
    for column in required:
        pq.write_table(null_table.drop_columns(column), tmp_path / column)
    missing = as_tuples(
        find_missing_columns(spark, [str(tmp_path)], TABLE_SCHEMAS[name], required)
    )
    assert [(path.rpartition("/")[2], column) for path, column in missing] == [
        (name, name) for name in sorted(required)
    ]


def test_distinguishes_missing_boolean_column_from_any_stored_values(spark, tmp_path):
    for flags in ([True], [False], [None], [True, False, None], []):
        table = arrow_table("vocab_tokens", [{"special": flag} for flag in flags])
        pq.write_table(table, tmp_path / "-".join(["sound", *map(str, flags)]))
    pq.write_table(
        arrow_table("vocab_tokens", [{}]).drop_columns("special"), tmp_path / "odd"
    )
    for required in (required_columns("vocab_tokens"), ["special"]):
        missing = as_tuples(
            find_missing_columns(
                spark, [str(tmp_path)], TABLE_SCHEMAS["vocab_tokens"], required
            )
        )
        assert [(path.rpartition("/")[2], column) for path, column in missing] == [
            ("odd", "special")
        ]


def test_schema_check_reads_no_rows_from_valid_shards(spark, folders, tmp_path):
    corpus_df = spark.read.parquet(f"{folders['small']}/corpus_rows.parquet")
    path = str(tmp_path / "by_split")
    required = required_columns("corpus_rows")
    corpus_df.write.partitionBy("split").parquet(path)
    with rows_moved(spark) as row_metrics:
        assert (
            find_missing_columns(
                spark, [path], TABLE_SCHEMAS["corpus_rows"], required
            ).count()
            == 0
        )
        assert (
            find_missing_columns(
                spark, corpus_df.inputFiles(), TABLE_SCHEMAS["corpus_rows"], required
            ).count()
            == 0
        )
    assert row_metrics["read"] == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_chained_merges_preserve_all_columns(spark, tmp_path, folder):
    write_numbered_shard(tmp_path / "first" / folder, 0)
    write_numbered_shard(
        tmp_path / "first" / folder,
        1,
        ["domain"],
        domain="news",
        **{"rater.name": "Ann"},
    )
    corpus.next_base_table(spark, tmp_path / "first", tmp_path / "second")
    write_numbered_shard(tmp_path / "second" / folder, 2, weight=0.5)
    merged_df = corpus.next_base_table(spark, tmp_path / "second", tmp_path / "third")
    assert as_tuples(
        merged_df.select("row_id", "split", "domain", "`rater.name`", "weight")
    ) == [
        (0, "train", None, None, None),
        (1, "train", "news", "Ann", None),
        (2, "train", None, None, 0.5),
    ]
    assert (
        len(
            corpus.incremental_merge(
                spark, tmp_path / "second", tmp_path / "out"
            ).columns
        )
        == 11
    )
    assert {"rater.name", "weight"} < set(
        pq.read_table(tmp_path / "out/merged").column_names
    )


def test_screening_ingests_valid_shards_and_reports_invalid_shards(spark, tmp_path):
    write_numbered_shard(tmp_path / "shards", 0, note="checked")
    (tmp_path / "shards" / shard_name(0)).rename(tmp_path / "shards/a [1]+%.parquet")
    write_numbered_shard(tmp_path / "shards", 0, ["domain"])
    write_numbered_shard(
        tmp_path / "shards", 1, ["task_name_in_eng", "instruction"], note=7
    )
    write_numbered_shard(tmp_path / "shards", 2, ["output"])
    pq.write_table(arrow_table("corpus_rows", []), tmp_path / "shards/empty.parquet")
    assert as_tuples(
        corpus.screen_shard_delivery(
            spark, tmp_path, tmp_path / "out", counted=["note"]
        )
    ) == [
        ("a [1]+%.parquet", "", True, 1, 1, 1, 1),
        ("empty.parquet", "", True, 0, 0, 0, 0),
        (shard_name(0), "", True, 1, 1, 1, 0),
        (shard_name(1), "instruction,task_name_in_eng", False, 1, None, 0, 0),
        (shard_name(2), "output", False, 1, 1, 0, 0),
    ]
    assert "".join(
        part.read_text() for part in sorted((tmp_path / "out/report").glob("*.txt"))
    ).splitlines() == [
        f"refused: {shard_name(1)} lacks instruction,task_name_in_eng",
        f"refused: {shard_name(2)} lacks output",
        f"holds the task in train: {shard_name(0)}",
        f"holds the task in train: {shard_name(2)}",
        "holds the task in unknown: a [1]+%.parquet",
    ]


def test_screening_ingests_no_rows_when_all_shards_are_invalid(spark, tmp_path):
    write_numbered_shard(tmp_path / "shards", 0, ["output"])
    report_df = corpus.screen_shard_delivery(
        spark, tmp_path, tmp_path / "out", counted=["note"]
    )
    assert as_tuples(report_df) == [(shard_name(0), "output", False, 1, 1, 0, 0)]
