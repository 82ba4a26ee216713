"""Tests for streaming shard ingestion with schema evolution. All test data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spanloom.plans import corpus, steps, streams
from spanloom.schemas import SchemaError
from spanloom.sources.evolving import EvolvingTable
from spanloom.streaming.ingest import ingest_shards
from spanloom.streaming.quarantine import Quarantine
from tests.helpers import TASK, as_tuples, assert_same_rows, write_shard, truncate
from tests.stops import list_part_files, stopped_at


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a function that restarts the job on ``inbox`` and returns ``row_id`` and the given columns of all rows."""

    def run(*columns, **options):
        df = streams.stream_evolving_shards(
            spark, tmp_path, tmp_path / "out", tmp_path / "inbox", **options
        )
        return as_tuples(df.select("row_id", *columns))

    (tmp_path / "inbox").mkdir()
    return run


def test_schema_evolves_across_restarts_without_rewriting_batches(tmp_path, catch_up):
    assert catch_up() == []
    write_shard(
        tmp_path / "inbox/a.parquet",
        1,
        weight=pa.array([3], pa.int32()),
        note=pa.nulls(1),
    )
    assert catch_up("weight") == [(1, 3)]
    first_batch_files = list_part_files(tmp_path / "out/additions")
    write_shard(
        tmp_path / "inbox/b.parquet", 2, note=pa.array(["new"]), rater=pa.array(["Ann"])
    )
    assert catch_up("weight", "note", "rater") == [
        (1, 3, None, None),
        (2, None, "new", "Ann"),
    ]
    write_shard(tmp_path / "inbox/c.parquet", 3, weight=pa.array([0.5]))
    assert catch_up("weight", "note") == [
        (1, 3.0, None),
        (2, None, "new"),
        (3, 0.5, None),
    ]

    all_files = list_part_files(tmp_path / "out/additions")
    assert catch_up() == [(1,), (2,), (3,)]
    assert first_batch_files < all_files == list_part_files(tmp_path / "out/additions")


@pytest.mark.parametrize("batch_bytes", [1, 1 << 30])
def test_result_is_independent_of_batch_size_and_preserves_base_columns(
    tmp_path, catch_up, batch_bytes
):
    base_path = write_shard(
        tmp_path / "elsewhere/base.parquet",
        1,
        task_name_in_eng=pa.array(["other"]),
        kept=pa.array([True]),
    )
    write_shard(tmp_path / "inbox/a.parquet", 1, weight=pa.array([3]))
    write_shard(
        tmp_path / "inbox/b.parquet",
        2,
        3,
        weight=pa.array([0.5, 1]),
        task_name_in_eng=pa.array([TASK, None]),
    )
    assert catch_up(
        "origin", "kept", "weight", base=base_path, batch_bytes=batch_bytes
    ) == [
        (1, "base", True, None),
        (1, "shard", None, 3.0),
        (2, "shard", None, 0.5),
    ]


@pytest.mark.parametrize("folder", ["corpus_rows.parquet", "shards"])
def test_stream_output_matches_batch_merge(spark, tmp_path, folder):
    write_shard(
        tmp_path / "base_rows.parquet",
        0,
        domain=pa.array(["news"]),
        weight=pa.array([3]),
    )
    write_shard(tmp_path / folder / "train-00000-of-00002.parquet", 1)
    steps.ingest_shards(spark, tmp_path, tmp_path / "stream")
    write_shard(
        tmp_path / folder / "train-00001-of-00002.parquet",
        2,
        weight=pa.array([0.5]),
        **{"a.b": pa.array(["x"])},
    )
    corpus.incremental_merge(spark, tmp_path, tmp_path / "batch")
    streamed_df = steps.ingest_shards(spark, tmp_path, tmp_path / "stream")
    assert_same_rows(streamed_df, pq.read_table(tmp_path / "batch/merged"))


@pytest.mark.parametrize("marker", ["_schemas", "_commits"])
def test_ingestion_is_exactly_once_on_crash_before_or_after_commit(
    spark, tmp_path, catch_up, marker
):
    write_shard(tmp_path / "inbox/a.parquet", 1)
    catch_up()
    write_shard(tmp_path / "inbox/b.parquet", 2, note=pa.array(["new"]))
    with stopped_at(marker):
        catch_up()
    assert as_tuples(
        EvolvingTable(spark, tmp_path / "out/additions").read().select("row_id")
    ) == [(1,)]
    assert catch_up("note") == [(1, None), (2, "new")]
    for commit in (tmp_path / "out/checkpoint/commits").glob("*1*"):
        commit.unlink()
    assert catch_up("note") == [(1, None), (2, "new")]


@pytest.mark.parametrize(
    ("problem", "mended"), [("incompatible", True), ("unreadable", False)]
)
def test_invalid_shard_fails_stream_until_fixed_or_removed(
    tmp_path, catch_up, problem, mended
):
    write_shard(tmp_path / "inbox/a.parquet", 1, weight=pa.array([3]))
    catch_up()
    invalid_shard = write_shard(
        tmp_path / "inbox/b.parquet", 2, weight=pa.array(["heavy"])
    )
    write_shard(tmp_path / "inbox/c.parquet", 3)
    if problem == "unreadable":
        truncate(invalid_shard)
    with pytest.raises(StreamingQueryException, match=f"b.parquet is {problem}"):
        catch_up()
    invalid_shard.unlink()
    if mended:
        write_shard(invalid_shard, 2, weight=pa.array([9]))
    assert catch_up("weight") == [(1, 3), *[(2, 9)] * mended, (3, None)]


def test_running_stream_picks_up_new_column_without_restart(spark, tmp_path):
    write_shard(tmp_path / "inbox/a.parquet", 1)
    table = EvolvingTable(spark, tmp_path / "table")
    query = ingest_shards(
        spark,
        tmp_path / "inbox",
        table.path,
        tmp_path / "checkpoint",
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_shard(tmp_path / "b.parquet", 2, note=pa.array(["new"])).rename(
            tmp_path / "inbox/b.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert as_tuples(table.read().select("row_id", "note")) == [(1, None), (2, "new")]


def test_replayed_or_incompatible_batch_leaves_table_unchanged(spark, tmp_path):
    table = EvolvingTable(spark, tmp_path)
    table.append(spark.range(1), 0)
    table.append(spark.range(5), 0)
    with pytest.raises(SchemaError, match="id is string, not bigint"):
        table.append(spark.sql("SELECT 'x' AS id"), 1)
    assert as_tuples(table.read()) == [(0,)] and not table.has(1)


def refusals(spark, output_dir):
    quarantined = as_tuples(Quarantine(spark, output_dir / "quarantine").read())
    return [
        (batch, file.rpartition("/")[2], status, reason)
        for batch, file, status, reason in quarantined
    ]


def test_invalid_shards_are_quarantined_once_and_valid_shards_are_ingested(
    spark, tmp_path, catch_up
):
    options = {"strict": True, "skip_unfit": True}
    inbox = tmp_path / "inbox"
    write_shard(inbox / "a.parquet", 1, weight=pa.array([3]))
    assert catch_up(**options) == [(1,)] and refusals(spark, tmp_path / "out") == []

    truncate(write_shard(inbox / "b cut.parquet", 2))
    # Corrupt the data but keep the footer valid. This shard's type for the new column must not affect later shards.
    corrupt_shard = write_shard(inbox / "c.parquet", 3, note=pa.array([7]))
    corrupt_shard.write_bytes(b"PAR1" + b"\xff" * 60 + corrupt_shard.read_bytes()[64:])
    write_shard(
        inbox / "d.parquet", 4, weight=pa.array(["heavy"]), stray=pa.array([True])
    )
    pq.write_table(
        pq.read_table(write_shard(inbox / "e.parquet", 5)).drop_columns("output"),
        inbox / "e.parquet",
    )
    write_shard(inbox / "f.parquet", 6, weight=pa.array([0.5]), note=pa.array(["new"]))
    for _ in range(2):
        assert catch_up("weight", "note", **options) == [
            (1, 3.0, None),
            (6, 0.5, "new"),
        ]
        assert refusals(spark, tmp_path / "out") == [
            (1, "b cut.parquet", "unreadable", "it doesn't end like a Parquet file"),
            (1, "c.parquet", "unreadable", "some of its rows can't be decoded"),
            (1, "d.parquet", "incompatible", "weight is string, not bigint"),
            (1, "e.parquet", "incomplete", "it lacks output"),
        ]
    assert (
        "stray" not in EvolvingTable(spark, tmp_path / "out/additions").schema().names
    )


@pytest.mark.parametrize(
    ("stop", "is_listed"),
    [("quarantine/_commits", False), ("additions/_commits", True)],
)
def test_shard_fixed_after_crash_is_ingested_or_quarantined_but_not_both(
    spark, tmp_path, catch_up, stop, is_listed
):
    truncate(invalid_shard := write_shard(tmp_path / "inbox/a 1.parquet", 1))
    write_shard(tmp_path / "inbox/b.parquet", 2)
    with stopped_at(stop):
        catch_up(skip_unfit=True)
    write_shard(invalid_shard, 1)
    assert catch_up(skip_unfit=True) == ([(2,)] if is_listed else [(1,), (2,)])
    assert [name for _, name, *_ in refusals(spark, tmp_path / "out")] == [
        invalid_shard.name
    ] * is_listed


def test_quarantined_shard_is_ingested_when_republished_under_new_name(spark, tmp_path):
    truncate(write_shard(tmp_path / "shards/train-00000-of-00002.parquet", 1))
    assert (
        steps.ingest_shards(spark, tmp_path, tmp_path / "out", skip_unfit=True).count()
        == 0
    )
    write_shard(tmp_path / "shards/train-00001-of-00002.parquet", 1)
    df = steps.ingest_shards(spark, tmp_path, tmp_path / "out", skip_unfit=True)
    assert as_tuples(df.select("shard_file")) == [("train-00001-of-00002.parquet",)]
    assert [name for _, name, *_ in refusals(spark, tmp_path / "out")] == [
        "train-00000-of-00002.parquet"
    ]
