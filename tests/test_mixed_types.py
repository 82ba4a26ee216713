"""Tests for shards with mismatched column types or corrupt files. All rows and corruption are synthetic."""

from decimal import Decimal
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import DataType

from spanloom.functions.widening import union_widened, wider_type
from spanloom.plans import corpus, profiles
from spanloom.schemas import SchemaError
from spanloom.sources import delivery, footers, storage
from spanloom.sources.corpus import read_corpus
from spanloom.sources.shards import RejectedShardsError
from tests.helpers import (
    TASK,
    arrow_table,
    as_tuples,
    corpus_row,
    get_physical_plan,
    write_shard,
    truncate,
)


def garble_footer(path):
    content = path.read_bytes()
    footer_length = int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[: -8 - footer_length] + b"\xff" * footer_length + content[-8:]
    )


def garble_pages(path):
    content = path.read_bytes()
    path.write_bytes(content[:4] + b"\xff" * 200 + content[204:])


def read_report(output_dir):
    return "".join(
        part.read_text() for part in sorted((output_dir / "report").glob("*.txt"))
    ).splitlines()


@pytest.mark.parametrize(
    ("left", "right", "wider"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "double", "double"),
        ("float", "smallint", "double"),
        ("decimal(5,2)", "int", "decimal(12,2)"),
        ("decimal(38,30)", "bigint", "double"),
        ("void", "string", "string"),
        ("array<void>", "array<int>", "array<int>"),
        ("map<int,float>", "map<bigint,double>", "map<bigint,double>"),
        ("struct<a:int>", "struct<A:double,b:string>", "struct<a:double,b:string>"),
        ("string", "bigint", None),
        ("boolean", "int", None),
        ("array<bigint>", "bigint", None),
        ("struct<a:int>", "struct<a:string>", None),
        ("timestamp", "timestamp_ntz", None),
    ],
)
def test_wider_type_promotes_only_numeric_and_null_types(spark, left, right, wider):
    actual = wider_type(DataType.fromDDL(left), DataType.fromDDL(right))
    assert (None if actual is None else actual.simpleString()) == wider


def test_type_widening_is_order_independent(spark):
    type_names = [
        "void",
        "tinyint",
        "int",
        "bigint",
        "float",
        "double",
        "decimal(9,3)",
        "string",
        "array<int>",
    ]

    def widen_all(*data_types):
        widened = data_types[0]
        for data_type in data_types[1:]:
            widened = None if widened is None else wider_type(widened, data_type)
        return widened

    for first, second, third in product(map(DataType.fromDDL, type_names), repeat=3):
        assert widen_all(first, second, third) == widen_all(third, first, second)


def test_union_widened_preserves_values_in_arrays_maps_and_structs(spark):
    left_df = spark.sql(
        "SELECT array(named_struct('n', 1), null) AS spans, map(1, 2) AS counts, 7 AS price"
    )
    right_df = spark.sql(
        "SELECT 0.25BD PRICE, map(3L, 0.5D) counts, array(named_struct('by', 'a', 'n', 1.5D)) spans"
    )
    assert [tuple(row) for row in union_widened(left_df, right_df).collect()] == [
        ([(1.0, None), None], {1: 2.0}, Decimal("7.00")),
        ([(1.5, "a")], {3: 0.5}, Decimal("0.25")),
    ]
    with pytest.raises(SchemaError, match="price is string, not int"):
        union_widened(left_df, spark.sql("SELECT '7' AS price"))


@pytest.mark.parametrize("folder", ["corpus_rows.parquet", "shards"])
@pytest.mark.parametrize(
    ("job", "saved"),
    [
        (corpus.extract_task_corpus, "training_rows"),
        (corpus.incremental_merge, "merged"),
        (corpus.screen_shard_delivery, "task_rows"),
    ],
)
def test_jobs_accept_null_typed_and_mixed_numeric_columns(
    spark, tmp_path, folder, job, saved
):
    write_shard(
        tmp_path / folder / "train-00000-of-00002.parquet",
        0,
        output=pa.nulls(1),
        weight=pa.array([3]),
    )
    write_shard(
        tmp_path / folder / "train-00001-of-00002.parquet", 1, weight=pa.array([0.5])
    )
    job(spark, tmp_path, tmp_path / "out")
    table = pq.read_table(tmp_path / "out" / saved, columns=["weight", "output"])
    assert table.schema.types == [pa.float64(), pa.string()]
    assert as_tuples(table) == [(0.5, "{{time:a}}"), (3.0, None)]


def test_base_table_and_shards_widen_to_common_schema(spark, tmp_path):
    write_shard(tmp_path / "corpus_rows.parquet", 1, weight=pa.array([0.5]))
    write_shard(
        tmp_path / "base_rows.parquet",
        2,
        weight=pa.array([3], pa.int32()),
        other=pa.nulls(1),
    )
    merged_df = corpus.next_base_table(spark, tmp_path, tmp_path / "out")
    assert as_tuples(merged_df.select("row_id", "weight")) == [(0, 3.0), (1, 0.5)]


def test_mixed_type_scan_keeps_partition_columns_and_pushdown_without_shuffle(
    spark, tmp_path
):
    write_shard(tmp_path / "day=1/a [1].parquet", 1, weight=pa.array([3]))
    write_shard(tmp_path / "day=2/b.parquet", 2, weight=pa.array([0.5]))
    df = (
        read_corpus(spark, tmp_path)
        .where(col("task_name_in_eng") == TASK)
        .select("day", "weight")
    )
    assert as_tuples(df) == [(1, 3.0), (2, 0.5)]
    plan = get_physical_plan(df)
    assert plan.count(f"EqualTo(task_name_in_eng,{TASK})") == 2
    assert "Exchange" not in plan and "instruction" not in plan


def test_default_read_raises_error_listing_rejected_shards(spark, tmp_path):
    write_shard(tmp_path / "a.parquet", 1, weight=pa.array([3]))
    write_shard(tmp_path / "b.parquet", 2, weight=pa.array(["3"]))
    truncate(write_shard(tmp_path / "c.parquet", 3))
    with pytest.raises(
        RejectedShardsError,
        match="b.parquet is incompatible: weight is string, not bigint",
    ) as exc_info:
        read_corpus(spark, tmp_path)
    assert [rejection.status for rejection in exc_info.value.refused] == [
        "incompatible",
        "unreadable",
    ]


@pytest.mark.parametrize(
    "damage",
    [truncate, garble_footer, garble_pages, lambda path: path.write_bytes(b"")],
)
def test_screening_reports_corrupt_shard_and_accepts_valid_shards(
    spark, tmp_path, damage
):
    for name in "abc":
        write_shard(tmp_path / f"shards/{name}.parquet", 1, 2)
    damage(tmp_path / "shards/b.parquet")
    screened_df = corpus.screen_shard_delivery(spark, tmp_path, tmp_path / "out")
    assert as_tuples(
        screened_df.select("shard_file", "accepted", "n_rows", "n_taken")
    ) == [
        ("a.parquet", True, 2, 2),
        ("b.parquet", False, None, 0),
        ("c.parquet", True, 2, 2),
    ]
    assert read_report(tmp_path / "out")[0].startswith(
        "refused: b.parquet is unreadable"
    )
    assert read_corpus(spark, tmp_path / "shards", skip_damaged=True).count() == 4


def test_inventory_counts_rows_and_distinguishes_corrupt_from_empty_shards(
    spark, tmp_path
):
    write_shard(
        tmp_path / "shards/a +.parquet",
        1,
        2,
        task_name_in_eng=pa.array([TASK, None]),
        weight=pa.array([1, 2]),
    )
    write_shard(tmp_path / "shards/b.parquet", 3, weight=pa.array(["clashes"]))
    truncate(write_shard(tmp_path / "shards/c.parquet", 4))
    write_shard(tmp_path / "shards/d.parquet")
    pq.write_table(pa.table({"input": ["a"]}), tmp_path / "shards/e.parquet")
    assert as_tuples(profiles.shard_inventory(spark, tmp_path).drop("size_bytes")) == [
        ("a +.parquet", True, 2, 1),
        ("b.parquet", True, 1, 1),
        ("c.parquet", True, None, None),
        ("d.parquet", True, 0, 0),
        ("e.parquet", True, 1, None),
    ]


def test_corrupt_later_row_group_rejects_entire_shard(spark, tmp_path):
    write_shard(tmp_path / "sound.parquet", 1)
    table = arrow_table("corpus_rows", list(map(corpus_row, range(10, 20_010))))
    path = tmp_path / "broken.parquet"
    pq.write_table(table, path, row_group_size=10_000)
    offset = pq.read_metadata(path).row_group(1).column(2).dictionary_page_offset
    content = path.read_bytes()
    path.write_bytes(content[:offset] + b"\xff" * 16 + content[offset + 16 :])
    assert as_tuples(
        read_corpus(spark, tmp_path, skip_damaged=True).select("row_id")
    ) == [(1,)]


def test_footer_reads_on_executors_match_driver(spark, tmp_path, monkeypatch):
    weights = [pa.array([0.5 if n % 2 else 1] * n) for n in range(6)]
    paths = [
        write_shard(tmp_path / f"{n} +.parquet", *range(n), weight=weight)
        for n, weight in enumerate(weights)
    ]
    truncate(paths[4])
    garble_footer(paths[5])
    uris = [path.as_uri() for path in paths]
    expected = footers.read_footers(spark, uris)
    monkeypatch.setattr(footers, "FILES_WITHOUT_A_JOB", 0)
    monkeypatch.delattr(storage, "read_tail")
    assert footers.read_footers(spark, uris) == expected
    assert [footer.n_rows for footer in expected if not footer.problem] == [0, 1, 2, 3]
    assert expected[1].layout == expected[3].layout != expected[2].layout


def test_merge_validates_shards_in_order_and_reports_rejections(spark, tmp_path):
    inbox = tmp_path / "inbox"
    garble_pages(write_shard(inbox / "0.parquet", 0, weight=pa.array(["sets no type"])))
    write_shard(
        inbox / "1.parquet",
        1,
        1,
        weight=pa.array([4, 4], pa.int32()),
        output=pa.nulls(2),
    )
    write_shard(inbox / "2.parquet", 2, weight=pa.array([[4]]), note=pa.array([1]))
    write_shard(
        inbox / "3.parquet",
        3,
        4,
        weight=pa.array([0.5, 1]),
        task_name_in_eng=pa.array([TASK, "other"]),
    )
    write_shard(inbox / "4.parquet", 5, note=pa.array(["free again"]))
    merged_df = corpus.merge_mixed_type_shards(spark, tmp_path, tmp_path / "out", inbox)
    assert as_tuples(
        merged_df.select("delivered_in", "status", "row_id", "weight", "note")
    ) == [
        ("0.parquet", "unreadable", None, None, None),
        *[("1.parquet", "merged", 1, 4.0, None)] * 2,
        ("2.parquet", "incompatible", None, None, None),
        ("3.parquet", "merged", 3, 0.5, None),
        ("4.parquet", "merged", 5, None, "free again"),
    ]
    assert read_report(tmp_path / "out") == [
        "refused: 0.parquet is unreadable: some of its rows can't be decoded",
        "refused: 2.parquet is incompatible: weight is array<bigint>, not int",
    ]


@pytest.mark.parametrize("failing_in", ["table", "report"])
def test_failed_merge_rerun_preserves_previous_table_and_report(
    spark, tmp_path, monkeypatch, failing_in
):
    write_shard(tmp_path / "inbox/a.parquet", 1)
    corpus.merge_mixed_type_shards(
        spark, tmp_path, tmp_path / "out", tmp_path / "inbox"
    )
    write_shard(tmp_path / "inbox/b.parquet", 2)
    truncate(write_shard(tmp_path / "inbox/c.parquet", 3))
    original_accepted_rows = delivery.ShardDelivery.accepted_rows
    error_col = raise_error("on purpose").cast("string")
    if failing_in == "table":
        monkeypatch.setattr(
            delivery.ShardDelivery,
            "accepted_rows",
            lambda self: original_accepted_rows(self).withColumn("input", error_col),
        )
    else:
        monkeypatch.setattr(delivery, "refusal_line", lambda: error_col)
    with pytest.raises(Exception, match="on purpose"):
        corpus.merge_mixed_type_shards(
            spark, tmp_path, tmp_path / "out", tmp_path / "inbox"
        )
    assert as_tuples(
        spark.read.parquet(str(tmp_path / "out/merged")).select("row_id")
    ) == [(1,)]
    assert read_report(tmp_path / "out") == []


def test_merge_adds_no_rows_when_all_shards_are_corrupt(spark, tmp_path):
    truncate(write_shard(tmp_path / "inbox/a.parquet", 1))
    merged_df = corpus.merge_mixed_type_shards(
        spark, tmp_path, tmp_path / "out", tmp_path / "inbox"
    )
    assert as_tuples(merged_df.select("delivered_in", "status")) == [
        ("a.parquet", "unreadable")
    ]
