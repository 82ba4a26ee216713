"""Tests for shard merging and instruction record building. All rows are synthetic."""

import pytest

from spanloom.operators.merge import filter_task, merge_counts, merge_shards
from spanloom.operators.profiles import split_summary
from spanloom.operators.records import build_instruction_records, reject_malformed
from spanloom.schemas import MissingColumnsError, SchemaError
from tests.helpers import TASK, as_dicts, as_tuples, corpus_row, table


def build_record(spark, **overrides):
    (record,) = as_dicts(
        build_instruction_records(
            table(spark, "corpus_rows", [corpus_row(1, **overrides)])
        )
    )
    return record


@pytest.mark.parametrize(
    ("instruction", "in_column", "in_text"),
    [
        ("a\n" + "x" * 498, "a\n" + "x" * 298, "a\n" + "x" * 498),
        ("a\r\n" + "x" * 498, "a\r", "a\r"),
        ("😀" * 501, "😀" * 300, "😀" * 501),
        ("\n" + "x" * 500, "", ""),
        (None, "", "None"),
    ],
    ids=["at the threshold", "over it", "one long line", "empty first line", "null"],
)
def test_long_instructions_are_truncated_to_first_line_and_only_column_is_capped(
    spark, instruction, in_column, in_text
):
    record = build_record(spark, instruction=instruction)
    assert record["instruction"] == in_column
    assert (
        record["text"]
        == "### 指令：" + in_text + "\n\n### 输入：a\n\n### 输出：{{time:a}}"
    )


@pytest.mark.parametrize("output", [None, "", "{time:1}", "{{open"])
def test_output_without_markup_is_replaced_with_placeholder(spark, output):
    assert (
        build_record(spark, input="𠮷" * 101, output=output)["output"]
        == "未找到实体标注。原始文本：" + "𠮷" * 100 + "..."
    )


def test_braces_in_any_order_count_as_markup_and_allow_null_input(spark):
    record = build_record(spark, input=None, output="}} {{")
    assert (record["input"], record["output"]) == (None, "}} {{")
    assert "### 输入：None\n" in record["text"]


def test_rejects_only_rows_with_null_input_and_no_markup(spark):
    cases = [(None, None), (None, "plain"), ("", None), (None, "{{a:b}}")]
    df = table(
        spark,
        "corpus_rows",
        [corpus_row(i, input=text, output=out) for i, (text, out) in enumerate(cases)],
    )
    valid_df, rejected_df = reject_malformed(df)
    assert as_tuples(valid_df.select("row_id")) == [(2,), (3,)]
    assert as_tuples(rejected_df.where("reason != ''").select("row_id")) == [(0,), (1,)]


def test_missing_columns_are_reported_before_execution(spark):
    with pytest.raises(MissingColumnsError, match="instruction, output"):
        build_instruction_records(spark.range(1).selectExpr("'a' AS input"))
    with pytest.raises(MissingColumnsError, match="task_name_in_eng"):
        filter_task(spark.range(1))


def test_merge_filters_only_shard_and_keeps_duplicates_and_extra_columns(spark):
    base_df = spark.createDataFrame(
        [("x", "other task", 1)], "input string, task_name_in_eng string, old int"
    )
    shard_df = spark.createDataFrame(
        [(TASK, "y", 2), (TASK, "y", 2), (TASK.title(), "z", 3), (None, "z", 4)],
        "task_name_in_eng string, input string, new int",
    )
    merged_df = merge_shards(base_df, shard_df).select("origin", "input", "old", "new")
    assert as_tuples(merged_df) == [
        ("base", "x", 1, None),
        ("shard", "y", None, 2),
        ("shard", "y", None, 2),
    ]
    assert as_tuples(merge_counts(base_df, shard_df)) == [(1, 4, 2, 3)]


def test_merged_table_can_be_reused_as_base(spark):
    shard_df = table(spark, "corpus_rows", [corpus_row(1)])
    merged_twice_df = merge_shards(merge_shards(shard_df.limit(0), shard_df), shard_df)
    assert as_tuples(merged_twice_df.select("origin", "row_id")) == [
        ("base", 1),
        ("shard", 1),
    ]


def test_merge_rejects_incompatible_column_types(spark):
    with pytest.raises(SchemaError, match="input"):
        merge_shards(
            spark.range(1).selectExpr("id AS input"), table(spark, "corpus_rows", [])
        )


def test_split_ratio_is_relative_to_training_split(spark):
    df = spark.range(16_679 + 1_343).selectExpr(
        "if(id < 16679, 'train', 'validation') AS split"
    )
    assert as_tuples(split_summary(df)) == [
        ("train", 16_679, 100.0, False),
        ("validation", 1_343, pytest.approx(8.052, abs=0.001), False),
    ]
