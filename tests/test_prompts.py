"""Byte-exact tests for prompts, answers and conversations. All chat turns are synthetic."""

import pytest
from pyspark.sql.functions import array, struct, transform

from spanloom.functions.prompts import (
    extract_answer,
    render_inference_prompt,
    render_training_chat,
)
from spanloom.operators.conversations import (
    render_conversation_segments,
    render_conversations,
    render_tool_conversations,
)
from tests.helpers import as_tuples, evaluate, table


def test_training_chat_is_prompt_followed_by_answer(spark):
    rendered = array(
        render_inference_prompt("input"), render_training_chat("input", "output")
    )
    [(prompt, chat)] = evaluate(
        spark, rendered, "input string, output string", ("${reply} $1", "{{time:1}}")
    )
    assert prompt == (
        "<|im_start|>system\n你是一个专业的中文命名实体识别助手。<|im_end|>\n<|im_start|>user\n请识别以下文本中的实体：\n\n"
        "${reply} $1\n\n格式：{实体类型: 实体}<|im_end|>\n<|im_start|>assistant\n"
    )
    assert chat == prompt + "{{time:1}}<|im_end|>"


def test_template_and_null_text_are_configurable(spark):
    prompt = render_inference_prompt(
        "text", template="Tag: ${passage}\n", null_text="-"
    )
    assert evaluate(spark, prompt, "text string", "a", None) == ["Tag: a\n", "Tag: -\n"]


def test_extract_answer_returns_text_after_last_marker(spark):
    expected_by_response = {
        "a\nassistant\nmy assistant Bob": "Bob",
        "no marker\x85": "no marker",
        "<|im_start|>assistant\n<tool_call>x<|im_end|><|endoftext|>": "<tool_call>x",
        None: None,
    }
    assert evaluate(
        spark, extract_answer("text"), "text string", *expected_by_response
    ) == list(expected_by_response.values())
    strict_answer = extract_answer("text", marker="\nassistant\n")
    assert evaluate(
        spark, strict_answer, "text string", "a\nassistant\nmy assistant Bob"
    ) == ["my assistant Bob"]


def test_non_initial_system_turn_does_not_replace_default_system_prompt(spark):
    turns_df = spark.createDataFrame(
        [
            (1, 2, "system", "late"),
            (1, 1, "user", None),
            (1, 3, "observer", "x"),
            (2, 0, "system", "own"),
        ],
        "id long, n long, role string, content string",
    )
    assert as_tuples(render_conversations(turns_df, "id", "n", default_system="D")) == [
        (
            1,
            "<|im_start|>system\nD<|im_end|>\n<|im_start|>user\n<|im_end|>\n<|im_start|>system\nlate<|im_end|>\n",
        ),
        (2, "<|im_start|>system\nown<|im_end|>\n"),
    ]


def test_long_conversation_is_rendered_in_bounded_segments(spark):
    turns_df = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", "'system' AS role", "string(id) AS content"
    )
    assert render_conversation_segments(turns_df).count() == 5
    expected = "".join(f"<|im_start|>system\n{i}<|im_end|>\n" for i in range(5000))
    assert render_conversations(turns_df).first().chat == expected


@pytest.mark.parametrize("turn", ["null", "7"])
def test_skewed_turn_number_is_split_into_ordered_ranges(spark, turn):
    tied_rows = [
        (1, None if turn == "null" else 7, ("user", "assistant")[n % 2], f"text {n}")
        for n in range(50_000)
    ]
    rows = [
        *tied_rows,
        tied_rows[0],
        (1, 5000, "user", "last"),
        (2, 7, "system", "other"),
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, content string"
    )
    segment_sizes = [
        len(row.text)
        for row in render_conversation_segments(turns_df).where("conv_id = 1").collect()
    ]
    assert len(segment_sizes) > 10 and max(segment_sizes) < sum(segment_sizes) / 5

    def format_chat(messages):
        return "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in messages
        )

    first_chat = format_chat(
        [("system", "D"), *sorted(row[2:] for row in rows[:-2]), ("user", "last")]
    )
    assert as_tuples(render_conversations(turns_df, default_system="D")) == [
        (1, first_chat),
        (2, format_chat([("system", "other")])),
    ]


def test_consecutive_tool_responses_are_grouped_into_one_turn_across_segments(spark):
    tool_call = {"name": "find", "arguments": '{"q": 1}'}
    messages = [
        (1, "assistant", ""),
        (1023, "tool", "a"),
        (1024, "tool", "b"),
        (1024, "tool", "b"),
        (3000, None, "x"),
        (9000, "tool", "c"),
    ]
    turns_df = table(
        spark,
        "chat_turns",
        [
            {
                "conv_id": 1,
                "turn": n,
                "role": role,
                "content": text,
                "tool_calls": [tool_call],
            }
            for n, role, text in messages
        ],
    )
    tools_df = table(spark, "chat_tools", [{"conv_id": 1, "tools": ["f", None, "g"]}])
    nested_df = turns_df.withColumn(
        "tool_calls", transform("tool_calls", lambda c: struct(c.alias("function")))
    )
    for df in (turns_df, nested_df):
        assert render_tool_conversations(
            df, tools_df, default_system="D", tool_list="[${tools}]"
        ).first().chat == (
            "<|im_start|>system\nD[f\ng]<|im_end|>\n"
            '<|im_start|>assistant\n<tool_call>\n{"name": "find", "arguments": {"q": 1}}\n</tool_call><|im_end|>\n'
            "<|im_start|>user\n<tool_response>\na\n</tool_response>\n<tool_response>\nb\n</tool_response><|im_end|>\n"
            "<|im_start|>user\n<tool_response>\nc\n</tool_response><|im_end|>\n"
        )
