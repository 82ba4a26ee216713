"""Render tables of conversation turns as ChatML.

Turns are rendered row by row, sorted and concatenated in *segments* of 1,024 turn numbers, and the segments are then
concatenated per conversation. This spreads the sort of a very long conversation across many tasks, and the final
aggregation collects only the text of its output value. For conversations over Spark's 2 GB value limit, use the
segments directly. Duplicate rows are counted first, so a heavily repeated turn is shuffled as a single row. If
thousands of distinct rows share a turn number, their segment is further range-partitioned by its sort key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    get,
    length,
    lit,
    min_by,
    repeat,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from spanloom import formats
from spanloom.functions.basics import ColumnOrName, fill, coalesce_array, fill_null_text
from spanloom.operators.distribution import shuffle_join, join_lookup
from spanloom.sources.workspace import materialize

ROWS_PER_CHUNK = 4096

_SEGMENT_BITS = 10
_CHAT_ROLES = ("system", "user", "assistant")


def _segment_id(order_col: str) -> Column:
    return shiftright(order_col, _SEGMENT_BITS).alias("segment")


def _render_plain_turn(role: ColumnOrName, content: ColumnOrName) -> Column:
    return fill(formats.TURN_TEMPLATE, role=role, content=fill_null_text(content, ""))


def _generation_prompt(enabled: bool) -> Column:
    return lit(formats.GENERATION_PROMPT if enabled else "")


def render_conversation_segments(
    turns_df: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return the rendered ``text`` and ``first_role`` per ``segment`` and ``piece``. Ties sort by role, then content."""
    role = col("role")
    key_cols = (id_col, order_col, "role", "content")
    turn_counts_df = (
        turns_df.groupBy(*key_cols)
        .agg(count("*").cast("int").alias("times"))
        .withColumn("piece", lit(0))
    )
    segment_key = struct(id_col, _segment_id(order_col)).alias("_place")
    skewed_segments_df = (
        turns_df.groupBy(segment_key).count().where(col("count") > rows_per_chunk)
    )
    if num_skewed_rows := skewed_segments_df.agg(F.sum("count")).first()[0]:
        flagged_df = materialize(
            join_lookup(
                turn_counts_df.select("*", segment_key),
                materialize(skewed_segments_df),
                "_place",
                "content",
                "left",
            )
        )
        repartitioned_df = flagged_df.where("count IS NOT NULL").repartitionByRange(
            math.ceil(num_skewed_rows / rows_per_chunk), *key_cols
        )
        turn_counts_df = flagged_df.where("count IS NULL").union(
            repartitioned_df.withColumn("piece", spark_partition_id())
        )

    chat_turn = when(
        role.isin(*_CHAT_ROLES), struct(order_col, "role", "content", "times")
    )
    sorted_turns = sort_array(collect_list(chat_turn))
    rendered_turns = transform(
        sorted_turns,
        lambda turn: repeat(
            _render_plain_turn(turn["role"], turn["content"]), turn["times"]
        ),
    )
    return turn_counts_df.groupBy(id_col, _segment_id(order_col), "piece").agg(
        F.min(struct(order_col, "role"))["role"].alias("first_role"),
        array_join(rendered_turns, "").alias("text"),
    )


def render_conversations(
    turns_df: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    default_system: str = formats.DEFAULT_SYSTEM_PROMPT,
    add_generation_prompt: bool = False,
) -> DataFrame:
    """Render one ``chat`` string per conversation from rows with ``role`` and ``content``.

    System, user and assistant turns are rendered, including duplicates; other roles are skipped. The default system
    prompt is prepended to conversations that don't start with a system turn.
    """
    segments = sort_array(
        collect_list(struct("segment", "piece", "first_role", "text"))
    ).alias("segments")
    starts_with_system = col("segments")[0]["first_role"] == "system"
    header = when(starts_with_system, "").otherwise(
        _render_plain_turn(lit("system"), lit(default_system))
    )
    chat = concat(
        header,
        array_join("segments.text", ""),
        _generation_prompt(add_generation_prompt),
    )
    conversations_df = (
        render_conversation_segments(turns_df, id_col, order_col)
        .groupBy(id_col)
        .agg(segments)
    )
    return conversations_df.select(id_col, chat.alias("chat"))


def _system_content() -> Column:
    return when(col("role") == "system", fill_null_text("content", ""))


def _header(default_system: str, tool_list: str) -> Column:
    """Render the system header from the ``system`` (null if there is no leading system turn) and ``tools`` columns."""
    tools = array_compact(coalesce_array("tools"))
    tools_section = when(
        size(tools) > 0, fill(tool_list, tools=array_join(tools, "\n"))
    ).otherwise("")
    return _render_plain_turn(
        lit("system"), concat(fill_null_text("system", default_system), tools_section)
    )


def render_system_headers(
    turns_df: DataFrame,
    tools_df: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    default_system: str = formats.DEFAULT_SYSTEM_PROMPT,
    tool_list: str = formats.TOOL_LIST_TEMPLATE,
) -> DataFrame:
    """Render each conversation's leading system turn as ``header``, with its tool signatures appended."""
    system_prompts_df = turns_df.groupBy(id_col).agg(
        min_by(_system_content(), order_col).alias("system")
    )
    header = _header(default_system, tool_list)
    return shuffle_join(system_prompts_df, tools_df, id_col, "left").select(
        id_col, header.alias("header")
    )


def _render_turn_with_tools() -> Column:
    role = col("role")
    content = fill_null_text("content", "")
    calls = transform(
        "tool_calls",
        lambda call: fill(
            formats.TOOL_CALL_TEMPLATE,
            name=fill_null_text(call["name"], ""),
            arguments=fill_null_text(call["arguments"], ""),
        ),
    )
    leading_content = when(content != "", concat(lit("\n"), content)).otherwise("")
    tool_call_turn = fill(
        formats.TOOL_CALL_TURN_TEMPLATE,
        content=leading_content,
        calls=array_join(calls, ""),
    )
    return (
        when((role == "assistant") & (array_size("tool_calls") > 0), tool_call_turn)
        .when(role.isin(*_CHAT_ROLES), _render_plain_turn(role, content))
        .when(role == "tool", fill(formats.TOOL_RESPONSE_TEMPLATE, content=content))
        .otherwise("")
    )


def _flatten_tool_calls(turns_df: DataFrame) -> DataFrame:
    """Flatten ``{function: {name, arguments}}`` calls to ``{name, arguments}``, leaving flat calls unchanged."""
    is_nested = "function" in turns_df.schema["tool_calls"].dataType.elementType.names
    return (
        turns_df.withColumn("tool_calls", col("tool_calls.function"))
        if is_nested
        else turns_df
    )


def _seam(prev_is_tool: Column, next_is_tool: Column) -> Column:
    """Return the delimiter between two fragments, so that consecutive tool responses share one user turn."""
    return (
        when(prev_is_tool & ~next_is_tool, formats.TOOL_RESPONSES_END)
        .when(~prev_is_tool & next_is_tool, formats.TOOL_RESPONSES_START)
        .otherwise("")
    )


def _merge_fragments(grouped_df: DataFrame) -> DataFrame:
    """Merge the sorted fragments in each row's ``stretches`` array into a single fragment."""
    fragments = col("stretches")
    delimited_texts = transform(
        fragments,
        lambda fragment, i: concat(
            _seam(get(fragments, i - 1)["ends_in_tool"], fragment["opens_with_tool"]),
            fragment["text"],
        ),
    )
    return grouped_df.withColumns(
        {
            "system": fragments[0]["system"],
            "opens_with_tool": fragments[0]["opens_with_tool"],
            "ends_in_tool": element_at(fragments, -1)["ends_in_tool"],
            "text": array_join(delimited_texts, ""),
        }
    ).drop("stretches")


def _stretch(order_col: str) -> Column:
    return struct(order_col, "system", "opens_with_tool", "ends_in_tool", "text")


def render_tool_conversation_segments(
    turns_df: DataFrame, id_col: str = "conv_id", order_col: str = "turn"
) -> DataFrame:
    """Render the ``text`` of each ``segment``, omitting tool response group delimiters at the segment boundaries.

    Turns are deduplicated before the shuffle.
    """
    is_tool = col("role").eqNullSafe("tool")
    rendered_df = _flatten_tool_calls(turns_df).withColumns(
        {
            "system": _system_content(),
            "opens_with_tool": is_tool,
            "ends_in_tool": is_tool,
            "text": _render_turn_with_tools(),
        }
    )
    fragments = sort_array(collect_set(_stretch(order_col))).alias("stretches")
    return _merge_fragments(
        rendered_df.groupBy(id_col, _segment_id(order_col)).agg(fragments)
    )


def render_tool_conversations(
    turns_df: DataFrame,
    tools_df: DataFrame,
    id_col: str = "conv_id",
    order_col: str = "turn",
    default_system: str = formats.DEFAULT_SYSTEM_PROMPT,
    tool_list: str = formats.TOOL_LIST_TEMPLATE,
    add_generation_prompt: bool = False,
) -> DataFrame:
    """Render one ``chat`` string per conversation with its tool list, tool calls and grouped tool responses.

    Signatures and arguments are JSON strings and are inserted verbatim. A turn with an unknown role isn't rendered,
    but still ends a group of consecutive tool responses.
    """
    segments_df = render_tool_conversation_segments(turns_df, id_col, order_col)
    fragments = sort_array(collect_list(_stretch("segment"))).alias("stretches")
    conversations_df = shuffle_join(
        _merge_fragments(segments_df.groupBy(id_col).agg(fragments)),
        tools_df,
        id_col,
        "left",
    )
    # The header replaces any leading system turn, so strip that turn from the text.
    system_turn_length = zeroifnull(
        length(fill(formats.TURN_TEMPLATE, role=lit("system"), content="system"))
    )
    chat = concat(
        _header(default_system, tool_list),
        _seam(lit(False), col("opens_with_tool")),
        substr("text", system_turn_length + 1),
        _seam(col("ends_in_tool"), lit(False)),
        _generation_prompt(add_generation_prompt),
    )
    return conversations_df.select(id_col, chat.alias("chat"))
