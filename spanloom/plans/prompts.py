"""Jobs that render passages and conversations as prompts for models and annotators.

Many chat models have their own default system prompt; pass it as ``default_system`` to match their training format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanloom.formats import DEFAULT_SYSTEM_PROMPT
from spanloom.functions.prompts import (
    render_annotation_prompt,
    render_inference_prompt,
    render_training_chat,
)
from spanloom.operators import conversations
from spanloom.plans import inputs
from spanloom.sources.corpus import load


def annotation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plain-text annotation prompt for every NER passage.

    Returns ``row_id`` and ``prompt``, for annotators or a model that isn't tuned for chat.
    """
    return inputs.task_rows(spark, data_dir).select(
        "row_id", render_annotation_prompt("input").alias("prompt")
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every instruction record as a chat with system, user and assistant turns.

    Returns ``row_id``, ``split`` and ``chat``, the text used for fine-tuning. Every chat uses the same fixed
    instruction; the record's own instruction is ignored.
    """
    chat = render_training_chat("input", "output")
    return inputs.records(spark, data_dir).select("row_id", "split", chat.alias("chat"))


def inference_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every evaluation sample as a chat ending in the generation prompt, for external inference.

    Returns ``sample_id`` and ``prompt``. The prompt is a prefix of the training chat for the same passage.
    """
    return load(spark, data_dir, "eval_samples").select(
        "sample_id", render_inference_prompt("text").alias("prompt")
    )


def render_conversations(
    spark: SparkSession, data_dir: str, default_system: str = DEFAULT_SYSTEM_PROMPT
) -> DataFrame:
    """Render each conversation as a single ChatML string ending in the generation prompt.

    Returns ``conv_id`` and ``chat``. Only system, user and assistant turns are rendered, and a default system turn is
    prepended if the conversation doesn't start with one.
    """
    turns = load(spark, data_dir, "conversations").withColumnRenamed("text", "content")
    return conversations.render_conversations(
        turns, default_system=default_system, add_generation_prompt=True
    )


def tool_system_headers(
    spark: SparkSession, data_dir: str, default_system: str = DEFAULT_SYSTEM_PROMPT
) -> DataFrame:
    """Build each conversation's initial system turn, including the signatures of the available tools.

    Returns ``conv_id`` and ``header``. Many conversations share a header, so a model server can cache it.
    """
    turns = load(spark, data_dir, "chat_turns")
    tools = load(spark, data_dir, "chat_tools")
    return conversations.render_system_headers(
        turns, tools, default_system=default_system
    )


def render_tool_conversations(
    spark: SparkSession, data_dir: str, default_system: str = DEFAULT_SYSTEM_PROMPT
) -> DataFrame:
    """Render each conversation in ChatML with its tool list, tool calls and grouped tool responses.

    Returns ``conv_id`` and ``chat``. Turns are deduplicated, and no generation prompt is appended.
    """
    turns = load(spark, data_dir, "chat_turns")
    tools = load(spark, data_dir, "chat_tools")
    return conversations.render_tool_conversations(
        turns, tools, default_system=default_system
    )
