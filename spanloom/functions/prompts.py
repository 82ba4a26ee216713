"""Render single-passage prompts and extract answers from model responses."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index

from spanloom.formats import (
    ANNOTATION_PROMPT,
    ANSWER_MARKER,
    CHAT_PROMPT,
    CHAT_REPLY,
    NULL_TEXT,
    SPECIAL_TOKENS,
)
from spanloom.functions.basics import ColumnOrName, fill, fill_null_text, strip


def render_annotation_prompt(
    passage: ColumnOrName, null_text: str = NULL_TEXT
) -> Column:
    """Render the plain-text prompt for annotating a passage."""
    return fill(ANNOTATION_PROMPT, passage=fill_null_text(passage, null_text))


def render_inference_prompt(
    passage: ColumnOrName, template: str = CHAT_PROMPT, null_text: str = NULL_TEXT
) -> Column:
    """Render the system and user turns for a passage, followed by the start of the assistant turn."""
    return fill(template, passage=fill_null_text(passage, null_text))


def render_training_chat(
    passage: ColumnOrName,
    output: ColumnOrName,
    template: str = CHAT_PROMPT,
    null_text: str = NULL_TEXT,
) -> Column:
    """Render the inference prompt followed by the target answer, so that training and inference prompts match."""
    return fill(
        template + CHAT_REPLY,
        passage=fill_null_text(passage, null_text),
        reply=fill_null_text(output, null_text),
    )


def extract_answer(
    response: ColumnOrName,
    special_tokens: Sequence[str] = SPECIAL_TOKENS,
    marker: str = ANSWER_MARKER,
) -> Column:
    """Return the text after the last ``marker`` (or all of it), without special tokens or surrounding whitespace.

    The default marker is the bare role name, so an answer containing that word loses everything up to it; pass
    ``"\\nassistant\\n"`` for stricter matching. Pass empty ``special_tokens`` if the decoder already removed them.
    """
    if special_tokens:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        response = regexp_replace(response, "|".join(map(re.escape, longest_first)), "")
    return strip(substring_index(response, marker, -1))
