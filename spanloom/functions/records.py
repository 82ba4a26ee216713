"""Field-level rules for converting raw corpus rows into instruction records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, substring, substring_index, when

from spanloom.formats import (
    ENTITY_TASK,
    LONG_INSTRUCTION_THRESHOLD,
    PLACEHOLDER_TEMPLATE,
    PLACEHOLDER_PREVIEW_LENGTH,
    TASK_COLUMN,
)
from spanloom.functions.basics import ColumnOrName, as_column, fill
from spanloom.functions.markup import has_annotations


def is_task(task: str = ENTITY_TASK, col: ColumnOrName = TASK_COLUMN) -> Column:
    """Check whether the row belongs to the task. The match is case- and whitespace-sensitive."""
    return as_column(col) == task


def truncate_instruction(
    col: ColumnOrName, threshold: int = LONG_INSTRUCTION_THRESHOLD
) -> Column:
    """Truncate instructions over ``threshold`` characters to their first line; the rest is usually few-shot examples."""
    instruction = as_column(col)
    return when(
        length(instruction) > threshold, substring_index(instruction, "\n", 1)
    ).otherwise(instruction)


def guard_output(
    output: ColumnOrName,
    passage: ColumnOrName,
    preview_length: int = PLACEHOLDER_PREVIEW_LENGTH,
) -> Column:
    """Return the output if annotated; otherwise a placeholder with a passage preview, or null if the passage is null."""
    placeholder = fill(
        PLACEHOLDER_TEMPLATE, preview=substring(passage, 1, preview_length)
    )
    return when(has_annotations(output), as_column(output)).otherwise(placeholder)


def is_malformed(
    output: ColumnOrName = "output", passage: ColumnOrName = "input"
) -> Column:
    """Check whether the output is unannotated and the passage is null, so no record can be built. Never null."""
    return as_column(passage).isNull() & ~has_annotations(output)
