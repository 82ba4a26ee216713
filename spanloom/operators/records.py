"""Transform raw corpus rows into instruction records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, length, substring, when

from spanloom.formats import (
    MAX_INSTRUCTION_LENGTH,
    LONG_INSTRUCTION_THRESHOLD,
    NULL_TEXT,
    PLACEHOLDER_PREVIEW_LENGTH,
    RECORD_TEMPLATE,
)
from spanloom.functions.basics import fill, fill_null_text
from spanloom.functions.markup import has_annotations
from spanloom.functions.records import guard_output, is_malformed, truncate_instruction
from spanloom.schemas import require_columns

RAW_FIELDS = ("instruction", "input", "output")
RECORD_FIELDS = (*RAW_FIELDS, "text")


def reject_malformed(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and rejected rows, adding a ``reason`` to the latter."""
    require_columns(df.columns, RAW_FIELDS)
    reason = when(col("output").isNull(), "input and output are null").otherwise(
        "input is null and output has no entity markup"
    )
    return df.where(~is_malformed()), df.where(is_malformed()).withColumn(
        "reason", reason
    )


def build_instruction_records(
    df: DataFrame,
    max_length: int = MAX_INSTRUCTION_LENGTH,
    threshold: int = LONG_INSTRUCTION_THRESHOLD,
    preview_length: int = PLACEHOLDER_PREVIEW_LENGTH,
    null_text: str = NULL_TEXT,
) -> DataFrame:
    """Build records from the rows that pass ``reject_malformed``. Other columns pass through unchanged.

    Long instructions are shortened, and outputs without markup are replaced with placeholders. The ``instruction``
    column is further truncated to ``max_length`` characters, while the three-section ``text`` holds the shortened
    instruction in full.
    """
    valid_df, _ = reject_malformed(df)
    repaired_df = valid_df.withColumns(
        {
            "instruction": truncate_instruction("instruction", threshold),
            "output": guard_output("output", "input", preview_length),
        }
    )
    text = fill(
        RECORD_TEMPLATE,
        **{field: fill_null_text(field, null_text) for field in RAW_FIELDS},
    )
    return repaired_df.withColumns(
        {
            "text": text,
            "instruction": substring(fill_null_text("instruction", ""), 1, max_length),
        }
    )


def build_dataset_and_quarantine(
    df: DataFrame, keys: Sequence[str] = ("row_id", "split")
) -> tuple[DataFrame, DataFrame]:
    """Return the instruction records and a quarantine table of rejected rows with their source file."""
    records = build_instruction_records(df).select(*keys, *RECORD_FIELDS)
    return records, reject_malformed(df)[1].select(
        *keys, "shard_file", "other", "output", "reason"
    )


def count_repairs(
    df: DataFrame,
    by: Sequence[str],
    max_length: int = MAX_INSTRUCTION_LENGTH,
    threshold: int = LONG_INSTRUCTION_THRESHOLD,
) -> DataFrame:
    """Count, per group, the raw rows that are rejected and the valid rows that need each type of repair."""
    is_valid = ~is_malformed()
    shortened = col("_shortened")
    return (
        df.withColumn("_shortened", truncate_instruction("instruction", threshold))
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            count_if(is_malformed()).alias("n_rejected"),
            count_if(is_valid & ~has_annotations("output")).alias("n_placeholder"),
            count_if(is_valid & (shortened != col("instruction"))).alias("n_shortened"),
            count_if(is_valid & (length(shortened) > max_length)).alias("n_capped"),
            count_if(
                is_valid & (col("instruction").isNull() | col("input").isNull())
            ).alias("n_null_printed"),
        )
    )
