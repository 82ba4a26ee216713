"""Table schemas, and validation that fails a job before it writes any output."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    "corpus_rows": _struct(
        row_id=_BIGINT,
        instruction=_STRING,
        input=_STRING,
        output=_STRING,
        task_name_in_eng=_STRING,
        other=_STRING,
        domain=_STRING,
        split=_STRING,
        shard_file=_STRING,
    ),
    "base_rows": _struct(
        row_id=_BIGINT,
        instruction=_STRING,
        input=_STRING,
        output=_STRING,
        task_name_in_eng=_STRING,
        other=_STRING,
        shard_file=_STRING,
        extracted_at=_TIME,
    ),
    "shard_files": _struct(
        shard_file=_STRING, split=_STRING, size_bytes=_BIGINT, arrived_at=_TIME
    ),
    "vocab_tokens": _struct(token=_STRING, code=_BIGINT, special=BooleanType()),
    "eval_samples": _struct(
        sample_id=_BIGINT,
        text=_STRING,
        entities=ArrayType(_struct(type=_STRING, entity=_STRING)),
        domain=_STRING,
    ),
    "predictions": _struct(
        prediction_id=_BIGINT,
        model=_STRING,
        sample_id=_BIGINT,
        predicted=_STRING,
        predicted_at=_TIME,
    ),
    "completions": _struct(
        completion_id=_BIGINT,
        model=_STRING,
        sample_id=_BIGINT,
        prompt_tokens=_INT,
        output_ids=ArrayType(_INT),
        completed_at=_TIME,
    ),
    "training_runs": _struct(
        run_id=_BIGINT,
        model=_STRING,
        lora_rank=_INT,
        learning_rate=_DOUBLE,
        num_train_epochs=_INT,
        eval_steps=_INT,
        save_steps=_INT,
        started_at=_TIME,
    ),
    "loss_logs": _struct(
        run_id=_BIGINT,
        step=_BIGINT,
        epoch=_DOUBLE,
        train_loss=_DOUBLE,
        eval_loss=_DOUBLE,
        logged_at=_TIME,
    ),
    "conversations": _struct(conv_id=_BIGINT, turn=_BIGINT, role=_STRING, text=_STRING),
    "chat_turns": _struct(
        conv_id=_BIGINT,
        turn=_BIGINT,
        role=_STRING,
        content=_STRING,
        tool_calls=ArrayType(_struct(name=_STRING, arguments=_STRING)),
    ),
    "chat_tools": _struct(conv_id=_BIGINT, tools=ArrayType(_STRING)),
}

# Schema of a shard as published upstream. The other corpus columns are derived from each row's file and position.
PUBLISHED_ROWS_SCHEMA = StructType(
    [
        field
        for field in TABLE_SCHEMAS["corpus_rows"]
        if field.name not in ("row_id", "split", "shard_file")
    ]
)

# Schema of the saved instruction dataset.
RECORDS_SCHEMA = _struct(
    row_id=_BIGINT,
    split=_STRING,
    instruction=_STRING,
    input=_STRING,
    output=_STRING,
    text=_STRING,
)

# Schema of the packed training blocks.
BLOCKS_SCHEMA = _struct(split=_STRING, block_id=_BIGINT, input_ids=ArrayType(_INT))

# Metadata columns that are missing from older files and read as null. All other columns are required.
OPTIONAL_COLUMNS = {
    "corpus_rows": ("other", "domain"),
    "base_rows": ("task_name_in_eng", "other", "shard_file", "extracted_at"),
    "eval_samples": ("domain",),
}


def required_columns(table: str) -> list[str]:
    return [
        name
        for name in TABLE_SCHEMAS[table].names
        if name not in OPTIONAL_COLUMNS.get(table, ())
    ]


class SchemaError(ValueError):
    """Raised when a table's schema is incompatible with the job."""


class MissingColumnsError(SchemaError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, columns: list[str]):
        super().__init__(f"{table} lacks required columns: {', '.join(columns)}")
        self.columns = columns


def require_columns(
    available: Iterable[str], required: Iterable[str], table: str = "the input"
) -> None:
    """Raise ``MissingColumnsError`` listing all missing required columns, if there are any."""
    available_set = set(available)
    missing = [name for name in required if name not in available_set]
    if missing:
        raise MissingColumnsError(table, missing)
