"""Jobs that build and audit the instruction dataset."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct

from spanloom.formats import SMALL_TRAIN_SPLIT_THRESHOLD, SPLITS, TRAIN
from spanloom.operators import entities
from spanloom.operators.ordering import top_k_per_group
from spanloom.operators.profiles import split_summary
from spanloom.operators.records import (
    RECORD_FIELDS,
    build_dataset_and_quarantine,
    count_repairs,
)
from spanloom.plans import inputs
from spanloom.sources import storage
from spanloom.sources.files import (
    export_jsonl,
    read_dataset,
    read_jsonl,
    read_splits,
    save_table,
    write_splits,
)
from spanloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

SAMPLE_RECORDS = 10


def report_split_sizes(dataset_df: DataFrame, out_dir: str) -> None:
    """Save and log the size of each split, with a warning if the training split is small."""
    for row in save_table(split_summary(dataset_df), out_dir, "split_sizes").collect():
        log.info("%s: %d records", row.split, row.n)
        if row.is_small:
            log.warning(
                "only %d training records, fewer than %d; consider more epochs",
                row.n,
                SMALL_TRAIN_SPLIT_THRESHOLD,
            )


def _export_sample(train: DataFrame, out_dir: str) -> str:
    path = storage.join(out_dir, "sample")
    export_jsonl(train, path, ["row_id"], SAMPLE_RECORDS, RECORD_FIELDS)
    return path


def build_instruction_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the raw train and validation rows to instruction records and save them as ``dataset``, by split.

    Invalid rows are quarantined in ``rejected``, split sizes are saved as ``split_sizes``, and the first ten training
    records are exported to ``sample`` as JSON Lines.

    Returns the saved records: ``row_id``, ``split``, the repaired ``instruction``, ``input`` and ``output``, and the
    ``text`` that concatenates those three.
    """
    records_df, rejected_df = build_dataset_and_quarantine(
        inputs.task_rows(spark, data_dir, *SPLITS)
    )
    out_dir = resolve_output_folder(spark, out_dir, "build_instruction_dataset")
    path = storage.join(out_dir, "dataset")
    save_table(rejected_df, out_dir, "rejected")
    write_splits(records_df, path)
    _export_sample(read_splits(spark, path, schema=records_df.schema)[TRAIN], out_dir)
    dataset_df = read_dataset(spark, path, records_df.schema).select(records_df.columns)
    report_split_sizes(dataset_df, out_dir)
    return dataset_df


def sample_records_jsonl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the first ten training records to ``sample`` as a single JSON Lines file, and read it back.

    The sample is for manual review before training. Returns each record's line number ``place``, followed by its four
    fields.
    """
    train_df = inputs.records(spark, data_dir, TRAIN)
    path = _export_sample(
        train_df, resolve_output_folder(spark, out_dir, "sample_records_jsonl")
    )
    line_sort_key = struct("_metadata.file_block_start", monotonically_increasing_id())
    sample_df = read_jsonl(
        spark, path, train_df.select(*RECORD_FIELDS).schema
    ).withColumn("line", line_sort_key)
    return top_k_per_group(sample_df, SAMPLE_RECORDS, ["line"]).select(
        "place", *RECORD_FIELDS
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that can't be converted to records in ``rejected``, with their provenance and rejection reason.

    A row is rejected if it has neither entity markup nor a passage to build a placeholder label from. Together with
    the dataset, these rows account for every entity-recognition row in the two splits.
    """
    _, rejected_df = build_dataset_and_quarantine(
        inputs.task_rows(spark, data_dir, *SPLITS)
    )
    return save_table(
        rejected_df, resolve_output_folder(spark, out_dir, "rejected_rows"), "rejected"
    )


def record_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows, truncated instructions and replaced labels per split and source.

    Of the ``n_rows``, ``n_rejected`` produce no record. Each remaining row may count towards several metrics:
    ``n_placeholder`` if it has no markup, ``n_shortened`` if lines are dropped from its instruction, ``n_capped`` if
    the instruction still exceeds its column's length limit, and ``n_null_printed`` if a null is rendered as ``None``
    in its text.
    """
    task_df = inputs.task_rows(spark, data_dir, *SPLITS).withColumnRenamed(
        "other", "source"
    )
    return count_repairs(task_df, ["split", "source"])


def top_entity_types(
    spark: SparkSession, data_dir: str, sample: int | None = 1000, k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent type labels in the first ``sample`` training records, as a dataset sanity check.

    Returns the rank ``place``, ``entity_type`` and its count ``n``. Labels are parsed leniently and aren't trimmed, so
    malformed markup stays visible. ``sample=None`` counts all training records.
    """
    return entities.top_entity_types(
        inputs.records(spark, data_dir, TRAIN), ["row_id"], sample, k
    )


def entity_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the type labels in the full instruction dataset, per split.

    Returns one row per ``split`` and ``entity_type``: its count ``n``, the number of records containing it
    ``n_records``, and its percentage of the split's labels ``pct``.
    """
    return entities.type_distribution(inputs.records(spark, data_dir))
