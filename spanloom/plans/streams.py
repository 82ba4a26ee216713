"""Streaming jobs that process all available files of an input table and return the cumulative output.

``out_dir`` holds the stream's output tables and checkpoint, so later calls process only new files. Files are read in
micro-batches of ``batch_bytes``, from the table's own directory or from a separate ``inbox``. To monitor a directory
continuously, start the same stream from ``spanloom.streaming`` with ``every``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spanloom.functions.widening import wider_schema
from spanloom.models.predictors import Predictor, digit_tagger, predictor_name
from spanloom.models.tokenizers import Tokenizer
from spanloom.operators.inference import ServingConfig, generate_answers
from spanloom.operators.merge import filter_task, merge_shards
from spanloom.operators.records import RECORD_FIELDS
from spanloom.plans import inputs
from spanloom.schemas import RECORDS_SCHEMA, TABLE_SCHEMAS
from spanloom.sources import storage
from spanloom.sources.corpus import read_base, training_rows
from spanloom.sources.evolving import EvolvingTable
from spanloom.sources.workspace import resolve_output_folder
from spanloom.streaming import monitors
from spanloom.streaming.folders import (
    BATCH_BYTES,
    LandingZone,
    read_table_stream,
    await_queries,
    pin_checkpoint_settings,
)
from spanloom.streaming.ingest import (
    append_rows,
    ingest_evolving,
    ingest_records,
    ingest_task_rows,
)

# Inference is thousands of times slower than a scan, so it uses smaller micro-batches.
INFERENCE_BATCH_BYTES = 128 << 20


def stream_shard_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append each incoming shard's entity-recognition rows to ``task_rows``, exactly once."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_shard_ingest")
    shards = read_table_stream(
        spark, data_dir, "corpus_rows", out_dir, inbox, batch_bytes
    )
    table_path = storage.join(out_dir, "task_rows")
    await_queries(
        [ingest_task_rows(shards, table_path, storage.join(out_dir, "checkpoint"))]
    )
    return spark.read.schema(TABLE_SCHEMAS["corpus_rows"]).parquet(table_path)


def stream_evolving_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    base: str | None = None,
    strict: bool = False,
    skip_unfit: bool = False,
) -> DataFrame:
    """Append incoming shards to the training table with schema evolution, losing no values as their columns change.

    The training table is the base table (from ``data_dir``, or ``base`` if given) plus the entity-recognition rows of
    the training split, or of all shards in ``inbox``. These rows are appended to ``additions`` exactly once. A missing
    base table is treated as empty. The corpus's required columns are enforced only in ``strict`` mode. A corrupt or
    incompatible shard fails the job; with ``skip_unfit`` it is recorded in ``quarantine`` and the rest are ingested.

    Returns the full table with each row's ``origin`` and all columns seen so far, null where the source file lacks one.
    """
    base_df = (
        read_base(spark, str(base), True, True)
        if base
        else inputs.load_full_base(spark, data_dir)
    )
    out_dir = resolve_output_folder(spark, out_dir, "stream_evolving_shards")
    additions_path = storage.join(out_dir, "additions")
    checkpoint_path = storage.join(out_dir, "checkpoint")
    source = LandingZone.of(spark, data_dir, "corpus_rows", out_dir, inbox)
    expected_schema = wider_schema(TABLE_SCHEMAS["corpus_rows"], base_df.schema)
    required_cols = source.required if strict else ()

    def filter_rows(df: DataFrame) -> DataFrame:
        return filter_task(
            df if inbox else training_rows(source.placed(df), "_metadata.file_name")
        )

    options = {
        "batch_bytes": batch_bytes,
        "quarantine": storage.join(out_dir, "quarantine") if skip_unfit else None,
    }
    await_queries(
        [
            ingest_evolving(
                spark,
                source.path,
                additions_path,
                checkpoint_path,
                filter_rows,
                expected_schema,
                required_cols,
                **options,
            )
        ]
    )
    return merge_shards(
        base_df, EvolvingTable(spark, additions_path).read(expected_schema)
    )


def stream_instruction_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Build records as shards arrive, writing valid rows to ``records`` and malformed ones to ``rejected`` exactly once."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_instruction_records")
    await_queries(
        ingest_records(
            read_table_stream(
                spark, data_dir, "corpus_rows", out_dir, inbox, batch_bytes
            ),
            out_dir,
        )
    )

    def read_with_status(table_name: str, status: str, *columns: str) -> DataFrame:
        df = spark.read.schema(RECORDS_SCHEMA).parquet(
            storage.join(out_dir, table_name)
        )
        return df.select("row_id", "split", lit(status).alias("status"), *columns)

    return read_with_status("records", "kept", *RECORD_FIELDS).unionByName(
        read_with_status("rejected", "rejected"), allowMissingColumns=True
    )


def stream_source_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain running counts of rows, task rows, annotated rows and mentions per source as shards arrive."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_source_profile")
    await_queries(
        [
            monitors.profile_sources(
                read_table_stream(
                    spark, data_dir, "corpus_rows", out_dir, inbox, batch_bytes
                ),
                out_dir,
            )
        ]
    )
    return monitors.published(spark, out_dir)


def stream_loss_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the loss logs and track each run's latest loss, best evaluation and number of evaluations since the best."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_loss_monitor")
    await_queries(
        [
            monitors.monitor_losses(
                read_table_stream(
                    spark, data_dir, "loss_logs", out_dir, inbox, batch_bytes
                ),
                out_dir,
            )
        ]
    )
    return monitors.published(spark, out_dir)


def stream_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    make_predictor: Callable[[], Predictor] = digit_tagger,
    tokenizer: Tokenizer | None = None,
    max_new_tokens: int | None = None,
    model_name: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = INFERENCE_BATCH_BYTES,
    serving: ServingConfig = ServingConfig(),
) -> DataFrame:
    """Append model output to ``answers`` in micro-batches, so that long-running inference can resume from a checkpoint.

    Returns the same rows as ``batch_inference``. Responses are only truncated if ``max_new_tokens`` is set; ``cut``
    flags those that reach the limit. Resuming with a different tokenizer, limit or ``model_name`` fails. ``model_name``
    defaults to the name of ``make_predictor``, so set it explicitly if the same function can load different weights.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    out_dir = resolve_output_folder(spark, out_dir, "stream_inference")
    samples = read_table_stream(
        spark, data_dir, "eval_samples", out_dir, inbox, batch_bytes
    )
    pin_checkpoint_settings(
        spark,
        out_dir,
        "model",
        model_name or predictor_name(make_predictor),
        tokenizer.fingerprint(),
        max_new_tokens,
    )
    # A micro-batch may be a single small file, and inference is slow enough to justify a shuffle for parallelism.
    repartitioned = samples.repartition(
        spark.sparkContext.defaultParallelism, "sample_id"
    )
    answers = generate_answers(
        repartitioned, make_predictor, tokenizer, max_new_tokens, serving
    )
    table_path = storage.join(out_dir, "answers")
    await_queries(
        [append_rows(answers, table_path, storage.join(out_dir, "checkpoint"))]
    )
    return spark.read.schema(answers.schema).parquet(table_path)


def stream_model_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Score incoming predictions and maintain each model's running strict F1. A retry replaces the earlier attempt."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_model_scores")
    gold = read_table_stream(spark, data_dir, "eval_samples", out_dir)
    predictions = read_table_stream(
        spark, data_dir, "predictions", out_dir, inbox, batch_bytes
    )
    await_queries([monitors.score_answers(predictions, gold, out_dir)])
    return monitors.published(spark, out_dir)


def stream_completion_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count requests, failures, truncated answers and new tokens per model and hour, handling late and duplicate rows."""
    out_dir = resolve_output_folder(spark, out_dir, "stream_completion_windows")
    completions = read_table_stream(
        spark, data_dir, "completions", out_dir, inbox, batch_bytes
    )
    await_queries([monitors.monitor_completions(completions, out_dir)])
    return monitors.published(spark, out_dir)
