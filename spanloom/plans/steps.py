"""Standalone jobs that wrap a single operator, for running or inspecting one stage in isolation.

Each job is named after its operator. Most run on data that the larger jobs don't process, such as the base table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, posexplode

from spanloom.formats import TRAIN, VALIDATION
from spanloom.functions import prompts
from spanloom.functions import records as fields
from spanloom.functions.markup import has_annotations
from spanloom.models.lexicon import collect_entities, learn_lexicon, tag_with_lexicon
from spanloom.models.predictors import Predictor, digit_tagger
from spanloom.models.tokenizers import Tokenizer
from spanloom.operators import (
    entities,
    inference,
    merge,
    ordering,
    profiles,
    records,
    runs,
    scoring,
    sequences,
    tokens,
)
from spanloom.operators.distribution import spread
from spanloom.plans import inputs, streams
from spanloom.schemas import RECORDS_SCHEMA
from spanloom.sources import corpus, files, storage
from spanloom.sources.corpus import load
from spanloom.sources.workspace import materialize, resolve_output_folder

_RAW_COLUMNS = ("row_id", *records.RAW_FIELDS)


def _load_base_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.build_instruction_records(load(spark, data_dir, "base_rows"))


def _load_test_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = spread(load(spark, data_dir, "eval_samples"))
    return samples.select(
        "sample_id", prompts.render_inference_prompt("text").alias("prompt")
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shards and the base table as one DataFrame, merging their different schemas."""
    rows = corpus.read_corpus(
        spark,
        [corpus.table_path(data_dir, name) for name in ("corpus_rows", "base_rows")],
    )
    return rows.select(
        *_RAW_COLUMNS,
        "task_name_in_eng",
        "other",
        "domain",
        "split",
        "shard_file",
        "extracted_at",
    )


def write_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the raw corpus to ``corpus_by_split``, partitioned by split to allow partition pruning."""
    rows = inputs.load_corpus(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "write_corpus")
    return files.save_table(rows, out_dir, "corpus_by_split", ["split"])


def write_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``dataset`` with the base table as train split and the corpus's validation split, then read both back."""
    splits = {
        TRAIN: _load_base_records(spark, data_dir),
        VALIDATION: inputs.records(spark, data_dir, VALIDATION),
    }
    path = storage.join(
        resolve_output_folder(spark, out_dir, "write_splits"), "dataset"
    )
    files.write_splits(
        {
            name: split.select("row_id", *records.RECORD_FIELDS)
            for name, split in splits.items()
        },
        path,
    )
    return reduce(
        DataFrame.union, files.read_splits(spark, path, schema=RECORDS_SCHEMA).values()
    ).select(RECORDS_SCHEMA.names)


def export_jsonl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all instruction records to ``records`` as JSON Lines, for trainers that don't read Parquet."""
    dataset = inputs.records(spark, data_dir)
    path = storage.join(
        resolve_output_folder(spark, out_dir, "export_jsonl"), "records"
    )
    files.export_jsonl(dataset, path, columns=RECORDS_SCHEMA.names)
    return files.read_jsonl(spark, path, RECORDS_SCHEMA)


def export_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the base table's ID and text columns to ``base_rows`` as CSV, for viewing in a spreadsheet."""
    export_df = load(spark, data_dir, "base_rows").select(*_RAW_COLUMNS)
    path = storage.join(
        resolve_output_folder(spark, out_dir, "export_csv"), "base_rows"
    )
    files.export_csv(export_df, path)
    return files.read_csv(spark, path, export_df.schema)


def filter_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the base table to its entity-recognition rows. A merge never applies this filter to the base table."""
    return merge.filter_task(load(spark, data_dir, "base_rows"))


def shorten_instruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity-recognition row's truncated instruction and the number of characters dropped."""
    truncated = fields.truncate_instruction("instruction")
    n_dropped = length("instruction") - length(truncated)
    return inputs.task_rows(spark, data_dir).select(
        "row_id", truncated.alias("shortened"), n_dropped.alias("n_dropped")
    )


def guard_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity-recognition row's training label and whether it is a placeholder.

    Malformed rows are excluded because they never become training records.
    """
    valid_df, _ = records.reject_malformed(inputs.task_rows(spark, data_dir))
    label = fields.guard_output("output", "input")
    is_placeholder = ~has_annotations("output")
    return valid_df.select(
        "row_id", label.alias("label"), is_placeholder.alias("placeholder")
    )


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for every base row, or null if the row is valid."""
    valid_df, rejected_df = records.reject_malformed(load(spark, data_dir, "base_rows"))
    return rejected_df.unionByName(valid_df, allowMissingColumns=True).select(
        "row_id", "shard_file", "reason"
    )


def build_instruction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the base table's rows to instruction records, regardless of task."""
    return _load_base_records(spark, data_dir).select("row_id", *records.RECORD_FIELDS)


def merge_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge and return the resulting row counts by origin and shard file."""
    base = load(spark, data_dir, "base_rows", missing_ok=True)
    merged = merge.merge_shards(base, inputs.load_corpus(spark, data_dir, TRAIN))
    return merged.groupBy("origin", "shard_file").agg(count("*").alias("n_rows"))


def ingest_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    skip_unfit: bool = False,
) -> DataFrame:
    """Stream the training shards into ``additions`` and merge on read, without rewriting the base table.

    The result has the same rows and columns as the table that ``incremental_merge`` writes. With ``skip_unfit``, shards
    that are corrupt, incomplete or have incompatible types are recorded in ``quarantine`` instead of failing the job.
    """
    out_dir = resolve_output_folder(spark, out_dir, "ingest_shards")
    return streams.stream_evolving_shards(
        spark, data_dir, out_dir, strict=True, skip_unfit=skip_unfit
    )


def render_annotation_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an annotation prompt for every base row that has a passage but no annotations."""
    unlabelled = load(spark, data_dir, "base_rows").where(
        F.col("input").isNotNull() & ~has_annotations("output")
    )
    return unlabelled.select(
        "row_id", prompts.render_annotation_prompt("input").alias("prompt")
    )


def render_training_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the base table's records as training chats."""
    chat = prompts.render_training_chat("input", "output")
    return _load_base_records(spark, data_dir).select("row_id", chat.alias("chat"))


def render_inference_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the validation records as inference prompts, each with its expected answer."""
    prompt = prompts.render_inference_prompt("input").alias("prompt")
    return inputs.records(spark, data_dir, VALIDATION).select(
        "row_id", prompt, F.col("output").alias("wanted")
    )


def extract_entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record's entity types by position, for tracing an unexpected label to its source rows."""
    return entities.extract_entity_types(inputs.records(spark, data_dir)).select(
        "row_id", "pos", "entity_type"
    )


def locate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first occurrence of each gold entity in its test passage, dropping entities that don't occur."""
    samples = load(spark, data_dir, "eval_samples")
    gold = samples.select(
        "sample_id", "text", posexplode("entities").alias("pos", "gold")
    )
    return entities.locate_entities(
        gold.select("sample_id", "text", "pos", "gold.*")
    ).drop("text")


def value_distribution(
    spark: SparkSession, data_dir: str, col: str = "domain"
) -> DataFrame:
    """Count the entity-recognition rows per value of ``col``, in descending order of count."""
    return profiles.value_distribution(inputs.task_rows(spark, data_dir), col)


def head_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Return the first ``n`` training records; by default, the 1,000 that ``top_entity_types`` counts."""
    return ordering.head_rows(
        inputs.records(spark, data_dir, TRAIN).select(*_RAW_COLUMNS), n, ["row_id"]
    )


def tokenize(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Tokenize the prompt of every test passage, for model servers that accept token IDs."""
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    return tokens.tokenize(
        _load_test_prompts(spark, data_dir), "prompt", tokenizer
    ).drop("prompt")


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: Tokenizer | None = None,
    block: int = 512,
) -> DataFrame:
    """Pack the records' three-section text (not their chats) into ``block``-token blocks, keeping the partial last one."""
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    encoded = tokens.tokenize(
        spread(inputs.records(spark, data_dir)), "text", tokenizer
    )
    encoded = materialize(encoded.select("row_id", "split", "input_ids", "n_tokens"))
    return sequences.pack_sequences(
        encoded,
        ["row_id"],
        tokenizer.end_id,
        block,
        drop_last=False,
        group_by=["split"],
    )


def generate_batch(
    spark: SparkSession,
    data_dir: str,
    make_predictor: Callable[[], Predictor] = digit_tagger,
    tokenizer: Tokenizer | None = None,
    max_new_tokens: int | None = None,
    serving: inference.ServingConfig = inference.ServingConfig(),
) -> DataFrame:
    """Return a model's full decoded response to every test passage, before answer extraction.

    Responses are only truncated if ``max_new_tokens`` is set; ``cut`` flags those that reach the limit.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    prompts_df = _load_test_prompts(spark, data_dir)
    responses_df = inference.generate_batch(
        prompts_df,
        "prompt",
        make_predictor,
        tokenizer,
        max_new_tokens,
        **asdict(serving),
    )
    return responses_df.drop("prompt")


def extract_answer(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Extract each completion's answer after the assistant role line, flagging those the bare marker would truncate."""
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    completions = inference.deduplicate_completions(
        load(spark, data_dir, "completions")
    )
    decoded = tokens.detokenize(completions, "output_ids", tokenizer, skip_special=True)
    answer = prompts.extract_answer("text", special_tokens=(), marker="\nassistant\n")
    differs = answer != prompts.extract_answer("text", special_tokens=())
    return decoded.select(
        "completion_id", answer.alias("answer"), differs.alias("bare_marker_differs")
    )


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the lexicon baseline per sample, with the same ten columns that ``strict_evaluation`` reports for models."""
    samples = load(spark, data_dir, "eval_samples")
    lexicon_matches = tag_with_lexicon(
        samples, materialize(learn_lexicon(inputs.task_rows(spark, data_dir, TRAIN)))
    )
    return scoring.score_samples(
        scoring.match_entities(samples, collect_entities(lexicon_matches)), "text"
    )


def min_loss_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the step and epoch of each run's lowest training loss."""
    return runs.min_loss_point(runs.current_lines(load(spark, data_dir, "loss_logs")))


def loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's initial and final training loss and the percentage reduction, using only the loss logs."""
    return runs.loss_summary(runs.current_lines(load(spark, data_dir, "loss_logs")))
