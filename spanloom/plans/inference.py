"""Jobs that run batch inference on the evaluation samples, or track and decode externally generated model outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spanloom.formats import MAX_NEW_TOKENS
from spanloom.functions.prompts import render_inference_prompt
from spanloom.models.predictors import Predictor, digit_tagger
from spanloom.models.tokenizers import Tokenizer
from spanloom.operators import answers, inference
from spanloom.operators.distribution import spread
from spanloom.plans import inputs
from spanloom.sources import storage
from spanloom.sources.corpus import load
from spanloom.sources.files import safe_folder_name, save_table
from spanloom.sources.versioned import VersionedTable
from spanloom.sources.workspace import resolve_output_folder


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    make_predictor: Callable[[], Predictor] = digit_tagger,
    tokenizer: Tokenizer | None = None,
    max_new_tokens: int | None = MAX_NEW_TOKENS,
    serving: inference.ServingConfig = inference.ServingConfig(),
) -> DataFrame:
    """Run a model on every evaluation sample and save the results as ``answers``.

    ``make_predictor`` loads the model on each worker. The default is a rule-based stub for dry runs. ``serving``
    controls batch sizes; set its ``cores_per_model`` if an executor can't fit one copy of the model per core.

    Returns ``sample_id``, ``n_new`` (the number of generated tokens) and ``answer``. The saved table also has a ``cut``
    flag for responses that reached ``max_new_tokens``; pass None to disable that limit.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    samples = spread(load(spark, data_dir, "eval_samples"))
    answers_df = inference.generate_answers(
        samples, make_predictor, tokenizer, max_new_tokens, serving
    )
    return save_table(
        answers_df, resolve_output_folder(spark, out_dir, "batch_inference"), "answers"
    ).drop("cut")


def pending_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the unanswered prompts as ``pending``, partitioned by model, so that only those are rerun.

    Returns one row per ``model`` and ``sample_id`` with the ``prompt`` and a ``reason``: ``missing`` if there was no
    attempt, ``failed`` if the latest attempt returned null. An empty string counts as answered.
    """
    unanswered = answers.find_unanswered_samples(
        load(spark, data_dir, "eval_samples"), load(spark, data_dir, "predictions")
    )
    prompts = unanswered.select(
        "model", "sample_id", "reason", render_inference_prompt("text").alias("prompt")
    )
    out_dir = resolve_output_folder(spark, out_dir, "pending_inference")
    return save_table(
        prompts.withColumn("folder", safe_folder_name("model")),
        out_dir,
        "pending",
        ["folder"],
    ).drop("folder")


def upsert_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert predictions into ``current_answers`` in batches, keeping the latest row per model and sample.

    Each batch commits separately, so an interruption loses at most one batch and the table stays readable throughout.
    The upsert is idempotent and independent of batch order.
    """
    columns = [*answers.ANSWER_KEY, "prediction_id", "predicted", "predicted_at"]
    predictions = load(spark, data_dir, "predictions").select(columns)
    path = storage.join(
        resolve_output_folder(spark, out_dir, "upsert_predictions"), "current_answers"
    )
    table = VersionedTable.create_if_absent(
        spark, path, predictions.schema, answers.latest_answers
    )
    for batch in answers.split_by_time_window(predictions, batches):
        table.update(answers.latest_answers(batch))
    table.compact()
    return table.read()


def answer_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's answers by format. Prompts show single braces, but only double braces are scored.

    Returns one row per ``model`` and ``format`` with the count ``n`` and percentage ``pct`` of its latest answers.
    """
    return answers.count_answer_formats(load(spark, data_dir, "predictions"))


def _load_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.deduplicate_completions(load(spark, data_dir, "completions"))


def detokenize_completions(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Decode raw model outputs into prompt and reply text, keeping special tokens.

    Returns one row per ``completion_id``. Invalid UTF-8 bytes are replaced with U+FFFD. ``n_unknown`` counts
    out-of-vocabulary token ids, which suggest a vocabulary mismatch.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    decoded = inference.decode_completions(
        _load_completions(spark, data_dir), tokenizer
    )
    return decoded.select("completion_id", "prompt", "reply", "n_unknown")


def extract_answers(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Extract the answer from each raw model output: the text after the assistant marker, without special tokens.

    Returns one row per ``completion_id`` with its ``model``, ``sample_id`` and ``answer``. The answer is null if the
    request returned no token id array.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    answers_df = inference.with_answers(_load_completions(spark, data_dir), tokenizer)
    return answers_df.select("completion_id", "model", "sample_id", "answer")


def generation_cutoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the new-token limit truncates answers, by model and prompt length.

    Returns one row per ``model`` and ``prompt_band`` (a 32-token bucket). A request counts as finished if its generated
    tokens include the EOS token, truncated if they don't, and failed if it generated no tokens.
    """
    return inference.count_cutoffs(load(spark, data_dir, "completions"))
