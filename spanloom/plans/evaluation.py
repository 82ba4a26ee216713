"""Jobs that score model answers against the gold labels and analyze the errors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from spanloom.formats import TRAIN
from spanloom.functions.markup import mentions
from spanloom.functions.scores import f1
from spanloom.models.predictors import Predictor, digit_tagger
from spanloom.models.tokenizers import Tokenizer
from spanloom.operators import comparison, diagnostics, pages, scoring
from spanloom.operators.answers import ANSWER_KEY, latest_answers
from spanloom.operators.distribution import shuffle_join, join_lookup, spread
from spanloom.operators.entities import (
    ungrounded_mention_share,
    explode_mentions,
    locate_entities,
    parse_entities,
)
from spanloom.operators.inference import (
    ServingConfig,
    generate_answers,
    deduplicate_completions,
    with_answers,
)
from spanloom.operators.runs import best_losses, current_lines
from spanloom.plans import inputs
from spanloom.sources import storage
from spanloom.sources.corpus import load
from spanloom.sources.files import (
    export_csv,
    export_html,
    safe_folder_name,
    read_csv,
    save_table,
)
from spanloom.sources.workspace import resolve_output_folder


def _load_matches(
    spark: SparkSession, data_dir: str, exact_only: bool = False
) -> DataFrame:
    """Match each model's latest answer for each test passage against the gold entities."""
    return scoring.match_model_answers(
        load(spark, data_dir, "eval_samples"),
        load(spark, data_dir, "predictions"),
        exact_only,
    )


def _load_answered_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest answers to their passages. Each sample matches at most one answer per model."""
    passages_df = load(spark, data_dir, "eval_samples").select("sample_id", "text")
    return shuffle_join(
        latest_answers(load(spark, data_dir, "predictions")), passages_df, "sample_id"
    )


def _load_answer_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_mentions(_load_answered_passages(spark, data_dir), "predicted")


def strict_evaluation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every model on every test passage and save each model's ten-column table under ``scores`` as CSV.

    Returns one row per ``model`` and ``sample_id``. Only the latest attempt is scored, and an unanswered sample is
    treated as an empty prediction. See ``spanloom.operators.scoring`` for the metric definitions. The ``models`` table
    maps each model to its output folder.
    """
    folder_col = safe_folder_name("model")
    scores_df = scoring.score_samples(
        _load_matches(spark, data_dir).withColumn("folder", folder_col), keep=["folder"]
    )
    models_df = (
        load(spark, data_dir, "predictions")
        .select("model")
        .distinct()
        .withColumn("folder", folder_col)
    )
    out_dir = resolve_output_folder(spark, out_dir, "strict_evaluation")
    path = storage.join(out_dir, "scores")
    export_csv(scores_df, path, partition_by=["folder"])
    saved_df = read_csv(spark, path, scores_df.schema, partition_by=["folder"])
    model_scores_df = join_lookup(
        saved_df,
        save_table(models_df, out_dir, "models"),
        "folder",
        salt_by="sample_id",
    )
    return model_scores_df.select("model", *scoring.SCORE_COLUMNS)


def match_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match predicted entities to gold entities, classifying each as exact, partial, false positive or false negative.

    Returns one row per matched pair or unmatched entity for each ``model`` and ``sample_id``. ``gold_pos`` and
    ``pred_pos`` are zero-based indices, or -1 when that side is missing.
    """
    return scoring.explode_entity_pairs(_load_matches(spark, data_dir), ANSWER_KEY)


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's totals and micro and macro precision, recall and F1, including unanswered samples.

    Micro averages weight every entity equally, and macro averages weight every sample equally.
    """
    return scoring.score_corpus(_load_matches(spark, data_dir), ["model"])


def scores_by_entity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's strict precision, recall and F1 by entity type.

    Returns one row per ``model`` and ``type`` found in either the gold labels or the model's answers, so hallucinated
    types are included.
    """
    return diagnostics.scores_by_type(_load_matches(spark, data_dir, exact_only=True))


def scores_by_domain_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 by domain and passage length, with and without credit for partial matches.

    Returns one row per ``model``, ``domain`` and ``length_band``, a bucket starting at 0, 25, 50, 100 or 500
    characters. A large gap between ``f1_strict`` and ``f1_lenient`` means that the model detects entities but gets
    their span boundaries wrong.
    """
    return diagnostics.scores_by_length(
        _load_matches(spark, data_dir), ["model", "domain"]
    )


def type_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's entity type confusion matrix over predictions whose text matches a gold entity.

    Returns one row per ``model``, ``gold_type`` and ``pred_type`` with the pair count ``n``. Rows with equal types are
    the exact matches.
    """
    return diagnostics.type_confusion(_load_matches(spark, data_dir))


def top_entity_errors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """List each model's ``k`` most frequent false negatives and ``k`` most frequent false positives.

    For each ``model`` and ``outcome``, returns each entity's rank ``place``, error count ``n`` and number of affected
    samples ``n_samples``.
    """
    return diagnostics.top_errors(_load_matches(spark, data_dir), k)


def seen_unseen_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall on entities seen and unseen in training, to distinguish memorization from generalization.

    Returns one row per ``model`` and value of ``seen``. An entity is seen if its text is annotated in any training
    label, regardless of type.
    """
    train_mentions_df = explode_mentions(
        inputs.task_rows(spark, data_dir, TRAIN)
    ).where(col("entity") != "")
    return diagnostics.recall_by_seen_status(
        _load_matches(spark, data_dir), train_mentions_df
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise by per-sample F1, counting each model's wins and the ties.

    Returns one row per pair with ``model_a`` < ``model_b``. The three counts sum to the number of samples.
    """
    return comparison.compare_models_pairwise(
        _load_matches(spark, data_dir, exact_only=True)
    )


def f1_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's strict F1, to distinguish real gains from noise.

    Returns one row per ``model`` with its ``micro_f1`` and the bounds ``f1_low`` and ``f1_high``.
    """
    return comparison.bootstrap_f1(_load_matches(spark, data_dir, exact_only=True))


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by strict F1 and by best validation loss, to check whether loss selects the best model.

    Returns one row per ``model`` with the ranks ``f1_place`` and ``loss_place``. The loss comes from the latest run
    saved under the model's name; if there is none, ``loss_place`` is null.
    """
    losses_df = best_losses(current_lines(load(spark, data_dir, "loss_logs")))
    sum_exprs = [F.sum(name).alias(name) for name in scoring.EXACT_COUNTS]
    totals_df = (
        _load_matches(spark, data_dir, exact_only=True)
        .groupBy("model")
        .agg(*sum_exprs)
        .withColumn("micro_f1", f1())
    )
    return comparison.rank_models(
        totals_df, load(spark, data_dir, "training_runs"), losses_df
    )


def recognition_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each answer's mentions and their passage offsets as ``entities``, for use in highlighting.

    Returns one row per ``model``, ``sample_id`` and mention ``pos``. ``start`` is the offset of the entity's first
    occurrence and ``rel_start`` is that offset divided by the passage length; both are null if the entity is not in
    the passage.
    """
    located_df = locate_entities(
        _load_answer_mentions(spark, data_dir), keep_absent=True
    )
    report_df = located_df.select(
        *ANSWER_KEY, "pos", "type", "entity", "start", "rel_start"
    )
    return save_table(
        report_df,
        resolve_output_folder(spark, out_dir, "recognition_report"),
        "entities",
    )


def recognition_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, per_page: int = 5000
) -> DataFrame:
    """Render each answer's passage as HTML with the predicted entities highlighted.

    Saves one section per answer as ``sections`` and the paginated HTML files under ``pages``. Returns ``model``,
    ``sample_id`` and the section's ``html``.
    """
    sections_df = pages.render_answer_sections(_load_answered_passages(spark, data_dir))
    out_dir = resolve_output_folder(spark, out_dir, "recognition_pages")
    sections_df = save_table(sections_df, out_dir, "sections")
    export_html(
        sections_df,
        storage.join(out_dir, "pages"),
        pages.PAGE_HEAD,
        per_page,
        ANSWER_KEY,
    )
    return sections_df


def ungrounded_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each model predicts entities that don't occur in the passage, per type.

    No gold labels are required. Returns one row per ``model`` and ``type`` with the mention count ``n_mentions`` and
    the number of hallucinated mentions ``n_absent``.
    """
    return ungrounded_mention_share(
        _load_answer_mentions(spark, data_dir).where(col("text").isNotNull()),
        ["model", "type"],
    )


def evaluate_completions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Score models directly from their raw token outputs, and save the per-completion counts as ``scores``.

    Returns one row per ``model`` with its totals and ``micro_f1``. Every completion for a test passage is scored,
    including repeated attempts. Passages for which a model has no completion are excluded.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    completions_df = deduplicate_completions(
        load(spark, data_dir, "completions").where(col("sample_id").isNotNull())
    )
    gold_df = load(spark, data_dir, "eval_samples").select("sample_id", "entities")
    answers_df = join_lookup(
        with_answers(completions_df, tokenizer),
        gold_df,
        "sample_id",
        salt_by="completion_id",
    )
    matches_df = scoring.with_matches(
        answers_df.withColumn("predicted", mentions("answer")), "entities", "predicted"
    )
    scores_df = matches_df.select(
        "completion_id", *ANSWER_KEY, *scoring.MATCH_COUNTS, *scoring.ERROR_COUNTS
    )
    saved_df = save_table(
        scores_df,
        resolve_output_folder(spark, out_dir, "evaluate_completions"),
        "scores",
    )
    return scoring.sum_matches(saved_df, ["model"], count_as="n_completions")


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    make_predictor: Callable[[], Predictor] = digit_tagger,
    tokenizer: Tokenizer | None = None,
    max_new_tokens: int | None = None,
    serving: ServingConfig = ServingConfig(),
) -> DataFrame:
    """Evaluate a fine-tuned model end to end: run inference on the test passages, score it and return the totals.

    The model output is saved as ``answers``, as in ``batch_inference``, and the ten-column table as ``scores`` in CSV.
    Answers are scored in full unless ``max_new_tokens`` is set, and ``n_cut`` counts those that reach the limit.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    samples_df = load(spark, data_dir, "eval_samples")
    out_dir = resolve_output_folder(spark, out_dir, "evaluate_model")
    answers_df = generate_answers(
        spread(samples_df), make_predictor, tokenizer, max_new_tokens, serving
    )
    answers_df = save_table(answers_df, out_dir, "answers")
    matches_df = scoring.match_entities(
        samples_df, parse_entities(answers_df, "answer")
    )
    scores_df = scoring.score_samples(matches_df, "text")
    path = storage.join(out_dir, "scores")
    export_csv(scores_df, path)
    totals_df = scoring.score_corpus(read_csv(spark, path, scores_df.schema)).fillna(0)
    return totals_df.withColumn("n_cut", answers_df.agg(count_if("cut")).scalar())
