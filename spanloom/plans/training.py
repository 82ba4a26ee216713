"""Jobs that fit models on the training split: baselines, an entity tagger and a type classifier."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from spanloom.formats import EPOCHS, ANNOTATION_PATTERN, SPLITS, TRAIN, VALIDATION
from spanloom.functions.markup import has_annotations
from spanloom.models import descent
from spanloom.models.bigram import compute_bigram_losses
from spanloom.models.lexicon import collect_entities, learn_lexicon, tag_with_lexicon
from spanloom.models.tagger import SLOT_BITS, load_tagger, slot_occupancy, train_tagger
from spanloom.models.tokenizers import Tokenizer
from spanloom.models.type_classifier import TypeClassifier, build_type_examples
from spanloom.operators.distribution import spread
from spanloom.operators.entities import explode_mentions, parse_entities
from spanloom.operators.records import build_instruction_records
from spanloom.operators.scoring import (
    ERROR_COUNTS,
    MATCH_COUNTS,
    match_entities,
    match_model_answers,
    score_corpus,
    sum_matches,
    with_matches,
)
from spanloom.plans import inputs
from spanloom.plans.sequences import tokenize_chats
from spanloom.sources.corpus import load
from spanloom.sources.files import save_table
from spanloom.sources.stages import StageCache, tables_fingerprint
from spanloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def _log_occupancy(tagger_model: DataFrame) -> float:
    occupancy = slot_occupancy(tagger_model)
    level = logging.WARNING if occupancy > 0.9 else logging.INFO
    log.log(
        level,
        "%.0f%% of the tagger's feature slots are taken; slot_bits sets their number",
        100 * occupancy,
    )
    return occupancy


def lexicon_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a lexicon from the entities in the training labels, save it as ``lexicon`` and tag the test passages.

    This is a memorization-only baseline. Returns one row per entity found: ``sample_id``, ``start``, ``type`` and
    ``entity``.
    """
    train_df = spread(inputs.task_rows(spark, data_dir, TRAIN))
    passages = spread(load(spark, data_dir, "eval_samples"))
    lexicon = save_table(
        learn_lexicon(train_df),
        resolve_output_folder(spark, out_dir, "lexicon_baseline"),
        "lexicon",
    )
    return tag_with_lexicon(passages, lexicon)


def train_entity_tagger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slot_bits: int = SLOT_BITS,
) -> DataFrame:
    """Train a tagger on the annotated training passages, save it as ``model`` and use it to tag the test passages.

    Its strict F1 on the annotated validation passages is saved to ``validation_scores``, along with the
    ``slot_occupancy`` of its ``2 ** slot_bits`` feature slots. Increase ``slot_bits`` as occupancy approaches 1.

    Returns one row per entity found in a test passage: ``sample_id``, ``start``, ``type`` and ``entity``.
    """
    rows = spread(inputs.task_rows(spark, data_dir))
    passages = spread(load(spark, data_dir, "eval_samples"))
    out_dir = resolve_output_folder(spark, out_dir, "train_entity_tagger")
    model = save_table(
        train_tagger(rows.where(col("split") == TRAIN), slot_bits=slot_bits),
        out_dir,
        "model",
    )
    tag_entities = load_tagger(model)

    validation_df = rows.where(
        (col("split") == VALIDATION)
        & (col("input") != "")
        & col("output").rlike(ANNOTATION_PATTERN)
    )
    matches = with_matches(
        parse_entities(validation_df).withColumn("tagged", tag_entities("input")),
        "entities",
        "tagged",
    )
    totals = (
        sum_matches(matches, [])
        .fillna(0)
        .withColumn("slot_occupancy", lit(_log_occupancy(model)))
    )
    scores = save_table(totals, out_dir, "validation_scores").first()
    log.info(
        "strict F1 on %d validation passages: %.3f", scores.n_samples, scores.micro_f1
    )
    return passages.withColumn("tagged", tag_entities("text")).select(
        "sample_id", inline("tagged")
    )


def compare_with_baselines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slot_bits: int = SLOT_BITS,
) -> DataFrame:
    """Compare each fine-tuned model's strict scores with those of the lexicon and count-based tagger baselines.

    Both baselines are fitted on the training split and saved as ``lexicon`` and ``tagger``.

    Returns the columns of ``score_corpus`` plus ``is_baseline``.
    """
    train_df = spread(inputs.task_rows(spark, data_dir, TRAIN))
    samples = spread(load(spark, data_dir, "eval_samples"))
    model_matches = match_model_answers(samples, load(spark, data_dir, "predictions"))
    out_dir = resolve_output_folder(spark, out_dir, "compare_with_baselines")
    lexicon = save_table(learn_lexicon(train_df), out_dir, "lexicon")
    tagger_model = save_table(
        train_tagger(train_df, slot_bits=slot_bits), out_dir, "tagger"
    )
    _log_occupancy(tagger_model)
    tag_entities = load_tagger(tagger_model)
    baselines = {
        "lexicon": match_entities(
            samples, collect_entities(tag_with_lexicon(samples, lexicon))
        ),
        "tagger": with_matches(
            samples.withColumn("tagged", tag_entities("text")), "entities", "tagged"
        ),
    }
    count_cols = MATCH_COUNTS + ERROR_COUNTS
    matches = model_matches.select(
        "model", lit(False).alias("is_baseline"), *count_cols
    )
    for name, baseline_matches in baselines.items():
        matches = matches.union(
            baseline_matches.select(lit(name), lit(True), *count_cols)
        )
    return score_corpus(matches, ["model", "is_baseline"])


def type_classifier_epochs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    epochs: int = EPOCHS,
    learning_rate: float = 1.0,
) -> DataFrame:
    """Train a classifier that predicts an entity's type from its characters, and return the losses per epoch.

    Each epoch is saved under ``checkpoints`` so that a rerun can resume, and the best one is saved as ``model``.

    Returns one row per ``epoch`` (0 is the untrained model) with each split's mean cross-entropy after that epoch.
    """
    mentions = explode_mentions(inputs.task_rows(spark, data_dir, *SPLITS))
    out_dir = resolve_output_folder(spark, out_dir, "type_classifier_epochs")
    stage_cache = StageCache(
        spark, out_dir, tables_fingerprint(spark, data_dir, "corpus_rows")
    )
    classifier = TypeClassifier(
        stage_cache.table("examples", build_type_examples(mentions)), learning_rate
    )
    return spark.createDataFrame(
        descent.train(
            classifier, stage_cache.depending_on(learning_rate), epochs
        ).epoch_losses()
    )


def token_model_loss(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Fit a bigram model on the training chats and report its loss per split, separating real labels from placeholders.

    Placeholders are easy to predict, so they can artificially lower a split's loss. Returns one row per ``split`` and
    ``placeholder`` with the ``loss`` and ``perplexity`` over its ``n_pairs`` bigrams.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    rows = inputs.task_rows(spark, data_dir, *SPLITS).withColumn(
        "placeholder", ~has_annotations("output")
    )
    group_cols = ["split", "placeholder"]
    tokens = tokenize_chats(build_instruction_records(rows), tokenizer, *group_cols)
    return compute_bigram_losses(
        tokens,
        group_cols,
        col("split") == TRAIN,
        len(tokenizer.known_ids()),
        tokenizer.end_id,
    )
