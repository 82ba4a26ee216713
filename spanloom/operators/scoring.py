"""Score predicted entities against gold entities, per sample and in aggregate.

Each of a sample's ``true_entities`` is matched to at most one of its ``pred_entities``. ``exact_matches`` have the
same type and text; ``partial_matches`` have the same type, and one text contains the other. Unmatched predictions
are ``false_positives``, and unmatched gold entities are ``false_negatives``.

Scoring is strict: only exact matches count as correct. A partial match counts as neither correct nor an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    length,
    posexplode,
    when,
)

from spanloom.functions.basics import coalesce_array
from spanloom.functions.scores import f1, precision, recall
from spanloom.operators.answers import ANSWER_KEY, latest_answers
from spanloom.operators.distribution import shuffle_join, cross_join_values
from spanloom.operators.entities import parse_entities
from spanloom.operators.pairing import UNPAIRED, pairing

EXACT = "exact"
PARTIAL = "partial"
FALSE_POSITIVE = "false_positive"
FALSE_NEGATIVE = "false_negative"
EXACT_COUNTS = ("true_entities", "pred_entities", "exact_matches")
MATCH_COUNTS = (*EXACT_COUNTS, "partial_matches")
ERROR_COUNTS = ("false_positives", "false_negatives")
SCORE_COLUMNS = (
    "sample_id",
    "text_length",
    *MATCH_COUNTS,
    *ERROR_COUNTS,
    "precision_strict",
    "recall_strict",
)


def _filter_valid_entities(entities_col: str) -> Column:
    return F.filter(
        coalesce_array(entities_col),
        lambda entity: entity["type"].isNotNull() & entity["entity"].isNotNull(),
    )


def with_matches(
    df: DataFrame, gold_col: str, pred_col: str, exact_only: bool = False
) -> DataFrame:
    """Match two entity array columns and add the ``pairing`` and its six counts.

    The arrays are returned as ``gold`` and ``pred``, excluding entities with a null type or text. A null array is
    treated as empty. Strict scores do not need partial matches, so ``exact_only`` skips them and adds only the three
    ``EXACT_COUNTS``.
    """
    other_cols = [name for name in df.columns if name not in (gold_col, pred_col)]
    entities_df = df.select(
        *other_cols,
        _filter_valid_entities(gold_col).alias("gold"),
        _filter_valid_entities(pred_col).alias("pred"),
    )
    n_gold, n_pred = (array_size(side).cast("long") for side in ("gold", "pred"))
    n_exact = col("pairing.exact")
    n_partial = col("pairing.partial")
    counts = (
        n_gold,
        n_pred,
        n_exact,
        n_partial,
        n_pred - n_exact - n_partial,
        n_gold - n_exact - n_partial,
    )
    paired_df = entities_df.withColumn(
        "pairing", pairing("gold", "pred", exact_only=exact_only)
    )
    return paired_df.withColumns(
        dict(zip(EXACT_COUNTS if exact_only else MATCH_COUNTS + ERROR_COUNTS, counts))
    )


def match_entities(
    gold: DataFrame,
    pred: DataFrame,
    key: str | list[str] = "sample_id",
    exact_only: bool = False,
) -> DataFrame:
    """Join two tables, each with an ``entities`` column and one row per key, and apply ``with_matches``.

    This is a left join from the gold table: a missing prediction is treated as empty, and predictions without a gold
    sample are ignored.
    """
    join_keys = [key] if isinstance(key, str) else key
    predictions = pred.select(*join_keys, col("entities").alias("_predicted"))
    return with_matches(
        shuffle_join(gold, predictions, join_keys, "left"),
        "entities",
        "_predicted",
        exact_only,
    )


def match_model_answers(
    samples: DataFrame, attempts: DataFrame, exact_only: bool = False
) -> DataFrame:
    """Apply ``match_entities`` to every model's latest answer to every sample, including unanswered samples.

    Both sides of the join are unique by model and sample, and the text is replaced with its length before the join.
    """
    samples_with_length = samples.withColumn(
        "text_length", length("text").cast("long")
    ).drop("text")
    gold = cross_join_values(samples_with_length, attempts.select("model"), "sample_id")
    return match_entities(
        gold,
        parse_entities(latest_answers(attempts), "predicted"),
        ANSWER_KEY,
        exact_only,
    )


def explode_entity_pairs(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per pair or unpaired entity, with its ``outcome``. A missing side has position -1 and null text."""
    index = col("index")
    partner = col("partner")
    n_gold = array_size("gold")
    partners = posexplode(concat("pairing.of_gold", "pairing.of_pred")).alias(
        "index", "partner"
    )
    positions = {
        "gold_pos": when(index < n_gold, index).otherwise(UNPAIRED),
        "pred_pos": when(index < n_gold, partner).otherwise(index - n_gold),
    }
    gold = get("gold", "gold_pos")
    pred = get("pred", "pred_pos")
    outcome = (
        when(col("gold_pos") == UNPAIRED, FALSE_POSITIVE)
        .when(col("pred_pos") == UNPAIRED, FALSE_NEGATIVE)
        .when(gold["entity"] == pred["entity"], EXACT)
        .otherwise(PARTIAL)
    )
    # Each pair is emitted from the gold side, so keep only unpaired predictions to avoid duplicates.
    exploded_df = matches.select(*keys, "gold", "pred", partners).where(
        (index < n_gold) | (partner == UNPAIRED)
    )
    return exploded_df.withColumns(positions).select(
        *keys,
        *positions,
        outcome.alias("outcome"),
        coalesce(gold["type"], pred["type"]).alias("type"),
        gold["entity"].alias("gold_entity"),
        pred["entity"].alias("pred_entity"),
    )


def score_samples(
    matches: DataFrame, text_col: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns followed by the ten score columns. Pass ``text_col`` if ``text_length`` is missing."""
    if text_col:
        matches = matches.withColumn("text_length", length(text_col).cast("long"))
    scores = matches.withColumns(
        {"precision_strict": precision(), "recall_strict": recall()}
    )
    return scores.select(*keep, *SCORE_COLUMNS)


def sum_matches(
    scores: DataFrame, by: Sequence[str], count_as: str = "n_samples"
) -> DataFrame:
    """Return the row count, the sums of the four match counts and ``micro_f1`` per group."""
    sums = scores.groupBy(*by).agg(
        count("*").alias(count_as), *(F.sum(name).alias(name) for name in MATCH_COUNTS)
    )
    return sums.withColumn("micro_f1", f1())


def score_corpus(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return totals with micro-averaged scores (from summed counts) and macro-averaged scores (means over samples)."""
    metrics = {"precision": precision(), "recall": recall(), "f1": f1()}
    count_cols = MATCH_COUNTS + ERROR_COUNTS
    totals = scores.groupBy(*by).agg(
        count("*").alias("n_samples"),
        *(F.sum(name).alias(name) for name in count_cols),
        *(avg(value).alias(f"macro_{name}") for name, value in metrics.items()),
    )
    micro_cols = [value.alias(f"micro_{name}") for name, value in metrics.items()]
    return totals.select(
        *by,
        "n_samples",
        *count_cols,
        *micro_cols,
        *(f"macro_{name}" for name in metrics),
    )
