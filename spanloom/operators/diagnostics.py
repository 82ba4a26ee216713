"""Error analysis for model predictions. Each operator takes the output of ``match_model_answers``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    greatest,
    lit,
    posexplode,
    when,
)

from spanloom.functions.scores import f1, precision, recall
from spanloom.operators.answers import ANSWER_KEY
from spanloom.operators.distribution import shuffle_join
from spanloom.operators.ordering import top_k_per_group
from spanloom.operators.pairing import pairing
from spanloom.operators.scoring import (
    EXACT,
    FALSE_NEGATIVE,
    FALSE_POSITIVE,
    PARTIAL,
    explode_entity_pairs,
    sum_matches,
)

LENGTH_BUCKETS = (0, 25, 50, 100, 500)


def _count_outcome(outcome: str) -> Column:
    return count_if(col("outcome") == outcome)


def scores_by_type(matches_df: DataFrame) -> DataFrame:
    """Compute strict precision, recall and F1 per model and entity type."""
    counts_df = (
        explode_entity_pairs(matches_df, ["model"])
        .groupBy("model", "type")
        .agg(
            count("gold_entity").alias("true_entities"),
            count("pred_entity").alias("pred_entities"),
            _count_outcome(EXACT).alias("exact_matches"),
        )
    )
    return counts_df.withColumns(
        {"precision_strict": precision(), "recall_strict": recall(), "f1": f1()}
    )


def scores_by_length(
    matches_df: DataFrame,
    group_cols: Sequence[str],
    buckets: Sequence[int] = LENGTH_BUCKETS,
) -> DataFrame:
    """Compute strict and lenient F1 per group and passage length bucket. Lenient F1 also counts partial matches."""
    bucket = greatest(
        lit(buckets[0]), *(when(col("text_length") >= low, low) for low in buckets)
    )
    totals_df = sum_matches(
        matches_df.withColumn("length_band", bucket), [*group_cols, "length_band"]
    )
    lenient_f1 = f1(col("exact_matches") + col("partial_matches"))
    return totals_df.withColumnRenamed("micro_f1", "f1_strict").withColumn(
        "f1_lenient", lenient_f1
    )


def type_confusion(matches_df: DataFrame) -> DataFrame:
    """Compute each model's entity type confusion matrix from exact matches and errors with identical entity text."""
    pair_positions = posexplode(
        pairing("gold", "pred", across_types=True)["of_gold"]
    ).alias("gold_pos", "pred_pos")
    gold = get("gold", "gold_pos")
    pred = get("pred", "pred_pos")
    return (
        matches_df.select("model", "gold", "pred", pair_positions)
        .where(gold["entity"] == pred["entity"])
        .groupBy(
            "model", gold["type"].alias("gold_type"), pred["type"].alias("pred_type")
        )
        .agg(count("*").alias("n"))
    )


def top_errors(matches_df: DataFrame, k: int = 20) -> DataFrame:
    """Return each model's ``k`` most frequent false negatives and ``k`` most frequent false positives."""
    counts_df = (
        explode_entity_pairs(matches_df, ANSWER_KEY)
        .where(col("outcome").isin(FALSE_NEGATIVE, FALSE_POSITIVE))
        .groupBy(
            "model",
            "outcome",
            "type",
            coalesce("gold_entity", "pred_entity").alias("entity"),
        )
        .agg(count("*").alias("n"), count_distinct("sample_id").alias("n_samples"))
    )
    top_k_df = top_k_per_group(
        counts_df, k, [desc("n"), "type", "entity"], ["model", "outcome"]
    )
    return top_k_df.select(
        "model", "outcome", "place", "type", "entity", "n", "n_samples"
    )


def recall_by_seen_status(
    matches_df: DataFrame, training_entities_df: DataFrame
) -> DataFrame:
    """Compute each model's recall on gold entities, split by whether their text is an ``entity`` in the training labels.

    Both sides are aggregated per entity before the join, so frequent entities don't cause skew.
    """
    aggregations = {
        "true_entities": count("*"),
        "exact_matches": _count_outcome(EXACT),
        "partial_matches": _count_outcome(PARTIAL),
    }
    entity_counts_df = (
        explode_entity_pairs(matches_df, ["model"])
        .where(col("gold_entity").isNotNull())
        .groupBy("model", "gold_entity")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    seen_entities_df = training_entities_df.select(
        col("entity").alias("gold_entity"), lit(True).alias("seen")
    ).distinct()
    return (
        shuffle_join(entity_counts_df, seen_entities_df, "gold_entity", "left")
        .fillna({"seen": False})
        .groupBy("model", "seen")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .withColumn("recall_strict", recall())
    )
