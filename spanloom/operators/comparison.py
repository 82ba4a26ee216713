"""Model comparison: pairwise win counts, confidence intervals, and rankings by score and by loss."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

from spanloom.functions.scores import f1
from spanloom.operators.distribution import shuffle_join
from spanloom.operators.ordering import position, with_running_aggregates

_RESAMPLE_BATCH_SIZE = 250


def compare_models_pairwise(scores_df: DataFrame) -> DataFrame:
    """Count per-sample F1 wins and ties for each pair of models. Every model must have a score for every sample.

    Scores are collected into one row per sample. Tasks run vectorized comparisons on them and emit only counts,
    which avoids creating a row per sample and model pair.
    """
    count_cols = ("a_better", "b_better", "n_tied")

    def count_wins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            entries = batch.column(0).flatten()
            f1_matrix = entries.field("f1").to_numpy().reshape(len(batch), -1)
            models = entries.field("model")[: f1_matrix.shape[1]]
            for i in range(len(models) - 1):
                f1_a = f1_matrix[:, [i]]
                f1_b = f1_matrix[:, i + 1 :]
                counts = [
                    (f1_a > f1_b).sum(axis=0),
                    (f1_a < f1_b).sum(axis=0),
                    (f1_a == f1_b).sum(axis=0),
                ]
                columns = [
                    pa.repeat(models[i], f1_b.shape[1]),
                    models[i + 1 :],
                    *counts,
                ]
                yield pa.record_batch(columns, ["model_a", "model_b", *count_cols])

    scores_by_model = sort_array(collect_list(struct("model", "f1")))
    return (
        scores_df.withColumn("f1", f1())
        .groupBy("sample_id")
        .agg(scores_by_model.alias("scores"))
        .select("scores")
        .mapInArrow(
            count_wins,
            "model_a string, model_b string, a_better long, b_better long, n_tied long",
        )
        .groupBy("model_a", "model_b")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def bootstrap_f1(
    scores_df: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Compute each model's micro F1 with a reproducible, sample-level percentile bootstrap confidence interval.

    F1 depends only on each sample's exact match and entity counts. Spark therefore aggregates the samples into a
    histogram of those two counts, and resampling with replacement becomes one multinomial draw over its bins.
    """

    def compute_interval(histogram: pd.DataFrame) -> pd.DataFrame:
        bins = histogram.sort_values(["credit", "entities"])
        counts = bins["count"].to_numpy()
        values = bins[["credit", "entities"]].to_numpy()

        def compute_micro_f1(weights: np.ndarray) -> np.ndarray:
            numerator, denominator = (weights @ values).T
            return numerator / np.maximum(denominator, 1)

        rng, n = np.random.default_rng(seed), counts.sum()
        draws = (
            rng.multinomial(n, counts / n, _RESAMPLE_BATCH_SIZE)
            for _ in range(0, num_resamples, _RESAMPLE_BATCH_SIZE)
        )
        resampled_f1 = [compute_micro_f1(weights) for weights in draws]
        low, high = np.quantile(
            np.concatenate(resampled_f1), [(1 - confidence) / 2, (1 + confidence) / 2]
        )
        return (
            bins[["model"]]
            .head(1)
            .assign(
                n_samples=n, micro_f1=compute_micro_f1(counts), f1_low=low, f1_high=high
            )
        )

    entity_count = col("true_entities") + col("pred_entities")
    return (
        scores_df.groupBy(
            "model",
            (2 * col("exact_matches")).alias("credit"),
            entity_count.alias("entities"),
        )
        .count()
        .groupBy("model")
        .applyInPandas(
            compute_interval,
            "model string, n_samples long, micro_f1 double, f1_low double, f1_high double",
        )
    )


def rank_models(
    totals_df: DataFrame, runs_df: DataFrame, best_losses_df: DataFrame
) -> DataFrame:
    """Rank each model by ``micro_f1`` and, separately, by the best validation loss of its latest run."""
    latest_runs_df = runs_df.groupBy("model").agg(F.max("run_id").alias("run_id"))
    models_df = shuffle_join(
        totals_df.select("model", "micro_f1"), latest_runs_df, "model", "left"
    )
    models_df = shuffle_join(models_df, best_losses_df, "run_id", "left")
    # Negate F1 so that lower is better for both metrics and a single sort produces both rankings.
    sort_keys = {"f1_place": -col("micro_f1"), "loss_place": col("best_eval_loss")}
    unpivoted_df = models_df.withColumns(sort_keys).unpivot(
        models_df.columns, list(sort_keys), "ranking", "value"
    )
    ranked_df = with_running_aggregates(
        unpivoted_df.dropna(subset="value"),
        ["value", "model"],
        {"ahead": position()},
        ["ranking"],
    )
    ranks = [
        F.max(when(col("ranking") == name, col("ahead") + 1)).cast("int").alias(name)
        for name in sort_keys
    ]
    return ranked_df.groupBy("model", "micro_f1", "run_id", "best_eval_loss").agg(
        *ranks
    )
