"""Deduplicate model attempts on test samples, find unanswered samples and summarize answer formats."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from spanloom.functions.basics import percent
from spanloom.functions.markup import classify_answer_format
from spanloom.operators.distribution import shuffle_join, cross_join_values

ANSWER_KEY = ["model", "sample_id"]
ATTEMPT_ORDER = ["predicted_at", "prediction_id"]


def latest_answers(attempts: DataFrame) -> DataFrame:
    """Return the latest attempt per model and sample by ``predicted_at``, breaking ties by highest ``prediction_id``.

    Uses an aggregation instead of a window so that retries and duplicates are combined before the shuffle.
    """
    value_cols = [
        name for name in attempts.columns if name not in ANSWER_KEY + ATTEMPT_ORDER
    ]
    latest = F.max(struct(*ATTEMPT_ORDER, *value_cols)).alias("last")
    return (
        attempts.groupBy(ANSWER_KEY)
        .agg(latest)
        .select(*ANSWER_KEY, "last.*")
        .select(attempts.columns)
    )


def split_by_time_window(attempts: DataFrame, num_windows: int) -> list[DataFrame]:
    """Split attempts into equal-length time windows. If files are organized by time, each window scans only its own."""
    timestamp = col("predicted_at")
    starts = [
        F.min(timestamp) + (F.max(timestamp) - F.min(timestamp)) / num_windows * index
        for index in range(num_windows)
    ]
    # Collect as strings so that timestamp_ntz values round-trip regardless of the session time zone.
    start_times = attempts.agg(*(start.cast("string") for start in starts)).first()
    start_filters = [
        timestamp >= lit(start).cast("timestamp_ntz") for start in start_times
    ]
    return [
        attempts.where(from_start & ~from_next)
        for from_start, from_next in pairwise([*start_filters, lit(False)])
    ]


def find_unanswered_samples(samples: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each model's unanswered samples with a ``reason``: missing (no attempt) or failed (latest one is null).

    Only ids and a flag are shuffled for each model and sample. Passages are joined to the few rows left after filtering.
    """
    status_df = latest_answers(
        attempts.select(
            *ANSWER_KEY, *ATTEMPT_ORDER, col("predicted").isNull().alias("failed")
        )
    )
    expected_df = cross_join_values(
        samples.select("sample_id"), attempts.select("model"), "sample_id"
    )
    reason = when(col("failed").isNull(), "missing").when(col("failed"), "failed")
    reasons_df = shuffle_join(expected_df, status_df, ANSWER_KEY, "left").select(
        *ANSWER_KEY, reason.alias("reason")
    )
    return shuffle_join(reasons_df.dropna(subset="reason"), samples, "sample_id")


def count_answer_formats(attempts: DataFrame) -> DataFrame:
    """Return the count and percentage of each model's latest answers by format (see ``classify_answer_format``)."""
    formats_df = latest_answers(
        attempts.select(
            *ANSWER_KEY,
            *ATTEMPT_ORDER,
            classify_answer_format("predicted").alias("format"),
        )
    )
    counts_df = formats_df.groupBy("model", "format").agg(count("*").alias("n"))
    # Each window partition has at most six rows, one per format.
    return counts_df.withColumn(
        "pct", percent("n", F.sum("n").over(Window.partitionBy("model")))
    )
