"""Metrics computed from ``exact_matches``, ``true_entities`` and ``pred_entities``. A zero denominator yields 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from spanloom.functions.basics import ColumnOrName, as_column, ratio


def precision() -> Column:
    return ratio("exact_matches", "pred_entities")


def recall() -> Column:
    return ratio("exact_matches", "true_entities")


def f1(true_positives: ColumnOrName = "exact_matches") -> Column:
    """Compute the F1 score, where ``true_positives`` is the number of entity pairs counted as matches."""
    return ratio(
        2 * as_column(true_positives), col("true_entities") + col("pred_entities")
    )
