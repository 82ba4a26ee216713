"""Softmax regression that predicts an entity's type from its characters."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, count_if, explode, split

from spanloom.formats import ENTITY_TYPES
from spanloom.models.descent import (
    PassResult,
    ModelState,
    TrainableModel,
    log_softmax,
    run_pass,
)
from spanloom.operators.entities import filter_supported_mentions


def build_type_examples(mentions_df: DataFrame) -> DataFrame:
    """Return one row per split and entity, with its distinct ``characters`` and per-type mention ``counts``.

    Duplicate mentions become sample weights, so the cost of an epoch doesn't depend on entity frequency.
    """
    type_counts = array(
        *(count_if(col("type") == entity_type) for entity_type in ENTITY_TYPES)
    )
    entity_counts_df = (
        filter_supported_mentions(mentions_df)
        .groupBy("split", "entity")
        .agg(type_counts.alias("counts"))
    )
    return entity_counts_df.select(
        "split", array_distinct(split("entity", "")).alias("characters"), "counts"
    )


def _batch_loss(
    alphabet: pa.Array,
    weights: np.ndarray,
    batch: pa.RecordBatch,
    gradient: np.ndarray | None,
) -> tuple[float, float]:
    lengths = batch.column("characters").value_lengths().to_numpy()
    char_indices = pc.index_in(
        batch.column("characters").flatten(), alphabet
    ).to_numpy()
    counts = batch.column("counts").flatten().to_numpy().reshape(len(batch), -1)
    log_probs = log_softmax(
        np.add.reduceat(weights[char_indices], np.cumsum(lengths) - lengths)
    )
    if gradient is not None:
        logit_gradients = np.exp(log_probs) * counts.sum(axis=1, keepdims=True) - counts
        np.add.at(gradient, char_indices, np.repeat(logit_gradients, lengths, axis=0))
    return -(counts * log_probs).sum(), counts.sum()


class TypeClassifier(TrainableModel):
    """Linear classifier with one zero-initialized weight per character and type, and no bias or regularization.

    Each epoch is one full-batch gradient step. Unicode has about a million characters, which caps the weights at 54 MB.
    """

    key_name = "character"

    def __init__(self, examples_df: DataFrame, learning_rate: float = 1.0):
        self.examples = examples_df
        self.learning_rate = learning_rate
        self.keys = (
            examples_df.select(explode("characters"))
            .distinct()
            .toArrow()
            .column(0)
            .combine_chunks()
            .sort()
        )
        self._latest: tuple[ModelState, PassResult] | None = None

    def initial_state(self) -> ModelState:
        return {"weights": np.zeros((len(self.keys), len(ENTITY_TYPES)))}

    def run_epoch(self, state: ModelState) -> ModelState:
        return {
            "weights": state["weights"]
            - self.learning_rate * self._pass(state).gradient
        }

    def losses(self, state: ModelState) -> dict[str, float | None]:
        return self._pass(state).losses

    def _pass(self, state: ModelState) -> PassResult:
        """Run and cache one pass over the data, which provides both this epoch's losses and the next one's gradient."""
        if self._latest is None or self._latest[0] is not state:
            self._latest = state, run_pass(
                self.examples, state["weights"], partial(_batch_loss, self.keys)
            )
        return self._latest[1]
