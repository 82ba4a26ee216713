"""Data-parallel gradient descent: weights are broadcast, tasks score their examples, and Spark sums the gradients.

The weights have one row per character, so their size is bounded by the alphabet rather than the corpus.
"""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spanloom.formats import SPLITS, TRAIN, VALIDATION
from spanloom.sources.stages import StageCache

log = logging.getLogger(__name__)

# Takes the weights and a batch of examples, and returns the total loss and the example count. If the third argument
# is an array, the gradient of the total loss is accumulated into it in place.
BatchLoss = Callable[
    [np.ndarray, pa.RecordBatch, np.ndarray | None], tuple[float, float]
]
ModelState = dict[str, np.ndarray]

_SLICE_VALUES = 1 << 17


class PassResult(NamedTuple):
    """The mean loss per split (None for an empty split) and the gradient of the mean training loss."""

    losses: dict[str, float | None]
    gradient: np.ndarray


def run_pass(
    examples: DataFrame,
    weights: np.ndarray,
    batch_loss: BatchLoss,
    with_gradient: bool = True,
) -> PassResult:
    """Score all ``examples``, which must have a ``split`` column. Only partial sums are shuffled, not the examples."""
    weights_bc = examples.sparkSession.sparkContext.broadcast(weights)
    n_weights = weights.size

    def unpack_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a task's flat accumulator into views of the gradient and the per-split loss and count."""
        return sums[:n_weights], sums[n_weights:].reshape(len(SPLITS), 2)

    def add_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        gradient, totals = unpack_sums(sums)
        for total, split in zip(totals, SPLITS):
            rows = batch.filter(pc.equal(batch.column("split"), split))
            if len(rows):
                needs_grad = with_gradient and split == TRAIN
                total += batch_loss(
                    weights_bc.value,
                    rows,
                    gradient.reshape(weights_bc.value.shape) if needs_grad else None,
                )

    gradient, totals = unpack_sums(
        _sum_over_tasks(examples, add_batch, n_weights + 2 * len(SPLITS))
    )
    weights_bc.destroy()
    losses = {
        split: loss / n if n else None
        for split, (loss, n) in zip(SPLITS, totals.tolist())
    }
    return PassResult(
        losses, gradient.reshape(weights.shape) / max(totals[SPLITS.index(TRAIN), 1], 1)
    )


def _sum_over_tasks(
    df: DataFrame, add_batch: Callable[[np.ndarray, pa.RecordBatch], None], size: int
) -> np.ndarray:
    """Accumulate each task's batches into a local vector, then sum the vectors slice by slice on the executors."""

    def to_batch(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([[start], [values.tobytes()]], ["start", "values"])

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            add_batch(sums, batch)
        for start in range(0, size, _SLICE_VALUES):
            if (values := sums[start : start + _SLICE_VALUES]).any():
                yield to_batch(start, values)

    def sum_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            np.frombuffer(values.as_buffer())
            for batch in batches
            for values in batch.column("values")
        )
        yield to_batch(key[0].as_py(), sum(slices))

    schema = "start long, values binary"
    total = np.zeros(size)
    for start, values in (
        df.mapInArrow(accumulate, schema)
        .groupBy("start")
        .applyInArrow(sum_slices, schema)
        .collect()
    ):
        total[start : start + _SLICE_VALUES] = np.frombuffer(values)
    return total


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


class TrainableModel(ABC):
    """Base class for trainable models. The state is a dict of matrices, each with one row per sorted ``keys`` entry."""

    key_name: str
    keys: pa.Array

    @abstractmethod
    def initial_state(self) -> ModelState:
        """Return the untrained state."""

    @abstractmethod
    def run_epoch(self, state: ModelState) -> ModelState:
        """Train for one epoch and return the updated state."""

    @abstractmethod
    def losses(self, state: ModelState) -> dict[str, float | None]:
        """Return the mean loss per split."""


@dataclass(frozen=True)
class LossHistory:
    """The loss per split after each epoch. Epoch 0 is the untrained model."""

    epochs: list[dict[str, float | None]]

    @property
    def best_epoch(self) -> int:
        """The epoch with the lowest validation loss, or the last epoch if there is no validation loss."""
        losses = {index: epoch[VALIDATION] for index, epoch in enumerate(self.epochs)}
        return min(
            (index for index in losses if losses[index] is not None),
            key=losses.get,
            default=max(losses),
        )

    def epoch_losses(self) -> pa.Table:
        """Return ``epoch``, ``train_loss`` and ``eval_loss``, with losses measured on the full split after each epoch."""
        curves = [
            pa.array([epoch[split] for epoch in self.epochs], pa.float64())
            for split in SPLITS
        ]
        return pa.table(
            [pa.array(range(len(self.epochs)), pa.int32()), *curves],
            ["epoch", "train_loss", "eval_loss"],
        )


def train(model: TrainableModel, stages: StageCache, epochs: int) -> LossHistory:
    """Train up to ``epochs`` epochs and save the best epoch's state as the ``model`` stage.

    The state is saved under ``checkpoints`` after every epoch, and later calls resume from the latest checkpoint.
    """
    spark, state, losses = stages.spark, model.initial_state(), []
    schema = spark.createDataFrame(_state_to_table(model, state)[:0]).schema
    checkpoints = [f"checkpoints/epoch-{epoch:03d}" for epoch in range(epochs + 1)]

    while len(losses) <= epochs and stages.is_finished(checkpoints[len(losses)]):
        losses.append(json.loads(stages.note(checkpoints[len(losses)])))
    if losses:
        log.info("resuming after epoch %d", len(losses) - 1)
        saved = (
            stages.read(checkpoints[len(losses) - 1], schema)
            .toArrow()
            .sort_by(model.key_name)
        )
        state = {
            name: np.array(pc.list_flatten(saved[name])).reshape(matrix.shape)
            for name, matrix in state.items()
        }

    for epoch in range(len(losses), epochs + 1):
        state = model.run_epoch(state) if epoch else state
        losses.append(model.losses(state))
        log.info("epoch %d: %s", epoch, losses[-1])
        state_df = spark.createDataFrame(_state_to_table(model, state)).coalesce(1)
        stages.write(checkpoints[epoch], state_df, note=json.dumps(losses[-1]))

    history = LossHistory(losses)
    best_epoch = history.best_epoch
    stages.write(
        "model",
        stages.read(checkpoints[best_epoch], schema),
        note=json.dumps({"epoch": best_epoch}),
    )
    return history


def _state_to_table(model: TrainableModel, state: ModelState) -> pa.Table:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return pa.table(
        {
            model.key_name: model.keys,
            **{name: to_list_array(matrix) for name, matrix in state.items()},
        }
    )
