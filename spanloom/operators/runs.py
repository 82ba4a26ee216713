"""Analytics over the loss logs of many training runs.

Deduplicate a raw log with ``current_lines`` first. The other operators take its output as ``metrics``, with one row
per run and step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    lit,
    max_by,
    min_by,
    regr_slope,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from spanloom.formats import SAVE_STEPS
from spanloom.functions.basics import finite_or_null, percent
from spanloom.operators.distribution import shuffle_join, join_lookup
from spanloom.operators.ordering import (
    running_max,
    lowest,
    position,
    with_running_aggregates,
)

MAX_EPOCH = 1_000_000

TRAIN_CURVE = "train_curve"
EVAL_CURVE = "eval_curve"
LOWEST = "lowest"
TRAIN_BAR, EVAL_BAR = "train_bar", "eval_bar"

_STEP_BUCKET_BITS = 16


def current_lines(log: DataFrame) -> DataFrame:
    """Keep the latest entry per run and step, since resumed runs log steps again. Non-finite losses become null."""
    values = {
        "epoch": col("epoch"),
        "train_loss": finite_or_null("train_loss"),
        "eval_loss": finite_or_null("eval_loss"),
    }
    return log.groupBy("run_id", "step").agg(
        *(max_by(value, "logged_at").alias(name) for name, value in values.items()),
        F.max("logged_at").alias("logged_at"),
    )


def _min_loss_struct(
    loss_col: str, *extra_cols: str, among: Column | None = None
) -> Column:
    """Return a struct of ``loss``, ``step`` and ``extra_cols`` at the minimum loss, breaking ties by earliest step."""
    is_eligible = (
        col(loss_col).isNotNull()
        if among is None
        else col(loss_col).isNotNull() & among
    )
    return F.min(
        when(is_eligible, struct(col(loss_col).alias("loss"), "step", *extra_cols))
    )


def _filter_evaluations(metrics: DataFrame) -> DataFrame:
    return metrics.where(col("eval_loss").isNotNull())


def _loss_change_columns() -> list[Column]:
    initial = min_by("train_loss", "step")
    final = max_by("train_loss", "step")
    reduction = percent(initial - final, initial)
    return [
        initial.alias("initial_loss"),
        final.alias("final_loss"),
        reduction.alias("reduction_pct"),
    ]


def loss_summary(metrics: DataFrame) -> DataFrame:
    """Return each run's training loss at its first and last step, and the percentage reduction."""
    return metrics.groupBy("run_id").agg(*_loss_change_columns())


def min_loss_point(metrics: DataFrame) -> DataFrame:
    """Return the step and epoch of each run's minimum training loss. Runs without a training loss are omitted."""
    best = _min_loss_struct("train_loss", "epoch")
    return (
        metrics.where(col("train_loss").isNotNull())
        .groupBy("run_id")
        .agg(
            best["step"].alias("step"),
            best["epoch"].alias("epoch"),
            best["loss"].alias("train_loss"),
        )
    )


def run_summaries(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute ``loss_summary``, ``min_loss_point``, step and evaluation counts, and elapsed seconds in one pass."""
    best = _min_loss_struct("train_loss", "epoch")
    summaries = metrics.groupBy("run_id").agg(
        F.max("step").alias("total_steps"),
        *_loss_change_columns(),
        best["loss"].alias("min_loss"),
        best["step"].alias("min_loss_step"),
        best["epoch"].alias("min_loss_epoch"),
        count("eval_loss").alias("n_evals"),
        F.max("logged_at").alias("ended_at"),
    )
    elapsed_seconds = (
        (col("ended_at") - col("started_at")).cast("decimal(24,6)").cast("double")
    )
    joined_df = shuffle_join(
        summaries, runs.select("run_id", "started_at"), "run_id", "left"
    )
    return joined_df.withColumn("training_seconds", elapsed_seconds).drop(
        "started_at", "ended_at"
    )


def curve_points(metrics: DataFrame) -> DataFrame:
    """Unpivot each run's ``train`` and ``validation`` curves to long format for charting, with one row per point."""
    curves = [col("train_loss").alias("train"), col("eval_loss").alias("validation")]
    return metrics.unpivot(["run_id", "step", "epoch"], curves, "curve", "loss").where(
        col("loss").isNotNull()
    )


def eval_checkpoints(metrics: DataFrame) -> DataFrame:
    """Return the steps that have a validation loss, with their training loss and a zero-based ``idx`` per run."""
    indexed_df = with_running_aggregates(
        _filter_evaluations(metrics),
        ["step"],
        {"idx": position()},
        group_by=["run_id"],
        dense=True,
    )
    return indexed_df.select(
        "run_id", col("idx").cast("int"), "step", "epoch", "train_loss", "eval_loss"
    )


def build_chart_marks(metrics: DataFrame) -> DataFrame:
    """Return each run's chart data, with one row per mark: ``series``, ``step``, ``x``, ``loss`` and ``epoch``.

    The two curves and the ``lowest`` training point use the epoch as ``x`` and skip rows without a finite epoch.
    The two bars of a checkpoint use its index as ``x``.
    """
    metrics = metrics.withColumn("epoch", finite_or_null("epoch"))
    valid_epoch_df = metrics.where(col("epoch").isNotNull())

    def to_marks(
        df: DataFrame, x_col: str, loss_by_series: dict[str, str]
    ) -> DataFrame:
        id_cols = ["run_id", "step", col(x_col).cast("double").alias("x"), "epoch"]
        value_cols = [
            col(loss_col).alias(series) for series, loss_col in loss_by_series.items()
        ]
        long_df = df.unpivot(id_cols, value_cols, "series", "loss")
        return long_df.where(col("loss").isNotNull()).select(
            "run_id", "series", "step", "x", "loss", "epoch"
        )

    return (
        to_marks(
            valid_epoch_df,
            "epoch",
            {TRAIN_CURVE: "train_loss", EVAL_CURVE: "eval_loss"},
        )
        .union(
            to_marks(min_loss_point(valid_epoch_df), "epoch", {LOWEST: "train_loss"})
        )
        .union(
            to_marks(
                eval_checkpoints(metrics),
                "idx",
                {TRAIN_BAR: "train_loss", EVAL_BAR: "eval_loss"},
            )
        )
    )


def best_checkpoint(
    metrics: DataFrame, runs: DataFrame | None = None, save_every: int = SAVE_STEPS
) -> DataFrame:
    """Return each evaluated run's step with the lowest validation loss, both overall and among saved checkpoints.

    A run saves at multiples of its ``save_steps`` in ``runs``, falling back to ``save_every`` if that value is
    missing or not positive.
    """
    evaluations = _filter_evaluations(metrics)
    interval = lit(save_every)
    if runs is not None:
        intervals = runs.select("run_id", "save_steps").where(col("save_steps") > 0)
        evaluations = join_lookup(
            evaluations, intervals, "run_id", salt_by="step", how="left"
        )
        interval = coalesce("save_steps", interval)
    best = _min_loss_struct("eval_loss")
    best_saved = _min_loss_struct("eval_loss", among=col("step") % interval == 0)
    return evaluations.groupBy("run_id").agg(
        best["step"].alias("best_step"),
        best["loss"].alias("best_eval_loss"),
        best_saved["step"].alias("saved_step"),
        best_saved["loss"].alias("saved_eval_loss"),
    )


def detect_overfitting(metrics: DataFrame) -> DataFrame:
    """Flag evaluated runs that overfit, and find the step at which early stopping with a patience of two would trigger.

    A run overfit if its last evaluation has a higher validation loss and a lower training loss than its best one.
    """
    prior_aggs = {
        "best": lowest(struct(col("eval_loss").alias("loss"), "step")),
        "previous_step": running_max("step"),
    }
    history = with_running_aggregates(
        _filter_evaluations(metrics),
        ["step"],
        prior_aggs,
        group_by=["run_id"],
        dense=True,
    )
    # The previous evaluation was an improvement if and only if it is the best so far.
    should_stop = (col("eval_loss") >= col("best.loss")) & (
        col("best.step") < col("previous_step")
    )
    best = _min_loss_struct("eval_loss", "train_loss")
    is_overfit = (max_by("eval_loss", "step") > best["loss"]) & (
        max_by("train_loss", "step") < best["train_loss"]
    )
    results = history.groupBy("run_id").agg(
        best["step"].alias("best_step"),
        coalesce(is_overfit, lit(False)).alias("overfit"),
        F.min(when(should_stop, col("step"))).alias("stop_step"),
    )
    last_steps = metrics.groupBy("run_id").agg(F.max("step").alias("last_step"))
    steps_saved = zeroifnull(col("last_step") - col("stop_step"))
    return shuffle_join(results, last_steps, "run_id").select(
        *results.columns, steps_saved.alias("steps_saved")
    )


def compute_run_states(metrics: DataFrame) -> DataFrame:
    """Return each run's last step and loss, its best evaluation and the number of evaluations since the best.

    Runs are pre-aggregated into buckets of 65,536 steps, so a very long run is spread across tasks.
    """
    buckets = metrics.groupBy("run_id", shiftright("step", _STEP_BUCKET_BITS)).agg(
        F.max("step").alias("last_step"),
        max_by("train_loss", "step").alias("last_train_loss"),
        _min_loss_struct("eval_loss").alias("best"),
        collect_list(when(col("eval_loss").isNotNull(), col("step"))).alias(
            "evaluated"
        ),
    )
    later_buckets = (
        Window.partitionBy("run_id")
        .orderBy(desc("last_step"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    evals_since_bucket_best = array_size(
        F.filter("evaluated", lambda step: step > col("best.step"))
    )
    return (
        buckets.withColumn(
            "since",
            evals_since_bucket_best
            + zeroifnull(F.sum(array_size("evaluated")).over(later_buckets)),
        )
        .groupBy("run_id")
        .agg(
            F.max("last_step").alias("last_step"),
            max_by("last_train_loss", "last_step").alias("last_train_loss"),
            F.min("best")["step"].alias("best_step"),
            F.min("best")["loss"].alias("best_eval_loss"),
            zeroifnull(min_by("since", "best")).alias("evals_since_best"),
        )
    )


def best_losses(metrics: DataFrame) -> DataFrame:
    """Return each run's lowest validation loss, or null if it was never evaluated."""
    return metrics.groupBy("run_id").agg(F.min("eval_loss").alias("best_eval_loss"))


def build_leaderboard(
    metrics: DataFrame, runs: DataFrame, hyperparameters: Sequence[str]
) -> DataFrame:
    """Return the mean and minimum of the runs' best validation losses for each hyperparameter combination."""
    score = col("best_eval_loss")
    return (
        shuffle_join(runs, best_losses(metrics), "run_id", "left")
        .groupBy(*hyperparameters)
        .agg(
            count("*").alias("n_runs"),
            count(score).alias("n_scored"),
            avg(score).alias("mean_score"),
            F.min(score).alias("best_score"),
            F.min(when(score.isNotNull(), struct(score, "run_id")))["run_id"].alias(
                "best_run_id"
            ),
        )
    )


def epoch_curves(metrics: DataFrame) -> DataFrame:
    """Aggregate to one point per run and whole epoch, so that runs of different lengths share an axis."""
    return (
        metrics.where((col("epoch") > 0) & (col("epoch") <= MAX_EPOCH))
        .groupBy("run_id", ceil("epoch").cast("int").alias("epoch_no"))
        .agg(
            count("*").alias("n_points"),
            avg("train_loss").alias("mean_train_loss"),
            max_by("eval_loss", when(col("eval_loss").isNotNull(), col("step"))).alias(
                "last_eval_loss"
            ),
        )
    )


def forecast_losses(
    metrics: DataFrame, horizon: float = 2.0, min_points: int = 3
) -> DataFrame:
    """Fit a least-squares power law to each run's training loss and extrapolate to ``horizon`` times its last step."""
    x, y = F.log("step"), F.log("train_loss")

    def predict_loss(step_factor: float) -> Column:
        return exp(
            avg(y) + regr_slope(y, x) * (F.max(x) + math.log(step_factor) - avg(x))
        )

    return (
        metrics.where((col("step") > 0) & (col("train_loss") > 0))
        .groupBy("run_id")
        .agg(
            count("*").alias("n_points"),
            F.max("step").alias("last_step"),
            predict_loss(1).alias("fitted_loss"),
            predict_loss(horizon).alias("forecast_loss"),
        )
        .where(col("n_points") >= min_points)
    )
