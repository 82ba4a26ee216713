"""Tests for loss log analytics, using a five-epoch run that overfits from its first evaluation onward."""

from datetime import datetime, timedelta

import pytest

from spanloom.operators import runs
from tests.helpers import as_tuples, table

# The run logs epoch and training loss every 20 steps, and validation loss every 100 steps.
EPOCHS = [
    0.24,
    0.47,
    0.71,
    0.94,
    1.18,
    1.41,
    1.65,
    1.88,
    2.12,
    2.35,
    2.59,
    2.82,
    3.06,
    3.29,
    3.53,
    3.77,
    4.00,
    4.24,
    4.47,
    4.71,
    4.94,
]
TRAIN_LOSSES = [
    0.9188,
    0.7053,
    0.6320,
    0.6538,
    0.5569,
    0.5291,
    0.5298,
    0.5377,
    0.4556,
    0.4088,
    0.3662,
    0.3762,
    0.3404,
    0.2460,
    0.2658,
    0.2553,
    0.2495,
    0.2033,
    0.1796,
    0.1761,
    0.1713,
]
EVAL_LOSSES = {100: 1.0873, 200: 1.1693, 300: 1.2619, 400: 1.3314}
START = datetime(2026, 1, 1)


def line(step, train_loss, eval_loss=None, epoch=None, second=0):
    values = {
        "step": step,
        "epoch": epoch,
        "train_loss": train_loss,
        "eval_loss": eval_loss,
    }
    return {"run_id": 1, **values, "logged_at": START + timedelta(seconds=second)}


def current_log_lines(spark, rows):
    return runs.current_lines(table(spark, "loss_logs", rows))


@pytest.fixture(scope="module")
def lines(spark):
    points = zip(range(20, 440, 20), EPOCHS, TRAIN_LOSSES, strict=True)
    return current_log_lines(
        spark,
        [
            line(step, loss, EVAL_LOSSES.get(step), epoch)
            for step, epoch, loss in points
        ],
    )


def test_loss_summary_and_min_loss_point(lines):
    assert as_tuples(runs.loss_summary(lines)) == [
        (1, 0.9188, 0.1713, pytest.approx(81.3561, abs=0.0001))
    ]
    assert as_tuples(runs.min_loss_point(lines)) == [(1, 420, 4.94, 0.1713)]


def test_evaluations_are_numbered_in_order(lines):
    assert as_tuples(runs.eval_checkpoints(lines).select("idx", "epoch")) == list(
        enumerate([1.18, 2.35, 3.53, 4.71])
    )
    assert as_tuples(runs.curve_points(lines).groupBy("curve").count()) == [
        ("train", 21),
        ("validation", 4),
    ]


def test_best_step_can_differ_from_best_saved_checkpoint(lines):
    assert as_tuples(runs.best_checkpoint(lines)) == [(1, 100, 1.0873, 200, 1.1693)]
    assert as_tuples(runs.best_checkpoint(lines, save_every=500)) == [
        (1, 100, 1.0873, None, None)
    ]


def test_early_stopping_triggers_at_third_evaluation(lines):
    assert as_tuples(runs.detect_overfitting(lines)) == [(1, 100, True, 300, 120)]


def test_relogged_step_overrides_previous_best_loss(spark):
    log_rows = [
        line(100, 1.0, 0.1),
        line(100, 0.9, float("nan"), second=5),
        line(200, 0.8, 0.5),
        line(300, None, 0.5),
    ]
    assert as_tuples(runs.compute_run_states(current_log_lines(spark, log_rows))) == [
        (1, 300, None, 200, 0.5, 1)
    ]


@pytest.mark.parametrize("power", [0.0, -0.5])
def test_forecast_recovers_exact_power_law(spark, power):
    forecast = runs.forecast_losses(
        current_log_lines(spark, [line(step, 3 * step**power) for step in (10, 20, 50)])
    ).first()
    assert (forecast.fitted_loss, forecast.forecast_loss) == pytest.approx(
        (3 * 50**power, 3 * 100**power)
    )
