"""Jobs that summarize and compare training runs from their loss logs.

A resumed run logs some steps again, so only the latest line per step is kept. NaN and infinite losses become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanloom.operators import charts, pages, runs
from spanloom.sources import storage
from spanloom.sources.corpus import load
from spanloom.sources.files import export_html, save_table
from spanloom.sources.workspace import computed_once, resolve_output_folder


def _load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.current_lines(load(spark, data_dir, "loss_logs"))


def training_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each run's loss, step and duration statistics as ``summaries``, and its loss curve points as ``curves``.

    Returns one row per ``run_id``: the initial, final and minimum training loss, the ``reduction_pct`` from initial to
    final, and the ``training_seconds`` from the run's start to its last log line.
    """
    run_configs = load(spark, data_dir, "training_runs")
    out_dir = resolve_output_folder(spark, out_dir, "training_report")
    with computed_once(_load_log_lines(spark, data_dir)) as logs:
        save_table(runs.curve_points(logs), out_dir, "curves")
        return save_table(runs.run_summaries(logs, run_configs), out_dir, "summaries")


def training_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, per_page: int = 500
) -> DataFrame:
    """Render each run's metrics and loss chart as HTML, saved per run in ``sections`` and paginated in ``pages``.

    Returns ``run_id`` and the section's ``html``.
    """
    run_configs = load(spark, data_dir, "training_runs")
    out_dir = resolve_output_folder(spark, out_dir, "training_pages")
    with computed_once(_load_log_lines(spark, data_dir)) as logs:
        sections = pages.render_run_sections(
            runs.run_summaries(logs, run_configs),
            pages.render_loss_charts(runs.curve_points(logs)),
        )
        sections = save_table(sections, out_dir, "sections")
    export_html(
        sections, storage.join(out_dir, "pages"), pages.PAGE_HEAD, per_page, ["run_id"]
    )
    return sections


def training_charts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, per_page: int = 600
) -> DataFrame:
    """Plot each run's training loss with its minimum, its validation loss, and both losses at each checkpoint.

    The charts are saved as SVG in the ``pictures`` table and exported as HTML files to ``pages``.

    Returns the plotted data, also saved as ``marks``: one row per ``run_id``, ``series`` and ``step`` with its ``loss``
    and ``x``, which is the epoch for curves and the checkpoint index for bars.
    """
    out_dir = resolve_output_folder(spark, out_dir, "training_charts")
    with computed_once(_load_log_lines(spark, data_dir)) as logs:
        marks = save_table(runs.build_chart_marks(logs), out_dir, "marks")
    rendered_charts = save_table(
        charts.render_charts(marks), out_dir, "pictures"
    ).withColumnRenamed("svg", "html")
    sorted_charts = rendered_charts.orderBy("run_id", "chart", "part")
    export_html(
        sorted_charts, storage.join(out_dir, "pages"), pages.PAGE_HEAD, per_page
    )
    return marks.drop("epoch")


def eval_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's evaluations in step order, with their training and validation losses.

    Returns one row per ``run_id`` and ``idx``, the zero-based index of the evaluation within the run.
    """
    return runs.eval_checkpoints(_load_log_lines(spark, data_dir))


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's step with the lowest validation loss, both overall and among saved checkpoints.

    Runs evaluate more often than they save, so ``best_step`` may have no checkpoint; load ``saved_step`` instead.
    Returns one row per evaluated run.
    """
    return runs.best_checkpoint(
        _load_log_lines(spark, data_dir), load(spark, data_dir, "training_runs")
    )


def overfitting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag overfitting runs, and report where early stopping would have triggered and how many steps it would save.

    Returns one row per evaluated run. ``overfit`` means that training loss fell while validation loss rose after
    ``best_step``. ``stop_step`` is the first step at which two consecutive evaluations failed to improve, if any.
    """
    return runs.detect_overfitting(_load_log_lines(spark, data_dir))


def hyperparameter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare combinations of LoRA rank, learning rate and epoch count by their runs' best validation loss.

    Returns one row per combination in ``training_runs``. ``n_runs`` counts its runs and ``n_scored`` counts those that
    were evaluated. A run's score is its lowest validation loss.
    """
    hyperparameters = ["lora_rank", "learning_rate", "num_train_epochs"]
    return runs.build_leaderboard(
        _load_log_lines(spark, data_dir),
        load(spark, data_dir, "training_runs"),
        hyperparameters,
    )


def epoch_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's log to one point per epoch, so that runs of different lengths can be plotted together.

    Returns one row per ``run_id`` and one-based ``epoch_no``, with the epoch's mean training loss and its last
    validation loss.
    """
    return runs.epoch_curves(_load_log_lines(spark, data_dir))


def loss_curve_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each run's training loss and forecast the loss after twice as many steps.

    Returns one row per run with at least three positive losses: ``fitted_loss`` is the fitted value at ``last_step``,
    and ``forecast_loss`` is the value at twice that step.
    """
    return runs.forecast_losses(_load_log_lines(spark, data_dir))
