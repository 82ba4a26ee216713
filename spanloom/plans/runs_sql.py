"""DuckDB SQL equivalents of the training-run jobs."""

from spanloom.plans.inputs_sql import LATEST_LOG_LINES

_EVALUATIONS = f"(SELECT * FROM {LATEST_LOG_LINES} WHERE eval_loss IS NOT NULL)"

TRAINING_REPORT = f"""
SELECT run_id, max(step) AS total_steps,
       first(train_loss ORDER BY step) AS initial_loss, last(train_loss ORDER BY step) AS final_loss,
       100 * (initial_loss - final_loss) / nullif(initial_loss, 0) AS reduction_pct,
       min(train_loss) AS min_loss,
       first(step ORDER BY train_loss, step) FILTER (train_loss IS NOT NULL) AS min_loss_step,
       first(epoch ORDER BY train_loss, step) FILTER (train_loss IS NOT NULL) AS min_loss_epoch,
       count(eval_loss) AS n_evals,
       (epoch_us(max(logged_at)) - epoch_us(max(started_at))) / 1e6 AS training_seconds
FROM {LATEST_LOG_LINES} LEFT JOIN training_runs USING (run_id) GROUP BY run_id
"""

EVAL_CHECKPOINTS = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY step) - 1)::INT AS idx,
       step, epoch, train_loss, eval_loss
FROM {_EVALUATIONS}
"""

TRAINING_CHARTS = f"""
WITH timed AS (SELECT * FROM {LATEST_LOG_LINES} WHERE isfinite(epoch)),
checkpoints AS ({EVAL_CHECKPOINTS}),
trained AS (SELECT run_id, step, epoch, train_loss FROM timed WHERE train_loss IS NOT NULL)
SELECT run_id, 'train_curve' AS series, step, epoch AS x, train_loss AS loss FROM trained
UNION ALL SELECT run_id, 'eval_curve', step, epoch, eval_loss FROM timed WHERE eval_loss IS NOT NULL
UNION ALL SELECT run_id, 'eval_bar', step, idx, eval_loss FROM checkpoints
UNION ALL SELECT run_id, 'train_bar', step, idx, train_loss FROM checkpoints WHERE train_loss IS NOT NULL
UNION ALL SELECT run_id, 'lowest', step, epoch, train_loss FROM trained
          QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY train_loss, step) = 1
"""

BEST_CHECKPOINT = f"""
SELECT run_id, first(step ORDER BY eval_loss, step) AS best_step, min(eval_loss) AS best_eval_loss,
       first(step ORDER BY eval_loss, step) FILTER (saved) AS saved_step,
       min(eval_loss) FILTER (saved) AS saved_eval_loss
FROM (SELECT *, step % CASE WHEN save_steps > 0 THEN save_steps ELSE 200 END = 0 AS saved
      FROM {_EVALUATIONS} LEFT JOIN training_runs USING (run_id))
GROUP BY run_id
"""

OVERFITTING_REPORT = f"""
WITH judged AS (
    SELECT *, coalesce(eval_loss < min(eval_loss) OVER (
        PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
    FROM {_EVALUATIONS}),
paced AS (SELECT *, NOT improves AND NOT lag(improves) OVER (PARTITION BY run_id ORDER BY step) AS stalls FROM judged)
SELECT run_id, max(step) FILTER (improves) AS best_step,
       coalesce(last(eval_loss ORDER BY step) > min(eval_loss)
                AND last(train_loss ORDER BY step) < last(train_loss ORDER BY step) FILTER (improves),
                false) AS overfit,
       min(step) FILTER (stalls) AS stop_step, coalesce(max(last_step) - stop_step, 0) AS steps_saved
FROM paced JOIN (SELECT run_id, max(step) AS last_step FROM loss_logs GROUP BY run_id) USING (run_id)
GROUP BY run_id
"""

HYPERPARAMETER_LEADERBOARD = f"""
SELECT lora_rank, learning_rate, num_train_epochs, count(*) AS n_runs, count(score) AS n_scored,
       avg(score) AS mean_score, min(score) AS best_score,
       first(run_id ORDER BY score, run_id) FILTER (score IS NOT NULL) AS best_run_id
FROM training_runs LEFT JOIN (SELECT run_id, min(eval_loss) AS score FROM {_EVALUATIONS} GROUP BY run_id) USING (run_id)
GROUP BY lora_rank, learning_rate, num_train_epochs
"""

EPOCH_LOSS_CURVES = f"""
SELECT run_id, ceil(epoch)::INT AS epoch_no, count(*) AS n_points, avg(train_loss) AS mean_train_loss,
       last(eval_loss ORDER BY step) FILTER (eval_loss IS NOT NULL) AS last_eval_loss
FROM {LATEST_LOG_LINES} WHERE epoch > 0 AND epoch <= 1000000 GROUP BY 1, 2
"""

LOSS_CURVE_FORECAST = f"""
SELECT run_id, n_points, last_step,
       exp(a + b * ln(last_step)) AS fitted_loss, exp(a + b * ln(2 * last_step::DOUBLE)) AS forecast_loss
FROM (SELECT run_id, count(*) AS n_points, max(step) AS last_step,
             regr_intercept(ln(train_loss), ln(step)) AS a, regr_slope(ln(train_loss), ln(step)) AS b
      FROM {LATEST_LOG_LINES} WHERE step > 0 AND train_loss > 0 GROUP BY run_id HAVING count(*) >= 3)
"""
