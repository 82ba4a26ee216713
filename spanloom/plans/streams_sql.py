"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from spanloom.plans.corpus_sql import INCREMENTAL_MERGE
from spanloom.plans.evaluation_sql import (
    F1,
    MATCH_COUNTS,
    STRICT_EVALUATION,
    sum_columns,
)
from spanloom.plans.inputs_sql import (
    LATEST_LOG_LINES,
    IN_SPLITS,
    HAS_MARKUP,
    IS_TASK,
    MENTION_PATTERN,
    RECORDS,
    REQUESTS,
    TASK_ROWS,
)

STREAM_SHARD_INGEST = f"SELECT * FROM {TASK_ROWS}"

STREAM_EVOLVING_SHARDS = INCREMENTAL_MERGE

STREAM_INSTRUCTION_RECORDS = f"""
SELECT row_id, split, CASE WHEN text IS NULL THEN 'rejected' ELSE 'kept' END AS status, instruction, input, output, text
FROM (SELECT row_id, split FROM {TASK_ROWS} WHERE {IN_SPLITS}) LEFT JOIN {RECORDS} USING (row_id, split)
"""

STREAM_SOURCE_PROFILE = f"""
SELECT other AS source, count(*) AS n_rows, count(*) FILTER ({IS_TASK}) AS n_task_rows,
       count(*) FILTER ({IS_TASK} AND {HAS_MARKUP}) AS n_marked,
       coalesce(sum(len(regexp_extract_all(output, {MENTION_PATTERN}))) FILTER ({IS_TASK}), 0)::BIGINT AS n_mentions
FROM corpus_rows GROUP BY other
"""

STREAM_LOSS_MONITOR = f"""
WITH lines AS {LATEST_LOG_LINES},
best AS (
    SELECT run_id, first(step ORDER BY eval_loss, step) AS best_step
    FROM lines WHERE eval_loss IS NOT NULL GROUP BY run_id)
SELECT run_id, max(step) AS last_step, last(train_loss ORDER BY step) AS last_train_loss,
       best_step, min(eval_loss) AS best_eval_loss, count(eval_loss) FILTER (step > best_step) AS evals_since_best
FROM lines LEFT JOIN best USING (run_id) GROUP BY run_id, best_step
"""

STREAM_MODEL_SCORES = f"""
SELECT *, {F1} AS micro_f1
FROM (SELECT model, count(*) AS n_samples, {sum_columns(*MATCH_COUNTS)}
      FROM ({STRICT_EVALUATION}) SEMI JOIN predictions USING (model, sample_id) GROUP BY model)
"""

STREAM_COMPLETION_WINDOWS = f"""
SELECT model, date_trunc('hour', completed_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (len(new_ids) = 0) AS n_failed,
       count(*) FILTER (len(new_ids) > 0 AND list_position(new_ids, 151645) IS NULL) AS n_cut,
       sum(len(new_ids))::BIGINT AS n_new_tokens
FROM {REQUESTS} GROUP BY 1, 2
"""
