"""DuckDB SQL equivalents of the inference jobs that don't need a tokenizer."""

from spanloom.plans.inputs_sql import (
    LATEST_ANSWERS,
    MENTION_PATTERN,
    REQUESTS,
    WHITESPACE_PATTERN,
    chat_prompt,
)

UPSERT_PREDICTIONS = f"SELECT * FROM {LATEST_ANSWERS}"

PENDING_INFERENCE = f"""
SELECT model, sample_id, CASE WHEN prediction_id IS NULL THEN 'missing' ELSE 'failed' END AS reason,
       {chat_prompt("text")} AS prompt
FROM (SELECT sample_id, text, unnest((SELECT list(DISTINCT model) FROM predictions)) AS model FROM eval_samples)
LEFT JOIN {LATEST_ANSWERS} USING (model, sample_id)
WHERE predicted IS NULL
"""

_SINGLE_BRACES = r"'\{[^:{}]+:[^{}]*\}'"
_ANY_BRACE = "'[{}]'"

ANSWER_FORMAT_AUDIT = f"""
SELECT model,
       CASE WHEN predicted IS NULL THEN 'failed'
            WHEN regexp_full_match(predicted, '{WHITESPACE_PATTERN}*') THEN 'blank'
            WHEN regexp_matches(predicted, {MENTION_PATTERN}) THEN 'marks'
            WHEN regexp_matches(predicted, {_SINGLE_BRACES}) THEN 'single_braces'
            WHEN regexp_matches(predicted, {_ANY_BRACE}) THEN 'broken'
            ELSE 'plain' END AS format,
       count(*) AS n, 100 * count(*) / sum(count(*)) OVER (PARTITION BY model) AS pct
FROM {LATEST_ANSWERS} GROUP BY 1, 2
"""

GENERATION_CUTOFF_REPORT = f"""
SELECT model, (32 * floor(prompt_tokens / 32))::BIGINT AS prompt_band,
       count(*) FILTER (len(new_ids) = 0) AS n_failed,
       count(ends_at) AS n_finished,
       count(*) FILTER (len(new_ids) > 0 AND ends_at IS NULL) AS n_cut,
       avg(ends_at - 1) AS mean_answer_tokens
FROM (SELECT *, list_position(new_ids, 151645) AS ends_at FROM {REQUESTS}) GROUP BY 1, 2
"""
