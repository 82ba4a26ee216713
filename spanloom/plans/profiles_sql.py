"""DuckDB SQL equivalents of the profiling jobs."""

from spanloom.plans.inputs_sql import IN_SPLITS, HAS_MARKUP, IS_TASK, RECORDS, TASK_ROWS

VALIDATION_REPORT = f"""
WITH chosen AS (SELECT * FROM {TASK_ROWS} WHERE split = 'validation'),
files AS (
    SELECT shard_file FROM corpus_rows WHERE split = 'validation'
    UNION SELECT shard_file FROM shard_files WHERE split = 'validation'),
figures(section, item, n, total) AS (
    SELECT 'files', 'with_task', count(DISTINCT shard_file), (SELECT count(*) FROM files) FROM chosen
    UNION ALL SELECT 'domain', domain, count(*), (SELECT count(*) FROM chosen)
              FROM chosen WHERE domain IS NOT NULL GROUP BY domain
    UNION ALL SELECT 'field', 'instruction', count(instruction), count(*) FROM chosen
    UNION ALL SELECT 'field', 'input', count(input), count(*) FROM chosen
    UNION ALL SELECT 'field', 'output', count(output), count(*) FROM chosen
    UNION ALL SELECT 'markup', 'output', count(*) FILTER ({HAS_MARKUP}), count(*) FROM chosen
    UNION ALL SELECT 'ratio', 'train', count(*), (SELECT count(*) FROM {TASK_ROWS} WHERE split = 'train') FROM chosen)
SELECT *, 100 * n / nullif(total, 0) AS pct FROM figures
"""

SHARD_INVENTORY = f"""
SELECT shard_file, bool_or(arrived_at IS NOT NULL) AS listed, max(size_bytes) AS size_bytes,
       count(row_id) AS n_rows, count(*) FILTER ({IS_TASK}) AS n_task_rows
FROM shard_files FULL JOIN corpus_rows USING (shard_file) GROUP BY shard_file
"""

SPLIT_SUMMARY = f"""
WITH sizes AS (
    SELECT split, count(row_id) AS n
    FROM (VALUES ('train'), ('validation')) names(split) LEFT JOIN {RECORDS} USING (split) GROUP BY split)
SELECT split, n, 100 * n / (SELECT nullif(n, 0) FROM sizes WHERE split = 'train') AS pct_of_train,
       split = 'train' AND n < 10000 AS is_small
FROM sizes
"""

FIELD_COMPLETENESS = """
SELECT split, task, field, count(content) AS n_present, count(*) AS n_total, 100 * count(content) / count(*) AS pct
FROM (SELECT split, task_name_in_eng AS task, unnest(['instruction', 'input', 'output', 'other', 'domain']) AS field,
             unnest([instruction, input, output, other, domain]) AS content
      FROM corpus_rows)
GROUP BY split, task, field
"""

MARKUP_COVERAGE = f"""
SELECT split, other AS source, count(*) FILTER ({HAS_MARKUP}) AS n_marked, count(*) AS n_total,
       100 * n_marked / n_total AS pct
FROM {TASK_ROWS} GROUP BY split, other
"""

SPLIT_DOMAIN_COMPARISON = f"""
WITH counts AS (
    SELECT domain, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'validation') AS n_validation
    FROM {TASK_ROWS} WHERE {IN_SPLITS} GROUP BY domain)
SELECT *, 100 * n_train / nullif(sum(n_train) OVER (), 0) AS pct_train,
       100 * n_validation / nullif(sum(n_validation) OVER (), 0) AS pct_validation
FROM counts QUALIFY domain IS NOT NULL
"""
