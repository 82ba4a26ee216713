"""DuckDB SQL reference queries for the corpus jobs."""

from spanloom.plans.inputs_sql import IS_TASK, TASK_ROWS

EXTRACT_TASK_CORPUS = f"SELECT * FROM {TASK_ROWS} WHERE split = 'train'"

MERGE_MIXED_TYPE_SHARDS = f"""
SELECT *, 'corpus_rows.parquet' AS delivered_in, 'merged' AS status
FROM ({EXTRACT_TASK_CORPUS})
"""

EXTRACT_VALIDATION_SET = f"""
WITH chosen AS (SELECT row_id, instruction, input, output FROM {TASK_ROWS} WHERE split = 'validation')
SELECT 'parquet' AS format, * FROM chosen
UNION ALL SELECT 'jsonl', * FROM chosen
UNION ALL SELECT 'csv', row_id, coalesce(instruction, ''), coalesce(input, ''), coalesce(output, '') FROM chosen
"""

INCREMENTAL_MERGE = f"""
SELECT 'shard' AS origin, * FROM {TASK_ROWS} WHERE split = 'train'
UNION ALL BY NAME SELECT 'base' AS origin, * FROM base_rows
"""

NEXT_BASE_TABLE = f"""
SELECT row_number() OVER (ORDER BY origin, row_id) - 1 AS row_id,
       instruction, input, output, task_name_in_eng, other, domain, split, shard_file, extracted_at
FROM ({INCREMENTAL_MERGE})
"""

MERGE_COUNTS = f"""
WITH files AS (
    SELECT shard_file, count(*) AS n_shard, count(*) FILTER ({IS_TASK}) AS n_selected
    FROM corpus_rows WHERE split = 'train' GROUP BY shard_file),
sized AS (
    SELECT *, ((SELECT count(*) FROM base_rows) + sum(n_selected) OVER (ORDER BY shard_file))::BIGINT AS n_merged
    FROM files)
SELECT shard_file, n_merged - n_selected AS n_existing, n_shard, n_selected, n_merged FROM sized
"""

MERGED_SOURCE_DISTRIBUTION = f"""
WITH merged AS ({INCREMENTAL_MERGE})
SELECT other AS source, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM merged) AS pct,
       row_number() OVER (ORDER BY count(*) DESC, other) AS place
FROM merged WHERE other IS NOT NULL GROUP BY other
"""

REPLACE_REDELIVERED_SHARDS = f"""
SELECT origin, row_id, shard_file, instruction, input, output, task_name_in_eng, other
FROM ({INCREMENTAL_MERGE}) merged
WHERE origin = 'shard'
   OR NOT EXISTS (SELECT 1 FROM corpus_rows c WHERE c.split = 'train' AND c.shard_file = merged.shard_file)
"""
