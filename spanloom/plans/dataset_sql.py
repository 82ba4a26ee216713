"""DuckDB SQL reference queries for the dataset jobs."""

from spanloom.plans.inputs_sql import (
    IN_SPLITS,
    HAS_MARKUP,
    RECORDS,
    SHORTENED_INSTRUCTION,
    TASK_ROWS,
    TYPE_LABEL_PATTERN,
)

REJECTION_REASON = f"""
CASE WHEN input IS NOT NULL OR {HAS_MARKUP} THEN NULL
     WHEN output IS NULL THEN 'input and output are null'
     ELSE 'input is null and output has no entity markup' END"""


def labels_subquery(relation: str) -> str:
    """Build a subquery with one row per type label in the ``output`` column of ``relation``."""
    return f"""(
        SELECT row_id, split, (generate_subscripts(found, 1) - 1)::INT AS pos, unnest(found) AS entity_type
        FROM (SELECT *, regexp_extract_all(output, {TYPE_LABEL_PATTERN}, 1) AS found FROM {relation}))"""


BUILD_INSTRUCTION_DATASET = f"SELECT * FROM {RECORDS}"

SAMPLE_RECORDS_JSONL = f"""
SELECT (row_number() OVER (ORDER BY row_id))::INT AS place, instruction, input, output, text
FROM {RECORDS} WHERE split = 'train' ORDER BY row_id LIMIT 10
"""

REJECTED_ROWS = f"""
SELECT row_id, split, shard_file, other, output, {REJECTION_REASON} AS reason
FROM {TASK_ROWS} WHERE {IN_SPLITS} AND input IS NULL AND NOT {HAS_MARKUP}
"""

RECORD_REPAIR_AUDIT = f"""
SELECT split, other AS source, count(*) AS n_rows, count(*) FILTER (NOT kept) AS n_rejected,
       count(*) FILTER (kept AND NOT {HAS_MARKUP}) AS n_placeholder,
       count(*) FILTER (kept AND length(instruction) > 500 AND contains(instruction, chr(10))) AS n_shortened,
       count(*) FILTER (kept AND length({SHORTENED_INSTRUCTION}) > 300) AS n_capped,
       count(*) FILTER (kept AND (instruction IS NULL OR input IS NULL)) AS n_null_printed
FROM (SELECT *, input IS NOT NULL OR {HAS_MARKUP} AS kept FROM {TASK_ROWS} WHERE {IN_SPLITS})
GROUP BY split, other
"""

TOP_ENTITY_TYPES = f"""
WITH opening AS (SELECT * FROM {RECORDS} WHERE split = 'train' ORDER BY row_id LIMIT 1000)
SELECT (row_number() OVER (ORDER BY count(*) DESC, min([row_id, pos])))::INT AS place, entity_type, count(*) AS n
FROM {labels_subquery("opening")} GROUP BY entity_type ORDER BY place LIMIT 20
"""

ENTITY_TYPE_DISTRIBUTION = f"""
SELECT split, entity_type, count(*) AS n, count(DISTINCT row_id) AS n_records,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS pct
FROM {labels_subquery(RECORDS)} GROUP BY split, entity_type
"""
