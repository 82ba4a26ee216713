"""DuckDB reference queries for the single-operator jobs that need no tokenizer or model."""

from spanloom.plans.corpus_sql import INCREMENTAL_MERGE
from spanloom.plans.dataset_sql import REJECTION_REASON, labels_subquery
from spanloom.plans.inputs_sql import (
    GUARDED_OUTPUT,
    HAS_MARKUP,
    IS_TASK,
    RECORDS,
    SHORTENED_INSTRUCTION,
    TASK_ROWS,
    annotation_prompt,
    chat_prompt,
    records_subquery,
)
from spanloom.plans.runs_sql import TRAINING_REPORT

_BASE_RECORDS = records_subquery("base_rows")

READ_CORPUS = "SELECT * FROM corpus_rows UNION ALL BY NAME SELECT * FROM base_rows"

WRITE_CORPUS = "SELECT * FROM corpus_rows"

WRITE_SPLITS = f"""
SELECT * FROM {RECORDS} WHERE split = 'validation' UNION ALL BY NAME SELECT *, 'train' AS split FROM {_BASE_RECORDS}
"""

EXPORT_JSONL = f"SELECT * FROM {RECORDS}"

EXPORT_CSV = """
SELECT row_id, coalesce(instruction, '') AS instruction, coalesce(input, '') AS input, coalesce(output, '') AS output
FROM base_rows
"""

FILTER_TASK = f"SELECT * FROM base_rows WHERE {IS_TASK}"

SHORTEN_INSTRUCTION = f"""
SELECT row_id, {SHORTENED_INSTRUCTION} AS shortened, (length(instruction) - length(shortened))::INT AS n_dropped FROM {TASK_ROWS}
"""

GUARD_OUTPUT = f"""
SELECT row_id, {GUARDED_OUTPUT} AS label, NOT {HAS_MARKUP} AS placeholder
FROM {TASK_ROWS} WHERE input IS NOT NULL OR {HAS_MARKUP}
"""

REJECT_MALFORMED = (
    f"SELECT row_id, shard_file, {REJECTION_REASON} AS reason FROM base_rows"
)

BUILD_INSTRUCTION_RECORDS = f"SELECT * FROM {_BASE_RECORDS}"

MERGE_SHARDS = f"SELECT origin, shard_file, count(*) AS n_rows FROM ({INCREMENTAL_MERGE}) GROUP BY origin, shard_file"

INGEST_SHARDS = INCREMENTAL_MERGE

RENDER_ANNOTATION_PROMPT = f"""
SELECT row_id, {annotation_prompt("input")} AS prompt FROM base_rows WHERE input IS NOT NULL AND NOT {HAS_MARKUP}
"""

RENDER_TRAINING_CHAT = f"SELECT row_id, {chat_prompt('input')} || output || '<|im_end|>' AS chat FROM {_BASE_RECORDS}"

RENDER_INFERENCE_PROMPT = f"""
SELECT row_id, {chat_prompt("input")} AS prompt, output AS wanted FROM {RECORDS} WHERE split = 'validation'
"""

EXTRACT_ENTITY_TYPES = (
    f"SELECT row_id, pos, entity_type FROM {labels_subquery(RECORDS)}"
)

LOCATE_ENTITIES = """
SELECT sample_id, pos, gold.type AS type, gold.entity AS entity, (strpos(text, gold.entity) - 1)::INT AS start,
       start / nullif(length(text), 0) AS rel_start
FROM (SELECT sample_id, text, (generate_subscripts(entities, 1) - 1)::INT AS pos, unnest(entities) AS gold
      FROM eval_samples)
WHERE contains(text, gold.entity)
"""

VALUE_DISTRIBUTION = f"""
SELECT domain, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM {TASK_ROWS}) AS pct,
       row_number() OVER (ORDER BY count(*) DESC, domain) AS place
FROM {TASK_ROWS} WHERE domain IS NOT NULL GROUP BY domain
"""

HEAD_ROWS = f"SELECT row_id, instruction, input, output FROM {RECORDS} WHERE split = 'train' ORDER BY row_id LIMIT 1000"

MIN_LOSS_POINT = f"""
SELECT run_id, min_loss_step AS step, min_loss_epoch AS epoch, min_loss AS train_loss
FROM ({TRAINING_REPORT}) WHERE min_loss IS NOT NULL
"""

LOSS_SUMMARY = (
    f"SELECT run_id, initial_loss, final_loss, reduction_pct FROM ({TRAINING_REPORT})"
)
