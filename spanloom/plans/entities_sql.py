"""DuckDB SQL reference queries for the entity jobs."""

from spanloom.plans.inputs_sql import MENTIONS, SUPPORTED_TYPES, TASK_ROWS

PARSE_ENTITIES = f"SELECT row_id, pos, type, entity FROM {MENTIONS}"

_OPENING_MARKER_COUNT = "coalesce(len(string_split(output, '{{')) - 1, 0)"

MARKUP_DEFECT_AUDIT = f"""
WITH sources AS (SELECT other AS source, sum({_OPENING_MARKER_COUNT}) AS openings FROM {TASK_ROWS} GROUP BY other)
SELECT source, count(pos) AS n_mentions, (openings - count(pos))::BIGINT AS n_broken,
       count(*) FILTER (type NOT IN {SUPPORTED_TYPES}) AS n_unknown_type,
       count(*) FILTER (entity = '') AS n_empty,
       count(*) FILTER (entity <> '' AND NOT coalesce(contains(input, entity), false)) AS n_absent
FROM sources LEFT JOIN {MENTIONS} ON source IS NOT DISTINCT FROM other
GROUP BY source, openings
"""

ENTITY_CATALOG = f"""
WITH named AS (SELECT row_id, type, entity FROM {MENTIONS} WHERE split = 'train' AND entity <> ''),
usual AS (
    SELECT entity, type AS top_type, count(*) AS n_top FROM named GROUP BY entity, type
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, type) = 1)
SELECT entity, count(*) AS n, count(DISTINCT row_id) AS n_rows, count(DISTINCT type) AS n_types,
       top_type, n_top / count(*) AS top_share
FROM named JOIN usual USING (entity) GROUP BY entity, top_type, n_top
"""

TOP_ENTITIES_PER_TYPE = f"""
SELECT split, type, (row_number() OVER (PARTITION BY split, type ORDER BY count(*) DESC, entity))::INT AS place,
       entity, count(*) AS n
FROM {MENTIONS} WHERE entity <> '' AND type IN {SUPPORTED_TYPES}
GROUP BY split, type, entity QUALIFY place <= 20
"""
