"""The results of the evaluation jobs in DuckDB SQL.

The jobs pair entities inside a row. Here exact pairs come from a join on the occurrence number, and partial pairs
from a recursion that settles one leftover mention per step.
"""

from spanloom.plans.inputs_sql import (
    LATEST_LOG_LINES,
    LATEST_ANSWERS,
    MENTIONS,
    mentions_subquery,
)


def _safe_divide(part: str, whole: str) -> str:
    return f"coalesce(({part}) / nullif({whole}, 0), 0)::DOUBLE"


def sum_columns(*columns: str) -> str:
    return ", ".join(f"sum({column})::BIGINT AS {column}" for column in columns)


MATCH_COUNTS = ("true_entities", "pred_entities", "exact_matches", "partial_matches")
PRECISION = _safe_divide("exact_matches", "pred_entities")
RECALL = _safe_divide("exact_matches", "true_entities")
F1 = _safe_divide("2 * exact_matches", "true_entities + pred_entities")

_MODEL_SAMPLE_GRID = "(SELECT *, unnest((SELECT list(DISTINCT model) FROM predictions)) AS model FROM eval_samples)"
_ANSWER_MENTIONS = mentions_subquery(
    f"(SELECT model, sample_id, predicted, text FROM {LATEST_ANSWERS} JOIN eval_samples USING (sample_id))",
    "predicted",
)

MATCH_ENTITIES = f"""
WITH RECURSIVE
gold AS (
    SELECT model, sample_id, e.type AS type, e.entity AS entity,
           row_number() OVER (PARTITION BY model, sample_id ORDER BY nth) - 1 AS gold_pos,
           row_number() OVER (PARTITION BY model, sample_id, e.type, e.entity ORDER BY nth) AS occurrence
    FROM (SELECT model, sample_id, unnest(entities) AS e, generate_subscripts(entities, 1) AS nth FROM {_MODEL_SAMPLE_GRID})
    WHERE e.type IS NOT NULL AND e.entity IS NOT NULL),
pred AS (
    SELECT model, sample_id, type, entity, pos AS pred_pos,
           row_number() OVER (PARTITION BY model, sample_id, type, entity ORDER BY pos) AS occurrence
    FROM {_ANSWER_MENTIONS}),
joined AS MATERIALIZED (SELECT * FROM gold FULL JOIN pred USING (model, sample_id, type, entity, occurrence)),
options AS MATERIALIZED (
    SELECT p.model, p.sample_id, p.pred_pos, list(g.gold_pos ORDER BY g.gold_pos) AS candidates,
           row_number() OVER (PARTITION BY p.model, p.sample_id ORDER BY p.pred_pos) AS turn
    FROM joined p JOIN joined g USING (model, sample_id, type)
    WHERE p.gold_pos IS NULL AND g.pred_pos IS NULL AND p.entity <> '' AND g.entity <> ''
      AND (contains(p.entity, g.entity) OR contains(g.entity, p.entity))
    GROUP BY p.model, p.sample_id, p.pred_pos),
settled(model, sample_id, turn, pred_pos, gold_pos, taken) AS (
    SELECT model, sample_id, turn, pred_pos, candidates[1], [candidates[1]] FROM options WHERE turn = 1
    UNION ALL
    SELECT model, sample_id, turn, pred_pos, choice, list_append(taken, coalesce(choice, -1))
    FROM (SELECT o.*, s.taken, [c FOR c IN o.candidates IF NOT list_contains(s.taken, c)][1] AS choice
          FROM settled s JOIN options o ON o.model = s.model AND o.sample_id = s.sample_id AND o.turn = s.turn + 1)),
paired AS (
    SELECT model, sample_id, gold_pos, pred_pos, 'exact' AS outcome FROM joined
    WHERE gold_pos IS NOT NULL AND pred_pos IS NOT NULL
    UNION ALL SELECT model, sample_id, gold_pos, pred_pos, 'partial' FROM settled WHERE gold_pos IS NOT NULL)
SELECT model, sample_id, coalesce(gold_pos, -1)::INT AS gold_pos, coalesce(pred_pos, -1)::INT AS pred_pos,
       coalesce(outcome, CASE WHEN g.entity IS NULL THEN 'false_positive' ELSE 'false_negative' END) AS outcome,
       coalesce(g.type, p.type) AS type, g.entity AS gold_entity, p.entity AS pred_entity
FROM (SELECT * FROM gold LEFT JOIN paired USING (model, sample_id, gold_pos)) g
FULL JOIN pred p USING (model, sample_id, pred_pos)
"""

_PAIR_COUNTS = """
count(gold_entity) AS true_entities, count(pred_entity) AS pred_entities,
count(*) FILTER (outcome = 'exact') AS exact_matches"""

STRICT_EVALUATION = f"""
SELECT *, {PRECISION} AS precision_strict, {RECALL} AS recall_strict
FROM (SELECT model, sample_id, length(text) AS text_length, {_PAIR_COUNTS},
             count(*) FILTER (outcome = 'partial') AS partial_matches,
             count(*) FILTER (outcome = 'false_positive') AS false_positives,
             count(*) FILTER (outcome = 'false_negative') AS false_negatives
      FROM {_MODEL_SAMPLE_GRID} LEFT JOIN ({MATCH_ENTITIES}) USING (model, sample_id) GROUP BY 1, 2, 3)
"""

SCORE_CORPUS = f"""
SELECT * EXCLUDE (macro_precision, macro_recall, macro_f1),
       {PRECISION} AS micro_precision, {RECALL} AS micro_recall, {F1} AS micro_f1,
       macro_precision, macro_recall, macro_f1
FROM (SELECT model, count(*) AS n_samples, {sum_columns(*MATCH_COUNTS, "false_positives", "false_negatives")},
             avg(precision_strict) AS macro_precision, avg(recall_strict) AS macro_recall, avg({F1}) AS macro_f1
      FROM ({STRICT_EVALUATION}) GROUP BY model)
"""

SCORES_BY_ENTITY_TYPE = f"""
SELECT *, {PRECISION} AS precision_strict, {RECALL} AS recall_strict, {F1} AS f1
FROM (SELECT model, type, {_PAIR_COUNTS} FROM ({MATCH_ENTITIES}) GROUP BY model, type)
"""

SCORES_BY_DOMAIN_AND_LENGTH = f"""
SELECT *, {F1} AS f1_strict,
       {_safe_divide("2 * (exact_matches + partial_matches)", "true_entities + pred_entities")} AS f1_lenient
FROM (SELECT model, domain,
             CASE WHEN text_length >= 500 THEN 500 WHEN text_length >= 100 THEN 100 WHEN text_length >= 50 THEN 50
                  WHEN text_length >= 25 THEN 25 ELSE 0 END AS length_band,
             count(*) AS n_samples, {sum_columns(*MATCH_COUNTS)}
      FROM ({STRICT_EVALUATION}) JOIN eval_samples USING (sample_id) GROUP BY 1, 2, 3)
"""

TYPE_CONFUSION = f"""
WITH pairs AS (
    SELECT *, row_number() OVER (
        PARTITION BY model, sample_id, outcome, gold_entity, pred_entity ORDER BY gold_pos, pred_pos) AS occurrence
    FROM ({MATCH_ENTITIES})),
typed AS (
    SELECT model, type AS gold_type, type AS pred_type FROM pairs WHERE outcome = 'exact'
    UNION ALL
    SELECT model, missed.type, spurious.type FROM pairs missed JOIN pairs spurious USING (model, sample_id, occurrence)
    WHERE missed.outcome = 'false_negative' AND spurious.outcome = 'false_positive'
      AND missed.gold_entity = spurious.pred_entity)
SELECT model, gold_type, pred_type, count(*) AS n FROM typed GROUP BY model, gold_type, pred_type
"""

TOP_ENTITY_ERRORS = f"""
SELECT model, outcome, (row_number() OVER (PARTITION BY model, outcome ORDER BY n DESC, type, entity))::INT AS place,
       type, entity, n, n_samples
FROM (SELECT model, outcome, type, coalesce(gold_entity, pred_entity) AS entity,
             count(*) AS n, count(DISTINCT sample_id) AS n_samples
      FROM ({MATCH_ENTITIES}) WHERE outcome IN ('false_negative', 'false_positive') GROUP BY 1, 2, 3, 4)
QUALIFY place <= 20
"""

SEEN_UNSEEN_RECALL = f"""
SELECT model, seen, count(*) AS true_entities, count(*) FILTER (outcome = 'exact') AS exact_matches,
       count(*) FILTER (outcome = 'partial') AS partial_matches, exact_matches / true_entities AS recall_strict
FROM (SELECT *, gold_entity IN (SELECT entity FROM {MENTIONS} WHERE split = 'train' AND entity <> '') AS seen
      FROM ({MATCH_ENTITIES}) WHERE gold_entity IS NOT NULL)
GROUP BY model, seen
"""

COMPARE_MODELS = f"""
WITH fractions AS (
    SELECT model, sample_id, exact_matches AS part, greatest(true_entities + pred_entities, 1) AS whole
    FROM ({STRICT_EVALUATION}))
SELECT a.model AS model_a, b.model AS model_b,
       count(*) FILTER (a.part * b.whole > b.part * a.whole) AS a_better,
       count(*) FILTER (a.part * b.whole < b.part * a.whole) AS b_better,
       count(*) FILTER (a.part * b.whole = b.part * a.whole) AS n_tied
FROM fractions a JOIN fractions b ON a.sample_id = b.sample_id AND a.model < b.model GROUP BY 1, 2
"""

MODEL_SELECTION = f"""
SELECT model, micro_f1, run_id, best_eval_loss, (row_number() OVER (ORDER BY micro_f1 DESC, model))::INT AS f1_place,
       CASE WHEN best_eval_loss IS NOT NULL
            THEN (row_number() OVER (ORDER BY best_eval_loss NULLS LAST, model))::INT END AS loss_place
FROM ({SCORE_CORPUS})
LEFT JOIN (SELECT model, max(run_id) AS run_id FROM training_runs GROUP BY model) USING (model)
LEFT JOIN (SELECT run_id, min(eval_loss) AS best_eval_loss FROM {LATEST_LOG_LINES} GROUP BY run_id) USING (run_id)
"""

RECOGNITION_REPORT = f"""
SELECT model, sample_id, pos, type, entity, (nullif(strpos(text, entity), 0) - 1)::INT AS start,
       start / nullif(length(text), 0) AS rel_start
FROM {_ANSWER_MENTIONS}
"""

UNGROUNDED_ENTITIES = f"""
SELECT model, type, count(*) AS n_mentions, count(*) FILTER (NOT contains(text, entity)) AS n_absent,
       100 * n_absent / n_mentions AS pct_absent
FROM {_ANSWER_MENTIONS} WHERE text IS NOT NULL GROUP BY model, type
"""
