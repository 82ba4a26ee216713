"""Tests for the physical plan properties that determine whether a job scales to much larger inputs."""

import re

import pytest

from spanloom.operators.runs import current_lines, compute_run_states
from spanloom.operators.sequences import pack_sequences
from spanloom.plans.catalog import discover_jobs
from spanloom.sources.corpus import load
from spanloom.sources.versioned import VersionedTable
from tests.helpers import get_physical_plan, rows_moved


@pytest.fixture(scope="module")
def plan(spark, folders):
    """Return a function that gets a job's physical plan, simulating large tables: many partitions and no broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "512")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.spanloom.maxBroadcastBytes", "0")
    session.conf.set(
        "spark.sql.files.maxPartitionNum", 2 * spark.sparkContext.defaultParallelism
    )
    return lambda job: get_physical_plan(
        discover_jobs()[job](session, folders["small"])
    )


def count_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("entity_catalog")
    assert (
        "EqualTo(task_name_in_eng,named_entity_recognition)" in plan_text
        and "EqualTo(split,train)" in plan_text
    )
    assert (
        "ReadSchema: struct<output:string,task_name_in_eng:string,split:string>"
        in plan_text
    )


def test_key_range_filter_is_pushed_down_to_uncompacted_table(spark, folders, tmp_path):
    logs_df = current_lines(load(spark, folders["small"], "loss_logs"))
    table = VersionedTable.create_if_absent(
        spark, tmp_path, logs_df.schema, current_lines
    )
    for _ in range(2):
        table.update(logs_df)
    plan_text = get_physical_plan(
        compute_run_states(table.read().where("run_id BETWEEN 3 AND 5"))
    )
    assert "GreaterThanOrEqual(run_id,3), LessThanOrEqual(run_id,5)" in plan_text
    assert count_nodes(plan_text, "Scan") == 1 and "Join" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        "training_chats",
        "annotation_prompts",
        "parse_entities",
        "build_instruction_records",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan, job):
    assert not re.search("Exchange|Python|InArrow", plan(job))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("field_completeness", 1),
        ("record_repair_audit", 1),
        ("markup_defect_audit", 1),
        ("approx_distinct_entities", 1),
        ("approx_length_quantiles", 2),
        ("entity_catalog", 2),
        ("render_conversations", 3),
        ("epoch_loss_curves", 2),
    ],
)
def test_aggregations_scan_once_and_partially_aggregate_before_shuffle(
    plan, job, shuffles
):
    plan_text = plan(job)
    assert (count_nodes(plan_text, "Scan"), count_nodes(plan_text, "Exchange")) == (
        1,
        shuffles,
    )
    assert "partial_" in plan_text and "Python" not in plan_text


def test_packing_shuffles_few_records_twice(spark):
    records_df = spark.range(100_000).selectExpr(
        "id", "array_repeat(1, 20) AS input_ids", "20 AS n_tokens"
    )
    with rows_moved(spark) as row_counts:
        assert (
            pack_sequences(records_df, ["id"], block=256).toArrow().num_rows
            == 100_000 * 21 // 256
        )
    assert 100_000 < row_counts["shuffled"] < 101_000


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 20, Partial", plan("top_entities_per_type"))


@pytest.mark.parametrize(
    "job",
    [
        "tokenize_records",
        "token_model_loss",
        "generate_batch",
        "extract_answers",
        "detokenize_completions",
        "match_entities",
        "score_corpus",
        "type_confusion",
        "top_entity_errors",
        "lexicon_baseline",
        "train_entity_tagger",
    ],
)
def test_python_udfs_run_in_single_arrow_eval_node(plan, job):
    plan_text = plan(job)
    assert (
        count_nodes(plan_text, "ArrowEvalPython"),
        count_nodes(plan_text, "BatchEvalPython"),
    ) == (1, 0)


@pytest.mark.parametrize(
    "job",
    [
        "compare_models",
        "seen_unseen_recall",
        "overfitting_report",
        "render_tool_conversations",
        "block_manifest",
    ],
)
def test_jobs_avoid_cartesian_products_and_single_partition_stages(plan, job):
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan(job))


@pytest.mark.parametrize(
    "job",
    [
        "score_corpus",
        "seen_unseen_recall",
        "ungrounded_entities",
        "overfitting_report",
        "hyperparameter_leaderboard",
        "tool_system_headers",
        "render_tool_conversations",
    ],
)
def test_unbounded_tables_are_not_broadcast_even_when_files_are_small(
    spark, folders, job
):
    assert "Broadcast" not in get_physical_plan(
        discover_jobs()[job](spark, folders["small"])
    )
