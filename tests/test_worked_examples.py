"""Tests that compare job output on a small synthetic dataset with hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from spanloom.plans.catalog import discover_jobs
from tests.helpers import TASK, as_tuples, corpus_row, write_tables

END, NAN, INF = 151645, float("nan"), float("inf")


def at(minute):
    return datetime(2026, 1, 1, 0, minute)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


# Model a: in sample 1, one "Ann" is an exact match, the other has the wrong type, and "Ro" partially matches "Rome".
# Its latest attempt at sample 2 failed.
# Model b: misses every entity in sample 1 and predicts "Zed", which is not in the text. Sample 2 is an exact match.
TABLES = {
    "eval_samples": rows(
        "sample_id text entities domain",
        (
            1,
            "Ann and Ann in Rome",
            [("who", "Ann"), ("who", "Ann"), ("where", "Rome")],
            "news",
        ),
        (2, "Bo" + "." * 23, [("who", "Bo"), (None, "x")], None),
        (3, None, None, None),
    ),
    "predictions": rows(
        "prediction_id model sample_id predicted predicted_at",
        (1, "a", 1, "{{who:Ann}} {{where: Ann }} {{where:Ro}}", at(0)),
        (1, "a", 1, "{{who:Ann}} {{where: Ann }} {{where:Ro}}", at(0)),
        (2, "a", 2, "{{who:Bo}}", at(0)),
        (3, "a", 2, None, at(0)),
        (4, "b", 1, "{{what:Zed}}{{what:}}", at(0)),
        (6, "b", 2, "{{who:old}}", at(0)),
        (5, "b", 2, "{{who:Bo}}", at(1)),
        (7, "b", 3, "", at(0)),
        (8, "b", 9, "{{who:nobody}}", at(0)),
    ),
    "corpus_rows": [
        corpus_row(
            1,
            input="Ann",
            output="{{time:Ann}}{{location:Ann}}",
            other="x",
            domain="news",
        ),
        corpus_row(
            2,
            instruction="i" * 301 + "\n" + "i" * 199,
            input=None,
            output="{{odd:Bo}}{{time:}}{{",
            other="x",
        ),
        corpus_row(3, input=None, output="{time:a}", other="x", domain="news"),
        corpus_row(
            4, instruction=None, input="", output=None, split="validation", domain="art"
        ),
        corpus_row(5, output="{{time:Rome}}", task_name_in_eng=None, other="z"),
    ],
    "base_rows": [
        {"row_id": n, "other": other}
        for n, other in enumerate(["w", "w", "w", "", None])
    ],
    "training_runs": rows(
        "run_id model lora_rank learning_rate num_train_epochs",
        (1, "a", 8, 0.1, 3),
        (2, "a", 8, 0.1, 3),
        (3, "c", 8, 0.1, 3),
        (4, "b", None, 0.1, 3),
    ),
    "loss_logs": rows(
        "run_id step epoch train_loss eval_loss logged_at",
        (1, 10, 0.5, 4.0, 0.1, at(0)),
        (1, 10, 0.5, 3.0, 1.0, at(1)),
        (1, 20, 1.0, 1.0, None, at(2)),
        (1, 30, 1.5, 1.0, INF, at(3)),
        (2, 10, None, 0.5, 1.0, at(0)),
        (3, 10, 0.1, None, 4.0, at(0)),
        (4, 10, 0.0, NAN, NAN, at(0)),
    ),
    "completions": rows(
        "completion_id model prompt_tokens output_ids",
        (1, "a", 1, [END, 5, END, 0]),
        (1, "a", 1, [END, 5, END, 0]),
        (2, "a", 0, [5, 6, END]),
        (3, "a", 1, [END, 5]),
        (4, "a", 32, None),
    ),
}

INFERENCE_PROMPT_PREFIX = "<|im_start|>system\n你是一个专业的中文命名实体识别助手。<|im_end|>\n<|im_start|>user\n请识别以下文本中的实体：\n\n"
INFERENCE_PROMPT_SUFFIX = (
    "\n\n格式：{实体类型: 实体}<|im_end|>\n<|im_start|>assistant\n"
)
LABELING_PROMPT_PREFIX = "请识别并标注以下中文文本中的命名实体（包括人名、地名、时间、组织名、公司名、产品名等）。\n\n文本：\n"
LABELING_PROMPT_SUFFIX = (
    "\n\n请按照以下格式标注：\n{实体类型: 实体文本}\n\n请直接输出标注结果："
)

EXPECTED = {
    "type_confusion": [
        ("a", "who", "where", 1),
        ("a", "who", "who", 1),
        ("b", "who", "who", 1),
    ],
    "top_entity_errors": [
        ("a", "false_negative", 1, "who", "Ann", 1, 1),
        ("a", "false_negative", 2, "who", "Bo", 1, 1),
        ("a", "false_positive", 1, "where", "Ann", 1, 1),
        ("b", "false_negative", 1, "who", "Ann", 2, 1),
        ("b", "false_negative", 2, "where", "Rome", 1, 1),
        ("b", "false_positive", 1, "what", "", 1, 1),
        ("b", "false_positive", 2, "what", "Zed", 1, 1),
    ],
    "seen_unseen_recall": [
        ("a", False, 1, 0, 1, 0.0),
        ("a", True, 3, 1, 0, 1 / 3),
        ("b", False, 1, 0, 0, 0.0),
        ("b", True, 3, 1, 0, 1 / 3),
    ],
    "compare_models": [("a", "b", 1, 1, 1)],
    "model_selection": [("a", 2 / 7, 2, 1.0, 1, 1), ("b", 2 / 7, 4, None, 2, None)],
    "scores_by_entity_type": [
        ("a", "where", 1, 2, 0, 0.0, 0.0, 0.0),
        ("a", "who", 3, 1, 1, 1.0, 1 / 3, 0.5),
        ("b", "what", 0, 2, 0, 0.0, 0.0, 0.0),
        ("b", "where", 1, 0, 0, 0.0, 0.0, 0.0),
        ("b", "who", 3, 1, 1, 1.0, 1 / 3, 0.5),
    ],
    "scores_by_domain_and_length": [
        ("a", None, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
        ("a", None, 25, 1, 1, 0, 0, 0, 0.0, 0.0),
        ("a", "news", 0, 1, 3, 3, 1, 1, 1 / 3, 2 / 3),
        ("b", None, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
        ("b", None, 25, 1, 1, 1, 1, 0, 1.0, 1.0),
        ("b", "news", 0, 1, 3, 2, 0, 0, 0.0, 0.0),
    ],
    "ungrounded_entities": [
        ("a", "where", 2, 0, 0.0),
        ("a", "who", 1, 0, 0.0),
        ("b", "what", 2, 1, 50.0),
        ("b", "who", 1, 0, 0.0),
    ],
    "pending_inference": [
        (
            "a",
            2,
            "failed",
            INFERENCE_PROMPT_PREFIX + "Bo" + "." * 23 + INFERENCE_PROMPT_SUFFIX,
        ),
        ("a", 3, "missing", INFERENCE_PROMPT_PREFIX + "None" + INFERENCE_PROMPT_SUFFIX),
    ],
    "generation_cutoff_report": [("a", 0, 0, 2, 1, 1.5), ("a", 32, 1, 0, 0, None)],
    "hyperparameter_leaderboard": [
        (None, 0.1, 3, 1, 0, None, None, None),
        (8, 0.1, 3, 3, 3, 2.0, 1.0, 1),
    ],
    "epoch_loss_curves": [
        (1, 1, 2, 2.0, 1.0),
        (1, 2, 1, 1.0, None),
        (3, 1, 1, None, 4.0),
    ],
    "training_charts": [
        (1, "eval_bar", 10, 0.0, 1.0),
        (1, "eval_curve", 10, 0.5, 1.0),
        (1, "lowest", 20, 1.0, 1.0),
        (1, "train_bar", 10, 0.0, 3.0),
        (1, "train_curve", 10, 0.5, 3.0),
        (1, "train_curve", 20, 1.0, 1.0),
        (1, "train_curve", 30, 1.5, 1.0),
        (2, "eval_bar", 10, 0.0, 1.0),
        (2, "train_bar", 10, 0.0, 0.5),
        (3, "eval_bar", 10, 0.0, 4.0),
        (3, "eval_curve", 10, 0.1, 4.0),
    ],
    "entity_catalog": [("Ann", 2, 1, 2, "location", 0.5), ("Bo", 1, 1, 1, "odd", 1.0)],
    "entity_type_distribution": [
        ("train", "location", 1, 1, 25.0),
        ("train", "odd", 1, 1, 25.0),
        ("train", "time", 2, 2, 50.0),
    ],
    "markup_defect_audit": [(None, 0, 0, 0, 0, 0), ("x", 4, 1, 1, 1, 1)],
    "record_repair_audit": [
        ("train", "x", 3, 1, 0, 1, 1, 1),
        ("validation", None, 1, 0, 1, 0, 0, 1),
    ],
    "guard_output": [
        (1, "{{time:Ann}}{{location:Ann}}", False),
        (2, "{{odd:Bo}}{{time:}}{{", False),
        (4, "未找到实体标注。原始文本：...", True),
    ],
    "field_completeness": [
        ("train", None, "domain", 0, 1, 0.0),
        *[
            ("train", None, field, 1, 1, 100.0)
            for field in ("input", "instruction", "other", "output")
        ],
        ("train", TASK, "domain", 2, 3, 200 / 3),
        ("train", TASK, "input", 1, 3, 100 / 3),
        *[
            ("train", TASK, field, 3, 3, 100.0)
            for field in ("instruction", "other", "output")
        ],
        *[("validation", TASK, field, 1, 1, 100.0) for field in ("domain", "input")],
        *[
            ("validation", TASK, field, 0, 1, 0.0)
            for field in ("instruction", "other", "output")
        ],
    ],
    "markup_coverage": [("train", "x", 2, 3, 200 / 3), ("validation", None, 0, 1, 0.0)],
    "value_distribution": [("art", 1, 25.0, 2), ("news", 2, 50.0, 1)],
    "merged_source_distribution": [
        ("", 1, 12.5, 3),
        ("w", 3, 37.5, 1),
        ("x", 3, 37.5, 2),
    ],
    "split_domain_comparison": [
        ("art", 0, 1, 0.0, 100.0),
        ("news", 2, 0, 200 / 3, 0.0),
    ],
    "annotation_prompts": [
        (row_id, LABELING_PROMPT_PREFIX + text + LABELING_PROMPT_SUFFIX)
        for row_id, text in enumerate(["Ann", "None", "None", ""], 1)
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job: as_tuples(job(spark, data_dir)), discover_jobs()[name]
            )
            for name in EXPECTED
        }
        pool.shutdown(wait=False, cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected(results, name):
    assert results[name].result() == [pytest.approx(row) for row in EXPECTED[name]]


def test_domain_percentage_is_null_for_empty_split(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"corpus_rows": [corpus_row(1, domain="news")]})
    assert as_tuples(discover_jobs()["split_domain_comparison"](spark, data_dir)) == [
        ("news", 1, 0, 100.0, None)
    ]
