"""Check every job on sample, edge-case and empty data against reference SQL, plain Python or its error bounds."""

import importlib
import importlib.util
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from xml.etree import ElementTree

import numpy as np
import pytest

from spanloom.operators.pages import CHART_HEIGHT, CHART_WIDTH
from spanloom.plans.catalog import discover_jobs
from spanloom.plans.evaluation_sql import SCORE_CORPUS, STRICT_EVALUATION
from spanloom.plans.inference_sql import UPSERT_PREDICTIONS
from spanloom.plans.inputs_sql import LATEST_LOG_LINES
from spanloom.plans.runs_sql import TRAINING_REPORT
from tests.brute_force import TYPES, Expected, gold_entities, mentions
from tests.helpers import as_tuples, assert_same_rows, read_rows, run_sql

get_expected_results = cache(Expected)


def get_reference_sql(job):
    module_name = discover_jobs()[job].__module__ + "_sql"
    return (
        getattr(importlib.import_module(module_name), job.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


JOBS_WITH_SQL_REFERENCE = [job for job in discover_jobs() if get_reference_sql(job)]
JOBS_WITH_PYTHON_REFERENCE = [job for job in discover_jobs() if hasattr(Expected, job)]
checked = set()


def parametrize_jobs(*job_names, data=("sample", "awkward", "empty")):
    checked.update(job_names)
    return pytest.mark.parametrize(
        ("job", "data"), [(job, folder) for job in job_names for folder in data]
    )


@parametrize_jobs(*JOBS_WITH_SQL_REFERENCE)
def test_job_matches_sql_reference(result, folders, job, data):
    expected = run_sql(folders[data], get_reference_sql(job))
    assert_same_rows(result, expected)
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert data == "empty" or result.num_rows


@parametrize_jobs(*JOBS_WITH_PYTHON_REFERENCE)
def test_job_matches_python_reference(result, folders, job, data):
    assert_same_rows(result, getattr(get_expected_results(folders[data]), job)())
    assert data == "empty" or result.num_rows


@parametrize_jobs("approx_distinct_entities")
def test_distinct_estimates_are_within_five_percent(result, folders, job, data):
    groups = defaultdict(list)
    for row in get_expected_results(folders[data]).task_rows:
        for entity_type, entity in mentions(row["output"]):
            if entity and entity_type in TYPES:
                groups[row["other"], entity_type].append(entity)
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        entities = groups.pop((row["source"], row["type"]))
        assert row["n_mentions"] == len(entities)
        assert row["n_distinct"] == pytest.approx(len(set(entities)), rel=0.05, abs=2)


@parametrize_jobs("approx_frequent_entities")
def test_reports_all_frequent_entities_and_excludes_rare_ones(
    result, folders, job, data
):
    rows = get_expected_results(folders[data]).rows["train"]
    counts = Counter(
        mention for row in rows for mention in mentions(row["output"]) if mention[1]
    )
    total = counts.total()
    reported = {(row["type"], row["entity"]): row for row in result.to_pylist()}
    assert {
        mention for mention, n in counts.items() if n >= 0.001 * total
    } <= reported.keys()
    for mention, row in reported.items():
        assert counts[mention] >= 0.0005 * total
        assert row["n_estimate"] == pytest.approx(counts[mention], abs=0.0005 * total)
        assert row["n_total"] == total


@parametrize_jobs("approx_length_quantiles")
def test_length_quantiles_are_within_rank_error_bound(result, folders, job, data):
    groups = defaultdict(list)
    for row in read_rows(folders[data], "corpus_rows"):
        for field in ("instruction", "input", "output"):
            if row[field] is not None:
                groups[row["task_name_in_eng"], field].append(len(row[field]))
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        lengths = np.array(groups.pop((row["task"], row["field"])))
        assert (row["n"], row["max_length"]) == (lengths.size, lengths.max())
        for quantile, estimate in [
            (0.5, row["p50"]),
            (0.9, row["p90"]),
            (0.99, row["p99"]),
        ]:
            assert estimate in lengths
            assert (lengths < estimate).sum() <= (quantile + 0.005) * lengths.size + 1
            assert (lengths <= estimate).sum() >= (quantile - 0.005) * lengths.size - 1


@parametrize_jobs("f1_confidence_intervals")
def test_confidence_intervals_match_sample_level_bootstrap(result, folders, job, data):
    scores = (
        run_sql(folders[data], STRICT_EVALUATION).to_pandas().sort_values("sample_id")
    )
    assert sorted(result["model"].to_pylist()) == sorted(set(scores["model"]))
    for row in result.to_pylist():
        model_scores = scores[scores["model"] == row["model"]]
        numerators = 2 * model_scores["exact_matches"].to_numpy()
        denominators = (
            model_scores["true_entities"] + model_scores["pred_entities"]
        ).to_numpy()
        indices = np.random.default_rng(1).integers(
            len(model_scores), size=(10_000, len(model_scores))
        )
        low, high = np.percentile(
            numerators[indices].sum(axis=1) / denominators[indices].sum(axis=1),
            [2.5, 97.5],
        )
        assert (row["n_samples"], row["micro_f1"]) == (
            len(model_scores),
            numerators.sum() / denominators.sum(),
        )
        assert [row["f1_low"], row["f1_high"]] == pytest.approx(
            [low, high], abs=0.05 * (high - low) + 0.001
        )


@parametrize_jobs("train_entity_tagger", data=("small", "sample", "awkward", "empty"))
def test_tagged_spans_do_not_overlap_and_depend_only_on_text(
    result, folders, job, data
):
    spans_by_sample = defaultdict(list)
    spans_by_text = {}
    for row in result.sort_by("start").to_pylist():
        spans_by_sample[row["sample_id"]].append(
            (row["start"], row["entity"], row["type"])
        )
    for sample in read_rows(folders[data], "eval_samples"):
        spans = spans_by_sample.pop(sample["sample_id"], [])
        assert all(
            entity and sample["text"].startswith(entity, start) and entity_type in TYPES
            for start, entity, entity_type in spans
        )
        assert all(
            start + len(entity) <= next_span[0]
            for (start, entity, _), next_span in pairwise(spans)
        )
        assert spans_by_text.setdefault(sample["text"], spans) == spans
    assert not spans_by_sample


@parametrize_jobs("train_entity_tagger", data=("small", "sample"))
def test_tagger_is_accurate_on_held_out_passages_and_unseen_entities(
    result, folders, job, data
):
    reference = get_expected_results(folders[data])
    gold = Counter(
        (s["sample_id"], *entity)
        for s in reference.samples
        if s["text"]
        for entity in gold_entities(s)
    )
    predicted = Counter(
        (row["sample_id"], row["type"], row["entity"]) for row in result.to_pylist()
    )
    seen = {
        entity
        for row in reference.rows["train"]
        for _, entity in mentions(row["output"])
    }
    unseen = Counter({key: n for key, n in gold.items() if key[2] not in seen})
    assert (
        2 * (gold & predicted).total() / (gold.total() + predicted.total())
        >= {"small": 0.8, "sample": 0.9}[data]
    )
    assert (unseen & predicted).total() / unseen.total() >= 0.8


@parametrize_jobs("screen_shard_delivery")
def test_valid_file_is_fully_ingested(result, folders, job, data):
    n_rows = len(read_rows(folders[data], "corpus_rows"))
    n_task_rows = len(get_expected_results(folders[data]).task_rows)
    assert as_tuples(result) == [
        ("corpus_rows.parquet", "", True, n_rows, n_task_rows, n_task_rows)
    ]


@parametrize_jobs("import_csv", data=["csv"])
def test_importing_external_csv_recovers_source_rows(result, folders, job, data):
    assert_same_rows(result, read_rows(folders["awkward"], "corpus_rows"))


@parametrize_jobs("compare_with_baselines")
def test_baselines_and_models_are_scored_consistently(result, folders, job, data):
    rows = result.to_pylist()
    baselines = {row["model"]: row for row in rows if row["is_baseline"]}
    model_scores = (
        result.filter([not row["is_baseline"] for row in rows]) if rows else result
    )
    assert_same_rows(
        model_scores.drop_columns("is_baseline"), run_sql(folders[data], SCORE_CORPUS)
    )
    lexicon_scores = list(get_expected_results(folders[data]).score_samples())
    assert baselines.keys() == ({"lexicon", "tagger"} if lexicon_scores else set())
    for metric in (
        ("true_entities", "pred_entities", "exact_matches", "partial_matches")
        if lexicon_scores
        else ()
    ):
        assert baselines["lexicon"][metric] == sum(
            row[metric] for row in lexicon_scores
        )
    assert len({(row["n_samples"], row["true_entities"]) for row in rows}) <= 1
    assert data != "sample" or baselines["tagger"]["micro_f1"] > max(
        0.9, baselines["lexicon"]["micro_f1"]
    )


@parametrize_jobs("recognition_pages")
def test_page_renders_full_passage_with_highlighted_entities(
    result, folders, job, data
):
    passages = {
        sample["sample_id"]: sample["text"] or ""
        for sample in read_rows(folders[data], "eval_samples")
    }
    predictions = [
        row
        for row in run_sql(folders[data], UPSERT_PREDICTIONS).to_pylist()
        if row["sample_id"] in passages
    ]
    sections = {
        (row["model"], row["sample_id"]): row["html"] for row in result.to_pylist()
    }
    assert result.num_rows == len(predictions)
    for prediction in predictions:
        text, predicted_mentions = passages[prediction["sample_id"]], mentions(
            prediction["predicted"]
        )
        _, passage_node, prediction_node, entities_node = ElementTree.fromstring(
            sanitize_for_xml(sections[prediction["model"], prediction["sample_id"]])
        )
        assert [
            "".join(node.itertext()) for node in (passage_node, prediction_node)
        ] == [sanitize_for_xml(text), sanitize_for_xml(prediction["predicted"])]
        assert extract_marks(entities_node) == [
            (sanitize_for_xml(entity_type), sanitize_for_xml(entity))
            for entity_type, entity in predicted_mentions
        ]
        expected_marks, cursor = [], 0
        for entity_type, entity in sorted(
            predicted_mentions,
            key=lambda mention: (text.find(mention[1]), -len(mention[1])),
        ):
            if entity and text.find(entity) >= cursor:
                expected_marks.append(
                    (sanitize_for_xml(entity_type), sanitize_for_xml(entity))
                )
                cursor = text.find(entity) + len(entity)
        assert extract_marks(passage_node) == expected_marks


def sanitize_for_xml(text):
    """Replace disallowed control characters with ``?``. Unlike HTML, XML rejects most control characters."""
    return re.sub(r"[\x00-\x08\x0b\x0c\x0e-\x1f]", "?", text or "")


def extract_marks(element):
    return [(mark.get("title"), mark.text or "") for mark in element.iter("mark")]


@parametrize_jobs("training_pages")
def test_training_page_plots_full_loss_range_and_shows_run_metrics(
    result, folders, job, data
):
    summaries = {
        row["run_id"]: row
        for row in run_sql(folders[data], TRAINING_REPORT).to_pylist()
    }
    losses = defaultdict(lambda: defaultdict(list))
    for log_line in run_sql(folders[data], f"FROM {LATEST_LOG_LINES}").to_pylist():
        for curve, loss in [
            ("train", log_line["train_loss"]),
            ("validation", log_line["eval_loss"]),
        ]:
            if loss is not None:
                losses[log_line["run_id"]][curve].append(loss)
    assert sorted(result["run_id"].to_pylist()) == sorted(summaries)
    for row in result.to_pylist():
        section, run_losses, summary = (
            ElementTree.fromstring(row["html"]),
            losses[row["run_id"]],
            summaries[row["run_id"]],
        )
        metrics = {name.text: value.text for name, value in section.iter("tr")}
        assert metrics["Steps"] == f"{summary['total_steps']:,}"
        assert metrics["Final loss"] == (
            "n/a" if summary["final_loss"] is None else f"{summary['final_loss']:.4f}"
        )
        points_by_curve = {
            curve.get("class"): curve[0].get("points") for curve in section.iter("g")
        }
        assert points_by_curve.keys() == run_losses.keys()
        for curve, points in points_by_curve.items():
            xs, ys = zip(*(map(int, point.split(",")) for point in points.split()))
            assert list(xs) == sorted(xs) and 0 <= xs[0] and xs[-1] <= CHART_WIDTH
            low, high = min(0, *map(min, run_losses.values())), max(
                map(max, run_losses.values())
            )
            plotted_range = [
                high - y / CHART_HEIGHT * (high - low) for y in (max(ys), min(ys))
            ]
            assert plotted_range == pytest.approx(
                [min(run_losses[curve]), max(run_losses[curve])],
                abs=(high - low) / CHART_HEIGHT,
            )


def test_every_job_is_covered():
    assert checked == discover_jobs().keys()
