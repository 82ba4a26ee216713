"""Tests for matching predicted entities to gold entities and scoring the matches."""

import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.operators.comparison import bootstrap_f1
from spanloom.operators.pairing import pair_batch
from spanloom.operators.scoring import match_entities, score_corpus, score_samples
from tests.brute_force import pair_up
from tests.helpers import as_dicts, as_tuples

ENTITIES_SCHEMA = "entities array<struct<type: string, entity: string>>"
ENTITY_LIST_TYPE = pa.list_(pa.struct({"type": pa.string(), "entity": pa.string()}))
entity_lists = st.lists(
    st.tuples(st.sampled_from("st"), st.text("ab", max_size=3)), max_size=9
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(entity_lists, entity_lists), min_size=1, max_size=4))
def test_pair_batch_matches_brute_force_reference(samples):
    pairings = pair_batch(
        *(pa.array(side, ENTITY_LIST_TYPE) for side in zip(*samples))
    ).to_pylist()
    for (gold, pred), pairing in zip(samples, pairings, strict=True):
        exact, partial = pair_up(gold, pred)
        assert (pairing["exact"], pairing["partial"]) == (len(exact), len(partial))
        assert pairing["of_gold"] == [
            dict(exact + partial).get(g, -1) for g in range(len(gold))
        ]
        assert pairing["of_pred"] == [
            {p: g for g, p in exact + partial}.get(p, -1) for p in range(len(pred))
        ]


@pytest.mark.parametrize(
    ("predicted", "n_partial"), [("p%05d", 0), ("%05d", 20_000), ("g%.0s", 20_000)]
)
def test_pair_batch_scales_to_20k_entities_without_exact_matches(predicted, n_partial):
    gold, pred = (
        pa.array([[("t", template % n) for n in range(20_000)]], ENTITY_LIST_TYPE)
        for template in ("g%05d", predicted)
    )
    start_time = time.process_time()
    assert pair_batch(gold, pred).field("partial").to_pylist() == [n_partial]
    assert time.process_time() - start_time < 3
    assert pair_batch(gold, pred, exact_only=True).field("partial").to_pylist() == [0]


def test_matching_is_one_to_one_and_gold_table_defines_samples(spark):
    x, y, xy = ("t", "x"), ("t", "y"), ("t", "xy")
    gold_df = spark.createDataFrame(
        [(1, [x, x]), (2, [xy]), (3, [x]), (4, [x]), (5, None)],
        f"sample_id long, {ENTITIES_SCHEMA}",
    )
    pred_df = spark.createDataFrame(
        [(1, [x]), (2, [x, y]), (3, [("u", "x")]), (9, [x])],
        f"sample_id long, {ENTITIES_SCHEMA}",
    )
    count_cols = [
        "exact_matches",
        "partial_matches",
        "false_positives",
        "false_negatives",
    ]
    assert as_tuples(
        match_entities(gold_df, pred_df).select("sample_id", *count_cols)
    ) == [
        (1, 1, 0, 0, 1),
        (2, 0, 1, 1, 0),
        (3, 0, 0, 1, 1),
        (4, 0, 0, 0, 1),
        (5, 0, 0, 0, 0),
    ]


# Expected scores: id, length, gold, predicted, exact, partial, false positives, false negatives, precision, recall.
SCORE_TABLE = [
    (1, 42, 2, 2, 1, 0, 1, 1, 0.5, 0.5),
    (2, 41, 2, 2, 1, 1, 0, 0, 0.5, 0.5),
    (3, 34, 3, 0, 0, 0, 0, 3, 0.0, 0.0),
    (4, 45, 3, 3, 2, 0, 1, 1, 2 / 3, 2 / 3),
    (5, 47, 1, 0, 0, 0, 0, 1, 0.0, 0.0),
    (6, 37, 2, 1, 0, 1, 0, 1, 0.0, 0.0),
    (7, 47, 1, 1, 0, 1, 0, 0, 0.0, 0.0),
    (8, 45, 1, 1, 0, 1, 0, 0, 0.0, 0.0),
    (9, 41, 1, 1, 0, 0, 1, 1, 0.0, 0.0),
    (10, 33, 2, 2, 1, 1, 0, 0, 0.5, 0.5),
]


def test_partial_match_is_not_counted_as_true_positive_or_error(spark):
    gold_rows, pred_rows = [], []
    for (
        sample_id,
        length,
        _,
        _,
        exact,
        partial,
        false_positives,
        false_negatives,
        _,
        _,
    ) in SCORE_TABLE:
        labels = (
            [("t", "same")] * exact
            + [("t", "whole")] * partial
            + [("t", "m")] * false_negatives
        )
        gold_rows.append((sample_id, "字" * length, labels))
        pred_rows.append(
            (
                sample_id,
                [("t", "same")] * exact
                + [("t", "who")] * partial
                + [("t", "z")] * false_positives,
            )
        )
    matches_df = match_entities(
        spark.createDataFrame(
            gold_rows, f"sample_id long, text string, {ENTITIES_SCHEMA}"
        ),
        spark.createDataFrame(pred_rows, f"sample_id long, {ENTITIES_SCHEMA}"),
    )
    scores_df = score_samples(matches_df, "text")
    assert as_tuples(scores_df) == SCORE_TABLE
    [totals] = as_tuples(score_corpus(scores_df))
    assert totals == pytest.approx(
        (10, 18, 13, 5, 5, 3, 8, 5 / 13, 5 / 18, 10 / 31, 13 / 60, 13 / 60, 13 / 60)
    )


def test_bootstrap_bounds_do_not_depend_on_partitioning(spark):
    count_exprs = [
        "id % 3 AS exact_matches",
        "2 + id % 5 AS true_entities",
        "3L AS pred_entities",
    ]
    scores_df = spark.range(500).selectExpr("'m' AS model", *count_exprs)
    [first], [second] = (
        as_dicts(bootstrap_f1(scores_df.repartition(n))) for n in (1, 7)
    )
    assert first == second
    assert first["f1_low"] < first["micro_f1"] < first["f1_high"]
