"""Tests for hard-negative mining on synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spanloom.llm.negatives import NormIndex, mine_hard_negatives
from spanloom.llm.vectors import VectorBlock
from tests.helpers import as_tuples
from tests.llm import brute_force

SCHEMA = "vec_id long, label int, vector array<long>"


def survivors(anchors, rows, thresholds):
    left, right = (
        VectorBlock.of(pa.array(list(side)), len(rows[0])) for side in (anchors, rows)
    )
    index = NormIndex(right, left, thresholds)
    candidate_mask = np.zeros((len(anchors), len(rows)), bool)
    candidate_mask[index.survivors(left, thresholds, ~candidate_mask)] = True
    return index, candidate_mask


matrices = st.lists(
    st.lists(st.sampled_from([0, 0, 1, -1, 3, -9]), min_size=11, max_size=11),
    min_size=1,
    max_size=9,
)


@settings(max_examples=300, deadline=None)
@given(matrices, matrices, st.integers(-30, 120))
def test_pairs_meeting_threshold_are_never_pruned(anchors, rows, min_threshold):
    thresholds = min_threshold + 7.0 * np.arange(len(anchors))
    assert survivors(anchors, rows, thresholds)[1][
        np.array(anchors) @ np.array(rows).T >= thresholds[:, None]
    ].all()


def test_high_threshold_shrinks_index_and_prunes_most_pairs():
    rows = np.random.default_rng(0).normal(size=(2000, 64)) * 0.97 ** np.arange(64)
    rows = np.floor(256 * rows / np.linalg.norm(rows, axis=1, keepdims=True))
    index, candidate_mask = survivors(rows[:50], rows, np.full(50, 0.7 * 256**2))
    assert sum(values.size for *_, values in index.postings) < 0.4 * rows.size
    assert candidate_mask.mean() < 0.05 and candidate_mask.diagonal().all()


@pytest.mark.parametrize(
    ("spread", "block_components"), [(3, 300), (10**8, 10**6)], ids=["ties", "huge"]
)
def test_triplets_match_brute_force(spark, spread, block_components):
    rng = np.random.default_rng(1)
    vectors = [
        rng.integers(-spread, spread, size=dim).tolist()
        for dim in rng.choice([0, 3, 9, 9, 9], 240)
    ]
    # Labels are skewed: one covers most rows, while some have only one or two.
    rows = list(
        zip((rng.permutation(240) - 20).tolist(), rng.zipf(2, 240).tolist(), vectors)
    )
    rows += [(300 + n, n % 2, [spread, 1, -1]) for n in range(100)]
    anchors = rows[::7]
    invalid_rows = [
        (None, 1, [9]),
        (900, None, [9]),
        (901, 1, None),
        (902, 1, [1, None]),
    ]
    inputs = anchors * 2 + invalid_rows, rows + rows[:50] + invalid_rows
    input_dfs = [
        spark.createDataFrame(data, SCHEMA).withColumn("serial", lit("clash"))
        for data in inputs
    ]
    triplets_df = mine_hard_negatives(
        *input_dfs, n_positives=3, n_negatives=4, block_components=block_components
    )
    assert as_tuples(triplets_df) == sorted(
        brute_force.hard_negatives(anchors, rows, 3, 4)
    )


def test_score_range_is_inclusive_and_empty_for_positives_scoring_below_zero(spark):
    rows = [(0, 0, [1]), (1, 0, [100]), (2, 0, [0]), (3, 0, [-100])]
    rows += [(100 + score, 1, [score]) for score in (91, 90, 30, 29, 0, -50)]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    triplets_df = mine_hard_negatives(df.where("vec_id = 0"), df)
    assert as_tuples(triplets_df) == [
        (0, 1, 1, 190, 100, 90),
        (0, 1, 2, 130, 100, 30),
        (0, 2, 1, 100, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert as_tuples(mine_hard_negatives(empty_df, empty_df)) == []
    with pytest.raises(ValueError, match="percents"):
        mine_hard_negatives(empty_df, empty_df, percents=(90, 30))
