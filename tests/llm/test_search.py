"""Tests for exact top-k search on synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spanloom.llm import search
from spanloom.llm.vectors import (
    OVERFLOW_SCORE,
    TopKLists,
    VectorBlock,
    map_tiles,
    quantize,
)
from tests.helpers import as_tuples, evaluate
from tests.llm import brute_force

SCHEMA = "vec_id long, vector array<long>"


def clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.integers(-99, 99, size=(20, 64))[
        rng.integers(20, size=count)
    ] + rng.integers(-3, 4, size=(count, 64))


def test_upper_bounds_hold_and_tighten_at_each_level():
    vectors = VectorBlock.of(
        pa.array(list(np.random.default_rng(0).integers(-99, 99, size=(50, 61)))), 61
    )
    components, segments = zip(
        *search.SearchSpace.fit(vectors[:20], 4).statistics(vectors)
    )
    levels = [
        *(
            np.hstack([*components[: n + 1], level_segments])
            for n, level_segments in enumerate(segments)
        ),
        vectors.values,
    ]
    bounds = [level @ level.T for level in levels]
    assert len(bounds) == 4 and all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )


@pytest.mark.parametrize(
    ("decay", "most_work"), [(0.85, 0.2), (1, 1.05)], ids=["learned", "no structure"]
)
def test_scan_prunes_most_pairs_and_total_cost_is_bounded_relative_to_brute_force(
    decay, most_work
):
    rng = np.random.default_rng(0)
    # In learned embeddings, variance decays along principal axes that differ from the coordinate axes.
    matrix = np.floor(
        99
        * rng.normal(size=(8000, 64))
        * decay ** np.arange(64)
        @ np.linalg.qr(rng.random((64, 64)))[0]
    )
    vectors = VectorBlock.of(pa.array(list(matrix)), 64)
    top_k = TopKLists(np.full(300, -OVERFLOW_SCORE), 5)
    search_space = search.SearchSpace.fit(vectors, 1)
    candidate_counts = search.scan(
        vectors[:300], np.full(300, -1), vectors, np.arange(8000), search_space, top_k
    )
    assert (
        top_k.entries()[2].reshape(300, 5) == -np.sort(-matrix[:300] @ matrix.T)[:, :5]
    ).all()
    level_dims = [
        np.hstack(level).shape[1] for level in search_space.statistics(vectors[:1])
    ]
    assert (
        np.dot([300 * 8000, *candidate_counts], [*level_dims, 64])
        < most_work * 300 * 8000 * 64
    )
    assert candidate_counts[-1] < 0.1 * 300 * 8000


def test_clustered_queries_probe_few_cells(spark, monkeypatch):
    matrix, pair_counts = clustered_vectors(3000), []

    def counting_map_tiles(queries, rows, *args):
        pair_counts.append(
            queries.select("group").join(rows.select("group"), "group").count()
        )
        return map_tiles(queries, rows, *args)

    monkeypatch.setattr(search, "map_tiles", counting_map_tiles)
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(3000), "vector": list(matrix)})
    )
    result_df = search.top_k_search(
        df.where("vec_id < 40"), df, 5, block_components=64 * 100
    )
    rows = list(enumerate(matrix.tolist()))
    assert as_tuples(result_df) == brute_force.top_k(rows[:40], rows, 5)
    assert sum(pair_counts) < 0.15 * 40 * 3000


@pytest.mark.parametrize(
    ("spread", "block_components"), [(2, 50), (10**9, 10**6)], ids=["ties", "huge"]
)
def test_top_k_matches_brute_force(spark, spread, block_components):
    rng = np.random.default_rng(1)
    vectors = [
        rng.integers(-spread, spread, size=dim).tolist()
        for dim in rng.choice([0, 3, 7, 7], 200)
    ]
    rows = list(zip((rng.permutation(200) - 20).tolist(), vectors))
    queries = rows[::3]
    candidates = rows + [rows[0]] * 9 + [(rows[1][0], [spread] * 7)]
    invalid_rows = [(None, [9]), (900, None), (901, [1, None])]
    inputs = queries * 2 + invalid_rows, candidates + invalid_rows
    input_dfs = [
        spark.createDataFrame(data, SCHEMA).withColumn("score", lit("clash"))
        for data in inputs
    ]
    result_df = search.top_k_search(*input_dfs, k=4, block_components=block_components)
    assert as_tuples(result_df) == sorted(brute_force.top_k(queries, candidates, 4))


def test_searches_all_finite_vectors_and_raises_only_if_returned_score_overflows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e7, 0.0]),
        (2, [2.0, 3e38]),
        (3, [-3e38, 0.0]),
        (4, [0.5, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, v array<float>").withColumn(
        "vector", quantize("v", 256)
    )
    result_df = search.top_k_search(df.where("vec_id = 0"), df, 4)
    assert as_tuples(result_df.where("rank < 4")) == [
        (0, 1, 1, 65536 * 10**7),
        (0, 2, 2, 131072),
        (0, 3, 4, 32768),
    ]
    with pytest.raises(Exception, match="fit 64 bits"):
        result_df.collect()


@pytest.mark.parametrize(
    ("queries", "candidates", "expected"),
    [
        ([], [(1, [1])], []),
        ([(1, [1])], [], []),
        ([(1, [2])], [(1, [2]), (2, [-3])], [(1, 1, 2, -6)]),
    ],
)
def test_returns_all_neighbours_when_fewer_than_k_exist(
    spark, queries, candidates, expected
):
    input_dfs = [
        spark.createDataFrame(rows, SCHEMA).coalesce(1)
        for rows in (queries, candidates)
    ]
    assert as_tuples(search.top_k_search(*input_dfs, k=5)) == expected


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [],
        [2.0**100],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    expected = [[128, -1], [], [2**108], *[None] * 4]
    assert evaluate(spark, quantize("v", 256), "v array<float>", *vectors) == expected
