"""Tests for the Jaccard similarity join and connected components on synthetic data."""

import random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spanloom.llm import jobs, set_index
from spanloom.llm.components import find_connected_components
from spanloom.llm.jaccard import deduplicate_by_jaccard, jaccard_join
from spanloom.llm.set_overlaps import derived_overlaps
from spanloom.llm.set_tiles import SETS_PER_CHUNK
from tests.helpers import as_tuples, rows_moved
from tests.llm import brute_force
from tests.llm.helpers import (
    crowd,
    documents,
    in_order,
    near_duplicate_corpus,
    random_words,
)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sets(st.integers(-8, 8), min_size=1), min_size=1, max_size=8))
def test_overlaps_derived_from_pivot_are_exact(sets):
    rows = slice(len(sets) // 2)
    columns = slice(len(sets) // 2, None)
    overlaps = derived_overlaps(
        [np.array(sorted(elements)) for elements in sets], rows, columns
    )
    assert overlaps.tolist() == [
        [len(left & right) for right in sets[columns]] for left in sets[rows]
    ]


def test_join_matches_brute_force(spark):
    docs_df = documents(spark, near_duplicate_corpus()).withColumns(
        {"size": lit("clash"), "row": lit(0)}
    )
    assert as_tuples(jaccard_join(docs_df, count_links=True)) == in_order(
        brute_force.jaccard_join(near_duplicate_corpus())
    )


def test_small_chunks_and_batches_do_not_drop_or_duplicate_links(unfriendly_spark):
    docs_df = documents(unfriendly_spark, near_duplicate_corpus())
    joined_df = jaccard_join(
        docs_df, threshold=0.6, width=3, count_links=True, sets_per_chunk=4
    )
    assert as_tuples(joined_df) == in_order(
        brute_force.jaccard_join(near_duplicate_corpus(), 0.6, 3)
    )


def test_job_counts_all_links_in_multi_chunk_group(spark, tmp_path):
    n_duplicates = 3 * SETS_PER_CHUNK
    original = random_words("original", 103)
    texts = [original + [f"own{n}"] for n in range(n_duplicates)] + [
        original + ["own0"],
        random_words("alone", 9),
    ]
    documents(spark, enumerate(map(" ".join, texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    linked_rows = [(doc_id, 100, 0, n_duplicates) for doc_id in range(n_duplicates + 1)]
    assert as_tuples(jobs.jaccard_join(spark, str(tmp_path))) == [
        *linked_rows,
        (n_duplicates + 1, 5, n_duplicates + 1, 0),
    ]


def test_falls_back_to_exact_counts_when_posting_lists_are_too_long(spark, monkeypatch):
    texts = [
        random_words("common", 40) + random_words(n // 2, 16) + [f"own{n}"]
        for n in range(1500)
    ] + [random_words("alone", 9), []]
    docs = list(enumerate(map(" ".join, texts)))
    exact_counts_spy = Mock(wraps=set_index._with_exact_counts)
    monkeypatch.setattr(set_index, "_RANKED_SHINGLES", 0)
    monkeypatch.setattr(set_index, "_with_exact_counts", exact_counts_spy)
    assert as_tuples(
        jaccard_join(documents(spark, docs), count_links=True)
    ) == brute_force.jaccard_join(docs)
    assert exact_counts_spy.called


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = near_duplicate_corpus()[:-5]
    docs_df = documents(spark, [*docs, docs[0], (None, "a"), (None, "a")]).withColumn(
        "root", lit("mine")
    )
    representatives = [
        (doc_id, "mine")
        for doc_id, _, component_id, _ in brute_force.jaccard_join(docs)
        if doc_id == component_id
    ]
    deduplicated_df = deduplicate_by_jaccard(docs_df, sets_per_chunk=4)
    assert as_tuples(deduplicated_df.drop("text")) == in_order(
        [*representatives, (None, "mine"), (None, "mine")]
    )


def test_cost_scales_near_linearly_with_near_duplicates_and_templated_pages(spark):
    costs = []
    for docs, components in map(crowd, (2000, 8000)):
        with rows_moved(spark) as metrics:
            assert [
                component
                for *_, component in as_tuples(jaccard_join(documents(spark, docs)))
            ] == components
        costs.append(metrics)
    assert all(
        costs[1][metric] <= 5 * costs[0][metric] for metric in ("shuffled", "written")
    )


def test_empty_input_returns_no_rows(spark):
    assert as_tuples(jaccard_join(documents(spark, []))) == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=80)


def test_each_long_path_forms_one_component_regardless_of_node_order(spark):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [*zip(range(60), range(1, 61)), *zip(shuffled, shuffled[1:]), (200, 200)]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(1)
    )
    assert as_tuples(roots_df) == [(node, 0) for node in range(1, 61)] + [
        (node, 100) for node in range(101, 160)
    ]
