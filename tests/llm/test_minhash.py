"""Tests for MinHash signatures and near-duplicate grouping on synthetic texts."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spanloom.llm import minhash
from spanloom.llm.minhash import deduplicate_by_minhash, minhash_groups
from spanloom.llm.signatures import LSHBanding, compute_minhash_signatures
from tests.helpers import as_tuples, rows_moved
from tests.llm import brute_force
from tests.llm.helpers import crowd, documents, in_order, near_duplicate_corpus


def make_similar_sets(n_pairs, n_shared, n_unique):
    elements = np.random.default_rng(0).integers(
        -(2**63), 2**63, (n_pairs, n_shared + 2 * n_unique)
    )
    return list(elements[:, : n_shared + n_unique]), list(elements[:, n_unique:])


@pytest.mark.parametrize(("n_shared", "n_own"), [(1, 1), (6, 2), (60, 5), (3000, 1000)])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(
    n_shared, n_own
):
    left, right = (
        compute_minhash_signatures(sets, 128)
        for sets in make_similar_sets(400, n_shared, n_own)
    )
    assert np.mean(left == right) == pytest.approx(
        n_shared / (n_shared + 2 * n_own), abs=0.01
    )


def test_signature_is_independent_of_batch_and_has_no_empty_bins():
    sets = [np.array([7]), np.array([], np.int64), np.arange(50)]
    signatures = compute_minhash_signatures(sets, 64)
    assert (signatures[2] == compute_minhash_signatures(sets[2:], 64)[0]).all()
    assert len(set(signatures[0])) == 1 and (signatures[[0, 2]] < 2**63).all()


@pytest.mark.parametrize(("n_shared", "n_own"), [(34, 3), (340, 30)])
def test_pairs_at_threshold_collide_and_dissimilar_pairs_rarely_do(n_shared, n_own):
    def collision_rate(n_shared):
        left, right = map(
            LSHBanding.for_threshold(0.85).buckets,
            make_similar_sets(3000, n_shared, n_own),
        )
        return (left == right).any(axis=1).mean()

    assert collision_rate(n_shared) == 1 and collision_rate(n_own // 2) < 0.02


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.85, 0.999, 1])
def test_banding_meets_target_false_negative_rate(threshold):
    banding = LSHBanding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**banding.n_bins) ** banding.n_bands <= 1e-6


def expected_groups(docs, *join_args):
    matches = brute_force.jaccard_join(docs, *join_args)
    return in_order(
        (doc_id, size, root_id, doc_id == root_id)
        for doc_id, size, root_id, _ in matches
    )


def test_groups_match_brute_force(spark):
    docs = documents(spark, near_duplicate_corpus()).withColumns(
        {"kept": lit("clash"), "row": lit(0)}
    )
    assert as_tuples(minhash_groups(docs)) == expected_groups(near_duplicate_corpus())


def test_small_chunks_and_batches_preserve_all_matches(unfriendly_spark):
    groups_df = minhash_groups(
        documents(unfriendly_spark, near_duplicate_corpus()), 0.85, 4, sets_per_chunk=3
    )
    assert as_tuples(groups_df) == expected_groups(near_duplicate_corpus(), 0.85, 4)


def test_star_edges_alone_resolve_near_duplicates_and_templated_pages_at_linear_cost(
    spark, monkeypatch
):
    monkeypatch.setattr(
        minhash,
        "_neighbourhoods",
        lambda members: pytest.fail("members were left in doubt"),
    )
    costs = []
    for docs, components in map(crowd, (1000, 4000)):
        with rows_moved(spark) as metrics:
            assert [
                row[2] for row in as_tuples(minhash_groups(documents(spark, docs)))
            ] == components
        costs.append(metrics)
    assert all(
        costs[1][metric] <= 5 * costs[0][metric] for metric in ("shuffled", "written")
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(f"w{n}" for n in range(60))
    docs = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (1, "other"),
        (None, text),
        (4, None),
        (4, None),
    ]
    deduplicated_df = deduplicate_by_minhash(
        documents(spark, docs).withColumn("root", lit("mine"))
    )
    assert as_tuples(deduplicated_df.drop("text")) == [
        (doc_id, "mine") for doc_id in (None, 1, 2, 4, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert as_tuples(minhash_groups(documents(spark, []))) == []
