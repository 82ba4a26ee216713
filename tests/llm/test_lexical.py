"""Tests for BM25 lexical search on synthetic texts."""

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit

from spanloom.llm.lexical import QueryState, rank_documents, search
from spanloom.llm.lexical_index import LexicalIndex, Shard
from tests.helpers import as_dicts, as_tuples
from tests.llm import brute_force
from tests.llm.helpers import documents, in_order


def texts(seed, count, max_words):
    """Generate texts with Zipf-distributed word frequencies, as in natural language."""
    rng = np.random.default_rng(seed)
    return [
        " ".join(f"w{n % 3000}" for n in rng.zipf(1.2, rng.integers(1, max_words)))
        for _ in range(count)
    ]


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


DOCS = [*enumerate(texts(0, 3000, 120)), *((-n, "w1 w77 w78") for n in range(1, 1500))]
QUERIES = [*enumerate(texts(1, 40, 30)), (40, "w77 w78 w77 w78 w78")]


@pytest.fixture(scope="module")
def prepared(spark):
    index = LexicalIndex.build(documents(spark, DOCS), shard_bytes=20_000)
    term_pairs_df = index.paired_terms(items(spark, QUERIES))
    return index.with_pair_lists(term_pairs_df, pairs_per_block=60), term_pairs_df


def test_search_across_shards_and_blocks_matches_brute_force(prepared):
    assert prepared[0].n_shards > 30
    assert as_tuples(
        search(*prepared, k=7, pairs_per_block=60)
    ) == brute_force.lexical_search(QUERIES, DOCS, 7)


def test_index_supports_queries_without_precomputed_pair_lists(spark, prepared):
    index = prepared[0]
    unseen_queries = list(enumerate(texts(2, 25, 30)))
    result_df = search(index, index.paired_terms(items(spark, unseen_queries)), k=3)
    assert as_tuples(result_df) == brute_force.lexical_search(unseen_queries, DOCS, 3)


def test_pair_bounds_prune_more_than_term_bounds_and_both_beat_full_scan(prepared):
    index, term_pairs_df = prepared
    posting_lists = index.lists.toArrow()
    rows = as_dicts(term_pairs_df.orderBy("pair"))
    thresholds = {
        item_id: score
        for item_id, _, _, score in brute_force.lexical_search(QUERIES[:-1], DOCS, 5)
    }

    def measure_search(posting_lists, thresholds, k):
        queries = [
            QueryState(
                [row | {"bar": threshold} for row in rows if row["item_id"] == item_id],
                k,
            )
            for item_id, threshold in thresholds.items()
        ]
        for shard_id in pc.unique(posting_lists["shard"]):
            shard = Shard(
                posting_lists.filter(pc.equal(posting_lists["shard"], shard_id)),
                index.scoring,
            )
            for query in queries:
                query.visit(shard)
        return sum(query.postings_read for query in queries), [
            query.hits()[:5] for query in queries
        ]

    single_term_lists = posting_lists.filter(posting_lists["top"].is_null())
    full_scan = measure_search(
        single_term_lists, dict.fromkeys(thresholds, 1), len(DOCS) + 1
    )
    term_pruned = measure_search(single_term_lists, thresholds, 5)
    pair_pruned = measure_search(posting_lists, thresholds, 5)
    assert full_scan[1] == term_pruned[1] == pair_pruned[1]
    assert pair_pruned[0] < 0.8 * term_pruned[0] and term_pruned[0] < 0.2 * full_scan[0]


def test_handles_edge_case_rows_and_very_long_texts(unfriendly_spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?! _"),
        (None, "rare"),
        (4, "Café CAFÉ a-b"),
        (5, "a\xa0b 漢字"),
        (6, "a"),
        (6, "a"),
    ]
    docs += [(6, "b a"), (7, "a " * 70_000 + "rare")]
    queries = [
        (1, None),
        (2, "unknown"),
        (3, "RARE"),
        (3, "cafÉ, b"),
        (None, "漢字"),
        (4, "a b " * 5000),
    ]
    input_dfs = items(unfriendly_spark, queries + queries[-2:]), documents(
        unfriendly_spark, docs
    )
    result_df = rank_documents(
        *(df.withColumns({"term": lit(1), "query": lit("x")}) for df in input_dfs), k=4
    )
    assert as_tuples(result_df) == in_order(
        brute_force.lexical_search(queries, docs, 4)
    )


@pytest.mark.parametrize(("queries", "docs"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_input_returns_no_rows(spark, queries, docs):
    assert (
        as_tuples(rank_documents(items(spark, queries), documents(spark, docs), k=3))
        == []
    )
