"""Tests for duplicate substring removal on synthetic texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spanloom.llm.substrings import remove_duplicate_substrings
from spanloom.llm.suffix_tree import SuffixSubtree
from tests.helpers import as_dicts, as_tuples, rows_moved
from tests.llm import brute_force
from tests.llm.helpers import documents, apply_random_edits, in_order, random_words


def make_corpus():
    """Build a corpus of edge cases for substring deduplication.

    Covers passages near the minimum match length, near-duplicates, periodic texts, texts with a
    two-word vocabulary, a high-frequency passage, and null, empty and duplicate rows.
    """
    rng = random.Random(0)
    passage = random_words("passage", 120)
    texts = [
        random_words(n, n % 7) + passage[n : n + length] + random_words(-n, n % 5)
        for n in range(12)
        for length in (49, 50, 51)
    ]
    texts += [
        apply_random_edits(random_words("base", 400), n, n % 4) for n in range(12)
    ]
    texts += [
        ["la", "di", "da"][:period] * repeats
        for period in (1, 2, 3)
        for repeats in (16, 17, 49, 50, 200)
    ]
    texts += [rng.choices("ab", k=150) for _ in range(10)]
    texts += [
        random_words(f"before{n}", 30)
        + random_words("hot", 70)
        + random_words(f"after{n % 9}", 30)
        for n in range(60)
    ]
    texts += [
        random_words("own", 60) * 3,
        random_words("long", 40_000),
        random_words("long", 40_000)[-60:],
    ]
    rng.shuffle(texts)
    docs = [
        (10 * n - 50, rng.choice([" ", "\n", " \t"]).join(words))
        for n, words in enumerate(texts)
    ]
    extra_text = " ".join(random_words("alone", 80))
    return docs + [
        (1, None),
        (2, ""),
        (3, " "),
        (None, extra_text),
        (4, extra_text),
        (4, extra_text),
        (4, extra_text + " more"),
        docs[-1],
    ]


def outcome(deduplicated_df):
    rows = as_tuples(
        deduplicated_df.select("doc_id", "n_words", "n_removed", "kept_text")
    )
    return in_order((*row[:3], " ".join(brute_force.words(row[3]))) for row in rows)


def test_leaves_share_nodes_up_to_common_prefix_length():
    tree = SuffixSubtree(
        np.array([[1, 2, 3], [2, 2, 3], [1, 2, 4], [1, 2, 3]], np.int32)
    )
    assert [tree.nodes(depth).tolist() for depth in (0, 2, 3)] == [
        [0, 0, 0, 0],
        [0, 1, 0, 0],
        [0, 2, 1, 0],
    ]


def test_result_matches_brute_force(spark):
    assert outcome(
        remove_duplicate_substrings(documents(spark, make_corpus()))
    ) == in_order(brute_force.remove_repeats(make_corpus()))


@pytest.mark.parametrize("window", [9, 50])
def test_splitting_oversized_groups_does_not_change_result(unfriendly_spark, window):
    deduplicated_df = remove_duplicate_substrings(
        documents(unfriendly_spark, make_corpus()), window, group_bytes=40 * window
    )
    assert outcome(deduplicated_df) == in_order(
        brute_force.remove_repeats(make_corpus(), window)
    )


def test_preserves_whitespace_and_extra_columns(spark):
    conflicting_columns = {"n_words": lit("old"), "row": lit(7)}
    docs = documents(spark, [(1, "a b c"), (2, "é\t\ta\nb  c\ny a b c")]).withColumns(
        conflicting_columns
    )
    [row] = as_dicts(
        remove_duplicate_substrings(docs, window=3)
        .where("doc_id = 2")
        .drop("doc_id", "text")
    )
    spans = [{"start": 1, "end": 4}, {"start": 5, "end": 8}]
    assert row == {
        "n_words": 8,
        "row": 7,
        "n_removed": 6,
        "removed_spans": spans,
        "kept_text": "é\t\ty ",
    }


def test_texts_without_duplicates_are_not_shuffled_when_leaves_exceed_broadcast_limit(
    spark,
):
    session = spark.newSession()
    passage = " ".join(random_words("shared", 2000))
    shuffle_counts = []
    session.conf.set("spark.spanloom.maxBroadcastBytes", 8000)
    for n_unique_docs in (0, 5000):
        docs = documents(
            session,
            enumerate(
                [passage, passage, *(f"short text {n}" for n in range(n_unique_docs))]
            ),
        )
        with rows_moved(session) as metrics:
            assert [row[2] for row in outcome(remove_duplicate_substrings(docs))] == [
                0,
                2000,
            ] + [0] * n_unique_docs
        shuffle_counts.append(metrics["shuffled"])
    assert shuffle_counts[1] <= shuffle_counts[0] + 500


def test_empty_input_returns_no_rows(spark):
    assert outcome(remove_duplicate_substrings(documents(spark, []))) == []
