"""Tests for the array helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spanloom.llm.batches import (
    add_computed_columns,
    slice_batches,
    unpack_binary_array,
)
from spanloom.llm.lookup import MISSING, IntegerMap
from spanloom.llm.tables import sanitize_text
from spanloom.llm.words import WordBatch, rolling_hashes
from tests.helpers import as_tuples
from tests.llm import brute_force


def is_same_clustering(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(["a", "\0", "é\xa0", "12345678", " ", "\n\v"])).map(
            "".join
        )
    ),
    width=st.integers(1, 7),
)
def test_fingerprints_match_iff_words_match(texts, width):
    batch = WordBatch.of(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in brute_force.words(text)]
    assert np.diff(batch.bounds).tolist() == [
        len(brute_force.words(text)) for text in texts
    ]
    assert batch.spaced()[1].decode() == "".join(f"{word} " for word in words)
    assert is_same_clustering(words, batch.symbols().tolist())
    assert is_same_clustering(
        brute_force.ngrams(words, width), rolling_hashes(batch.hashes(), width).tolist()
    )


def test_slice_batches_bounds_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["abc", "", "a" * 50, "abcd", "abcd", "abcd", ""]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch, batch[:0]], size=10)
    ]
    assert sum(slices, []) == batch["text"].to_pylist()
    assert all(len("".join(texts[:-1])) < 10 for texts in slices)


def test_integer_map_finds_all_keys_after_resizing():
    keys = np.unique(
        np.append(np.random.default_rng(0).integers(-(2**63), 2**63, 100_000), [-1, 0])
    )
    integer_map = IntegerMap()
    for indices in np.array_split(np.arange(0, len(keys), 2), 7):
        integer_map.add(keys[indices], indices)
    assert integer_map.get(keys).tolist() == [
        MISSING if index % 2 else index for index in range(len(keys))
    ]


def test_add_computed_columns_replaces_conflicting_columns_and_sanitizes_text(spark):
    df = spark.sql(
        "SELECT cast(x'61ff' AS string) AS text, 'old' AS Size, 1 AS `a.b` UNION ALL SELECT NULL, '', 2"
    )
    result_df = add_computed_columns(
        df,
        [sanitize_text()],
        lambda text: [np.diff(unpack_binary_array(text)[0])],
        "size long",
    )
    assert as_tuples(result_df.drop(col("text"))) == [(0, 2), (4, 1)]


def test_arrow_batch_size_is_reduced_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "32m")
    for session in (default_session, configured_session):
        add_computed_columns(
            session.sql("SELECT '' AS text"),
            [sanitize_text()],
            lambda text: [text],
            "copy string",
        )
    assert (
        default_session.conf.get(config_key),
        configured_session.conf.get(config_key),
    ) == (str(4 << 20), "32m")
