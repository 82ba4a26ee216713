"""Tests for document chunking and sequence packing on synthetic documents."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spanloom.llm.inputs import BYTE_TOKENIZER, WORD_TOKENIZER
from spanloom.llm.packing import (
    SequenceCapacity,
    best_fit_pack,
    build_sequences,
    chunk_documents,
    assign_to_sequences,
)
from spanloom.llm.piece_encoder import PieceEncoder
from spanloom.llm.vocabulary import tokenizer_path
from tests.helpers import as_dicts, as_tuples
from tests.llm import brute_force
from tests.llm.helpers import (
    read_tokenizer_definition,
    documents,
    reference_token_ids,
    random_words,
)

lengths = st.lists(st.integers(1, 16), min_size=1, max_size=40).map(
    lambda values: np.array(sorted(values, reverse=True))
)


@settings(max_examples=200, deadline=None)
@given(lengths)
def test_bins_respect_token_document_and_attention_limits(lengths):
    bins = best_fit_pack(
        lengths, SequenceCapacity(tokens=16, documents=3, attention=0.5)
    )
    for bin_lengths in (lengths[bins == bin_id] for bin_id in set(bins)):
        assert (
            bin_lengths.sum() <= 16
            and len(bin_lengths) <= 3
            and (len(bin_lengths) == 1 or (bin_lengths**2).sum() <= 128)
        )


@settings(max_examples=200, deadline=None)
@given(lengths)
def test_token_only_packing_matches_best_fit_decreasing(lengths):
    bins = best_fit_pack(lengths, SequenceCapacity(tokens=16, weights=(1, 0, 0)))
    assert len(set(bins)) == brute_force.best_fit_decreasing(lengths.tolist(), 16)


@settings(max_examples=300, deadline=None)
@given(
    lengths,
    st.sampled_from([2, 4, 8]),
    st.sampled_from([0.25, 0.5, 1]),
    st.tuples(*[st.integers(0, 3)] * 3),
)
def test_bin_assignments_match_exact_brute_force(
    lengths, max_documents, attention, weights
):
    expected = brute_force.vector_best_fit(
        lengths.tolist(), 16, max_documents, attention, weights
    )
    assert (
        best_fit_pack(
            lengths, SequenceCapacity(16, max_documents, attention, weights)
        ).tolist()
        == expected
    )


def test_weights_select_between_feasible_bins():
    lengths = np.array(
        [13, 6, 6, 1]
    )  # The first bin has less token capacity left, the second less document capacity.
    assert best_fit_pack(
        lengths, SequenceCapacity(16, 3, weights=(1, 0, 0))
    ).tolist() == [0, 1, 1, 0]
    assert best_fit_pack(
        lengths, SequenceCapacity(16, 3, weights=(1, 1, 0))
    ).tolist() == [0, 1, 1, 1]


def test_pooled_packing_is_close_to_global_packing_even_with_duplicate_ids(spark):
    rng = random.Random(0)
    sizes = [min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(6000)]
    rows = [(7, size, "clash") for size in [*sizes, None]]
    assigned_df = assign_to_sequences(
        spark.createDataFrame(rows, "doc_id long, length int, offset string"),
        pool_size=1000,
    )
    token_counts = defaultdict(int)
    for sequence_id, offset, length in as_tuples(
        assigned_df.select("sequence_id", "offset", "length")
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length or 0
    assert (
        sum(token_counts.values()) == sum(sizes) and max(token_counts.values()) <= 1024
    )
    assert len(token_counts) <= 1.005 * brute_force.best_fit_decreasing(sizes, 1024)


def test_document_token_ids_round_trip_through_sequences(spark):
    texts = [
        None,
        "",
        "a" + " a" * 30,
        "a" + " a" * 31,
        *(" ".join(random_words(n, n**2)) for n in range(30)),
    ]
    docs = [*enumerate(texts), (None, "no id")]
    conflicting_df = documents(spark, docs).withColumns(
        dict.fromkeys(["piece", "length", "token_ids"], lit("clash"))
    )
    chunks_df = chunk_documents(
        conflicting_df, tokenizer_path(BYTE_TOKENIZER), end_id=2, max_tokens=32
    )
    chunks_df = chunks_df.withColumns(
        dict.fromkeys(["sequence_id", "offset", "n_tokens"], lit("clash"))
    )
    chunks_by_doc = defaultdict(dict)
    for row in as_dicts(
        build_sequences(chunks_df, SequenceCapacity(tokens=32), pool_size=200)
    ):
        ids = np.frombuffer(row["token_ids"], "<u4")
        assert len(ids) == row["n_tokens"] <= 32
        for doc_id, start, chunk in zip(
            row["doc_ids"], row["starts"], np.split(ids, np.cumsum(row["lengths"]))
        ):
            chunks_by_doc[doc_id][start] = chunk.tolist()
    for doc_id, text in docs:
        first, *rest = (chunk for _, chunk in sorted(chunks_by_doc[doc_id].items()))
        assert sum(rest, first) == [*reference_token_ids(BYTE_TOKENIZER, text), 2]
        assert all(len(chunk) == 32 for chunk in rest)


def test_empty_input_returns_no_rows(spark):
    chunks_df = chunk_documents(
        documents(spark, []), tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    assert (
        as_tuples(assign_to_sequences(chunks_df))
        == as_tuples(build_sequences(chunks_df))
        == []
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("cache_bytes", [0, 1 << 20])
def test_piece_encoder_matches_reference_with_and_without_cache(name, cache_bytes):
    encoder = PieceEncoder(read_tokenizer_definition(name), cache_bytes)
    for texts in (
        [""],
        ["It's 42  o'clock\n", ""],
        ["o'clock 字😀\0<|endoftext|> It's", "ab" * 5000],
    ):
        offsets, ids = encoder.encode(pa.array(texts))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            reference_token_ids(name, text) for text in texts
        ]
