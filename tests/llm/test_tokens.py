"""Tests for the backtracking encoder, decoder and token-counting transducer against the ``tokenizers`` package."""

import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spanloom.llm.bpe import BacktrackingEncoder, Decoder, decode_ids, encode_texts
from spanloom.llm.inputs import BYTE_TOKENIZER, WORD_TOKENIZER
from spanloom.llm.transducer import Transducer, count_tokens, prefix_scan
from spanloom.llm.vocabulary import Vocabulary, tokenizer_path
from tests.helpers import as_tuples
from tests.llm.helpers import (
    read_tokenizer_definition,
    documents,
    reference_token_ids,
    library_tokenizer,
)

# Synthetic fragments that exercise every rule of the split patterns and the normalizer.
FRAGMENTS = [
    *"'stdlmrev aA1²!<\n\t\r\0\x1c\x85\xa0İΣß中😀",
    *map(chr, [0x0301, 0x0323, 0x1100, 0x1161, 0x180E, 0x2028, 0x212B, 0x3000]),
    *[
        "'ll",
        "'re",
        "'S",
        "  ",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]
fragments = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
texts = st.lists(st.lists(fragments, max_size=30).map("".join), max_size=6)
EDGE_CASE_TEXTS = [None, "", " ", "It's 中文 <|endoftext|>\n\n x", "word " * 50_000]


@cache
def built(kind, name, **options):
    return kind(read_tokenizer_definition(name), **options)


def as_lists(offsets, ids):
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=400, deadline=None)
@given(batch=texts)
def test_encode_and_decode_match_reference(name, batch):
    expected = [reference_token_ids(name, text) for text in batch]
    encoded = built(BacktrackingEncoder, name).encode(pa.array(batch, pa.string()))
    assert as_lists(*encoded) == expected
    decoded = library_tokenizer(name).decode_batch(expected, skip_special_tokens=False)
    assert built(Decoder, name).decode(*encoded).to_pylist() == decoded


@settings(max_examples=200, deadline=None)
@given(batch=texts)
def test_transducer_matches_reference_across_chunk_boundaries(batch):
    transducer = built(Transducer, BYTE_TOKENIZER, chunk_bytes=3)
    expected = [reference_token_ids(BYTE_TOKENIZER, text) for text in batch]
    assert transducer.count(pa.array(batch, pa.string())).tolist() == list(
        map(len, expected)
    )
    assert as_lists(*transducer.encode(pa.array(batch, pa.string()))) == expected


def test_very_long_words_match_reference_despite_state_cache_eviction():
    rng = random.Random(0)
    batch = [
        "x" + "a" * 1_200_001,
        "=" * 50_003,
        "abc" * 30_000,
        "".join(rng.choices("etaoinshr中文", k=60_000)),
    ]
    transducer = built(Transducer, BYTE_TOKENIZER, max_states=1)
    expected = [reference_token_ids(BYTE_TOKENIZER, text) for text in batch]
    assert transducer.count(pa.array(batch)).tolist() == list(map(len, expected))
    assert as_lists(*transducer.encode(pa.array(batch))) == expected
    assert (
        as_lists(*built(BacktrackingEncoder, BYTE_TOKENIZER).encode(pa.array(batch)))
        == expected
    )


def test_prefix_scan_matches_sequential_transitions():
    rng = np.random.default_rng(0)
    transitions = rng.integers(4, size=(37, 4))
    counts = rng.integers(-3, 9, size=(37, 4))
    states, totals = np.arange(4), np.zeros(4, int)
    for step, (scanned_states, scanned_totals) in enumerate(
        zip(*prefix_scan(transitions, counts))
    ):
        states, totals = transitions[step, states], totals + counts[step, states]
        assert (scanned_states == states).all() and (scanned_totals == totals).all()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_decoding_arbitrary_ids_matches_reference(name):
    ids = (
        np.random.default_rng(0)
        .choice([*range(300), 49407, 50256, 99999], 2000)
        .astype("<u4")
    )
    offsets = np.arange(0, 2001, 20)
    expected = library_tokenizer(name).decode_batch(
        as_lists(offsets, ids), skip_special_tokens=False
    )
    assert built(Decoder, name).decode(offsets, ids).to_pylist() == expected


def test_edge_case_rows_round_trip_with_correct_token_counts(spark):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]).withColumn(
        "n_tokens", lit("clash")
    )
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    texts = sorted(text or "" for text in EDGE_CASE_TEXTS * 2)
    counts = [len(reference_token_ids(BYTE_TOKENIZER, text)) for text in texts]
    decoded_df = decode_ids(encode_texts(docs, tokenizer_file), tokenizer_file)
    assert as_tuples(decoded_df.select("decoded", "n_tokens")) == list(
        zip(texts, counts)
    )
    sizes = sorted(zip((len(text.encode()) for text in texts), counts))
    assert (
        as_tuples(count_tokens(docs, tokenizer_file).select("n_bytes", "n_tokens"))
        == sizes
    )


@pytest.mark.parametrize("operator", [encode_texts, count_tokens])
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        as_tuples(operator(documents(spark, []), tokenizer_path(BYTE_TOKENIZER))) == []
    )


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFKC"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_rejects_unsupported_tokenizer_config(change):
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(
            json.dumps(json.loads(read_tokenizer_definition(BYTE_TOKENIZER)) | change)
        )
