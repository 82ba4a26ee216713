"""Tests for tokenizers, sequence packing, batching and batch inference."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from spanloom.models import tokenizers
from spanloom.models.tokenizers import JsonTokenizer, Tokenizer, VocabularyTokenizer
from spanloom.operators.inference import ServingConfig, generate_batch, batch_by_length
from spanloom.operators.sequences import length_grouped_batches, pack_sequences
from spanloom.operators.tokens import detokenize, tokenize
from spanloom.plans import inference, sequences, steps, streams
from spanloom.plans.evaluation import evaluate_model
from spanloom.plans.prompts import training_chats
from tests.brute_force import cut, longest_match_tokenize
from tests.helpers import as_tuples, write_tables

texts = st.text("ab\0\né字😀", max_size=12)


def code_point_tokenizer():
    class CodePoints(Tokenizer):
        end_id = pad_id = -1

        def encode(self, texts):
            return [[ord(character) for character in text] for text in texts]

        def decode(self, sequences, skip_special=False):
            return ["".join(map(chr, ids)) for ids in sequences]

        def known_ids(self):
            return range(0x110000)

    return CodePoints()


def make_token_id_rows(spark, *token_sequences):
    df = spark.createDataFrame(
        list(enumerate(token_sequences)), "id long, input_ids array<int>"
    )
    return df.withColumn("n_tokens", size("input_ids"))


@settings(max_examples=200, deadline=None)
@given(
    st.sets(st.text("ab\0\n字", max_size=4), max_size=12), st.lists(texts, max_size=4)
)
def test_encoding_uses_longest_match_and_round_trips(words, batch):
    vocab = {word: 256 + index for index, word in enumerate(words)}
    tokenizer = VocabularyTokenizer(
        (word, token_id, False) for word, token_id in vocab.items()
    )
    encoded = tokenizer.encode(batch)
    tokenized = [
        [token for _, token in longest_match_tokenize(text, words)] for text in batch
    ]
    expected_ids = [
        [[vocab[token]] if token in vocab else list(token.encode()) for token in tokens]
        for tokens in tokenized
    ]
    assert encoded == [sum(text_ids, []) for text_ids in expected_ids]
    assert tokenizer.decode(encoded) == batch
    encoded_slice = tokenizer.encode_arrow(pa.array(["x\ny", *batch, "z"])[1:-1])
    assert encoded_slice.to_pylist() == encoded
    assert tokenizer.decode_arrow(encoded_slice[1:]).to_pylist() == batch[1:]


def test_encodes_text_longer_than_chunk_size():
    tokenizer = VocabularyTokenizer([("ab", 256, False)])
    assert tokenizer.encode(["ab" * 200_000 + "a", "b"]) == [
        [256] * 200_000 + [97],
        [98],
    ]


def test_rejects_oversized_vocabulary(spark, folders):
    session = spark.newSession()
    session.conf.set(tokenizers.MAX_VOCABULARY_BYTES_KEY, "1000")
    with pytest.raises(ValueError, match="too large"):
        sequences.tokenize_records(session, folders["small"])


def test_json_tokenizer_runs_on_executors(spark):
    hf_tokenizers = pytest.importorskip("tokenizers")
    bpe = hf_tokenizers.ByteLevelBPETokenizer()
    bpe.train_from_iterator(
        ["甲乙 abc"] * 9,
        vocab_size=270,
        special_tokens=["<|im_end|>"],
        show_progress=False,
    )
    bpe.enable_truncation(2)
    tokenizer = JsonTokenizer(bpe.to_str())
    assert tokenizer.pad_id == tokenizer.end_id
    encoded_df = tokenize(
        spark.createDataFrame([("甲乙丙 abc<|im_end|>",)], "original string"),
        "original",
        tokenizer,
    )
    row = detokenize(
        detokenize(encoded_df, "input_ids", tokenizer),
        "input_ids",
        tokenizer,
        True,
        "plain",
    ).first()
    assert (row.text, row.plain, row.input_ids[-1]) == (
        row.original,
        "甲乙丙 abc",
        tokenizer.end_id,
    )


def test_packing_splits_records_across_blocks_and_honors_drop_last(spark):
    df = make_token_id_rows(spark, [1, 2, 3], [], [4, 5, 6, 7])
    full_blocks = [(0, [1, 2, 3, 0]), (1, [0, 4, 5, 6])]
    assert as_tuples(pack_sequences(df, ["id"], eos_id=0, block=4)) == full_blocks
    assert as_tuples(
        pack_sequences(df.repartition(5), ["id"], 0, 4, drop_last=False)
    ) == [*full_blocks, (2, [7, 0])]


def test_batches_do_not_cross_pool_boundaries(spark):
    df = make_token_id_rows(spark, [1], [2] * 9, [3, 3], [4], [5, 5])
    batches_df = length_grouped_batches(
        df, ["id"], pad_id=0, batch_size=3, pool_size=3, max_length=3
    )
    assert as_tuples(batches_df.select("batch_id", "slot", "input_ids", "n_pad")) == [
        (0, 0, [2, 2, 2], 0),
        (0, 1, [3, 3, 0], 1),
        (0, 2, [1, 0, 0], 2),
        (1, 0, [5, 5], 0),
        (1, 1, [4, 0], 1),
    ]
    with pytest.raises(ValueError, match="multiple"):
        length_grouped_batches(df, ["id"], batch_size=3, pool_size=4)


def test_training_blocks_use_custom_tokenizer_and_its_end_id(spark, folders):
    blocks_df = sequences.prepare_training_blocks(
        spark, folders["small"], tokenizer=code_point_tokenizer(), block=100
    )
    chats = as_tuples(training_chats(spark, folders["small"]).where("split = 'train'"))
    all_ids = [i for _, _, chat in chats for i in [*map(ord, chat), -1]]
    assert [ids for _, _, ids in as_tuples(blocks_df.where("split = 'train'"))] == cut(
        all_ids, 100
    )[: len(all_ids) // 100]


def test_cost_estimate_matches_actual_batches_with_truncation(spark, folders):
    costs_df = sequences.batching_cost_comparison(
        spark, folders["small"], max_length=128
    )
    batches_df = sequences.length_grouped_batches(
        spark, folders["small"], max_length=128
    ).where("split = 'train'")
    actual_df = batches_df.agg(
        count("*"), F.sum(size("input_ids") - col("n_pad")), F.sum("n_pad")
    )
    estimated_df = costs_df.where("method = 'length_grouped' AND n_lost > 0").select(
        "n_sequences", "n_tokens", "n_pad"
    )
    assert as_tuples(estimated_df) == as_tuples(actual_df)


def test_inference_uses_custom_model_and_truncates_response(spark, folders):
    def make_predictor():
        return lambda prompts, max_new_tokens: [
            f" limit {max_new_tokens}!" for _ in prompts
        ]

    answers_df = inference.batch_inference(
        spark,
        folders["small"],
        make_predictor=make_predictor,
        tokenizer=code_point_tokenizer(),
        max_new_tokens=8,
    )
    assert as_tuples(answers_df.select("n_new", "answer").distinct()) == [
        (8, "limit 8")
    ]


@pytest.mark.parametrize(("limit", "found", "n_cut"), [(None, 1, 0), (100, 0, 1)])
def test_evaluation_scores_full_responses_or_reports_truncated_count(
    spark, tmp_path, limit, found, n_cut
):
    sample = {
        "sample_id": 1,
        "text": "字" * 150 + "9",
        "entities": [{"type": "time", "entity": "9"}],
    }
    data_dir = write_tables(tmp_path, {"eval_samples": [sample]})
    totals_df = evaluate_model(
        spark, data_dir, tokenizer=code_point_tokenizer(), max_new_tokens=limit
    )
    assert as_tuples(totals_df.select("exact_matches", "n_cut")) == [(found, n_cut)]


def test_worker_loads_model_once_and_respects_batch_size(spark):
    def make_predictor():
        instance_id = os.urandom(8).hex()
        return lambda prompts, max_new_tokens: [
            f"{os.getpid()} {instance_id} {len(prompts)}"
        ] * len(prompts)

    prompts_df = spark.range(0, 200, 1, 20).select(lit("").alias("prompt"))
    generated_df = generate_batch(
        prompts_df, "prompt", make_predictor, code_point_tokenizer(), batch_size=4
    )
    worker_pids, instance_ids, batch_sizes = zip(
        *(row.response.split() for row in generated_df.collect())
    )
    assert len(set(instance_ids)) == len(set(worker_pids))
    assert set(batch_sizes) == {"4", "2"}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 90)), st.integers(1, 8), st.integers(1, 120))
def test_batch_by_length_includes_each_prompt_once_within_limits(
    lengths, batch_size, batch_tokens
):
    lengths = np.array(lengths, int)
    batches = list(batch_by_length(lengths, batch_size, batch_tokens))
    assert sorted(index for batch in batches for index in batch) == list(
        range(len(lengths))
    )
    for batch_lengths in (lengths[batch] for batch in batches):
        assert (
            len(batch_lengths) <= batch_size
            and batch_lengths.max() <= 2 * batch_lengths.min()
        )
        assert (
            len(batch_lengths) == 1
            or len(batch_lengths) * batch_lengths.max() <= batch_tokens
        )


@pytest.mark.parametrize("cores_per_model", [None, 2])
def test_long_prompt_is_batched_separately_and_responses_align_with_rows(
    spark, cores_per_model
):
    def make_predictor():
        return lambda prompts, _: [
            f"|{prompt[:3]}|{len(prompts)}|{max(map(len, prompts))}"
            for prompt in prompts
        ]

    prompts = [f"{n:03d}" + "x" * 5000 * (n == 20) for n in range(64)]
    prompts_df = spark.createDataFrame(
        enumerate(prompts), "id long, prompt string"
    ).repartition(1)
    generated_df = generate_batch(
        prompts_df,
        "prompt",
        make_predictor,
        code_point_tokenizer(),
        cores_per_model=cores_per_model,
    )
    assert as_tuples(generated_df.select("id", "response")) == [
        (n, f"{prompt}|{n:03d}|{'1|5003' if n == 20 else '63|3'}")
        for n, prompt in enumerate(prompts)
    ]


def test_cores_per_model_limits_model_instances(spark):
    def make_predictor():
        instance_id = os.urandom(8).hex()
        return lambda prompts, max_new_tokens: [instance_id] * len(prompts)

    prompts_df = spark.range(0, 200, 1, 20).select(lit("").alias("prompt"))
    cores = spark.sparkContext.defaultParallelism
    generated_df = generate_batch(
        prompts_df,
        "prompt",
        make_predictor,
        code_point_tokenizer(),
        cores_per_model=cores,
    )
    assert [
        n_responses
        for _, n_responses in generated_df.groupBy("response").count().collect()
    ] == [200]


@pytest.mark.parametrize(
    "job",
    [
        inference.batch_inference,
        streams.stream_inference,
        steps.generate_batch,
        evaluate_model,
    ],
)
def test_inference_jobs_respect_serving_config(spark, tmp_path, job):
    def make_predictor():
        (tmp_path / f"copy-{os.urandom(8).hex()}").touch()
        return lambda prompts, max_new_tokens: ["at most two"] * min(len(prompts), 2)

    data_dir = write_tables(
        tmp_path / "data", {"eval_samples": [{"sample_id": n} for n in range(40)]}
    )
    serving = ServingConfig(
        batch_size=2, cores_per_model=spark.sparkContext.defaultParallelism
    )
    job(
        spark,
        data_dir,
        make_predictor=make_predictor,
        tokenizer=code_point_tokenizer(),
        serving=serving,
    ).collect()
    assert len(list(tmp_path.glob("copy-*"))) == 1


@pytest.mark.parametrize("replies", [[], ["a", "b"], [None]])
def test_missing_or_extra_responses_fail_job(spark, replies):
    prompts_df = spark.range(0, 1, 1, 1).select(lit("p").alias("prompt"))
    with pytest.raises(PythonException, match="one text for each"):
        generate_batch(
            prompts_df, "prompt", lambda: lambda *_: replies, code_point_tokenizer()
        ).collect()
