"""Run batch inference over a table of prompts, and decode raw token output from externally run models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.resource import ResourceProfileBuilder, TaskResourceRequests
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, count_if, floor, lit

from spanloom.formats import EOS_ID
from spanloom.functions.completions import (
    CUT,
    FAILED,
    FINISHED,
    answer_tokens,
    new_ids,
    outcome,
    prompt_ids,
)
from spanloom.functions.prompts import extract_answer, render_inference_prompt
from spanloom.models.predictors import Predictor
from spanloom.models.tokenizers import Tokenizer
from spanloom.operators.tokens import decoder, detokenize
from spanloom.operators.workers import cache_per_worker

_GENERATION_SCHEMA = "struct<n_new: int, cut: boolean, response: string>"


@dataclass(frozen=True)
class ServingConfig:
    """Limits on prompts and padded prompt tokens per model call, and the cores reserved per model instance."""

    batch_size: int = 64
    batch_tokens: int = 16_384
    cores_per_model: int | None = None


def _concat_lists(first: pa.ListArray, second: pa.ListArray) -> pa.ListArray:
    """Concatenate two list arrays row by row."""
    interleaved = pa.concat_arrays([first, second]).take(
        np.arange(2 * len(first)).reshape(2, -1).T.ravel()
    )
    return pa.ListArray.from_arrays(interleaved.offsets[::2], interleaved.values)


def batch_by_length(
    lengths: np.ndarray, batch_size: int, batch_tokens: int
) -> Iterator[np.ndarray]:
    """Yield index batches of similar-length prompts that fit within ``batch_tokens`` when padded to the longest.

    No prompt is padded to more than twice its length, and a prompt that exceeds the budget gets its own batch.
    """
    sorted_indices = np.argsort(-lengths, kind="stable")
    start = 0
    while start < len(sorted_indices):
        max_length = lengths[sorted_indices[start]]
        batch = sorted_indices[
            start : start + np.clip(batch_tokens // max(max_length, 1), 1, batch_size)
        ]
        batch = batch[2 * lengths[batch] >= max_length]
        yield batch
        start += len(batch)


def generate_batch(
    df: DataFrame,
    prompt_col: str,
    make_predictor: Callable[[], Predictor],
    tokenizer: Tokenizer,
    max_new_tokens: int | None = None,
    batch_size: int = ServingConfig.batch_size,
    batch_tokens: int = ServingConfig.batch_tokens,
    cores_per_model: int | None = None,
) -> DataFrame:
    """Add ``n_new``, the number of reply tokens kept, and ``response``, the prompt and reply without special tokens.

    Replies are truncated only if ``max_new_tokens`` is set. A reply that reaches the limit has no room for an
    end-of-sequence token and is flagged as ``cut``.

    Prompts are batched with ``batch_by_length``, and the job fails unless each prompt gets exactly one reply.
    ``make_predictor`` runs once per Python worker, so an executor holds one model instance per core. With
    ``cores_per_model``, each task instead reserves that many cores and holds its instance only while it runs, which
    limits the number of concurrent instances.
    """
    if (
        min(batch_size, batch_tokens, 1 if cores_per_model is None else cores_per_model)
        < 1
    ):
        raise ValueError(
            "batch_size, batch_tokens and cores_per_model must be 1 or more"
        )

    def generate(
        prompts: pa.Array, predict: Predictor, worker_tokenizer: Tokenizer
    ) -> pa.Array:
        prompt_tokens = worker_tokenizer.encode_arrow(prompts)
        replies = np.empty(len(prompts), object)
        for indices in batch_by_length(
            prompt_tokens.value_lengths().fill_null(0).to_numpy(),
            batch_size,
            batch_tokens,
        ):
            batch_replies = list(
                predict(prompts.take(indices).to_pylist(), max_new_tokens)
            )
            if len(batch_replies) != len(indices) or not all(
                isinstance(reply, str) for reply in batch_replies
            ):
                raise ValueError(
                    f"the model must return one text for each of {len(indices)} prompts"
                )
            replies[indices] = np.array(batch_replies, object)
        reply_ids = worker_tokenizer.encode_arrow(pa.array(replies, pa.string()))
        truncated = np.zeros(len(reply_ids), bool)
        if max_new_tokens is not None:
            truncated = reply_ids.value_lengths().to_numpy() >= max_new_tokens
            reply_ids = pc.list_slice(reply_ids, 0, max_new_tokens)
        responses = worker_tokenizer.decode_arrow(
            _concat_lists(prompt_tokens, reply_ids), True
        )
        return pa.StructArray.from_arrays(
            [reply_ids.value_lengths(), truncated, responses],
            ["n_new", "cut", "response"],
        )

    if cores_per_model is None:
        get_model_and_tokenizer = cache_per_worker(
            df.sparkSession, lambda: (make_predictor(), tokenizer)
        )

        def generate_with_cached_model(prompts: pa.Array) -> pa.Array:
            return generate(prompts, *get_model_and_tokenizer())

        # Spark may re-evaluate a deterministic UDF for each reference, which is too expensive for inference.
        generate_udf = arrow_udf(
            generate_with_cached_model, _GENERATION_SCHEMA
        ).asNondeterministic()
        return df.withColumn("_generated", generate_udf(prompt_col)).select(
            *df.columns, "_generated.*"
        )

    get_factory_and_tokenizer = cache_per_worker(
        df.sparkSession, lambda: (make_predictor, tokenizer)
    )

    def generate_with_task_model(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (load_predictor, worker_tokenizer), predict = get_factory_and_tokenizer(), None
        for batch in batches:
            predict = predict or load_predictor()
            yield batch.append_column(
                "_generated", generate(batch[prompt_col], predict, worker_tokenizer)
            )

    return _map_with_task_cpus(df, generate_with_task_model, cores_per_model).select(
        *df.columns, "_generated.*"
    )


def _map_with_task_cpus(df: DataFrame, generate: Callable, cores: int) -> DataFrame:
    """Run ``generate`` with ``cores`` CPUs per task. Local mode lacks resource profiles, so it runs fewer tasks instead."""
    sc = df.sparkSession.sparkContext
    schema = df.withColumn("_generated", lit(None).cast(_GENERATION_SCHEMA)).schema
    if sc.master.partition("[")[0] == "local":
        return df.coalesce(max(sc.defaultParallelism // cores, 1)).mapInArrow(
            generate, schema
        )
    profile = ResourceProfileBuilder().require(TaskResourceRequests().cpus(cores)).build
    return df.mapInArrow(generate, schema, profile=profile)


def generate_answers(
    samples: DataFrame,
    make_predictor: Callable[[], Predictor],
    tokenizer: Tokenizer,
    max_new_tokens: int | None = None,
    serving: ServingConfig = ServingConfig(),
) -> DataFrame:
    """Run inference on each ``text``, batch or streaming, and return ``sample_id``, ``n_new``, ``answer`` and ``cut``."""
    prompts = samples.select(
        "sample_id", render_inference_prompt("text").alias("prompt")
    )
    generated = generate_batch(
        prompts, "prompt", make_predictor, tokenizer, max_new_tokens, **asdict(serving)
    )
    return generated.select(
        "sample_id",
        "n_new",
        extract_answer("response", special_tokens=()).alias("answer"),
        "cut",
    )


def deduplicate_completions(completions: DataFrame) -> DataFrame:
    """Keep one row per ``completion_id``. Rows sharing an id are identical and are combined before the shuffle."""
    return completions.dropDuplicates(["completion_id"])


def decode_completions(completions: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the decoded ``prompt`` and ``reply``, with special tokens, and ``n_unknown``, the count of undecodable ids."""
    decode = decoder(completions.sparkSession, tokenizer)
    prompt, reply = col("prompt"), col("reply")
    return completions.withColumns(
        {"prompt": decode(prompt_ids()), "reply": decode(new_ids())}
    ).withColumns(
        {
            "prompt": prompt["text"],
            "reply": reply["text"],
            "n_unknown": prompt["n_unknown"] + reply["n_unknown"],
        }
    )


def with_answers(completions: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the ``answer`` decoded from each completion's ``output_ids``, or null if ``output_ids`` is null."""
    decoded = detokenize(
        completions, "output_ids", tokenizer, skip_special=True, name="answer"
    )
    return decoded.withColumn("answer", extract_answer("answer", special_tokens=()))


def count_cutoffs(
    completions: DataFrame, bucket_width: int = 32, end_id: int = EOS_ID
) -> DataFrame:
    """Count failed, finished and truncated requests per model and prompt-length bucket.

    Also reports the mean token length of the finished answers.
    """
    outcomes = completions.withColumn("new_ids", new_ids()).select(
        "completion_id",
        "model",
        (floor(col("prompt_tokens") / bucket_width) * bucket_width).alias(
            "prompt_band"
        ),
        outcome("new_ids", end_id).alias("outcome"),
        answer_tokens("new_ids", end_id).alias("answer_tokens"),
    )
    return (
        outcomes.distinct()
        .groupBy("model", "prompt_band")
        .agg(
            *(
                count_if(col("outcome") == name).alias(f"n_{name}")
                for name in (FAILED, FINISHED, CUT)
            ),
            avg("answer_tokens").alias("mean_answer_tokens"),
        )
    )
