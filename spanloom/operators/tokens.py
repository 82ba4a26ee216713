"""Tokenize and detokenize text. Only the input column is sent to Python, in Arrow batches, and there is no shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf

from spanloom.functions.basics import ColumnOrName
from spanloom.models.tokenizers import Tokenizer
from spanloom.operators.workers import cache_per_worker


def _filter_known_ids(sequences: pa.ListArray, known_ids: pa.Array) -> pa.ListArray:
    """Remove null and unknown ids from each sequence. A null sequence becomes empty."""
    ids = sequences.flatten()
    is_known = pc.is_in(ids, known_ids)
    cumulative_known = np.concatenate(
        [[0], np.cumsum(is_known.to_numpy(zero_copy_only=False))]
    )
    offsets = np.concatenate(
        [[0], np.cumsum(sequences.value_lengths().fill_null(0).to_numpy())]
    )
    return pa.ListArray.from_arrays(
        cumulative_known[offsets].astype(np.int32), ids.filter(is_known)
    )


def tokenize(df: DataFrame, col: ColumnOrName, tokenizer: Tokenizer) -> DataFrame:
    """Add ``input_ids`` and ``n_tokens``, without truncation or BOS/EOS tokens. Null text yields an empty array."""
    get_tokenizer = cache_per_worker(df.sparkSession, lambda: tokenizer)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return get_tokenizer().encode_arrow(texts.fill_null(""))

    return df.withColumn("input_ids", encode(col)).withColumn(
        "n_tokens", array_size("input_ids")
    )


def count_tokens(df: DataFrame, col: ColumnOrName, tokenizer: Tokenizer) -> DataFrame:
    """Add only ``n_tokens``, which avoids sending the ids back to the JVM."""
    get_tokenizer = cache_per_worker(df.sparkSession, lambda: tokenizer)

    @arrow_udf("int")
    def token_count(texts: pa.Array) -> pa.Array:
        return get_tokenizer().encode_arrow(texts.fill_null("")).value_lengths()

    return df.withColumn("n_tokens", token_count(col))


def decoder(
    spark: SparkSession, tokenizer: Tokenizer, skip_special: bool = False
) -> Callable[[ColumnOrName], Column]:
    """Return a UDF that decodes ids to ``struct<text, n_unknown>``. Null and unknown ids are counted and skipped."""
    get_tokenizer_and_ids = cache_per_worker(
        spark, lambda: (tokenizer, pa.array(tokenizer.known_ids(), pa.int64()))
    )

    @arrow_udf("struct<text: string, n_unknown: int>")
    def decode(sequences: pa.Array) -> pa.Array:
        worker_tokenizer, known_ids = get_tokenizer_and_ids()
        filtered_sequences = _filter_known_ids(sequences, known_ids)
        texts = worker_tokenizer.decode_arrow(filtered_sequences, skip_special)
        n_unknown = pc.subtract(
            sequences.value_lengths(), filtered_sequences.value_lengths()
        )
        return pa.StructArray.from_arrays(
            [texts, n_unknown], ["text", "n_unknown"], mask=sequences.is_null()
        )

    return decode


def detokenize(
    df: DataFrame,
    col: ColumnOrName,
    tokenizer: Tokenizer,
    skip_special: bool = False,
    name: str = "text",
) -> DataFrame:
    """Add the decoded text of a column of ids; the inverse of ``tokenize``. A null array yields null."""
    return df.withColumn(
        name, decoder(df.sparkSession, tokenizer, skip_special)(col)["text"]
    )
