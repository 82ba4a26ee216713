"""Jobs that tokenize the instruction dataset and pack or batch it for training.

Each job takes an optional ``tokenizer``, which defaults to one built from the vocabulary in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanloom.formats import BLOCK_TOKENS, TRAIN
from spanloom.functions.prompts import render_training_chat
from spanloom.models.tokenizers import Tokenizer
from spanloom.operators import sequences
from spanloom.operators.distribution import spread
from spanloom.operators.profiles import length_percentiles
from spanloom.operators.records import RECORD_FIELDS
from spanloom.operators.tokens import count_tokens, tokenize
from spanloom.plans import inputs
from spanloom.plans.dataset import report_split_sizes
from spanloom.schemas import RECORDS_SCHEMA
from spanloom.sources import storage
from spanloom.sources.files import read_dataset, save_table, write_splits
from spanloom.sources.workspace import computed_once, materialize, resolve_output_folder


def tokenize_chats(records: DataFrame, tokenizer: Tokenizer, *keys: str) -> DataFrame:
    """Tokenize each record's training chat and return the ``keys`` columns, ``input_ids`` and ``n_tokens``."""
    encoded = tokenize(
        spread(records), render_training_chat("input", "output"), tokenizer
    )
    return encoded.select(*keys, "input_ids", "n_tokens")


def _count_chat_tokens(
    records: DataFrame, tokenizer: Tokenizer, *keys: str
) -> DataFrame:
    return count_tokens(
        spread(records), render_training_chat("input", "output"), tokenizer
    ).select(*keys, "n_tokens")


def tokenize_records(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Tokenize the instruction/input/output text of every instruction record.

    Returns ``row_id``, ``split``, ``input_ids`` and ``n_tokens``. No tokens are added or truncated, so the ids decode
    back to the original text.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    encoded = tokenize(spread(inputs.records(spark, data_dir)), "text", tokenizer)
    return encoded.select("row_id", "split", "input_ids", "n_tokens")


def prepare_training_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dataset_dir: str | None = None,
    tokenizer: Tokenizer | None = None,
    block: int = BLOCK_TOKENS,
) -> DataFrame:
    """Pack a saved dataset's chats into blocks (2,048 tokens by default) and save as ``blocks``, partitioned by split.

    ``dataset_dir`` is the ``dataset`` output of ``build_instruction_dataset``; the job fails if it is missing or
    incomplete. If omitted, the dataset is first built from the corpus.

    Returns ``split``, ``block_id`` and ``input_ids``. Chats are concatenated in ``row_id`` order, each followed by an
    EOS token, and can span blocks, so no padding is needed. Tokens after a split's last full block are dropped.
    """
    out_dir = resolve_output_folder(spark, out_dir, "prepare_training_blocks")
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    if dataset_dir is None:
        dataset_dir = storage.join(out_dir, "dataset")
        write_splits(
            inputs.records(spark, data_dir).select("row_id", "split", *RECORD_FIELDS),
            dataset_dir,
        )
    dataset = read_dataset(spark, dataset_dir, RECORDS_SCHEMA)
    report_split_sizes(dataset, out_dir)
    with computed_once(tokenize_chats(dataset, tokenizer, "row_id", "split")) as tokens:
        blocks = sequences.pack_sequences(
            tokens, ["row_id"], tokenizer.end_id, block, group_by=["split"]
        )
        return save_table(blocks, out_dir, "blocks", ["split"])


def block_manifest(
    spark: SparkSession,
    data_dir: str,
    tokenizer: Tokenizer | None = None,
    block: int = BLOCK_TOKENS,
) -> DataFrame:
    """Map each packed block to its source records and their token ranges.

    Use this to trace a loss spike on a block back to the source rows. Returns one row per block and record: a span of
    ``n_tokens`` tokens that starts at ``record_offset`` in the record and at ``block_offset`` in the block.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    lengths = materialize(
        _count_chat_tokens(
            inputs.records(spark, data_dir), tokenizer, "row_id", "split"
        )
    )
    return sequences.block_manifest(lengths, ["row_id"], block)


def length_grouped_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: Tokenizer | None = None,
    max_length: int = BLOCK_TOKENS,
) -> DataFrame:
    """Pair training chats of similar length, right-pad them and save them as ``batches``, partitioned by split.

    This is the input for trainers that don't use sequence packing. Returns one row per record with its ``batch_id``,
    its ``slot`` in the batch, and its ``input_ids``, of which the last ``n_pad`` are padding. Records are only sorted
    within pools of 800, which preserves the overall order.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    with computed_once(
        tokenize_chats(inputs.records(spark, data_dir), tokenizer, "row_id", "split")
    ) as tokens:
        batches = sequences.length_grouped_batches(
            tokens,
            ["row_id"],
            tokenizer.pad_id,
            max_length=max_length,
            group_by=["split"],
        )
        return save_table(
            batches,
            resolve_output_folder(spark, out_dir, "length_grouped_batches"),
            "batches",
            ["split"],
        )


def token_length_profile(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Profile chat lengths in tokens by split and domain, to choose between sequence lengths of 512 and 2,048.

    Returns one row per ``split`` and ``domain`` with exact percentiles and the number of chats truncated at each limit.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    lengths = _count_chat_tokens(
        inputs.records(spark, data_dir), tokenizer, "split", "domain"
    )
    profile = length_percentiles(
        lengths, "n_tokens", ["split", "domain"], limits=(512, BLOCK_TOKENS)
    )
    return profile.withColumnsRenamed(
        {"n": "n_records", "total": "n_tokens", "max_length": "max_tokens"}
    )


def batching_cost_comparison(
    spark: SparkSession,
    data_dir: str,
    tokenizer: Tokenizer | None = None,
    max_length: int = BLOCK_TOKENS,
) -> DataFrame:
    """Compare padding, dropped tokens and optimizer steps for plain batches, length-grouped batches and packed blocks.

    Returns one row per ``method`` for the training split. ``n_lost`` counts tokens beyond the sequence length or after
    the last full block, and ``n_steps`` assumes five epochs at 16 sequences per step.
    """
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    lengths = materialize(
        _count_chat_tokens(inputs.records(spark, data_dir, TRAIN), tokenizer, "row_id")
    )
    return sequences.compute_batching_costs(lengths, ["row_id"], max_length=max_length)
