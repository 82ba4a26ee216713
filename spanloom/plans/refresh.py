"""End-to-end job that builds training blocks from raw shards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, zeroifnull

from spanloom.formats import BLOCK_TOKENS, SPLITS, TRAIN
from spanloom.models.tokenizers import Tokenizer
from spanloom.operators.merge import merge_shards
from spanloom.operators.records import build_dataset_and_quarantine
from spanloom.operators.sequences import pack_sequences
from spanloom.plans import inputs
from spanloom.plans.sequences import tokenize_chats
from spanloom.schemas import BLOCKS_SCHEMA
from spanloom.sources.stages import StageCache, tables_fingerprint
from spanloom.sources.workspace import resolve_output_folder


def refresh_training_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: Tokenizer | None = None,
    block: int = BLOCK_TOKENS,
) -> DataFrame:
    """Merge shards, build records, tokenize and pack them, and report reconciliation counts per split.

    The stages are saved as ``merged``, ``records``, ``rejected``, ``tokens`` and ``blocks``. A rerun with the same
    ``out_dir`` skips completed stages whose inputs haven't changed. In the training split, base rows are ordered
    before new rows.

    Returns one row per split with counts from the saved tables: ``n_rows`` equals ``n_rejected`` plus ``n_records``,
    and the records' ``n_tokens`` tokens are packed into ``n_blocks`` blocks.
    """
    base = inputs.load_full_base(spark, data_dir).withColumn("split", lit(TRAIN))
    shards = inputs.load_corpus(spark, data_dir, *SPLITS, extra_columns=True)
    tokenizer = inputs.resolve_tokenizer(spark, data_dir, tokenizer)
    out_dir = resolve_output_folder(spark, out_dir, "refresh_training_data")
    text_stages = StageCache(
        spark, out_dir, tables_fingerprint(spark, data_dir, "base_rows", "corpus_rows")
    )
    token_stages = text_stages.depending_on(tokenizer.fingerprint())
    block_stages = token_stages.depending_on(block, tokenizer.end_id)
    order_cols = ["origin", "row_id"]
    partition_cols = ["split"]

    merged = text_stages.table("merged", merge_shards(base, shards), partition_cols)
    records, rejected = build_dataset_and_quarantine(
        merged, order_cols + partition_cols
    )
    records = text_stages.table("records", records, partition_cols)
    rejected = text_stages.table("rejected", rejected, partition_cols)
    tokens = token_stages.table(
        "tokens",
        tokenize_chats(records, tokenizer, *order_cols, *partition_cols),
        partition_cols,
    )
    # Building the packing plan eagerly reads the tokens, so skip the call entirely if the stage is complete.
    if not block_stages.is_finished("blocks"):
        packed = pack_sequences(
            tokens, order_cols, tokenizer.end_id, block, group_by=partition_cols
        )
        block_stages.write("blocks", packed, partition_cols)
    blocks = block_stages.read("blocks", BLOCKS_SCHEMA)

    metrics = {
        "n_rows": (merged, lit(1)),
        "n_rejected": (rejected, lit(1)),
        "n_records": (records, lit(1)),
        "n_tokens": (tokens, col("n_tokens") + 1),
        "n_blocks": (blocks, lit(1)),
    }
    metric_dfs = [
        df.select("split", value.alias(name)) for name, (df, value) in metrics.items()
    ]
    all_splits = spark.range(1).select(explode(lit(list(SPLITS))).alias("split"))
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs, all_splits
    )
    return combined.groupBy("split").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metrics)
    )
