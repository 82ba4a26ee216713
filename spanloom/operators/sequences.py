"""Prepare tokenized records for training, by packing into fixed-size blocks or padding in length-grouped batches.

The input must have the ``input_ids`` and ``n_tokens`` columns produced by ``tokenize``. It is read once for its
lengths and once for its ids, so pass a persisted or cached table to avoid tokenizing twice. ``order_by`` must be
unique within a group. Results do not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from spanloom.formats import (
    BATCH_SIZE,
    BATCHES_PER_STEP,
    BLOCK_TOKENS,
    EOS_ID,
    EPOCHS,
    PAD_ID,
    POOL_SIZE,
    SPLITS,
)
from spanloom.operators.ordering import (
    with_cumulative_offsets,
    position,
    with_running_aggregates,
)


def _int_div(dividend: Column, divisor: int) -> Column:
    """Integer division that stays exact beyond 2^53."""
    return call_function("div", dividend, lit(divisor))


def _split_at_block_boundaries(
    df: DataFrame, order_by: Sequence[str], block: int, group_by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Split each record, including its EOS token, into one segment per block it overlaps.

    Return the segments and the names of the bucket columns.
    """
    start = col("_start")
    length = col("n_tokens") + 1
    offsets_df, bucket_cols = with_cumulative_offsets(df, order_by, length, group_by)
    segments = offsets_df.withColumn(
        "block_id",
        explode(sequence(_int_div(start, block), _int_div(start + length - 1, block))),
    )
    block_start = col("block_id") * block
    segment_start = greatest(start, block_start)
    segment_end = least(start + length, block_start + block)
    segment_cols = {
        "block_offset": (segment_start - block_start).cast("int"),
        "record_offset": (segment_start - start).cast("int"),
        "n_tokens": (segment_end - segment_start).cast("int"),
    }
    return segments.withColumns(segment_cols), bucket_cols


def pack_sequences(
    df: DataFrame,
    order_by: Sequence[str],
    eos_id: int = EOS_ID,
    block: int = BLOCK_TOKENS,
    drop_last: bool = True,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Concatenate each group's records in order, each followed by ``eos_id``, and split into blocks of ``block`` ids.

    A record's offset is the cumulative sum of the preceding lengths. Records are sliced into the blocks they overlap,
    so ids are never exploded into rows and no aggregation collects more than one block. The ids are shuffled once,
    into buckets of adjacent records; only segments of blocks that span buckets are shuffled a second time.
    """
    segments, bucket_cols = _split_at_block_boundaries(
        df.select(*group_by, *order_by, "input_ids", "n_tokens"),
        order_by,
        block,
        group_by,
    )
    segment_ids = F.slice(
        array_append("input_ids", eos_id), col("record_offset") + 1, col("n_tokens")
    )
    sorted_segments = sort_array(
        collect_list(struct("block_offset", segment_ids.alias("ids")))
    )

    def assemble_blocks(segments_df: DataFrame, by: Sequence[str]) -> DataFrame:
        aggs = flatten(sorted_segments["ids"]).alias("input_ids"), F.sum(
            "n_tokens"
        ).alias("_filled")
        return (
            segments_df.groupBy(*by, "block_id")
            .agg(*aggs)
            .select(*group_by, "block_id", "input_ids", "_filled")
        )

    is_within_bucket = (col("_from") <= col("block_id") * block) & (
        (col("block_id") + 1) * block <= col("_to")
    )
    blocks = assemble_blocks(segments.where(is_within_bucket), bucket_cols).union(
        assemble_blocks(segments.where(~is_within_bucket), group_by)
    )
    return (blocks.where(col("_filled") == block) if drop_last else blocks).drop(
        "_filled"
    )


def block_manifest(
    df: DataFrame,
    order_by: Sequence[str],
    block: int = BLOCK_TOKENS,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Map record segments to their offsets in each split's full blocks. Requires only ``n_tokens``, not the ids."""
    lengths = df.where(col("split").isin(*splits)).select(
        "split", *order_by, "n_tokens"
    )
    blocks_per_split = lengths.groupBy("split").agg(
        _int_div(F.sum(col("n_tokens") + 1), block).alias("n_blocks")
    )
    segments, _ = _split_at_block_boundaries(lengths, order_by, block, ["split"])
    return (
        segments.join(broadcast(blocks_per_split), "split")
        .where(col("block_id") < col("n_blocks"))
        .select(
            "split", "block_id", *order_by, "block_offset", "record_offset", "n_tokens"
        )
    )


def _assign_length_pools(
    df: DataFrame,
    order_by: Sequence[str],
    batch_size: int,
    pool_size: int,
    max_length: int,
    group_by: Sequence[str],
) -> DataFrame:
    """Add each record's truncated length, its ``_pool``, and its index in the group before and after sorting pools."""
    if pool_size % batch_size:
        raise ValueError("pool_size must be a multiple of batch_size")
    pooled_df = with_running_aggregates(
        df, order_by, {"_index": position()}, group_by
    ).withColumns(
        {
            "_pool": _int_div(col("_index"), pool_size),
            "_kept": least("n_tokens", lit(max_length)),
        }
    )
    longest_first = Window.partitionBy(*group_by, "_pool").orderBy(
        desc("_kept"), "_index"
    )
    return pooled_df.withColumn(
        "_sorted_index", col("_pool") * pool_size + row_number().over(longest_first) - 1
    )


def _padding_length(index_col: str, batch_size: int, group_by: Sequence[str]) -> Column:
    # Including _pool in the partition keys lets this window reuse the existing partitioning.
    batch_window = Window.partitionBy(
        *group_by, "_pool", _int_div(col(index_col), batch_size)
    )
    return F.max("_kept").over(batch_window) - col("_kept")


def length_grouped_batches(
    df: DataFrame,
    order_by: Sequence[str],
    pad_id: int = PAD_ID,
    batch_size: int = BATCH_SIZE,
    pool_size: int = POOL_SIZE,
    max_length: int = BLOCK_TOKENS,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Split the ordered records into pools, then sort each pool by length and batch it to reduce padding.

    Each record is assigned a ``batch_id`` and ``slot``. Its ``input_ids`` are truncated to the trainer's
    ``max_length`` and right-padded with ``n_pad`` ids to match the longest sequence in its batch.
    """
    batched_df = _assign_length_pools(
        df, order_by, batch_size, pool_size, max_length, group_by
    ).withColumn("n_pad", _padding_length("_sorted_index", batch_size, group_by))
    return batched_df.select(
        *(name for name in df.columns if name not in ("input_ids", "n_tokens")),
        _int_div(col("_sorted_index"), batch_size).alias("batch_id"),
        (col("_sorted_index") % batch_size).cast("int").alias("slot"),
        concat(
            F.slice("input_ids", 1, max_length), array_repeat(lit(pad_id), "n_pad")
        ).alias("input_ids"),
        "n_pad",
    )


def compute_batching_costs(
    df: DataFrame,
    order_by: Sequence[str],
    batch_size: int = BATCH_SIZE,
    pool_size: int = POOL_SIZE,
    max_length: int = BLOCK_TOKENS,
    batches_per_step: int = BATCHES_PER_STEP,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Compare in-order, length-grouped and packed batching using ``n_tokens``.

    Return the number of sequences, tokens, padding tokens, dropped tokens and optimizer steps for each method.
    """
    padding_df = _assign_length_pools(
        df.select(*order_by, "n_tokens"),
        order_by,
        batch_size,
        pool_size,
        max_length,
        (),
    ).withColumns(
        {
            "in_order": _padding_length("_index", batch_size, ()),
            "length_grouped": _padding_length("_sorted_index", batch_size, ()),
        }
    )
    totals = padding_df.agg(
        count("*").alias("records"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("n_tokens", "_kept", "in_order", "length_grouped")
        ),
    )

    def build_cost(
        method: str,
        n_sequences: Column,
        n_output_tokens: Column,
        n_pad: Column,
        n_input_tokens: Column,
    ) -> Column:
        sequences_per_step = batch_size * batches_per_step
        return struct(
            lit(method).alias("method"),
            n_sequences.alias("n_sequences"),
            n_output_tokens.alias("n_tokens"),
            n_pad.cast("long").alias("n_pad"),
            (n_input_tokens - n_output_tokens).alias("n_lost"),
            (
                epochs
                * _int_div(n_sequences + sequences_per_step - 1, sequences_per_step)
            ).alias("n_steps"),
        )

    n_records = col("records")
    n_tokens = col("n_tokens")
    n_blocks = _int_div(n_tokens + n_records, max_length)
    costs = [
        build_cost(name, n_records, col("_kept"), col(name), n_tokens)
        for name in ("in_order", "length_grouped")
    ]
    costs.append(
        build_cost(
            "packed", n_blocks, n_blocks * max_length, lit(0), n_tokens + n_records
        )
    )
    return totals.select(inline(array(*costs)))
