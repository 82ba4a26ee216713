"""A count-based bigram language model that provides the baseline loss for fine-tuned models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    log,
    posexplode_outer,
    when,
)

from spanloom.formats import EOS_ID


def count_bigrams(
    sequences: DataFrame, group_cols: Sequence[str], eos_id: int
) -> DataFrame:
    """Count how often (``n``) each ``target`` id follows each ``context`` id in ``input_ids``, per group.

    ``n_first`` counts the bigrams that start a sequence. ``eos_id`` is the target of each sequence's last token.
    """
    target = coalesce(get("input_ids", col("pos") + 1), lit(eos_id))
    return (
        sequences.select(
            *group_cols,
            "input_ids",
            posexplode_outer("input_ids").alias("pos", "context"),
        )
        .select(*group_cols, "pos", "context", target.alias("target"))
        .dropna(subset=["context", "target"])
        .groupBy(*group_cols, "context", "target")
        .agg(count("*").alias("n"), count_if(col("pos") == 0).alias("n_first"))
    )


def compute_bigram_losses(
    sequences: DataFrame,
    group_cols: Sequence[str],
    is_training: Column,
    vocabulary_size: int,
    eos_id: int = EOS_ID,
) -> DataFrame:
    """Fit an add-one smoothed bigram model on the training groups and return each group's mean loss and perplexity.

    A single pass aggregates the corpus into bigram counts. The remaining work is bounded by the vocabulary size: each
    context's window partition has at most one row per token and group.
    """
    train_count = F.sum(when(is_training, col("n")).otherwise(0))
    pair_count = train_count.over(Window.partitionBy("context", "target"))
    context_count = train_count.over(Window.partitionBy("context"))
    return (
        count_bigrams(sequences, group_cols, eos_id)
        .repartition("context")
        .withColumn(
            "surprise", log(context_count + vocabulary_size) - log(pair_count + 1)
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n_first").alias("n_records"),
            F.sum("n").alias("n_pairs"),
            (F.sum(col("n") * col("surprise")) / F.sum("n")).alias("loss"),
        )
        .withColumn("perplexity", exp("loss"))
    )
