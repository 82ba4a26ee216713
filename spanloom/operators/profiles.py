"""Corpus profiling statistics. Each is computed in a single pass with map-side aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from spanloom.formats import ENTITY_TASK, SMALL_TRAIN_SPLIT_THRESHOLD, SPLITS, TRAIN
from spanloom.functions.basics import percent
from spanloom.functions.markup import has_annotations
from spanloom.functions.records import is_task
from spanloom.operators.ordering import with_global_row_number
from spanloom.sources.workspace import materialize

PERCENTILES = (50, 90, 99)


def _grand_total(counts: DataFrame, col: str) -> Column:
    return counts.agg(F.sum(col)).scalar()


def value_distribution(df: DataFrame, col: str) -> DataFrame:
    """Return the count ``n``, percentage ``pct`` and rank ``place`` (most frequent first) of each non-null value.

    Percentages are relative to all rows, including nulls.
    """
    counts = materialize(df.groupBy(col).agg(count("*").alias("n")))
    distribution = counts.where(F.col(col).isNotNull()).withColumn(
        "pct", percent("n", _grand_total(counts, "n"))
    )
    return with_global_row_number(distribution, [desc("n"), col])


def compare_splits(
    df: DataFrame, col: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Return the count and percentage of each non-null value, with one pair of columns per split."""
    split_counts = [
        count_if(F.col("split") == split).alias(f"n_{split}") for split in splits
    ]
    counts = materialize(
        df.where(F.col("split").isin(*splits)).groupBy(col).agg(*split_counts)
    )
    return counts.where(F.col(col).isNotNull()).withColumns(
        {
            f"pct_{split}": percent(f"n_{split}", _grand_total(counts, f"n_{split}"))
            for split in splits
        }
    )


def split_summary(
    df: DataFrame,
    small_threshold: int = SMALL_TRAIN_SPLIT_THRESHOLD,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Return each split's row count and its size as a percentage of the training split, including empty splits.

    ``is_small`` flags a training split with fewer than ``small_threshold`` rows.
    """

    def count_rows(split: str) -> Column:
        return count_if(F.col("split") == split)

    split_structs = [
        struct(
            lit(split).alias("split"),
            count_rows(split).alias("n"),
            percent(count_rows(split), count_rows(TRAIN)).alias("pct_of_train"),
            ((count_rows(split) < small_threshold) & (split == TRAIN)).alias(
                "is_small"
            ),
        )
        for split in splits
    ]
    return df.agg(array(*split_structs).alias("rows")).select(inline("rows"))


def field_completeness(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count non-null values per group and field. Empty strings count as present."""
    counts = df.groupBy(*by).agg(
        count("*").alias("n_total"), *(count(col).alias(col) for col in cols)
    )
    field_counts = counts.unpivot([*by, "n_total"], list(cols), "field", "n_present")
    return field_counts.select(
        *by,
        "field",
        "n_present",
        "n_total",
        percent("n_present", "n_total").alias("pct"),
    )


def markup_coverage(
    df: DataFrame, col: str = "output", by: Sequence[str] = ()
) -> DataFrame:
    """Return the percentage of labels with entity markup per group. The rest would only train on placeholders."""
    counts = df.groupBy(*by).agg(
        count_if(has_annotations(col)).alias("n_marked"), count("*").alias("n_total")
    )
    return counts.withColumn("pct", percent("n_marked", "n_total"))


def shard_inventory(
    df: DataFrame, listing: DataFrame, task: str = ENTITY_TASK
) -> DataFrame:
    """Return the size, row count and task row count of each ``shard_file``, including empty and unlisted files."""
    task_row_count = count_if(is_task(task))
    counts = df.groupBy("shard_file").agg(
        count("*").alias("n_rows"), task_row_count.alias("n_task_rows")
    )
    return join_shard_listing(counts, listing)


def join_shard_listing(counts: DataFrame, listing: DataFrame) -> DataFrame:
    """Build the ``shard_inventory`` from per-file ``n_rows`` and ``n_task_rows``. Null counts are preserved."""
    listed_files = listing.select("shard_file", lit(True).alias("listed"), "size_bytes")
    files = listed_files.join(
        counts.withColumn("counted", lit(True)), "shard_file", "full"
    ).fillna({"listed": False})
    count_cols = (
        when(F.col("counted"), F.col(name)).otherwise(0).alias(name)
        for name in ("n_rows", "n_task_rows")
    )
    return files.select(*listed_files.columns, *count_cols)


def length_percentiles(
    df: DataFrame, col: str, by: Sequence[str], limits: Sequence[int] = ()
) -> DataFrame:
    """Return length statistics per group: ``n``, ``total``, percentiles, ``max_length`` and the count over each limit.

    Percentiles use the nearest-rank method. Rows are first aggregated into a histogram, so the window runs over a
    group's distinct lengths rather than all of its rows.
    """
    length = F.col("length")
    frequency = F.col("count")
    group_window = Window.partitionBy(*by)
    histogram = (
        df.groupBy(*by, F.col(col).alias("length"))
        .count()
        .withColumns(
            {
                "at_most": F.sum(frequency).over(group_window.orderBy(length)),
                "all": F.sum(frequency).over(group_window),
            }
        )
    )
    return histogram.groupBy(*by).agg(
        F.sum(frequency).alias("n"),
        F.sum(frequency * length).alias("total"),
        *(
            F.min(when(F.col("at_most") * 100 >= F.col("all") * p, length)).alias(
                f"p{p}"
            )
            for p in PERCENTILES
        ),
        F.max(length).alias("max_length"),
        *(
            F.sum(when(length > limit, frequency).otherwise(0)).alias(f"n_over_{limit}")
            for limit in limits
        ),
    )


def text_length_percentiles(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``length_percentiles`` over the character lengths of non-null texts, per group and ``field``."""
    lengths = df.select(*by, *(F.length(col).alias(col) for col in cols)).unpivot(
        by, list(cols), "field", "length"
    )
    return length_percentiles(
        lengths.dropna(subset="length"), "length", [*by, "field"]
    ).drop("total")
