"""DataFrame helpers for deriving working columns and materializing intermediate results between passes."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8, struct

from spanloom.operators.distribution import can_broadcast, shuffle_join
from spanloom.session import session_setting
from spanloom.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum fraction of a job's runtime spent releasing broadcasts.
_CLEANUP_FRACTION = 0.02
_next_cleaning = 0.0

ROW_KEY_TYPE = "struct<doc_id: long, variant: int>"


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string and invalid byte sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase ``name`` until it does not collide with a column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def transform_with_passthrough(
    docs: DataFrame,
    required_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with all but ``required_columns`` temporarily renamed, and return the columns of ``docs``."""
    names = [
        name if name in required_columns else f"_passed_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*names)).select(names).toDF(*docs.columns)


def row_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes different texts with the same id and sorts by id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("variant")
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, read it back, and release its upstream shuffles and broadcasts.

    This bounds a job's disk usage by its largest step rather than the sum of all steps, and losing an executor
    recomputes at most one step. Queries started on the session by other threads in the meantime also have their
    shuffles released when they finish.
    """
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        materialized = materialize(df)
    _release_broadcasts(df.sparkSession)
    return materialized


def _release_broadcasts(spark: SparkSession) -> None:
    """Trigger a rate-limited driver GC. Executors keep broadcasts until one runs, which can otherwise take 30 minutes."""
    global _next_cleaning
    if (start_time := time.monotonic()) >= _next_cleaning:
        spark._jvm.System.gc()
        _next_cleaning = (
            start_time + (time.monotonic() - start_time) / _CLEANUP_FRACTION
        )


def broadcast_join_if_small(
    texts: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``texts`` to a materialized ``lookup``, broadcasting it to avoid a shuffle if its measured size allows."""
    return (
        texts.join(broadcast(lookup), on, how)
        if can_broadcast(lookup)
        else shuffle_join(texts, lookup, on, how)
    )


def cpu_bound_partition_count(df: DataFrame) -> int:
    """Return a partition count for small but CPU-intensive rows, which Spark would otherwise coalesce into a few tasks."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
