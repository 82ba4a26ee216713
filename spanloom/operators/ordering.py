"""Order-dependent operations (running totals, row numbers, top-k) that avoid sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    first,
    ifnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from spanloom.functions.basics import ColumnOrName, as_column
from spanloom.sources.workspace import materialize

# A bucket spans 4,096 key values, which balances load across tasks. For a dense key it spans 65,536, to produce
# fewer subtotals. The span is also an upper bound on a bucket's row count.
_BUCKET_BITS, _DENSE_BUCKET_BITS = 12, 16
_FEW_BUCKETS = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """A value to accumulate in row order. The aggregate function must also be able to merge its partial results."""

    value: Column
    aggregate: Callable[[str], Column]
    initial: int | None = None


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running integer sum over the preceding rows, 0 for the first row."""
    return RunningAggregate(as_column(value).cast("long"), F.sum, initial=0)


def position() -> RunningAggregate:
    """Return a running count of the preceding rows."""
    return total(lit(1))


def lowest(value: ColumnOrName) -> RunningAggregate:
    """Return a running minimum over the preceding rows, null for the first row."""
    return RunningAggregate(as_column(value), F.min)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum over the preceding rows, null for the first row."""
    return RunningAggregate(as_column(value), F.max)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    running: Mapping[str, RunningAggregate],
    group_by: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group. ``order_by`` must be unique within a group.

    This is equivalent to a window frame from unbounded preceding to the previous row, but is distributed across tasks.
    Rows are bucketed by the high bits of an integer key, and each bucket is a separate window partition seeded from
    the subtotals of the preceding buckets. The rows are shuffled once, but ``df`` is read twice.

    Set ``dense`` if the key is a counter, such as a training step, and so produces few subtotals. Otherwise the
    subtotals are counted and, if there are many, aggregated recursively. An ordering without an integer key is first
    assigned a dense surrogate key.
    """
    bucketed, bucket_keys, sort_key = _aggregate_in_buckets(
        df, order_by, running, group_by, dense
    )
    accumulated = _accumulate(
        bucketed, Window.partitionBy(bucket_keys).orderBy("_own", sort_key), running
    )
    return accumulated.where("_own").drop(bucket_keys[-1], "_own", "_order")


def with_cumulative_offsets(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    length: Column,
    group_by: Sequence[str] = (),
) -> tuple[DataFrame, list[str]]:
    """Add ``_start``, the total ``length`` of the preceding rows, and the bucket's offset range, ``_from`` to ``_to``.

    Also returns the bucket key columns. The result is partitioned by them, so grouping within a bucket needs no
    further shuffle.
    """
    running = {"_start": total(length)}
    bucketed, bucket_keys, sort_key = _aggregate_in_buckets(
        df, order_by, running, group_by, dense=False
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy("_own", sort_key)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_bounds = bucketed.withColumns(
        {
            "_from": first("_start").over(full_window),
            "_to": F.sum("_start").over(full_window),
        }
    )
    return _accumulate(with_bounds, bucket_window, running).where("_own"), bucket_keys


def _accumulate(
    rows: DataFrame, window: WindowSpec, running: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Replace each running column with its aggregate over the preceding rows in the window."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {
            name: ifnull(spec.aggregate(name).over(preceding), lit(spec.initial))
            for name, spec in running.items()
        }
    )


def _aggregate_in_buckets(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    running: Mapping[str, RunningAggregate],
    group_by: Sequence[str],
    dense: bool,
) -> tuple[DataFrame, list[str], str]:
    """Return the rows with their values to accumulate, the bucket key columns, and the sort key within a bucket.

    Each bucket gets one extra seed row, with ``_own`` set to false, that holds the aggregate of all preceding buckets.
    """
    rows = df.withColumns({name: spec.value for name, spec in running.items()})
    all_column_names = all(isinstance(col, str) for col in order_by)
    if not (
        all_column_names and isinstance(df.schema[order_by[-1]].dataType, IntegralType)
    ):
        # The generated ids depend on how Spark partitions the sort, so materialize them to keep them stable.
        rows = materialize(
            rows.orderBy(*order_by, *group_by).withColumn(
                "_order", monotonically_increasing_id()
            )
        )
        order_by, dense = ["_order"], True
    *leading_keys, sort_key = order_by
    bucket_col = f"_bucket_of_{sort_key}"
    bucket_keys = [*group_by, *leading_keys, bucket_col]
    rows = rows.withColumn(
        bucket_col,
        shiftright(
            F.col(sort_key).cast("long"), _DENSE_BUCKET_BITS if dense else _BUCKET_BITS
        ),
    )
    subtotals = rows.groupBy(bucket_keys).agg(
        *(spec.aggregate(name).alias(name) for name, spec in running.items())
    )
    if dense or (subtotals := materialize(subtotals)).count() <= _FEW_BUCKETS:
        seed_rows = _accumulate(
            subtotals,
            Window.partitionBy(*group_by).orderBy(*leading_keys, bucket_col),
            running,
        )
    else:
        merge_specs = {
            name: RunningAggregate(F.col(name), spec.aggregate, spec.initial)
            for name, spec in running.items()
        }
        seed_rows = with_running_aggregates(
            subtotals,
            [F.col(name) for name in (*leading_keys, bucket_col)],
            merge_specs,
            group_by,
        )
    seed_rows = seed_rows.withColumn("_own", lit(False))
    return (
        rows.withColumn("_own", lit(True)).unionByName(
            seed_rows, allowMissingColumns=True
        ),
        bucket_keys,
        sort_key,
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "place"
) -> DataFrame:
    """Add a global 1-based row number in the given order, which must have no ties."""
    return with_running_aggregates(df, order_by, {name: position()}).withColumn(
        name, F.col(name) + 1
    )


def head_rows(
    df: DataFrame, n: int, order_by: Sequence[str], max_candidates: int = 1_000_000
) -> DataFrame:
    """Return up to the first ``n`` rows in ascending order of the ``order_by`` columns, which must be non-null.

    On a large scan, a first pass over the leading sort key finds an upper bound, so the other columns are read only
    from files that hold matching rows. If ``n`` keys per partition would be too many for one task, only each
    partition's minimum key is used, which gives a looser bound.
    """
    if not order_by:
        raise ValueError(
            "rows have no order of their own; name the columns to order by"
        )
    sort_key = order_by[0]
    num_partitions = df.rdd.getNumPartitions()
    too_many_candidates = num_partitions * n > max_candidates
    if (
        too_many_candidates
        or num_partitions > df.sparkSession.sparkContext.defaultParallelism
    ):
        keys = df.select(sort_key)
        if too_many_candidates:
            keys = (
                keys.withColumn("_part", spark_partition_id())
                .groupBy("_part")
                .agg(F.min(sort_key).alias(sort_key))
            )
        num_keys, upper_bound = (
            keys.orderBy(sort_key)
            .limit(n)
            .agg(count(sort_key), F.max(sort_key))
            .first()
        )
        if num_keys == n:
            df = df.where(F.col(sort_key) <= upper_bound)
    return df.orderBy(*order_by).limit(n)


def top_k_per_group(
    df: DataFrame,
    k: int,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``. Each task shuffles only its local top ``k`` per group."""
    if not group_by:
        df = df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= k)
