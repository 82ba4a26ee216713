"""Filter rows by task and merge new shards into the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, zeroifnull

from spanloom.formats import ENTITY_TASK, TASK_COLUMN
from spanloom.functions.basics import named
from spanloom.functions.records import is_task
from spanloom.functions.widening import union_widened
from spanloom.operators.distribution import join_lookup
from spanloom.operators.ordering import position, total, with_running_aggregates
from spanloom.schemas import require_columns

# Values of the ``origin`` column. Their alphabetical order determines the row order of the merged table.
BASE, SHARD = "base", "shard"


def filter_task(
    df: DataFrame, task: str = ENTITY_TASK, col: str = TASK_COLUMN
) -> DataFrame:
    """Keep rows that match ``task`` exactly. Rows with a null task are dropped."""
    require_columns(df.columns, [col])
    return df.where(is_task(task, col))


def with_origin(df: DataFrame, origin: str) -> DataFrame:
    return df.select(
        lit(origin).alias("origin"),
        *(named(name) for name in df.columns if name != "origin"),
    )


def merge_shards(
    existing: DataFrame, shards: DataFrame, task: str = ENTITY_TASK
) -> DataFrame:
    """Union the existing rows with the shard rows for ``task``, tagging each with its ``origin``.

    Nothing is deduplicated or shuffled. Columns are matched by name, and missing columns are filled with nulls.
    Numeric types are widened and untyped nulls match any type; other type mismatches raise ``SchemaError`` immediately.
    """
    task_rows = with_origin(filter_task(shards, task), SHARD)
    return union_widened(task_rows, with_origin(existing, BASE))


def reassign_row_ids(merged: DataFrame) -> DataFrame:
    """Assign consecutive row ids from 0, base rows first. The input ids may collide across origins."""
    numbered = with_running_aggregates(
        merged, ["origin", "row_id"], {"_position": position()}
    )
    return numbered.withColumn("row_id", F.col("_position")).drop("_position", "origin")


def merge_counts(
    existing: DataFrame,
    shards: DataFrame,
    task: str = ENTITY_TASK,
    by: str | None = None,
) -> DataFrame:
    """Return the existing, read, selected and resulting row counts of a merge.

    With ``by``, counts are reported as if the merge ran once per value of that column, in ascending order.
    """
    group_cols = [by] if by else []
    counts = shards.groupBy(*group_cols).agg(
        count("*").alias("n_shard"), count_if(is_task(task)).alias("n_selected")
    )
    existing_count = existing.agg(count("*")).scalar()
    if by:
        counts = with_running_aggregates(
            counts, group_cols, {"n_earlier": total("n_selected")}
        )
        existing_count += F.col("n_earlier")
    counts = counts.select(
        *group_cols, existing_count.alias("n_existing"), "n_shard", "n_selected"
    )
    return counts.withColumn("n_merged", F.col("n_existing") + F.col("n_selected"))


def build_delivery_rows(
    shards: DataFrame, delivery_number: int, task: str = ENTITY_TASK
) -> DataFrame:
    """Return the shard rows for ``task`` plus one marker row (null ``origin``) per file, tagged with ``delivery``.

    The marker lets a redelivered file supersede its earlier rows even if it no longer has any rows for the task.
    """
    file_markers = shards.select("shard_file").distinct()
    delivery_rows = with_origin(filter_task(shards, task), SHARD).unionByName(
        file_markers, allowMissingColumns=True
    )
    return delivery_rows.withColumn("delivery", lit(delivery_number).cast("long"))


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop data rows and marker rows superseded by a later delivery of the same file."""
    latest_per_file = (
        deliveries.where(F.col("origin").isNull())
        .groupBy("shard_file")
        .agg(F.max("delivery").alias("_latest"))
    )
    joined = join_lookup(
        deliveries, latest_per_file, "shard_file", salt_by="row_id", how="left"
    )
    return joined.where(F.col("delivery") >= zeroifnull("_latest")).select(
        deliveries.columns
    )
