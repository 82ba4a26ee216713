"""Validate shards with differing schemas, so that valid ones can be ingested and the rest rejected."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    format_string,
    lit,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanloom.formats import TASK_COLUMN
from spanloom.functions.records import is_task
from spanloom.schemas import TABLE_SCHEMAS
from spanloom.sources import storage
from spanloom.sources.corpus import parse_shard_name, list_shards, decoded_file_name
from spanloom.sources.shards import UNREADABLE, SchemaGroup, ShardSet, file_name

REQUIRED = ("instruction", "input", "output", TASK_COLUMN)


class ShardDelivery:
    """A directory of shards, each accepted if it is readable, has the ``required`` columns and has compatible types.

    Shards are validated in name order, so when two conflict, the later one is rejected. With ``thorough=False``, only
    the columns that ``verdicts`` needs for its counts are decoded, so corruption in other columns goes undetected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        required: Sequence[str] = (),
        thorough: bool = True,
    ):
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"no such input: {path}")
        self._spark = spark
        self._path = path
        self._required = required
        self._readable = ShardSet.under(spark, [path]).verified(
            None if thorough else [TASK_COLUMN, "split"]
        )
        complete_shards = self._readable.where(
            lambda schema_group: not schema_group.lacks(required)
        )
        self._accepted, self._schema = complete_shards.reconciled(
            StructType([TABLE_SCHEMAS["corpus_rows"][TASK_COLUMN]])
        )

    def accepted_rows(self) -> DataFrame:
        """Read all columns of the accepted shards with a unified schema, adding the source file as ``delivered_in``."""
        df = self._accepted.read(self._schema)
        return df.withColumn("delivered_in", decoded_file_name()).drop("_metadata")

    def refusals(self) -> DataFrame:
        """Return the ``shard_file``, ``status`` and ``reason`` of each unreadable or incompatible shard."""
        rows = [
            (file_name(file), status, reason)
            for file, status, reason in self._accepted.refused
        ]
        return self._table(rows, "shard_file string, status string, reason string")

    def verdicts(self) -> DataFrame:
        """Return one row per ``shard_file`` with its ``missing`` required columns, ``accepted`` flag and row counts.

        ``n_rows`` is null for an unreadable shard, and ``n_task_rows`` is also null if the task column is missing.
        ``task_splits`` lists the splits of the task rows, taken from the ``split`` column or else the file name.
        ``status`` and ``reason`` come from ``refusals``. A file with no rows is accepted, since no data can be lost.
        """
        files_df = list_shards(self._spark, self._path).select("shard_file")
        empty_counts_df = self._table(
            [], "missing string, split string, n_rows long, n_task_rows long"
        )
        shard_dfs = [
            files_df,
            empty_counts_df,
            self.refusals(),
            *map(self._counts, self._readable.layouts),
        ]
        missing = coalesce(F.max("missing"), lit(""))
        status = F.max("status")
        zero_if_empty = when(
            ~status.eqNullSafe(UNREADABLE) & F.sum("n_rows").isNull(), lit(0)
        )
        return (
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                shard_dfs,
            )
            .groupBy("shard_file")
            .agg(
                missing.alias("missing"),
                ((missing == "") & status.isNull()).alias("accepted"),
                *(
                    coalesce(F.sum(name), zero_if_empty).alias(name)
                    for name in ("n_rows", "n_task_rows")
                ),
                sort_array(
                    collect_set(when(col("n_task_rows") > 0, col("split")))
                ).alias("task_splits"),
                status.alias("status"),
                F.max("reason").alias("reason"),
            )
        )

    def _counts(self, schema_group: SchemaGroup) -> DataFrame:
        def cast_to_string(name: str) -> Column:
            return (
                (lit(None) if schema_group.lacks([name]) else col(name))
                .cast("string")
                .alias(name)
            )

        shard_file = decoded_file_name().alias("shard_file")
        df = self._readable.scan(schema_group).select(
            shard_file, cast_to_string("split"), cast_to_string(TASK_COLUMN)
        )
        counts_df = df.groupBy("shard_file", "split").agg(
            count("*").alias("n_rows"),
            when(lit(not schema_group.lacks([TASK_COLUMN])), count_if(is_task())).alias(
                "n_task_rows"
            ),
        )
        split = coalesce("split", parse_shard_name()["split"], lit("unknown"))
        return counts_df.withColumns(
            {
                "split": split,
                "missing": lit(",".join(schema_group.lacks(self._required))),
            }
        )

    def _table(self, rows: list[tuple], schema: str) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return self._spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
            )
        )


def refusal_line() -> Column:
    """Format a ``refusals`` row as a report line. The result is null if ``status`` is null."""
    return concat(
        lit("refused: "), "shard_file", lit(" is "), "status", lit(": "), "reason"
    )


def render_delivery_report(verdicts_df: DataFrame) -> DataFrame:
    """Render ``verdicts_df`` as sorted report lines: rejected shards first, then shards that contain task rows."""
    rejection_line = coalesce(
        refusal_line(), format_string("refused: %s lacks %s", "shard_file", "missing")
    )
    rejected_df = verdicts_df.where("NOT accepted").select(lit(0), rejection_line)
    task_shards_df = verdicts_df.select(
        "shard_file", explode("task_splits").alias("split")
    ).select(lit(1), format_string("holds the task in %s: %s", "split", "shard_file"))
    return (
        rejected_df.union(task_shards_df)
        .toDF("section", "line")
        .orderBy("section", "line")
        .select("line")
    )
