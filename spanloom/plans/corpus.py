"""Jobs that extract the entity-recognition task from the shards and merge it into the training table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from spanloom.formats import TASK_COLUMN, TRAIN, VALIDATION
from spanloom.functions.basics import named
from spanloom.operators import merge
from spanloom.operators.distribution import shuffle_join
from spanloom.operators.profiles import value_distribution
from spanloom.operators.records import RAW_FIELDS
from spanloom.plans import inputs
from spanloom.schemas import TABLE_SCHEMAS, MissingColumnsError, required_columns
from spanloom.sources import delivery, storage
from spanloom.sources.corpus import (
    empty_table,
    load,
    resolve_source_path,
    training_rows,
)
from spanloom.sources.files import (
    export_csv,
    export_jsonl,
    read_csv,
    read_csv_by_header,
    read_jsonl,
    save_table,
    write_lines,
)
from spanloom.sources.staging import replacing
from spanloom.sources.versioned import VersionedTable
from spanloom.sources.workspace import resolve_data_output_folder, resolve_output_folder

log = logging.getLogger(__name__)

_MERGED_COLUMNS = list(
    dict.fromkeys(
        [
            "origin",
            *TABLE_SCHEMAS["corpus_rows"].names,
            *TABLE_SCHEMAS["base_rows"].names,
        ]
    )
)


def extract_task_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the training shards' entity-recognition rows, unchanged, as ``training_rows``. A rerun overwrites them.

    The corpus contains many tasks, but only this one is used for training. Duplicates and extra columns are preserved.
    Returns the declared columns of the saved table.
    """
    task_df = inputs.task_rows(spark, data_dir, TRAIN, extra_columns=True)
    saved_df = save_table(
        task_df,
        resolve_output_folder(spark, out_dir, "extract_task_corpus"),
        "training_rows",
    )
    return saved_df.select(TABLE_SCHEMAS["corpus_rows"].names)


def screen_shard_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    counted: Sequence[str] = (),
) -> DataFrame:
    """Validate each shard's schema, save valid shards' task rows as ``task_rows``, and list the rest in ``report``.

    Other jobs fail on a shard that lacks a required column, is corrupt or has types that conflict with earlier shards.
    This job ingests every valid shard, including extra columns, and records the validation results in ``verdicts``.

    Returns one row per ``shard_file``: its ``missing`` columns, whether it was ``accepted``, its ``n_rows`` and
    ``n_task_rows``, the number of rows ingested (``n_taken``), and the non-null count among those rows for each
    ``counted`` column (``n_<column>``).
    """
    shards = delivery.ShardDelivery(
        spark, resolve_source_path(spark, data_dir, "corpus_rows"), delivery.REQUIRED
    )
    out_dir = resolve_output_folder(spark, out_dir, "screen_shard_delivery")
    ingested_df = save_table(
        merge.filter_task(shards.accepted_rows()), out_dir, "task_rows"
    )
    validation_results_df = save_table(shards.verdicts(), out_dir, "verdicts")
    write_lines(
        delivery.render_delivery_report(validation_results_df),
        storage.join(out_dir, "report"),
    )

    count_exprs = {"n_taken": lit(1)}
    count_exprs |= {
        f"n_{name}": named(name) if name in ingested_df.columns else lit(None)
        for name in counted
    }
    counts_df = ingested_df.groupBy(col("delivered_in").alias("shard_file")).agg(
        *(count(expr).alias(name) for name, expr in count_exprs.items())
    )
    shard_summary_df = validation_results_df.drop("task_splits", "status", "reason")
    return shuffle_join(shard_summary_df, counts_df, "shard_file", "left").fillna(
        0, list(count_exprs)
    )


def merge_mixed_type_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Merge shards with differing column types into ``merged``, and list corrupt or incompatible ones in ``report``.

    Reads all shards in ``inbox``, or the data folder's training split by default, in file name order. Numeric types
    are widened and untyped nulls are compatible with any type. A shard with any other type conflict with the accepted
    shards is ``incompatible``, and one that can't be decoded is ``unreadable``; both are rejected entirely. The
    accepted shards' entity-recognition rows are saved with all their columns. A rerun overwrites nothing until both
    outputs are written.

    Returns the saved rows with ``status`` "merged" and their source file in ``delivered_in``, plus one row per rejected
    shard with only these two columns set. The declared corpus columns come first, even if no shard has them.
    """
    shards = delivery.ShardDelivery(
        spark, str(inbox or resolve_source_path(spark, data_dir, "corpus_rows"))
    )
    out_dir = resolve_output_folder(spark, out_dir, "merge_mixed_type_shards")
    rejections_df = shards.refusals()
    task_df = merge.filter_task(shards.accepted_rows())
    with replacing(spark, storage.join(out_dir, "report")) as report_path:
        write_lines(
            rejections_df.orderBy("shard_file").select(delivery.refusal_line()),
            report_path,
        )
        merged_df = save_table(
            task_df if inbox else training_rows(task_df, "delivered_in"),
            out_dir,
            "merged",
        )
    rejected_status_df = rejections_df.select(
        col("shard_file").alias("delivered_in"), "status"
    )
    saved_columns = set(map(str.lower, merged_df.columns))
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in TABLE_SCHEMAS["corpus_rows"]
        if field.name not in saved_columns
    }
    extra_columns = [
        named(name)
        for name in merged_df.columns
        if name.lower() not in TABLE_SCHEMAS["corpus_rows"].names
    ]
    aligned_df = merged_df.withColumns(missing_columns).select(
        *TABLE_SCHEMAS["corpus_rows"].names, *extra_columns
    )
    return aligned_df.withColumn("status", lit("merged")).unionByName(
        rejected_status_df, allowMissingColumns=True
    )


def import_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "corpus_rows",
) -> DataFrame:
    """Convert a CSV table to Parquet for the other jobs, parallelizing even a single file across all Spark tasks.

    ``<table>.csv`` in the data folder is a file or a folder of files, as exported by a spreadsheet or labelling tool,
    with multiline text fields. Columns are resolved by each file's header, and undeclared ones are kept as strings.

    Returns the rows saved to ``<table>.parquet``.
    """
    df = read_csv_by_header(
        spark,
        storage.join(data_dir, f"{table}.csv"),
        TABLE_SCHEMAS[table],
        required_columns(table),
    )
    return save_table(
        df, resolve_output_folder(spark, out_dir, "import_csv"), f"{table}.parquet"
    )


def extract_validation_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the validation rows as ``parquet``, ``jsonl`` and a four-column ``csv``, and read all three back.

    Returns each row's ID and text fields once per ``format``, so that the three exports can be compared. Only CSV is
    lossy: nulls are read back as empty strings.
    """
    validation_df = inputs.task_rows(spark, data_dir, VALIDATION, extra_columns=True)
    projected_df = validation_df.select("row_id", *RAW_FIELDS)
    out_dir = resolve_output_folder(spark, out_dir, "extract_validation_set")
    jsonl_path = storage.join(out_dir, "jsonl")
    csv_path = storage.join(out_dir, "csv")
    saved_df = save_table(validation_df, out_dir, "parquet")
    export_jsonl(saved_df, jsonl_path)
    export_csv(saved_df, csv_path, projected_df.columns)
    dfs_by_format = {
        "parquet": saved_df,
        "jsonl": read_jsonl(spark, jsonl_path, validation_df.schema),
        "csv": read_csv(spark, csv_path, projected_df.schema),
    }
    tagged_dfs = [
        df.select(lit(fmt).alias("format"), *projected_df.columns)
        for fmt, df in dfs_by_format.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)


def incremental_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the new training shards' entity-recognition rows to the base table and save the result as ``merged``.

    The base table is not modified, so reruns are idempotent, and a missing base table is treated as empty. Row counts
    are saved as ``counts`` and per-source counts as ``sources``. If there are no shards, or they lack the task column,
    the base table is returned and nothing is written.

    The saved table keeps every column of both inputs. Returns its declared columns and each row's ``origin``;
    ``row_id`` is unique only within an origin.
    """
    base_df = inputs.load_full_base(spark, data_dir)
    try:
        shards_df = inputs.load_corpus(spark, data_dir, TRAIN, extra_columns=True)
    except (FileNotFoundError, MissingColumnsError) as exc:
        if isinstance(exc, MissingColumnsError) and TASK_COLUMN not in exc.columns:
            raise
        log.warning("nothing to merge: %s", exc)
        return merge.merge_shards(
            base_df, empty_table(spark, TABLE_SCHEMAS["corpus_rows"])
        ).select(_MERGED_COLUMNS)
    out_dir = resolve_output_folder(spark, out_dir, "incremental_merge")
    merged_df = save_table(merge.merge_shards(base_df, shards_df), out_dir, "merged")
    log.info(
        "merged: %s",
        save_table(merge.merge_counts(base_df, shards_df), out_dir, "counts")
        .first()
        .asDict(),
    )
    save_table(
        merged_df.groupBy(col("other").alias("source")).agg(count("*").alias("n")),
        out_dir,
        "sources",
    )
    return merged_df.select(_MERGED_COLUMNS)


def next_base_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge and number the rows through, and save them as ``base_rows.parquet`` for the next merge to start from.

    Returns that table, which has every column of both sides. Ids count from 0, over the old base and then the new
    rows. ``out_dir`` must differ from ``data_dir``.
    """
    out_dir = resolve_data_output_folder(spark, data_dir, out_dir, "next_base_table")
    shards_df = inputs.load_corpus(spark, data_dir, TRAIN, extra_columns=True)
    merged_df = merge.reassign_row_ids(
        merge.merge_shards(inputs.load_full_base(spark, data_dir), shards_df)
    )
    return save_table(merged_df, out_dir, "base_rows.parquet")


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merge row counts per training shard: table size before, rows read, rows selected and table size after.

    Returns one row per ``shard_file``, accumulated in file name order. Nothing is written, so this can be used as a
    dry run to see what each shard would add.
    """
    base_df = load(spark, data_dir, "base_rows", missing_ok=True)
    return merge.merge_counts(
        base_df, inputs.load_corpus(spark, data_dir, TRAIN), by="shard_file"
    )


def merged_source_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of sources in the merged training table, ranked by row count.

    Returns one row per ``source`` with its row count ``n``, its percentage of the table ``pct`` and its rank ``place``.
    Rows with a null source count towards the total only.
    """
    base_df = load(spark, data_dir, "base_rows", missing_ok=True)
    merged_df = merge.merge_shards(base_df, inputs.load_corpus(spark, data_dir, TRAIN))
    return value_distribution(merged_df.select(col("other").alias("source")), "source")


def replace_redelivered_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert shards into ``training_table`` by file name, so that a redelivered shard replaces its previous rows.

    The first run initializes the table from the base table. Each run writes only the delivered rows, without a shuffle.

    Returns the table's rows with their ``origin``. Redelivering a file with no task rows deletes its previous rows.
    """
    columns = ["origin", "row_id", "shard_file", *RAW_FIELDS, TASK_COLUMN, "other"]
    base_df = merge.with_origin(
        load(spark, data_dir, "base_rows", missing_ok=True), merge.BASE
    )
    base_df = base_df.select(*columns, lit(0).cast("long").alias("delivery"))
    shards_df = inputs.load_corpus(spark, data_dir, TRAIN)
    path = storage.join(
        resolve_output_folder(spark, out_dir, "replace_redelivered_shards"),
        "training_table",
    )
    table = VersionedTable.create_if_absent(
        spark, path, base_df.schema, merge.latest_deliveries
    )
    if table.version() == 0:
        table.overwrite(base_df)
    table.update(merge.build_delivery_rows(shards_df, table.version()))
    return table.read().where(col("origin").isNotNull()).select(columns)
