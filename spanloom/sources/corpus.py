"""Input readers for Parquet shards, shard listings and the named tables of a data directory."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    convert_timezone,
    count,
    get,
    lit,
    nullif,
    regexp_extract,
    url_decode,
)
from pyspark.sql.types import StructType

from spanloom.formats import TRAIN, VALIDATION
from spanloom.functions.basics import named
from spanloom.schemas import (
    PUBLISHED_ROWS_SCHEMA,
    TABLE_SCHEMAS,
    MissingColumnsError,
    require_columns,
    required_columns,
)
from spanloom.sources import storage
from spanloom.sources.layouts import validate_required_columns
from spanloom.sources.shards import ShardSet, scan_with_physical_types
from spanloom.sources.staging import check_incomplete_swap

log = logging.getLogger(__name__)

Paths = str | os.PathLike | Sequence[str]

# Published shards are named like train-00003-of-00040-<hash>.parquet: split, shard number and shard count.
_SHARD_NAME_PATTERN = r"^([a-z]+)-(\d{1,6})-of-\d+"
_SPLIT_BY_FILE_PREFIX = {
    "train": TRAIN,
    "valid": VALIDATION,
    "validation": VALIDATION,
    "test": "test",
}
PUBLISHED_REQUIRED_COLUMNS = [
    name
    for name in required_columns("corpus_rows")
    if name in PUBLISHED_ROWS_SCHEMA.names
]


def _as_list(paths: Paths) -> list[str]:
    return (
        [str(paths)]
        if isinstance(paths, (str, os.PathLike))
        else [str(path) for path in paths]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def read_corpus(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | None = None,
    missing_ok: bool = False,
    required: Sequence[str] = (),
    extra_columns: bool = False,
    skip_damaged: bool = False,
    derive: Callable[[DataFrame], DataFrame] = lambda scan: scan,
) -> DataFrame:
    """Read Parquet shards into a single DataFrame.

    Without a ``schema``, the shard schemas are merged by column name. An explicit schema reads missing columns as
    null, so every file is first checked for the ``required`` columns. ``extra_columns`` appends any columns that are
    not in the schema. ``missing_ok`` treats missing paths as empty, unless an interrupted job left the table partially
    replaced.

    When column types differ between files, numeric types are widened and untyped nulls take the other files' type.
    Files that still conflict or have a corrupt footer are reported in a ``RejectedShardsError``. ``skip_damaged``
    instead decodes every file up front, then logs and skips the corrupt ones. ``derive`` may add columns based on the
    ``file_name`` and ``row_index`` fields of ``_metadata``.
    """
    requested_paths = _as_list(paths)
    existing_paths = [path for path in requested_paths if storage.exists(spark, path)]
    missing_paths = sorted(set(requested_paths) - set(existing_paths))
    for path in missing_paths:
        check_incomplete_swap(spark, path)
    if missing_paths and not missing_ok:
        raise FileNotFoundError(f"no such input: {', '.join(missing_paths)}")
    try:
        shards_df = _scan(spark, existing_paths)
        is_uniform = shards_df is None or _has_declared_types(
            shards_df.schema, schema or StructType()
        )
    except (AnalysisException, Py4JJavaError):
        # Spark only reports that some footer is corrupt or incompatible. Any other error is raised again below.
        is_uniform = False
    if not is_uniform or (skip_damaged and shards_df is not None):
        shard_set = (
            _drop_damaged_shards(ShardSet.under(spark, existing_paths))
            if skip_damaged
            else ShardSet.under(spark, existing_paths)
        )
        df = shard_set.read_all(
            schema or StructType(), required, schema is None or extra_columns
        )
        return derive(df).drop("_metadata")
    if shards_df is None:
        for path in existing_paths:
            check_incomplete_swap(spark, path)
        if not missing_ok:
            raise FileNotFoundError(f"no Parquet files in {', '.join(requested_paths)}")
        return empty_table(spark, schema or StructType())
    if schema is not None and required and not _is_single_file(spark, existing_paths):
        validate_required_columns(spark, existing_paths, schema, required)
    else:
        require_columns(shards_df.columns, required, ", ".join(existing_paths))
    if schema is None:
        return derive(shards_df)
    if extra_columns:
        schema = StructType(
            [
                *schema,
                *(
                    field
                    for field in shards_df.schema
                    if field.name.lower() not in schema.names
                ),
            ]
        )
    # Spark puts partition columns last, regardless of their position in the schema.
    return derive(
        _reorder_columns(
            spark.read.schema(schema).parquet(*existing_paths), schema.names
        )
    )


def _has_declared_types(stored_schema: StructType, declared_schema: StructType) -> bool:
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored_schema
    }
    return all(
        stored_types.get(field.name.lower()) in (None, field.dataType.simpleString())
        for field in declared_schema
    )


def _drop_damaged_shards(shards: ShardSet) -> ShardSet:
    shards = shards.verified()
    for file, _, reason in shards.refused:
        log.warning("skipping %s: %s", file, reason)
    return replace(shards, refused=())


def _is_single_file(spark: SparkSession, paths: list[str]) -> bool:
    return len(paths) == 1 and storage.is_file(spark, paths[0])


def _reorder_columns(df: DataFrame, leading_columns: list[str]) -> DataFrame:
    return df.select(
        [named(name) for name in dict.fromkeys([*leading_columns, *df.columns])]
    )


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """Read the files with their merged schema, or return None if there are no files."""
    try:
        return (
            scan_with_physical_types(
                spark.read.option("mergeSchema", True), spark, paths
            )
            if paths
            else None
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def decoded_file_name() -> Column:
    """Return each row's source file name, decoded from Spark's percent-encoded form."""
    return url_decode(F.replace("_metadata.file_name", lit("+"), lit("%2B")))


def list_shards(spark: SparkSession, paths: Paths) -> DataFrame:
    """List ``shard_file``, ``size_bytes`` and ``arrived_at`` for every data file under ``paths`` without opening it."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(_as_list(paths))
    )
    return files_df.select(
        decoded_file_name().alias("shard_file"),
        col("length").alias("size_bytes"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("arrived_at"),
    )


def parse_shard_name(file_name_col: str = "shard_file") -> dict[str, Column]:
    """Derive the split and first row ID from a shard's file name. Both are null if the name can't be parsed."""
    prefix, shard_number = (
        regexp_extract(file_name_col, _SHARD_NAME_PATTERN, group) for group in (1, 2)
    )
    prefix_index = (
        nullif(array_position(lit(list(_SPLIT_BY_FILE_PREFIX)), prefix), lit(0)) - 1
    )
    split = get(lit(list(_SPLIT_BY_FILE_PREFIX.values())), prefix_index.cast("int"))
    return {
        "split": split,
        "first_row_id": (prefix_index * 10**6 + shard_number.try_cast("long")) * 10**10,
    }


def training_rows(df: DataFrame, file_name_col: str) -> DataFrame:
    """Filter to the training split, using the ``split`` column, then the file name, and defaulting to training."""
    explicit_split = col("split").cast("string") if "split" in df.columns else lit(None)
    return df.where(
        coalesce(explicit_split, parse_shard_name(file_name_col)["split"], lit(TRAIN))
        == TRAIN
    )


def placed_by_file(scan: DataFrame) -> DataFrame:
    """Convert a scan or stream of published shards to ``corpus_rows``, deriving split, file and row ID from metadata.

    Row IDs are ordered by shard number, then row index, and remain stable when more shards arrive.
    """
    metadata_columns = {
        "shard_file": decoded_file_name(),
        "row_id": col("_metadata.row_index"),
    }
    with_metadata_df = scan.withColumns(
        metadata_columns | parse_shard_name("_metadata.file_name")
    )
    with_ids_df = with_metadata_df.withColumn(
        "row_id", col("first_row_id") + col("row_id")
    ).drop("first_row_id")
    return _reorder_columns(with_ids_df, TABLE_SCHEMAS["corpus_rows"].names)


def validate_shard_names(spark: SparkSession, directory: str) -> None:
    """Raise ``ValueError`` unless every file name in ``directory`` maps to a unique row ID range."""
    shards_df = list_shards(spark, directory).withColumns(parse_shard_name())
    counts_df = shards_df.groupBy("first_row_id").agg(
        count("*").alias("n"), F.min("shard_file").alias("name")
    )
    if invalid_shard := counts_df.where(
        col("first_row_id").isNull() | (col("n") > 1)
    ).first():
        raise ValueError(
            f"{invalid_shard.name} needs a name like train-00003-of-00040.parquet, with a number of its own"
        )


def read_published_shards(
    spark: SparkSession,
    directory: str,
    extra_columns: bool = False,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read published shards in place as ``corpus_rows``, without copying any data."""
    validate_shard_names(spark, directory)
    return read_corpus(
        spark,
        directory,
        PUBLISHED_ROWS_SCHEMA,
        False,
        PUBLISHED_REQUIRED_COLUMNS,
        extra_columns,
        skip_damaged,
        placed_by_file,
    )


def table_path(data_dir: str, table_name: str) -> str:
    return storage.join(data_dir, f"{table_name}.parquet")


def resolve_source_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a table's source path. A missing ``corpus_rows`` or ``shard_files`` table falls back to ``shards``."""
    default_path = table_path(data_dir, table_name)
    shards_dir = storage.join(data_dir, "shards")
    is_derivable = table_name in ("corpus_rows", "shard_files")
    return (
        shards_dir
        if is_derivable
        and not storage.exists(spark, default_path)
        and storage.exists(spark, shards_dir)
        else default_path
    )


def read_base(
    spark: SparkSession, path: str, missing_ok: bool, extra_columns: bool
) -> DataFrame:
    """Read the base table. A single file without ``row_id``, as pandas writes it, uses the row index as the ID."""
    try:
        return read_corpus(
            spark,
            path,
            TABLE_SCHEMAS["base_rows"],
            missing_ok,
            required_columns("base_rows"),
            extra_columns,
        )
    except MissingColumnsError as error:
        if error.columns != ["row_id"] or storage.is_folder(spark, path):
            raise

    def add_row_id(scan: DataFrame) -> DataFrame:
        return scan.withColumn("row_id", col("_metadata.row_index"))

    return read_corpus(
        spark,
        path,
        TABLE_SCHEMAS["base_rows"],
        extra_columns=extra_columns,
        derive=add_row_id,
    )


def load(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    missing_ok: bool = False,
    extra_columns: bool = False,
    skip_damaged: bool = False,
) -> DataFrame:
    """Load the table ``<data_dir>/<table_name>.parquet`` (a file or a directory) with its declared schema.

    Jobs that pass rows through unchanged should set ``extra_columns``. See ``read_corpus`` for the options.
    """
    path = resolve_source_path(spark, data_dir, table_name)
    if table_name == "base_rows":
        return read_base(spark, path, missing_ok, extra_columns)
    if path == table_path(data_dir, table_name):
        return read_corpus(
            spark,
            path,
            TABLE_SCHEMAS[table_name],
            missing_ok,
            required_columns(table_name),
            extra_columns,
            skip_damaged,
        )
    if table_name == "corpus_rows":
        return read_published_shards(spark, path, extra_columns, skip_damaged)
    return (
        list_shards(spark, path)
        .withColumns(parse_shard_name())
        .select(TABLE_SCHEMAS[table_name].names)
    )
