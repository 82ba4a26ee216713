"""Detect individual Parquet files that are missing a column.

Spark reads a missing column as null, which is indistinguishable from an all-null column. If the column has a default
value, Spark returns that instead, so a sentinel default that never occurs in data tells the two apart. This runs on the
executors and works with any storage that Spark can read. Booleans have no spare sentinel value, so they are read once
with each default; the results differ only for files that are missing the column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from spanloom.schemas import MissingColumnsError

MAX_REPORTED_FILES = 10

# For each type, a SQL literal outside the range of real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff\U0010ffff absent'",
    "int": "-2147483433",
    "bigint": "-9223372036854775433L",
    "double": "-1.7976931348433E308D",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:04:33'",
}


def _marker(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"array({_marker(data_type.elementType)})"
    if isinstance(data_type, StructType):
        return f"named_struct({', '.join(f'{field.name!r}, {_marker(field.dataType)}' for field in data_type)})"
    return _MISSING_COLUMN_SENTINELS[data_type.simpleString()]


def _is_missing_marker(field: StructField) -> Column:
    return col(field.name) == expr(_marker(field.dataType))


def _with_defaults(schema: StructType, defaults: Mapping[str, str]) -> StructType:
    def add_default(field: StructField) -> StructField:
        return StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": defaults[field.name]},
        )

    return StructType(
        [add_default(field) if field.name in defaults else field for field in schema]
    )


def with_missing_markers(schema: StructType, required: Sequence[str]) -> StructType:
    """Return ``schema`` with a sentinel default on each ``required`` column. Boolean columns are not supported."""
    return _with_defaults(
        schema,
        {
            field.name: _marker(field.dataType)
            for field in schema
            if field.name in required
        },
    )


def fail_on_missing_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Make a scan or stream read with ``with_missing_markers`` fail, naming the file, when it uses a missing column."""

    def raise_if_missing(name: str) -> Column:
        error_message = concat(
            "_metadata.file_path", lit(f" lacks the required column {name}")
        )
        return when(
            _is_missing_marker(df.schema[name]), raise_error(error_message)
        ).otherwise(col(name))

    return df.withColumns({name: raise_if_missing(name) for name in required})


def find_missing_columns(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    required: Sequence[str],
) -> DataFrame:
    """Return ``file_path`` and ``column`` for each ``required`` column that is missing from a non-empty file.

    For string and numeric columns, a valid file costs only a footer read, because its statistics rule out the
    sentinel. Spark can't skip data if the filter also includes timestamp, array or partition columns, so each of
    those is scanned separately.
    """
    boolean_columns = [
        name for name in required if isinstance(schema[name].dataType, BooleanType)
    ]
    fields = [schema[name] for name in required if name not in boolean_columns]
    df = spark.read.schema(
        with_missing_markers(schema, [field.name for field in fields])
    ).parquet(*paths)

    def find_missing(field_group: list[StructField]) -> DataFrame:
        missing_names = array_compact(
            array(
                *(when(_is_missing_marker(field), field.name) for field in field_group)
            )
        )
        missing_df = df.where(
            reduce(
                lambda left, right: left | right, map(_is_missing_marker, field_group)
            )
        )
        return missing_df.select(
            "_metadata.file_path", explode(missing_names).alias("column")
        )

    sample_file = next(iter(df._jdf.inputFiles()), "")
    scalar_fields = [
        field
        for field in fields
        if isinstance(field.dataType, (StringType, NumericType))
    ]
    pushdown_fields = [
        field for field in scalar_fields if f"/{field.name}=" not in sample_file
    ]
    field_groups = [
        pushdown_fields,
        *([field] for field in fields if field not in pushdown_fields),
    ]
    missing_dfs = [
        *map(find_missing, filter(None, field_groups)),
        *(
            _find_missing_boolean_column(spark, paths, schema, name)
            for name in boolean_columns
        ),
    ]
    return reduce(DataFrame.union, missing_dfs).distinct()


def _find_missing_boolean_column(
    spark: SparkSession, paths: Sequence[str], schema: StructType, name: str
) -> DataFrame:
    """Boolean variant of ``find_missing_columns``: find files where the column is true only when its default is."""

    def find_files_with_true(default: str) -> DataFrame:
        df = spark.read.schema(_with_defaults(schema, {name: default})).parquet(*paths)
        return df.where(col(name)).select("_metadata.file_path").distinct()

    return (
        find_files_with_true("true")
        .subtract(find_files_with_true("false"))
        .withColumn("column", lit(name))
    )


def validate_required_columns(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    required: Sequence[str],
) -> None:
    """Raise ``MissingColumnsError`` listing the first few files that are missing a ``required`` column."""
    missing_df = (
        find_missing_columns(spark, paths, schema, required)
        .groupBy("file_path")
        .agg(collect_set("column"))
    )
    if invalid_files := missing_df.orderBy("file_path").take(MAX_REPORTED_FILES):
        missing_columns = {name for _, names in invalid_files for name in names}
        file_list = " and ".join(path for path, _ in invalid_files)
        raise MissingColumnsError(
            file_list, [name for name in required if name in missing_columns]
        )
