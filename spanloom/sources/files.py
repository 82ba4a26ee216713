"""Writers and readers for Parquet, named splits, JSON Lines, CSV and HTML. Text round-trips unchanged.

Every writer replaces its previous output only after the write has succeeded.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    substring,
)
from pyspark.sql.types import StringType, StructField, StructType

from spanloom.formats import SPLITS
from spanloom.functions.basics import named
from spanloom.functions.widening import union_widened
from spanloom.operators.distribution import join_lookup
from spanloom.operators.ordering import head_rows
from spanloom.schemas import SchemaError, require_columns
from spanloom.sources import storage
from spanloom.sources.corpus import empty_table, list_shards
from spanloom.sources.csv_records import assemble_csv_records
from spanloom.sources.staging import replacing
from spanloom.sources.workspace import materialize

# Spark's defaults alter text: they trim values, treat backslash and NUL as escapes and auto-detect the line ending.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With nullValue set to a string that never occurs in data, the parser distinguishes an empty field from a quoted "".
_EMPTY_TEXT_SENTINEL = "\U0010ffff\U0010ffff"
# Splitting a file across tasks costs a second pass and a temporary table, which pays off at about this many partitions.
_WHOLE_CSV_PARTITIONS = 4


def _write(
    df: DataFrame,
    path: str,
    kind: str,
    partition_by: Sequence[str] = (),
    **options: object,
) -> None:
    with replacing(df.sparkSession, path) as staging_dir:
        df.write.partitionBy(*partition_by).save(staging_dir, kind, "append", **options)


def write_corpus(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table at ``path``, overwriting any existing table."""
    _write(df, path, "parquet", partition_by)


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write a DataFrame with a single string column as plain text."""
    _write(lines_df, path, "text")


def save_table(
    df: DataFrame, directory: str, table_name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``<directory>/<table_name>`` and return a DataFrame that reads the saved table."""
    path = storage.join(directory, table_name)
    write_corpus(df, path, partition_by)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )


def write_splits(splits: DataFrame | Mapping[str, DataFrame], path: str) -> None:
    """Write a dataset partitioned by split, from a DataFrame with a ``split`` column or DataFrames keyed by split."""
    if isinstance(splits, Mapping):
        splits = reduce(
            DataFrame.unionByName,
            [df.withColumn("split", lit(name)) for name, df in splits.items()],
        )
    write_corpus(splits, path, ["split"])


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read all splits of a dataset written by a batch or streaming job. An empty dataset requires ``schema``."""
    if not any(
        storage.exists(spark, storage.join(path, marker))
        for marker in ("_SUCCESS", "_spark_metadata")
    ):
        raise FileNotFoundError(
            f"no finished dataset at {path}; run build_instruction_dataset first"
        )
    return (spark.read.schema(schema) if schema else spark.read).parquet(str(path))


def read_splits(
    spark: SparkSession,
    path: str,
    split_names: Sequence[str] = SPLITS,
    schema: StructType | str | None = None,
) -> dict[str, DataFrame]:
    """Return the saved splits keyed by name. Each DataFrame scans only its own partition."""
    dataset_df = read_dataset(spark, path, schema)
    return {name: dataset_df.where(col("split") == name) for name in split_names}


def export_jsonl(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    limit: int | None = None,
    columns: Sequence[str] | None = None,
) -> None:
    """Write all rows, or the first ``limit``, as UTF-8 JSON Lines with non-ASCII unescaped and null fields kept."""
    if limit is not None:
        df = head_rows(df, limit, order_by)
    elif order_by:
        df = df.orderBy(*order_by)
    _write(df.select(*(columns or ["*"])), path, "json", ignoreNullFields=False)


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(str(path), mode="FAILFAST")


def export_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV with a header and RFC 4180 quoting."""
    output_df = df.select(*(columns or ["*"]))
    # A lone carriage return or a leading # is only safe inside quotes; purely numeric files need no quoting.
    _write(
        output_df,
        path,
        "csv",
        partition_by,
        quoteAll=_has_string_columns(output_df.schema, partition_by),
        **_CSV_OPTIONS,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    max_unsplit_bytes: int | None = None,
) -> DataFrame:
    """Read CSV written by ``export_csv``. Null and empty strings are indistinguishable, so both are read as empty.

    Strings may contain line breaks, so Spark would read each file in a single task. If any file is larger than
    ``max_unsplit_bytes`` (by default four times the session's maximum file partition size), the files are split at
    record boundaries and read in parallel.
    """
    has_strings = _has_string_columns(schema, partition_by)
    max_unsplit_bytes = (
        max_unsplit_bytes
        or _WHOLE_CSV_PARTITIONS * spark._jconf.filesMaxPartitionBytes()
    )
    if (
        not has_strings
        or list_shards(spark, path)
        .where(col("size_bytes") > max_unsplit_bytes)
        .isEmpty()
    ):
        reader = spark.read.schema(schema).options(
            multiLine=has_strings, **_CSV_OPTIONS
        )
        return reader.csv(str(path), mode="FAILFAST").fillna("")
    text_schema = StructType(
        [StructField("value", StringType()), *(schema[name] for name in partition_by)]
    )
    file_schema = StructType(
        [field for field in schema if field.name not in partition_by]
    )
    records_df = assemble_csv_records(
        spark.read.schema(text_schema).text(str(path), lineSep="\n")
    )
    return _parse_csv_records(
        records_df.where("NOT _header"), file_schema, partition_by
    ).fillna("")


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    expected_schema: StructType,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read UTF-8 CSV with RFC 4180 quoting from any tool. Files are split across tasks, even with multiline values.

    Columns are matched by each file's header, in any order. Those in ``expected_schema`` come first, with their
    declared types, and are null for files that lack them. A file missing a ``required`` column is rejected. Other
    columns follow as strings. An empty field is null, and a quoted empty field is an empty string. A record with too
    few or too many fields fails the query.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"no such input: {path}")
    records_df = assemble_csv_records(
        spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)
    )
    headers_df = materialize(
        records_df.where("_header").select("_file", col("value").alias("header"))
    )
    data_df = join_lookup(
        records_df.where("NOT _header"), headers_df, "_file", "value", "left"
    )
    parsed_dfs = []
    expected_fields = {field.name.lower(): field for field in expected_schema}
    for (header,) in sorted(
        data_df.select(coalesce("header", lit(""))).distinct().collect()
    ):
        column_names = [
            name or f"_c{index}"
            for index, name in enumerate(next(csv.reader([header])))
        ]
        if not column_names or len(set(map(str.lower, column_names))) < len(
            column_names
        ):
            raise SchemaError(
                f"a file in {path} needs a first line that names each column once, not {header!r}"
            )
        file_schema = StructType(
            [
                expected_fields.get(name.lower(), StructField(name, StringType()))
                for name in column_names
            ]
        )
        require_columns(file_schema.names, required, f"a file in {path}")
        parsed_dfs.append(
            _parse_csv_records(data_df.where(col("header") == header), file_schema)
        )
    return reduce(union_widened, parsed_dfs, empty_table(spark, expected_schema))


def _parse_csv_records(
    records_df: DataFrame,
    file_schema: StructType,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse each record's ``value`` into the columns of ``file_schema``, keeping ``passthrough_columns``."""
    options = {
        name: value
        for name, value in _CSV_OPTIONS.items()
        if name not in ("header", "lineSep")
    }
    positional_names = [f"_{index}" for index in range(len(file_schema))]
    string_schema = ", ".join(f"{name} string" for name in positional_names)
    raw_fields = from_csv(
        "value",
        string_schema,
        options | {"mode": "FAILFAST", "nullValue": _EMPTY_TEXT_SENTINEL},
    )

    def cast_field(raw_value: Column, field: StructField) -> Column:
        is_string = isinstance(field.dataType, StringType)
        return (
            raw_value if is_string else nullif(raw_value, lit("")).cast(field.dataType)
        ).alias(field.name)

    return records_df.select(inline(array(raw_fields)), *passthrough_columns).select(
        *map(cast_field, map(col, positional_names), file_schema), *passthrough_columns
    )


def _has_string_columns(schema: StructType, partition_by: Sequence[str]) -> bool:
    return any(
        isinstance(field.dataType, StringType) and field.name not in partition_by
        for field in schema
    )


def export_html(
    sections_df: DataFrame,
    path: str,
    page_header: str,
    rows_per_page: int,
    order_by: Sequence[str] = (),
) -> None:
    """Write the ``html`` column as HTML pages. Its values must not contain line breaks, tabs or double quotes."""
    # Unlike the text writer, the CSV writer supports a header line in every file and a custom file extension.
    lines_df = sections_df.sortWithinPartitions(*order_by) if order_by else sections_df
    options = {
        "maxRecordsPerFile": rows_per_page,
        "extension": "htm",
        "sep": "\t",
        "header": True,
    }
    _write(lines_df.select(col("html").alias(page_header)), path, "csv", **options)


def safe_folder_name(column: str) -> Column:
    """Build a short, filesystem-safe directory name that is unique per value: a readable slug plus a hash."""
    slug = substring(regexp_replace(lower(column), "[^a-z0-9]+", "-"), 1, 40)
    return concat(slug, lit("-"), substring(sha2(column, 256), 1, 20))
