"""Read Parquet files with differing column types as one table, and reject those that can't be included.

Files are grouped by the schema in their footers. Each group is scanned with its own types, then the scans are widened
and unioned, which preserves predicate pushdown and column pruning and avoids a shuffle. The Spark driver holds one
entry per file, as it does for any scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, array_max, count, lit, struct
from pyspark.sql.types import StructType

from spanloom.functions.basics import named
from spanloom.functions.widening import align_columns_to_schema, wider_schema
from spanloom.schemas import MissingColumnsError, SchemaError
from spanloom.session import session_setting
from spanloom.sources import storage
from spanloom.sources.footers import Footer, read_footers
from spanloom.sources.layouts import MAX_REPORTED_FILES

UNREADABLE = "unreadable"
INCOMPATIBLE = "incompatible"
INCOMPLETE = "incomplete"

_UNKNOWN_TYPE_CONF = "spark.sql.parquet.reader.respectUnknownTypeAnnotation.enabled"
_ROW_LOCATION_TYPE = "struct<file_name: string, row_index: long>"


class Rejection(NamedTuple):
    file: str
    status: str
    reason: str


class RejectedShardsError(SchemaError):
    """Raised when some files are corrupt or have types that are incompatible with the other files."""

    def __init__(self, refused: Sequence[Rejection]):
        details = [
            f"{unquote(file)} is {status}: {reason}"
            for file, status, reason in refused[:MAX_REPORTED_FILES]
        ]
        super().__init__(
            "\n".join(
                [f"{len(refused)} of the files can't be read with the others", *details]
            )
        )
        self.refused = refused


class SchemaGroup(NamedTuple):
    """Non-empty files that share a schema, sorted by name."""

    schema: StructType
    footers: list[Footer]

    def lacks(self, columns: Sequence[str]) -> list[str]:
        return [
            name
            for name in columns
            if name.lower() not in map(str.lower, self.schema.names)
        ]


def scan_with_physical_types(
    reader: DataFrameReader, spark: SparkSession, paths: Sequence[str]
) -> DataFrame:
    """Scan files with their stored types, without inferring an untyped null column as an integer column."""
    with session_setting(spark, _UNKNOWN_TYPE_CONF, "true"):
        return reader.parquet(*paths)


def file_name(uri: str) -> str:
    return unquote(uri.rpartition("/")[2])


@dataclass(frozen=True)
class ShardSet:
    """Files grouped by schema (``layouts``, sorted by first file), plus the files rejected so far (``refused``).

    Partition columns are discovered from the folders below ``root``. Files with no rows appear in neither list.
    """

    spark: SparkSession
    root: str | None
    layouts: Sequence[SchemaGroup] = ()
    refused: Sequence[Rejection] = ()

    @classmethod
    def under(cls, spark: SparkSession, paths: Sequence[str]) -> ShardSet:
        """Build a shard set from the files that Spark would scan for these file paths, folders or glob patterns."""
        files = spark.read.schema("_unread int").parquet(*paths).inputFiles()
        return cls.of(spark, files, paths[0] if len(paths) == 1 else None)

    @classmethod
    def of(
        cls, spark: SparkSession, files: Sequence[str], root: str | None = None
    ) -> ShardSet:
        """Build a shard set from file URIs. Only footers are read, and files without a valid one are rejected."""
        shards = cls(spark, root if root and storage.is_folder(spark, root) else None)
        footers_by_layout = defaultdict(list)
        groups = []
        rejections = []
        for footer in read_footers(spark, sorted(files, key=unquote)):
            if footer.problem:
                rejections.append(Rejection(footer.file, UNREADABLE, footer.problem))
            elif footer.n_rows:
                footers_by_layout[footer.layout].append(footer)
        for footers in footers_by_layout.values():
            try:
                groups.append(
                    SchemaGroup(
                        scan_with_physical_types(
                            shards._reader(), spark, _escaped_paths(footers)
                        ).schema,
                        footers,
                    )
                )
            except AnalysisException as error:
                rejections += [
                    Rejection(footer.file, UNREADABLE, str(error).splitlines()[0])
                    for footer in footers
                ]
        return shards._with(groups, rejections)

    def verified(self, columns: Sequence[str] | None = None) -> ShardSet:
        """Also reject files with corrupt data pages. This decodes the given ``columns`` (all by default) once."""

        def count_decoded_rows(group: SchemaGroup) -> DataFrame:
            df = self.scan(
                group,
                ignoreCorruptFiles="true",
                **{"parquet.page.verify-checksum.enabled": "true"},
            )
            checked_columns = (
                df.columns
                if columns is None
                else [name for name in columns if not group.lacks([name])]
            )
            n_values = array_max(
                array(count("*"), *(count(named(name)) for name in checked_columns))
            )
            return df.groupBy("_metadata.file_path").agg(count("*"), n_values)

        counts = (
            reduce(DataFrame.union, map(count_decoded_rows, self.layouts)).collect()
            if self.layouts
            else []
        )
        decoded_counts = {_normalize_uri(file): n_rows for file, n_rows, _ in counts}
        groups = []
        rejections = []
        for group in self.layouts:
            corrupt = {
                footer
                for footer in group.footers
                if decoded_counts.get(_normalize_uri(footer.file)) != footer.n_rows
            }
            rejections += [
                Rejection(footer.file, UNREADABLE, "some of its rows can't be decoded")
                for footer in corrupt
            ]
            groups.append(
                SchemaGroup(
                    group.schema,
                    [footer for footer in group.footers if footer not in corrupt],
                )
            )
        return self._with([group for group in groups if group.footers], rejections)

    def where(self, predicate: Callable[[SchemaGroup], bool]) -> ShardSet:
        return self._with(list(filter(predicate, self.layouts)), [])

    def complete(self, required: Sequence[str]) -> ShardSet:
        """Also reject files that are missing a ``required`` column."""
        rejections = [
            Rejection(footer.file, INCOMPLETE, f"it lacks {', '.join(missing)}")
            for group in self.layouts
            if (missing := group.lacks(required))
            for footer in group.footers
        ]
        return self._with(
            [group for group in self.layouts if not group.lacks(required)], rejections
        )

    def reconciled(
        self, expected_schema: StructType, extra_columns: bool = True
    ) -> tuple[ShardSet, StructType]:
        """Reject files whose types conflict with ``expected_schema`` or with previously accepted files.

        Also returns the merged schema of the accepted files. If ``extra_columns`` is false, only the expected columns
        are considered.
        """
        schema = expected_schema
        expected_names = set(map(str.lower, expected_schema.names))
        groups = []
        rejections = []
        for group in self.layouts:
            fields = [
                field
                for field in group.schema
                if extra_columns or field.name.lower() in expected_names
            ]
            try:
                schema = wider_schema(schema, StructType(fields))
                groups.append(group)
            except SchemaError as error:
                rejections += [
                    Rejection(footer.file, INCOMPATIBLE, str(error))
                    for footer in group.footers
                ]
        return self._with(groups, rejections), schema

    def read(self, schema: StructType) -> DataFrame:
        """Read all rows using a schema from ``reconciled``, adding ``_metadata.file_name`` and ``row_index``."""
        row_location = struct("_metadata.file_name", "_metadata.row_index").alias(
            "_metadata"
        )
        empty_df = (
            self.spark.range(1)
            .select(
                *align_columns_to_schema(StructType(), schema),
                lit(None).cast(_ROW_LOCATION_TYPE),
            )
            .limit(0)
        )
        scans = [
            self.scan(group).select(
                *align_columns_to_schema(group.schema, schema), row_location
            )
            for group in self.layouts
        ]
        return reduce(DataFrame.union, scans or [empty_df]).toDF(
            *schema.names, "_metadata"
        )

    def read_all(
        self,
        expected_schema: StructType,
        required: Sequence[str] = (),
        extra_columns: bool = True,
    ) -> DataFrame:
        """Like ``read``, but raise an error naming the files that are rejected or missing a ``required`` column."""
        shards, schema = self.reconciled(expected_schema, extra_columns)
        if shards.refused:
            raise RejectedShardsError(shards.refused)
        for group in shards.layouts:
            if missing := group.lacks(required):
                raise MissingColumnsError(
                    " and ".join(
                        footer.file for footer in group.footers[:MAX_REPORTED_FILES]
                    ),
                    missing,
                )
        return shards.read(schema)

    def scan(self, group: SchemaGroup, **options: str) -> DataFrame:
        """Scan the files of one schema group with their stored types."""
        return (
            self._reader()
            .options(**options)
            .schema(group.schema)
            .parquet(*_escaped_paths(group.footers))
        )

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.option("basePath", self.root)
            if self.root
            else self.spark.read
        )

    def _with(self, groups: list[SchemaGroup], refused: list[Rejection]) -> ShardSet:
        sorted_groups = sorted(groups, key=lambda group: unquote(group.footers[0].file))
        return replace(
            self, layouts=sorted_groups, refused=sorted([*self.refused, *refused])
        )


def _escaped_paths(footers: Sequence[Footer]) -> list[str]:
    return [storage.escape_glob(unquote(footer.file)) for footer in footers]


def _normalize_uri(uri: str) -> tuple[str, str]:
    """Return the authority and decoded path of a URI, so that equivalent URIs compare equal."""
    parts = urlsplit(uri)
    return parts.netloc, unquote(parts.path)
