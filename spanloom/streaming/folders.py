"""Helpers for watching folders, starting streaming queries and streaming the tables of a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spanloom.schemas import PUBLISHED_ROWS_SCHEMA, TABLE_SCHEMAS, required_columns
from spanloom.sources import storage
from spanloom.sources.corpus import (
    PUBLISHED_REQUIRED_COLUMNS,
    validate_shard_names,
    placed_by_file,
    resolve_source_path,
    table_path,
)
from spanloom.sources.layouts import with_missing_markers, fail_on_missing_columns
from spanloom.sources.stages import digest

# Maximum input per micro-batch, which bounds the work lost to an interruption. A batch always takes at least one file.
BATCH_BYTES = 64 << 30


def _reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # By default Spark ignores files a week older than the newest one, but shards can arrive that late.
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
    required: Sequence[str] = (),
) -> DataFrame:
    """Stream the rows of every Parquet file that arrives in the folder, or in the folders matching a glob pattern.

    A file missing a ``required`` column fails its batch. The stream can resume once the file is fixed or removed.
    """
    reader = _reader(spark, batch_bytes).schema(with_missing_markers(schema, required))
    return fail_on_missing_columns(reader.parquet(str(folder)), required)


def stream_file_paths(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the ``file_path`` of every arriving file. The files are never opened, so their schema isn't needed."""
    reader = (
        _reader(spark, batch_bytes)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    files_df = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(str(folder))
    return files_df.select("_metadata.file_path")


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def pin_checkpoint_settings(
    spark: SparkSession, out_dir: str, setting_name: str, *values: object
) -> None:
    """Record the values a stream depends on next to its checkpoint, and raise if it is resumed with different ones."""
    folder = storage.join(out_dir, "pinned", setting_name.replace(" ", "_"))
    fingerprint = digest(*values)
    stored_fingerprints = storage.list_names(spark, folder)
    if not stored_fingerprints:
        storage.write_text(spark, storage.join(folder, fingerprint), repr(values))
    elif stored_fingerprints != [fingerprint]:
        raise ValueError(
            f"the {setting_name} has changed since the stream in {out_dir} began; give it a new output folder"
        )


class LandingZone(NamedTuple):
    """The path where a table's files arrive, with their expected ``schema`` and ``required`` columns."""

    path: str
    schema: StructType
    required: Sequence[str]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        out_dir: str,
        inbox: str | None = None,
    ) -> LandingZone:
        """Resolve the landing zone of a table in ``data_dir``. If given, ``inbox`` overrides its path.

        A single-file table is read as one batch and must not change afterwards, as a stream wouldn't detect the change.
        """
        path = str(inbox or resolve_source_path(spark, data_dir, table_name))
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"no such input: {path}")
        if not inbox and path != table_path(data_dir, table_name):
            validate_shard_names(spark, path)
            return cls(path, PUBLISHED_ROWS_SCHEMA, PUBLISHED_REQUIRED_COLUMNS)
        if not inbox and not storage.is_folder(spark, path):
            pin_checkpoint_settings(
                spark,
                out_dir,
                f"{table_name} file",
                storage.get_size_and_mtime(spark, path),
            )
            # The streaming file source accepts a folder or a glob pattern, but not a plain file path.
            path = storage.join(data_dir, f"{{{table_name}}}.parquet")
        return cls(path, TABLE_SCHEMAS[table_name], required_columns(table_name))

    def placed(self, df: DataFrame) -> DataFrame:
        """For published shards, add the columns derived from each row's file location."""
        return placed_by_file(df) if self.schema == PUBLISHED_ROWS_SCHEMA else df


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    out_dir: str,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the declared columns of the files that arrive in a table's ``LandingZone``. No data is copied."""
    source = LandingZone.of(spark, data_dir, table_name, out_dir, inbox)
    stream_df = read_parquet_stream(
        spark, source.path, source.schema, batch_bytes, source.required
    )
    return source.placed(stream_df).select(TABLE_SCHEMAS[table_name].names)
