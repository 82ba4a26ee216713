"""Read Parquet footers individually, so that one corrupt file doesn't fail the whole read."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from spanloom.sources import storage

# Up to this many footers are read on the driver, since a Spark job isn't worth the overhead.
FILES_WITHOUT_A_JOB = 64

_MAGIC, _TRAILER_BYTES = b"PAR1", 8
_THREADS = 16


class Footer(NamedTuple):
    """Summary of a Parquet footer. ``layout`` is a schema fingerprint, and ``problem`` is set for a corrupt file."""

    file: str
    n_rows: int = 0
    layout: str = ""
    problem: str = ""


def read_footers(spark: SparkSession, files: Sequence[str]) -> list[Footer]:
    """Return the footer for each file URI, in input order.

    Large file lists are read on the executors with Arrow. Small lists, and files that Arrow can't access, are read on
    the driver through Spark's file systems.
    """

    def read_on_driver(file: str) -> Footer:
        return _parse_footer(file, partial(storage.read_tail, spark, unquote(file)))

    footers_by_file = (
        {footer.file: footer for footer in _read_footers_on_executors(spark, files)}
        if len(files) > FILES_WITHOUT_A_JOB
        else {}
    )
    with ThreadPoolExecutor(_THREADS) as pool:
        footers_by_file |= {
            footer.file: footer
            for footer in pool.map(read_on_driver, set(files) - footers_by_file.keys())
        }
    return [footers_by_file[file] for file in files]


def _read_footers_on_executors(
    spark: SparkSession, files: Sequence[str]
) -> list[Footer]:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if footers := [
                footer._asdict()
                for footer in map(_read_footer_with_arrow, batch["file"].to_pylist())
                if footer
            ]:
                yield pa.RecordBatch.from_pylist(footers)

    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        spark.sparkContext.defaultParallelism
    )
    footers_df = files_df.mapInArrow(
        read_partition, "file string, n_rows long, layout string, problem string"
    )
    return [Footer(**row) for row in footers_df.toArrow().to_pylist()]


def _read_footer_with_arrow(file: str) -> Footer | None:
    """Read a footer with Arrow. Return None if Arrow can't access the file, which doesn't imply it is corrupt."""
    try:
        file_system, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
        with file_system.open_input_file(path) as stream:
            return _parse_footer(
                file,
                lambda length: stream.read_at(length, max(stream.size() - length, 0)),
            )
    except (OSError, pa.ArrowException):
        return None


def _parse_footer(file: str, read_tail: Callable[[int], bytes]) -> Footer:
    trailer = read_tail(_TRAILER_BYTES)
    if trailer[4:] != _MAGIC:
        return Footer(file, problem="it doesn't end like a Parquet file")
    footer_bytes = read_tail(int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES)
    try:
        metadata = pq.read_metadata(pa.BufferReader(footer_bytes))
        # Skip the printed schema's first line, a memory address. Include Spark's embedded schema, which Spark prefers.
        parquet_schema = str(metadata.schema).partition("\n")[2].encode()
        spark_schema = (metadata.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata", b""
        )
    except (OSError, ValueError, pa.ArrowException):
        return Footer(file, problem="its footer is damaged")
    return Footer(
        file,
        metadata.num_rows,
        hashlib.sha256(parquet_schema + spark_schema).hexdigest()[:32],
    )
