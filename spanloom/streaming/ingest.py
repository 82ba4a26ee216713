"""Append incoming shards to tables exactly once, without state or shuffles.

Fixed-schema tables are written with Spark's file sink. Spark lists their files from the sink's metadata log, so files
added to the folder by other means are ignored. Store an existing base table separately and union the two on read.

A stream's schema can't change, so ``ingest_evolving`` streams file paths and reads each batch with its stored schema.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spanloom.formats import ENTITY_TASK, SPLITS
from spanloom.functions.widening import wider_schema
from spanloom.operators.merge import filter_task
from spanloom.operators.records import build_dataset_and_quarantine
from spanloom.schemas import TABLE_SCHEMAS, required_columns
from spanloom.sources import storage
from spanloom.sources.evolving import EvolvingTable
from spanloom.sources.shards import ShardSet
from spanloom.streaming.folders import BATCH_BYTES, start, stream_file_paths
from spanloom.streaming.quarantine import Quarantine

log = logging.getLogger(__name__)


def _parquet_stream_writer(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", str(path))


def append_rows(
    df: DataFrame, dst: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``dst``."""
    return start(_parquet_stream_writer(df, dst), checkpoint, every)


def ingest_task_rows(
    shards_df: DataFrame,
    dst: str,
    checkpoint: str,
    task: str = ENTITY_TASK,
    every: str | None = None,
) -> StreamingQuery:
    """Filter a stream of shards to one ``task`` and append the rows to the Parquet table ``dst``."""
    return append_rows(filter_task(shards_df, task), dst, checkpoint, every)


def ingest_evolving(
    spark: SparkSession,
    src: str,
    dst: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame],
    expected_schema: StructType,
    required: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Apply ``transform`` to the files that arrive in ``src`` and append the result to the ``EvolvingTable`` at ``dst``.

    All columns are kept, and new or widened columns don't require a restart. ``transform`` receives each row's
    ``_metadata`` and every column of ``expected_schema``, even those that no file has. A file that is corrupt, is
    missing a ``required`` column or has a type conflict fails its batch and is named in the error. The stream can
    resume once that file is fixed or removed. If a ``quarantine`` folder is given, such files are recorded there
    instead and the rest are ingested without stopping.
    """

    def process_batch(paths_df: DataFrame, batch_id: int) -> None:
        table = EvolvingTable(paths_df.sparkSession, dst)
        if table.has(batch_id):
            return
        files = [row.file_path for row in paths_df.collect()]
        schema = wider_schema(expected_schema, table.schema())
        if quarantine:
            shards = Quarantine(paths_df.sparkSession, quarantine).admit(
                files, str(src), batch_id, schema, required
            )
        else:
            shards = ShardSet.of(paths_df.sparkSession, files, str(src))
        for group in shards.layouts:
            log.info(
                "batch %d has %d files with %s",
                batch_id,
                len(group.footers),
                group.schema.simpleString(),
            )
        table.append(
            transform(shards.read_all(schema, required)).drop("_metadata"), batch_id
        )

    return start(
        stream_file_paths(spark, src, batch_bytes).writeStream.foreachBatch(
            process_batch
        ),
        checkpoint,
        every,
    )


def ingest_shards(
    spark: SparkSession,
    src: str,
    dst: str,
    checkpoint: str,
    schema: StructType = TABLE_SCHEMAS["corpus_rows"],
    task: str = ENTITY_TASK,
    every: str | None = None,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Run ``ingest_evolving`` for one task's rows. Files must have at least the required columns of ``schema``."""
    required = [
        name for name in required_columns("corpus_rows") if name in schema.names
    ]
    transform = partial(filter_task, task=task)
    return ingest_evolving(
        spark,
        src,
        dst,
        checkpoint,
        transform,
        schema,
        required,
        every=every,
        quarantine=quarantine,
    )


def ingest_records(
    shards_df: DataFrame,
    out_dir: str,
    task: str = ENTITY_TASK,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append instruction records to ``<out_dir>/records`` and rejected rows to ``<out_dir>/rejected``.

    Records are partitioned by split. Each table has its own query and checkpoint, so it keeps its exactly-once
    guarantee if the other query stops.
    """
    records_df, rejected_df = build_dataset_and_quarantine(
        filter_task(shards_df, task).where(col("split").isin(*SPLITS))
    )
    writers = {
        "records": _parquet_stream_writer(
            records_df, storage.join(out_dir, "records")
        ).partitionBy("split"),
        "rejected": _parquet_stream_writer(
            rejected_df, storage.join(out_dir, "rejected")
        ),
    }
    return [
        start(writer, storage.join(out_dir, "checkpoints", name), every)
        for name, writer in writers.items()
    ]
