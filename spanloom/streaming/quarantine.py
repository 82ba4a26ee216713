"""Quarantine invalid shards so that one bad file doesn't block the rest of the stream."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spanloom.sources.evolving import EvolvingTable
from spanloom.sources.shards import ShardSet

log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = "batch long, file string, status string, reason string"


class Quarantine:
    """A table of the files that a stream has rejected. The files themselves are not moved.

    A batch's rejections are written before its rows and are reused if the batch is replayed after a restart. Every
    file is therefore either ingested in full or listed here, never both. A repaired file is ingested when it arrives
    under a new name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = EvolvingTable(spark, path)

    def read(self) -> DataFrame:
        """Return the ``batch``, ``file``, ``status`` and ``reason`` of every rejection so far."""
        return self._table.read(StructType.fromDDL(_QUARANTINE_SCHEMA))

    def admit(
        self,
        files: Sequence[str],
        root: str,
        batch_id: int,
        expected_schema: StructType,
        required_cols: Sequence[str] = (),
    ) -> ShardSet:
        """Validate a batch's files, quarantine the invalid ones and return the rest.

        A valid file is readable, has ``required_cols`` and is compatible with ``expected_schema``. The executors
        decode each file once for this check, since the footer doesn't reveal corruption earlier in the file.
        """
        if self._table.has(batch_id):
            quarantined_files = {
                row.file
                for row in self.read()
                .where(col("batch") == batch_id)
                .select("file")
                .collect()
            }
            return ShardSet.of(
                self._spark,
                [file for file in files if unquote(file) not in quarantined_files],
                root,
            )
        shards, _ = (
            ShardSet.of(self._spark, files, root)
            .complete(required_cols)
            .verified()
            .reconciled(expected_schema)
        )
        rejections = [
            {"batch": batch_id, **shard._asdict(), "file": unquote(shard.file)}
            for shard in shards.refused
        ]
        for rejection in rejections:
            log.warning(
                "batch %(batch)d leaves out %(file)s, which is %(status)s: %(reason)s",
                rejection,
            )
        if rejections:
            self._table.append(
                self._spark.createDataFrame(pa.Table.from_pylist(rejections)).coalesce(
                    1
                ),
                batch_id,
            )
        return replace(shards, refused=())
