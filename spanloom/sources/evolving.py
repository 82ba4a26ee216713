"""An append-only Parquet table of numbered batches with schema evolution (new columns and type widening)."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spanloom.functions.widening import align_columns_to_schema, wider_schema
from spanloom.sources import storage
from spanloom.sources.corpus import empty_table
from spanloom.sources.files import write_corpus
from spanloom.sources.stages import digest


class EvolvingTable:
    """A table with one directory per batch, written with all columns seen so far. Schema changes rewrite no batches.

    A batch is committed by an empty marker file in ``_commits``, named after its ID and schema version. A single
    listing therefore describes the table, and retrying a batch after a failure is idempotent. Concurrent writers are
    not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def schema(self) -> StructType:
        """Return the current schema: all columns seen so far, each with its widest type."""
        commits = self._commits()
        return self._stored_schema(commits[max(commits)]) if commits else StructType()

    def has(self, batch_id: int) -> bool:
        return batch_id in self._commits()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the next batch unless already committed. Incompatible types raise ``SchemaError`` before any write."""
        if self.has(batch_id):
            return
        schema = wider_schema(self.schema(), df.schema)
        write_corpus(
            df.select(align_columns_to_schema(df.schema, schema)),
            self._folder(batch_id),
        )
        version = digest(schema.json())
        if not storage.exists(
            self.spark, schema_path := storage.join(self.path, "_schemas", version)
        ):
            storage.write_text(
                self.spark,
                temp_path := f"{schema_path}-{uuid.uuid4().hex}",
                schema.json(),
            )
            storage.move(self.spark, temp_path, schema_path)
        storage.write_text(
            self.spark,
            storage.join(self.path, "_commits", f"{batch_id:010d}-{version}"),
            "",
        )

    def read(self, expected_schema: StructType | None = None) -> DataFrame:
        """Read all committed batches, with ``expected_schema`` columns first. Columns missing from a batch are null."""
        schema, paths_by_version = expected_schema or StructType(), defaultdict(list)
        for batch_id, version in self._commits().items():
            paths_by_version[version].append(self._folder(batch_id))
        dfs = [
            self.spark.read.schema(self._stored_schema(version)).parquet(*paths)
            for version, paths in paths_by_version.items()
        ]
        schema = reduce(wider_schema, (df.schema for df in dfs), schema)
        aligned_dfs = [
            df.select(align_columns_to_schema(df.schema, schema)) for df in dfs
        ]
        return reduce(DataFrame.union, aligned_dfs or [empty_table(self.spark, schema)])

    def _commits(self) -> dict[int, str]:
        names = storage.list_names(self.spark, storage.join(self.path, "_commits"))
        return {
            int(batch_id): version
            for batch_id, _, version in (name.partition("-") for name in names)
        }

    def _folder(self, batch_id: int) -> str:
        return storage.join(self.path, f"_batch={batch_id}")

    def _stored_schema(self, version: str) -> StructType:
        schema_json = storage.read_text(
            self.spark, storage.join(self.path, "_schemas", version)
        )
        return StructType.fromJson(json.loads(schema_json))
