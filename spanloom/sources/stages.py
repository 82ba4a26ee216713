"""Cache the intermediate tables of a long-running job so that a restart can reuse them."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import StructType

from spanloom.sources import storage
from spanloom.sources.corpus import list_shards, resolve_source_path
from spanloom.sources.files import write_corpus

log = logging.getLogger(__name__)


def digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def tables_fingerprint(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a fingerprint that changes whenever a file in these tables is added, removed, resized or rewritten."""

    def get_path_signature(path: str) -> tuple:
        if not storage.is_folder(spark, path):
            return storage.get_size_and_mtime(spark, path)
        files_df = list_shards(spark, path)
        return tuple(
            files_df.agg(
                count("*"), F.sum(xxhash64(*files_df.columns).cast("decimal(38,0)"))
            ).first()
        )

    paths = [resolve_source_path(spark, data_dir, name) for name in table_names]
    return digest(
        *(
            get_path_signature(path) if storage.exists(spark, path) else None
            for path in paths
        )
    )


class StageCache:
    """A cache of stage tables in one output folder, valid for one ``fingerprint`` of the inputs and settings.

    A stage is finished once its folder contains an empty marker file whose name is derived from the fingerprint and
    the data size. Output that is partially written, missing files or built from other inputs never counts as finished.
    """

    def __init__(self, spark: SparkSession, folder: str, fingerprint: str):
        self.spark = spark
        self.folder = folder
        self.fingerprint = fingerprint

    def depending_on(self, *settings: object) -> StageCache:
        """Return a cache in the same folder that is also invalidated when any of these settings changes."""
        return StageCache(self.spark, self.folder, digest(self.fingerprint, *settings))

    def is_finished(self, name: str) -> bool:
        path = storage.join(self.folder, name)
        committed = storage.exists(self.spark, storage.join(path, "_SUCCESS"))
        return committed and storage.exists(self.spark, self._marker(path))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), note: str = ""
    ) -> None:
        """Write the stage's table and an optional short ``note``, then mark the stage as finished."""
        path = storage.join(self.folder, name)
        write_corpus(df, path, partition_by)
        if note:
            storage.write_text(self.spark, storage.join(path, "_NOTE"), note)
        storage.write_text(self.spark, self._marker(path), "")

    def note(self, name: str) -> str:
        return storage.read_text(self.spark, storage.join(self.folder, name, "_NOTE"))

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(storage.join(self.folder, name))

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read the stage's table from storage, first computing and writing ``df`` if the stage isn't finished."""
        if self.is_finished(name):
            log.info("stage %s is already finished", name)
        else:
            self.write(name, df, partition_by)
        return self.read(name, df.schema)

    def _marker(self, path: str) -> str:
        return storage.join(
            path,
            f"_FINISHED-{digest(self.fingerprint, storage.total_bytes(self.spark, path))}",
        )
