"""Versioned Parquet tables with atomic updates, so readers never see a partial write."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spanloom.sources import storage
from spanloom.sources.corpus import empty_table

# Merges the union of stored rows and changes into the current rows, e.g. by keeping the latest row per key.
Resolver = Callable[[DataFrame], DataFrame]

_SNAPSHOT, _CHANGES = "snapshot", "changes"
# Compact once there are this many change batches, or their total size exceeds this multiple of the snapshot's.
_MAX_BATCHES, _MAX_GROWTH = 100, 4
# Small pages let a lookup of a few keys skip most of a sorted file.
_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


class VersionedTable:
    """A merge-on-read table stored as numbered Parquet folders: a full snapshot followed by change batches.

    An update writes only its own rows, so its cost scales with the batch rather than the table. A folder is visible
    only once it has a commit marker, so an interrupted write leaves the table unchanged. Nothing is deleted;
    ``obsolete_folders`` lists what a retention job can remove. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        resolve: Resolver | None = None,
        sort_by: str | None = None,
    ):
        """Open a table. Overwrite-only tables don't need ``resolve``. Rows in each file are sorted by ``sort_by``."""
        self.spark = spark
        self.path = str(path)
        self.resolve = resolve
        self.sort_by = sort_by
        if not storage.exists(spark, storage.join(self.path, "_SCHEMA")):
            raise FileNotFoundError(f"no table at {self.path}")
        self.schema = StructType.fromJson(
            json.loads(storage.read_text(spark, storage.join(self.path, "_SCHEMA")))
        )

    @classmethod
    def create_if_absent(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        resolve: Resolver | None = None,
        sort_by: str | None = None,
    ) -> VersionedTable:
        """Open the table, creating an empty one if it doesn't exist."""
        if not storage.exists(spark, storage.join(path, "_SCHEMA")):
            temp_path = storage.join(path, f"_draft-{uuid.uuid4().hex}")
            storage.write_text(spark, temp_path, schema.json())
            storage.move(spark, temp_path, storage.join(path, "_SCHEMA"))
        return cls(spark, path, resolve, sort_by)

    def version(self) -> int:
        """Return the current version, which is 0 before the first commit and increases with every commit."""
        return max(map(_number, self._current()), default=0)

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes don't affect the result."""
        folders = self._current()
        df = self._scan(folders)
        if len(folders) <= 1:
            return df
        if self.resolve is None:
            raise ValueError(
                f"{self.path} has changes that aren't compacted; open it with its resolve function"
            )
        return self.resolve(df).select(self.schema.names)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(rows, _SNAPSHOT)

    def update(self, changes_df: DataFrame) -> DataFrame:
        """Commit a batch of rows, which must not conflict with each other, and return them read back from storage."""
        if self._is_cluttered():
            self.compact()
        return self._scan(
            [self._write(changes_df, _CHANGES if self._current() else _SNAPSHOT)]
        )

    def compact(self) -> None:
        """Merge all changes into a new snapshot, a plain Parquet table that any tool can read."""
        if len(self._current()) > 1:
            self.overwrite(
                self.read().repartitionByRange(self.sort_by)
                if self.sort_by
                else self.read()
            )

    def obsolete_folders(self) -> list[str]:
        """Return the folders the table no longer uses: superseded versions and older uncommitted writes."""
        current, version = self._current(), self.version()
        unused = [
            name
            for name in self._folders()
            if name not in current and _number(name) < version
        ]
        return [storage.join(self.path, name) for name in unused]

    def _is_cluttered(self) -> bool:
        sizes = [
            storage.total_bytes(self.spark, storage.join(self.path, name))
            for name in self._current()
        ]
        return len(sizes) > _MAX_BATCHES or sum(sizes[1:]) > _MAX_GROWTH * sum(
            sizes[:1]
        )

    def _folders(self) -> list[str]:
        return [
            name
            for name in storage.list_names(self.spark, self.path)
            if name.endswith((_SNAPSHOT, _CHANGES))
        ]

    def _current(self) -> list[str]:
        """Return the folder names of the latest committed snapshot and the committed change batches after it."""
        current = []
        for name in reversed(self._folders()):
            if storage.exists(self.spark, storage.join(self.path, name, "_COMMITTED")):
                current.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
        return current

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(storage.join(self.path, name) for name in folders)
        )

    def _write(self, rows: DataFrame, kind: str) -> str:
        name = f"{max(map(_number, self._folders()), default=0) + 1:010d}-{kind}"
        sorted_df = rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows
        sorted_df.select(self.schema.names).write.options(**_PAGE_OPTIONS).parquet(
            storage.join(self.path, name)
        )
        storage.write_text(self.spark, storage.join(self.path, name, "_COMMITTED"), "")
        return name


def _number(folder: str) -> int:
    return int(folder.partition("-")[0])
