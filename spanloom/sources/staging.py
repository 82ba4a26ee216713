"""Staged overwrites: replace a table's folder only after the new version is fully written.

The new table is written to a staging folder and swapped in with two renames. The old one is moved to ``_replaced``,
where it can be restored until a retention job deletes it. Spark readers skip both the staging and backup folders.
Renames are copies on object stores, so prefer a ``VersionedTable`` for a table that must always be readable.

The table doesn't exist between the two renames. If a job crashes at that point, a marker file distinguishes the
incomplete swap from a table that was never created.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from spanloom.sources import storage

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d|_temporary$|_SUCCESS$|_NOTE$|_FINISHED-|\.spark-staging-|\..*\.crc$"
)
_PARTITION_PATTERN = re.compile(r"\w+=")
_SWAPPING = ".swapping"


class IncompleteSwapError(OSError):
    """Raised when a table was moved to its backup folder but the new version was not swapped in."""


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an empty or nonexistent folder to append to, which becomes the table at ``path`` if the block succeeds.

    Until then the existing table stays readable, even by the plan being written. If the block fails, only its staged
    output is removed. A folder containing anything that Spark didn't write is never replaced.
    """
    if non_spark_file := next(_find_non_spark_files(spark, path), None):
        raise FileExistsError(
            f"{path} holds {non_spark_file}, which is no part of a table; it won't be overwritten"
        )
    if not storage.list_names(spark, path):
        yield str(path)
        return
    staging_path = storage.join(
        _sibling_folder(spark, path, "_staged"), uuid.uuid4().hex
    )
    storage.make_folder(spark, staging_path)
    try:
        yield staging_path
    except BaseException:
        storage.remove(spark, staging_path)
        raise
    _swap_in(spark, staging_path, path)


def list_replaced_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the backup folders of previous versions of ``path``, oldest first. No job depends on them any more."""
    backup_root = _sibling_folder(spark, path, "_replaced")
    return [
        storage.join(backup_root, name)
        for name in storage.list_names(spark, backup_root)
        if name.isdigit()
    ]


def restore(spark: SparkSession, path: str) -> None:
    """Restore the most recently replaced version, backing up the current table if there is one."""
    if not (versions := list_replaced_versions(spark, path)):
        raise FileNotFoundError(f"{path} has no earlier version")
    _swap_in(spark, versions[-1], path)


def check_incomplete_swap(spark: SparkSession, path: str) -> None:
    """Given a ``path`` with no table, raise ``IncompleteSwapError`` if an unfinished swap is the cause."""
    versions = list_replaced_versions(spark, path)
    if versions and storage.is_file(spark, versions[-1] + _SWAPPING):
        raise IncompleteSwapError(
            f"{path} was set aside as {versions[-1]} by a job that didn't finish replacing it; "
            "run that job again, or put the table back with spanloom.sources.staging.restore"
        )


def _swap_in(spark: SparkSession, replacement_path: str, path: str) -> None:
    if not storage.is_folder(spark, path):
        storage.move(spark, replacement_path, path)
        return
    backup_root = _sibling_folder(spark, path, "_replaced")
    # Never reuse the version number of an unfinished swap, so its stale marker can't apply to a later version.
    versions = (
        name.removesuffix(_SWAPPING) for name in storage.list_names(spark, backup_root)
    )
    backup_path = storage.join(
        backup_root,
        f"{max(map(int, filter(str.isdigit, versions)), default=0) + 1:06d}",
    )
    storage.write_text(spark, marker := backup_path + _SWAPPING, "")
    storage.move(spark, path, backup_path)
    try:
        storage.move(spark, replacement_path, path)
    except BaseException:
        storage.move(spark, backup_path, path)
        raise
    storage.remove(spark, marker)
    spark.catalog.refreshByPath(str(path))


def _sibling_folder(spark: SparkSession, path: str, sibling_name: str) -> str:
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    return storage.join(parent, sibling_name, name)


def _find_non_spark_files(spark: SparkSession, path: str) -> Iterator[str]:
    if storage.is_file(spark, path):
        yield "a single file"
    for name in storage.list_names(spark, path):
        if _PARTITION_PATTERN.match(name) and not storage.is_file(
            spark, storage.join(path, name)
        ):
            yield from (
                storage.join(name, child)
                for child in _find_non_spark_files(spark, storage.join(path, name))
            )
        elif not _SPARK_OUTPUT_PATTERN.match(name):
            yield name
