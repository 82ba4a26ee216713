"""Working folders in the shared place that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from spanloom.sources import storage

log = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. The checkpoint directory may be unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, namespaced by the Spark application ID."""
    return storage.join(
        get_shared_root(spark),
        "spanloom",
        spark.sparkContext.applicationId,
        f"{prefix}-{uuid.uuid4().hex}",
    )


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new temporary folder."""
    folder = str(out_dir) if out_dir else new_temp_folder(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def resolve_data_output_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None, job_name: str
) -> str:
    """Like ``resolve_output_folder``, but reject ``data_dir``, for jobs whose outputs share names with input tables."""
    if out_dir and storage.qualify_path(spark, out_dir) == storage.qualify_path(
        spark, data_dir
    ):
        raise FileExistsError(
            f"{job_name} would overwrite input tables; give it an output folder of its own"
        )
    return resolve_output_folder(spark, out_dir, job_name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and later reads still benefit from column pruning.
    """
    spark = df.sparkSession
    path = new_temp_folder(spark, "scratch")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` to executor disks for a block that reads it several times and saves the results.

    This avoids the cost of encoding a temporary table and leaves no files behind. The lineage is preserved, so the
    partitions of a lost executor are recomputed.
    """
    persisted_df = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield persisted_df
    finally:
        persisted_df.unpersist()
