"""SparkSession helpers with defaults tuned for these jobs. Every job also accepts a user-provided session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams and training loops rerun the same plans, and the codegen cache holds only 100 classes by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_ref_counts: Counter[tuple[str, str]] = Counter()
_replaced: dict[tuple[str, str], str | None] = {}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("spanloom").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a config that Spark only supports at session level.

    Contexts in different threads may overlap if they set the same value. The last to exit restores the original value.
    """
    key = spark._jsparkSession.sessionUUID(), name
    with _lock:
        if not _ref_counts[key]:
            _replaced[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                del _ref_counts[key]
                if (original_value := _replaced.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)
