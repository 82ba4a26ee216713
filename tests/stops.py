"""Helpers for simulating a crash between writes and detecting which tables a restarted job rewrites."""

from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from spanloom.sources import storage


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_at(fragment, nth=1):
    """Crash the job after its data is written, just before the nth marker file whose path contains ``fragment``."""
    write_text = storage.write_text
    match_counter = count(1)

    def write_or_crash(spark, path, text):
        if fragment in path and next(match_counter) == nth:
            raise SimulatedCrash("stopped on purpose")
        write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="on purpose"
    ):
        patch.setattr(storage, "write_text", write_or_crash)
        yield


def list_part_files(directory):
    """Return the part files under ``directory``.

    Every write generates new file names, so unchanged names mean the table was not rewritten.
    """
    return set(directory.rglob("part-*"))
