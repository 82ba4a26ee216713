"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from spanloom.plans import (
    corpus,
    dataset,
    entities,
    evaluation,
    inference,
    profiles,
    prompts,
    refresh,
    runs,
    sequences,
    steps,
    streams,
    training,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    corpus,
    profiles,
    dataset,
    entities,
    prompts,
    sequences,
    refresh,
    training,
    inference,
    evaluation,
    runs,
    streams,
    steps,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
