"""String, array and ratio helpers shared by the other column expressions."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    format_string,
    lit,
    nvl2,
    transform,
    try_divide,
    when,
)

from spanloom.formats import NULL_TEXT, WHITE_SPACE

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots are treated literally."""
    return F.col(f"`{name.replace('`', '``')}`")


def strip(col: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(col, lit(WHITE_SPACE))


def fill_null_text(col: ColumnOrName, null_text: str = NULL_TEXT) -> Column:
    """Replace nulls with ``null_text``."""
    return coalesce(col, lit(null_text))


def formatted(pattern: str, *values: ColumnOrName, missing: str = "n/a") -> Column:
    """Format the values with a ``printf`` pattern, or return ``missing`` if the first value is null."""
    return nvl2(values[0], format_string(pattern, *values), lit(missing))


def fill(template: str, **values: ColumnOrName) -> Column:
    """Render the template, replacing each ``${name}`` with the value of the corresponding column."""
    parts = re.split(r"\$\{(\w+)\}", template)
    return concat(
        *(values[part] if index % 2 else lit(part) for index, part in enumerate(parts))
    )


def coalesce_array(array: ColumnOrName) -> Column:
    return coalesce(array, F.array())


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return transform(F.array(value), lambda bound_value: func(bound_value))[0]


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(col) < float("inf"), as_column(col))
