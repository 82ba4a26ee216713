"""Parse inline ``{{type:entity}}`` annotations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from spanloom.formats import (
    ANNOTATION_PATTERN,
    SINGLE_BRACE_PATTERN,
    TYPE_LABEL_PATTERN,
)
from spanloom.functions.basics import ColumnOrName, as_column, fill_null_text, strip


def has_annotations(col: ColumnOrName) -> Column:
    """Check whether the text contains both ``{{`` and ``}}``, in any order. False for null, so it is safe to negate."""
    text = as_column(col)
    return text.isNotNull() & text.contains("{{") & text.contains("}}")


def extract_type_labels(col: ColumnOrName) -> Column:
    """Extract all type labels, untrimmed and including unclosed annotations, so that malformed labels are counted."""
    return regexp_extract_all(fill_null_text(col, ""), lit(TYPE_LABEL_PATTERN), 1)


def marks(col: ColumnOrName) -> Column:
    """Extract ``type:entity`` from each well-formed annotation, in order. If nested, only the innermost matches."""
    return regexp_extract_all(fill_null_text(col, ""), lit(ANNOTATION_PATTERN), 1)


def annotation_type(annotation: ColumnOrName) -> Column:
    return strip(substring_index(annotation, ":", 1))


def annotation_entity(annotation: ColumnOrName) -> Column:
    """Return the text after the annotation's first colon; later colons are part of the entity."""
    return strip(substr(annotation, instr(annotation, ":") + 1))


def mentions(col: ColumnOrName) -> Column:
    """Parse annotations into ``array<struct<type, entity>>``, keeping order and duplicates. Empty for null text."""
    return transform(
        marks(col),
        lambda annotation: struct(
            annotation_type(annotation).alias("type"),
            annotation_entity(annotation).alias("entity"),
        ),
    )


def count_annotation_starts(col: ColumnOrName) -> Column:
    """Count opening ``{{`` delimiters, whether or not the annotation is well-formed."""
    return regexp_count(fill_null_text(col, ""), lit(r"\{\{"))


def classify_answer_format(col: ColumnOrName) -> Column:
    """Return the first format that matches the answer: failed, blank, marks, single_braces, broken or plain."""
    answer = as_column(col)
    return (
        when(answer.isNull(), "failed")
        .when(strip(answer) == "", "blank")
        .when(answer.rlike(ANNOTATION_PATTERN), "marks")
        .when(answer.rlike(SINGLE_BRACE_PATTERN), "single_braces")
        .when(answer.contains("{") | answer.contains("}"), "broken")
        .otherwise("plain")
    )
