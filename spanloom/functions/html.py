"""HTML fragments. Each is a single line with no tabs or double quotes, as required by ``export_html``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    concat,
    instr,
    lit,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from spanloom.formats import ENTITY_TYPES
from spanloom.functions.basics import ColumnOrName, fill, fill_null_text

# Escape ampersands first, because the other replacements introduce new ones.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "'": "&#39;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_ENTITY_TEMPLATE = "<mark class='type${number}' title='${type}'>${entity}</mark>"


def escape(col: ColumnOrName) -> Column:
    """Escape text for use in an HTML element or attribute. Null becomes an empty string."""
    text = fill_null_text(col, "")
    for character, escaped in _ESCAPES.items():
        text = replace(text, lit(character), lit(escaped))
    return text


def render_entity_mark(mention: Column) -> Column:
    """Render a ``struct<type, entity>`` as a ``<mark>`` coloured by type. Unsupported types share one colour."""
    type_index = array_position(lit(list(ENTITY_TYPES)), mention["type"]).cast("string")
    return fill(
        _ENTITY_TEMPLATE,
        number=type_index,
        type=escape(mention["type"]),
        entity=escape(mention["entity"]),
    )


def highlight_entities(text: ColumnOrName, entities: ColumnOrName) -> Column:
    """Render the full passage as HTML, highlighting the first occurrence of each entity.

    Overlaps are resolved by earliest start, then longest span, then order in ``entities``.
    """

    def find_span(mention: Column, index: Column) -> Column:
        start = instr(text, mention["entity"])
        length = F.length(mention["entity"])
        return struct(
            start.alias("start"),
            -length,
            index,
            (start + length).alias("stop"),
            mention.alias("mention"),
        )

    def make_state(cursor: Column, html: Column) -> Column:
        return struct(cursor.alias("cursor"), html.alias("html"))

    def append_if_no_overlap(acc: Column, span: Column) -> Column:
        preceding_text = escape(
            substr(text, acc["cursor"], span["start"] - acc["cursor"])
        )
        next_state = make_state(
            span["stop"],
            concat(acc["html"], preceding_text, render_entity_mark(span["mention"])),
        )
        return when(
            (span["start"] >= acc["cursor"]) & (span["stop"] > span["start"]),
            next_state,
        ).otherwise(acc)

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["html"], escape(substr(text, acc["cursor"])))

    spans = sort_array(transform(entities, find_span))
    return aggregate(
        spans, make_state(lit(1), lit("")), append_if_no_overlap, append_remaining_text
    )
