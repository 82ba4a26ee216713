"""Split large multiline CSV files into records in parallel.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file can't tell whether it is inside
a quoted value. Under RFC 4180, that is the case exactly when an odd number of quotes precede it. The first pass
therefore counts the quotes in each block, and the second assembles each block's lines into records locally. Only
records that cross a block boundary are shuffled. The driver holds one entry per block, as it does for any scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    left,
    lit,
    octet_length,
    raise_error,
    replace,
    rtrim,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spanloom.schemas import SchemaError
from spanloom.sources.workspace import materialize

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FLAG_COLUMNS = ("_header", "_begins", "_ends")

# The file ID and the block's starting byte offset.
BlockKey = tuple[int, int]


def assemble_csv_records(text_df: DataFrame) -> DataFrame:
    """Convert a text scan of CSV files to one row per record, with its ``value`` and the partition columns.

    ``_file`` is a numeric file ID, and ``_header`` flags each file's first record. Records end in LF or CRLF, and
    blank ones are dropped. A file that ends inside a quoted value raises ``SchemaError``, and a quote that neither
    opens nor closes a field fails the query, since either would merge unrelated records.
    """
    block_columns = {
        "_file": xxhash64("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
    }
    quote_states = text_df.sparkSession.sparkContext.broadcast(
        _find_block_quote_states(text_df.withColumns(block_columns))
    )
    lines = text_df.withColumns(
        block_columns | dict.fromkeys(_FLAG_COLUMNS, lit(False))
    )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_key, block_batches in groupby(
            _split_batches_by_block(batches), _get_block_key
        ):
            yield from _iter_record_fragments(
                block_batches, quote_states.value[block_key]
            )

    fragments_df = materialize(lines.mapInArrow(assemble_partition, lines.schema))
    file_window = Window.partitionBy("_file").orderBy("_start", "_begins")
    partial_df = fragments_df.where("NOT (_begins AND _ends)").withColumn(
        "_seam", count_if("_begins").over(file_window)
    )
    merged_df = partial_df.groupBy("_file", "_seam", *text_df.columns[1:]).agg(
        array_join(
            sort_array(collect_list(struct("_start", "value")))["value"], "\n"
        ).alias("value"),
        bool_or("_header").alias("_header"),
    )
    columns = [*text_df.columns, "_file", "_header"]
    records_df = (
        fragments_df.where("_begins AND _ends")
        .select(columns)
        .union(merged_df.select(columns))
    )

    value = rtrim("value", lit("\r"))
    stray_quote_error = raise_error(
        concat(lit("a CSV record has a stray quote: "), left("value", lit(200)))
    )
    return records_df.where(value != "").withColumn(
        "value", when(value.rlike(_RECORD_PATTERN), value).otherwise(stray_quote_error)
    )


def _find_block_quote_states(lines: DataFrame) -> dict[BlockKey, bool]:
    """Return, for each block in which a line starts, whether its first line continues a quoted value."""
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    quote_counts = sorted(
        lines.groupBy("_metadata.file_path", "_file", "_start")
        .agg(F.sum(n_quotes))
        .collect()
    )
    quote_states = {}
    for path, blocks in groupby(quote_counts, lambda row: row.file_path):
        quotes_seen = 0
        for _, file_id, offset, block_quotes in blocks:
            quote_states[file_id, offset], quotes_seen = (
                quotes_seen % 2 == 1,
                quotes_seen + block_quotes,
            )
        if quotes_seen % 2:
            raise SchemaError(
                f"{path} ends inside a quoted value; it is cut short or has a stray quote"
            )
    return quote_states


def _get_block_key(lines: pa.RecordBatch) -> BlockKey:
    return lines["_file"][0].as_py(), lines["_start"][0].as_py()


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = (
            np.flatnonzero(np.diff(batch["_file"]) | np.diff(batch["_start"])) + 1
        )
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _iter_record_fragments(
    batches: Iterable[pa.RecordBatch], starts_in_quotes: bool
) -> Iterator[pa.RecordBatch]:
    """Group a block's lines into records. The first may start in an earlier block and the last may be unterminated."""
    pending, is_first, in_quotes = [], True, starts_in_quotes

    def join_lines(
        lines: list[pa.RecordBatch], record_ends: np.ndarray, is_terminated: bool
    ) -> pa.RecordBatch:
        rows = pa.concat_batches(lines)
        offsets = np.append(0, record_ends)
        is_first_record = (offsets[:-1] == 0) & is_first
        line_break = pa.scalar("\n", rows["value"].type)
        columns = dict(zip(rows.schema.names, rows.take(offsets[:-1]).columns)) | {
            "value": pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, rows["value"]), line_break
            ),
            "_header": is_first_record & (_get_block_key(rows)[1] == 0),
            "_begins": ~(is_first_record & starts_in_quotes),
            "_ends": np.full(len(record_ends), is_terminated),
        }
        return pa.record_batch(columns, schema=rows.schema)

    for batch in batches:
        has_open_quote = (
            np.cumsum(pc.count_substring(batch["value"], '"'), dtype=np.int64)
            + in_quotes
        ) % 2 == 1
        record_ends, in_quotes = np.flatnonzero(~has_open_quote) + 1, has_open_quote[-1]
        if len(record_ends):
            yield join_lines(
                [*pending, batch.slice(0, record_ends[-1])],
                record_ends + sum(map(len, pending)),
                True,
            )
            pending, is_first, batch = [], False, batch.slice(record_ends[-1])
        pending.append(batch)
    if in_quotes:
        yield join_lines(pending, np.array([sum(map(len, pending))]), False)
