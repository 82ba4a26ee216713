"""Keyed streaming state, so that the cost of a micro-batch doesn't grow with the stream's history.

State is kept in Spark's RocksDB state store on executor disks. Each batch's changelog is written to the checkpoint, so
another executor can recover a lost one's partitions. State never expires, so late rows are never dropped.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spanloom.session import session_setting

# A Page maps a few adjacent keys to their latest rows. A ChangeEmitter turns a page's old and new state into rows.
Page = dict[tuple, dict]
ChangeEmitter = Callable[[Page, Page], Iterable[dict]]

_STATE_SETTINGS = {
    "stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "stateStore.rocksdb.boundedMemoryUsage": "true",
}
_to_json = partial(json.dumps, ensure_ascii=False, separators=(",", ":"))


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Make queries started in this block use the RocksDB state store for as long as they run."""
    with ExitStack() as stack:
        for name, value in _STATE_SETTINGS.items():
            stack.enter_context(
                session_setting(spark, f"spark.sql.streaming.{name}", value)
            )
        yield


def deduplicate_stream(df: DataFrame, key_column: str) -> DataFrame:
    """Deduplicate a stream by ``key_column``. Identical rows are collapsed before the shuffle to limit skew."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates(
        [key_column]
    )


def track_latest(
    df: DataFrame,
    page_exprs: Sequence[Column],
    key_columns: Sequence[str],
    order_columns: Sequence[str],
    emit_changes: ChangeEmitter,
    schema: str,
) -> DataFrame:
    """Track the latest row per key, and return the output of ``emit_changes`` for each page that a batch changes.

    The latest row has the greatest values in the numeric ``order_columns``, with ties going to the last to arrive.
    Rows with equal ``page_exprs`` values are stored together, and ``emit_changes`` receives their old and new state.
    Superseded rows are also dropped before the shuffle, so a hot key doesn't overload a task.
    """

    def upsert_rows(page: Page, new_rows: Iterable[dict]) -> Page:
        for row in new_rows:
            key = tuple(row[name] for name in key_columns)
            if key not in page or [row[name] for name in order_columns] >= [
                page[key][name] for name in order_columns
            ]:
                page[key] = row
        return page

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            pages = defaultdict(dict)
            for page_key, row_json in zip(*batch.to_pydict().values()):
                upsert_rows(pages[page_key], [json.loads(row_json)])
            yield pa.record_batch(
                {
                    "page": list(pages),
                    "rows": [_to_json([*page.values()]) for page in pages.values()],
                }
            )

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = upsert_rows({}, json.loads(state.get[0]) if state.exists else [])
        after = upsert_rows(
            dict(before),
            (
                row
                for pdf in pdfs
                for rows_json in pdf["rows"]
                for row in json.loads(rows_json)
            ),
        )
        if after != before:
            state.update((_to_json([*after.values()]),))
            yield pd.DataFrame(
                {"row": list(map(_to_json, emit_changes(before, after)))}, dtype=object
            )

    serialized_df = df.select(
        to_json(array(*page_exprs)), to_json(struct("*"), {"ignoreNullFields": "false"})
    )
    by_page = (
        serialized_df.toDF("page", "row")
        .mapInArrow(pre_aggregate, "page string, rows string")
        .groupBy("page")
    )
    changes_df = by_page.applyInPandasWithState(
        update_state, "row string", "rows string", "append", GroupStateTimeout.NoTimeout
    )
    return changes_df.select(
        inline(array(from_json("row", schema, {"mode": "FAILFAST"})))
    )
