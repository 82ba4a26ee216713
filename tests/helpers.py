"""Helpers for building input tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from spanloom.schemas import TABLE_SCHEMAS

TASK = "named_entity_recognition"


def arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder, tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), Path(folder) / f"{name}.parquet")
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def run_sql(folder, statement):
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def corpus_row(row_id, **values):
    defaults = {
        "instruction": "Tag.",
        "input": "a",
        "output": "{{time:a}}",
        "task_name_in_eng": TASK,
    }
    return {"row_id": row_id, **defaults, "split": "train", "shard_file": "s", **values}


def write_shard(path, *row_ids, **columns):
    """Write a Parquet shard with one row per ID. The Arrow arrays in ``columns`` override or extend the defaults."""
    rows = arrow_table("corpus_rows", list(map(corpus_row, row_ids)))
    if path.parent.name == "shards":
        rows = rows.drop_columns(["row_id", "split", "shard_file"])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({name: rows[name] for name in rows.column_names} | columns), path
    )
    return path


def truncate(path):
    path.write_bytes(path.read_bytes()[:100])


def evaluate(spark, expression, schema, *rows):
    """Evaluate the expression for each row. A single-column row may be passed as a bare value."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        spark.createDataFrame(tuples, schema)
        .coalesce(1)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def as_dicts(rows):
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def as_tuples(rows):
    return sorted(
        (tuple(row.values()) for row in as_dicts(rows)),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _exact_values(row):
    return [
        repr(value) for _, value in sorted(row.items()) if not isinstance(value, float)
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal in any order, matching columns by name and comparing floats to nine digits."""

    def sort_rows(rows):
        return sorted(as_dicts(rows), key=_exact_values)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row!r:.2000} is not {expected_row!r:.2000}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    """Return the physical plan as untruncated text."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def rows_moved(spark):
    """Yield a dict that, on exit, holds the block's row counts: ``read`` from files, ``shuffled`` and ``written``."""
    context = spark.sparkContext._jsc.sc()
    row_counts = {"read": 0, "shuffled": 0, "written": 0}
    first_stage_id = context.dagScheduler().nextStageId()
    yield row_counts
    context.listenerBus().waitUntilEmpty()
    for stage in map(
        context.statusStore().lastStageAttempt,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    ):
        row_counts["read"] += stage.inputRecords()
        row_counts["shuffled"] += stage.shuffleWriteRecords()
        row_counts["written"] += stage.outputRecords()
