"""Tests for parallel CSV reads, using synthetic edge-case texts and deliberately malformed files."""

import csv
import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spanloom.plans import corpus
from spanloom.schemas import MissingColumnsError, SchemaError
from spanloom.sources.files import export_csv, read_csv, read_csv_by_header
from tests.helpers import TASK, as_tuples, rows_moved


def edge_case_rows():
    """Generate rows of short texts with quotes and line breaks, plus one record that spans many blocks."""
    rng, alphabet = random.Random(0), [
        "a",
        "字",
        "😀",
        " ",
        "\t",
        "\n",
        "\r\n",
        "\r",
        '"',
        "\\",
        ",",
        "#",
        "\0",
        "\x85",
    ]

    def random_text():
        return (
            None
            if rng.random() < 0.05
            else "".join(rng.choices(alphabet, k=rng.randint(0, 6)))
        )

    rows = [(random_text(), n, random_text()) for n in range(3000)]
    rows[1500] = '"\n' * 3000, 1500, "x" * 9000 + "\n\n"
    return rows


def session_with_block_size(spark, block_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    return session


def read_text(spark, directory, *contents, required=()):
    for index, content in enumerate(contents):
        (directory / f"{index}.csv").write_bytes(content.encode())
    return read_csv_by_header(
        spark, directory, StructType.fromDDL("id long, text string"), required
    )


@pytest.mark.parametrize(
    ("block_bytes", "partition_by"), [(2503, []), (7001, ["part"])]
)
def test_large_export_is_read_in_parallel_with_minimal_shuffle(
    spark, tmp_path, block_bytes, partition_by
):
    source_df = spark.createDataFrame(
        edge_case_rows(), "first string, id long, last string"
    ).withColumn("part", col("id") % 2)
    export_csv(source_df.coalesce(1), tmp_path, partition_by=partition_by)
    with rows_moved(spark) as metrics:
        result_df = read_csv(
            session_with_block_size(spark, block_bytes),
            tmp_path,
            source_df.schema,
            partition_by,
        )
        assert as_tuples(result_df) == as_tuples(source_df.fillna(""))
    assert len(result_df.inputFiles()) > 10 and metrics["shuffled"] < 200


@pytest.mark.parametrize(
    ("ending", "encoding"), [("\r\n", "utf-8-sig"), ("\n", "utf-8")]
)
def test_spreadsheet_csv_preserves_text_and_distinguishes_null_from_empty(
    spark, tmp_path, ending, encoding
):
    def format_field(value):
        return (
            ""
            if value is None
            else (
                value
                if isinstance(value, int)
                else '"' + value.replace('"', '""') + '"'
            )
        )

    lines = [
        ",".join(str(format_field(value)) for value in row)
        for row in [("first\nline", "ID", "text"), *edge_case_rows()]
    ]
    (path := tmp_path / "sheet.csv").write_bytes(ending.join(lines).encode(encoding))
    with path.open(newline="", encoding=encoding) as stream:
        assert sum(1 for _ in csv.reader(stream)) == len(lines)
    result_df = read_csv_by_header(
        session_with_block_size(spark, 4001),
        path,
        StructType.fromDDL("id long, text string"),
    )
    assert result_df.columns == ["id", "text", "first\nline"]
    assert as_tuples(result_df) == [
        (row_id, last, first) for first, row_id, last in edge_case_rows()
    ]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    result_df = read_text(
        spark,
        tmp_path,
        "id,text\n1,a\n\n",
        ',note,id\r\n0,new,""\r\n\r\n',
        "text,id\n",
        "",
    )
    assert result_df.columns == ["id", "text", "_c0", "note"]
    assert as_tuples(result_df) == [(None, None, "0", "new"), (1, "a", None, None)]


def test_directory_without_records_returns_no_rows(spark, tmp_path):
    assert as_tuples(read_text(spark, tmp_path, "", "id,text")) == []


@pytest.mark.parametrize(
    ("content", "error", "message"),
    [
        ('id,text\n1,"cut sho', SchemaError, "0.csv ends inside a quoted value"),
        ("id,ID\n1,2\n", SchemaError, "names each column once"),
        ("\nid,text\n1,a\n", SchemaError, "needs a first line"),
        ("text\na\n", MissingColumnsError, "lacks required columns: id"),
        ('id,text\n1,5" disk\n2,3" disk\n', Exception, "stray quote"),
        ("id,text\n1,a,b\n", Exception, "MALFORMED"),
        ("id,text\n1\n", Exception, "MALFORMED"),
        ("id,text\none,a\n", Exception, "CAST_INVALID_INPUT"),
    ],
)
def test_malformed_file_raises_instead_of_silently_dropping_data(
    spark, tmp_path, content, error, message
):
    with pytest.raises(error, match=message):
        read_text(spark, tmp_path, content, required=["id"]).collect()


def test_imported_table_is_readable_by_downstream_jobs(spark, tmp_path):
    header = "row_id,instruction,input,output,task_name_in_eng,split,shard_file,rater"
    (tmp_path / "corpus_rows.csv").write_text(
        f'{header}\n7,Tag.,"a\nb",{{{{time:a}}}},{TASK},train,s,Ann\n'
    )
    assert corpus.import_csv(spark, tmp_path, tmp_path).columns[-1] == "rater"
    extracted_df = corpus.extract_task_corpus(spark, tmp_path, tmp_path / "out")
    assert as_tuples(extracted_df.select("row_id", "input", "domain")) == [
        (7, "a\nb", None)
    ]
