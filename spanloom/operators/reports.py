"""Compute statistics for one corpus split and render them as a text report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from spanloom.formats import ENTITY_TASK, TRAIN, VALIDATION
from spanloom.functions.basics import formatted, percent
from spanloom.functions.markup import has_annotations
from spanloom.functions.records import is_task
from spanloom.operators.records import RAW_FIELDS
from spanloom.sources.workspace import materialize

_HEADINGS = {
    "files": "Files that hold the task",
    "domain": "Rows by domain",
    "field": "Rows in which a field is present",
    "markup": "Rows with entity markup",
    "ratio": "Size against the training split",
    "holders": "Rows of the task by file",
    "listing": "Files",
}


def compute_split_stats(
    corpus: DataFrame,
    listing: DataFrame,
    split: str = VALIDATION,
    task: str = ENTITY_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Return the split's statistics (``section, item, n, total, pct``) and files (``shard_file, size_bytes, rows``).

    The corpus is scanned once and pre-aggregated by file and domain; every section is a rollup of those counts.
    """
    is_task_row = is_task(task)
    counts = materialize(
        corpus.where(F.col("split") == split)
        .groupBy("shard_file", "domain")
        .agg(
            count_if(is_task_row).alias("rows"),
            count_if(is_task_row & has_annotations("output")).alias("marked"),
            *(
                count_if(is_task_row & F.col(field).isNotNull()).alias(field)
                for field in RAW_FIELDS
            ),
        )
    )
    listed_files = listing.select(
        "shard_file", "size_bytes", (F.col("split") == split).alias("in_split")
    )
    file_counts = counts.select("shard_file", "rows", lit(True).alias("in_split"))
    files = (
        listed_files.unionByName(file_counts, allowMissingColumns=True)
        .groupBy("shard_file")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            F.max("in_split").alias("in_split"),
            F.sum("rows").alias("rows"),
        )
        .where("in_split")
        .drop("in_split")
    )

    def sum_or_zero(col: str) -> Column:
        return zeroifnull(F.sum(col)).alias(col)

    def build_stat(section: str, item: str, count_col: str, total_col: str) -> Column:
        return struct(
            lit(section).alias("section"),
            lit(item).alias("item"),
            F.col(count_col).alias("n"),
            F.col(total_col).alias("total"),
        )

    totals = counts.agg(
        count_distinct(when(F.col("rows") > 0, F.col("shard_file"))).alias("with_task"),
        *map(sum_or_zero, ("rows", "marked", *RAW_FIELDS)),
    ).withColumns(
        {
            "files": files.agg(count("*")).scalar(),
            "train_rows": corpus.where(is_task_row & (F.col("split") == TRAIN))
            .agg(count("*"))
            .scalar(),
        }
    )
    summary_stats = array(
        build_stat("files", "with_task", "with_task", "files"),
        *(build_stat("field", field, field, "rows") for field in RAW_FIELDS),
        build_stat("markup", "output", "marked", "rows"),
        build_stat("ratio", TRAIN, "rows", "train_rows"),
    )
    domain_stats = (
        counts.where(F.col("domain").isNotNull() & (F.col("rows") > 0))
        .groupBy(F.col("domain").alias("item"))
        .agg(F.sum("rows").alias("n"))
        .withColumns(
            {
                "section": lit("domain"),
                "total": counts.agg(sum_or_zero("rows")).scalar(),
            }
        )
    )
    return (
        totals.select(inline(summary_stats))
        .unionByName(domain_stats)
        .withColumn("pct", percent("n", "total")),
        files,
    )


def render_report_lines(stats: DataFrame, files: DataFrame, title: str) -> DataFrame:
    """Render the output of ``compute_split_stats`` as sorted lines for ``DataFrameWriter.text``."""

    def format_lines(
        df: DataFrame, section: Column, item_col: str, *parts: Column
    ) -> DataFrame:
        return df.select(
            section.alias("section"),
            F.col(item_col).alias("item"),
            concat(*parts).alias("line"),
        )

    count_text = format_string("  %s: %,d of %,d", "item", "n", "total")
    file_rows_text = format_string("  %s: %,d", "shard_file", "rows")
    size_text = formatted(
        " (%.1f MB)", F.col("size_bytes") / (1 << 20), missing=" (size unknown)"
    )
    headings = [
        ("title", None, title),
        *((section, None, f"\n{text}") for section, text in _HEADINGS.items()),
    ]
    report = (
        stats.sparkSession.createDataFrame(
            headings, "section string, item string, line string"
        )
        .union(
            format_lines(
                stats,
                F.col("section"),
                "item",
                count_text,
                formatted(" (%.1f%%)", "pct", missing=""),
            )
        )
        .union(
            format_lines(
                files.where("rows > 0"), lit("holders"), "shard_file", file_rows_text
            )
        )
        .union(
            format_lines(
                files,
                lit("listing"),
                "shard_file",
                lit("  "),
                F.col("shard_file"),
                size_text,
            )
        )
    )
    return report.orderBy(
        array_position(lit(list(_HEADINGS)), F.col("section")), "item"
    ).select("line")
