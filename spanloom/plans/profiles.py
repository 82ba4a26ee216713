"""Jobs that profile the raw corpus and its splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanloom.formats import SPLITS, TASK_COLUMN
from spanloom.operators import profiles
from spanloom.operators.records import RAW_FIELDS
from spanloom.operators.reports import render_report_lines, compute_split_stats
from spanloom.plans import inputs
from spanloom.sources import storage
from spanloom.sources.corpus import load, resolve_source_path, table_path
from spanloom.sources.delivery import ShardDelivery
from spanloom.sources.files import save_table, write_lines
from spanloom.sources.workspace import resolve_output_folder


def validation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report on the validation set's files, domains, completeness, markup and size.

    Saves the statistics as the ``figures`` table, and a text version that also lists the files as ``report``.

    Returns one row per ``section`` and ``item`` with a count ``n``, its ``total`` and the percentage ``pct``.
    """
    stats, files = compute_split_stats(
        inputs.load_corpus(spark, data_dir), load(spark, data_dir, "shard_files")
    )
    out_dir = resolve_output_folder(spark, out_dir, "validation_report")
    stats = save_table(stats, out_dir, "figures")
    report_path = storage.join(out_dir, "report")
    write_lines(render_report_lines(stats, files, "Validation set report"), report_path)
    return stats


def shard_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every shard file with its size, row count and NER row count, including empty and unlisted files.

    A ``listed`` file with no rows may have failed to load, and an unlisted file has no known size. When the source is
    a publisher's shard directory, each file is counted separately: both counts are null for a corrupt file, and
    ``n_task_rows`` is null for a file without the task column.
    """
    path = resolve_source_path(spark, data_dir, "corpus_rows")
    listing = load(spark, data_dir, "shard_files")
    if path == table_path(data_dir, "corpus_rows"):
        return profiles.shard_inventory(inputs.load_corpus(spark, data_dir), listing)
    return profiles.join_shard_listing(
        ShardDelivery(spark, path, thorough=False).verdicts(), listing
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's record count and size relative to the training split, and flag a small training split.

    Always returns one row for train and one for validation. Rejected rows are excluded, and ``is_small`` means fewer
    than 10,000 training records.
    """
    return profiles.split_summary(inputs.records(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate of each field in the raw corpus, by split and task.

    Returns one row per ``split``, ``task`` and ``field``. Only nulls count as missing; empty strings count as present.
    """
    corpus = inputs.load_corpus(spark, data_dir).withColumnRenamed(TASK_COLUMN, "task")
    return profiles.field_completeness(
        corpus, [*RAW_FIELDS, "other", "domain"], by=["split", "task"]
    )


def markup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entity markup coverage by split and source. Rows without markup would only train on placeholders.

    Returns one row per ``split`` and ``source``: ``n_total`` counts its NER rows, and ``n_marked`` counts those whose
    output contains both ``{{`` and ``}}``.
    """
    ner_rows = inputs.task_rows(spark, data_dir).withColumnRenamed("other", "source")
    return profiles.markup_coverage(ner_rows, by=["split", "source"])


def split_domain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the domain distributions of the training and validation sets.

    Returns one row per ``domain`` with its NER row count and percentage in each split. If the distributions differ
    substantially, validation loss is not representative of the training data.
    """
    return profiles.compare_splits(inputs.task_rows(spark, data_dir, *SPLITS), "domain")


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute instruction, input and output length quantiles per task, to help evaluate the character limits.

    Approximate quantiles would suffice, but lengths are small integers, so a histogram is exact and cheaper than a
    sketch.

    Returns one row per ``task`` and ``field``. Lengths are in characters, and nulls are excluded.
    """
    corpus = inputs.load_corpus(spark, data_dir).withColumnRenamed(TASK_COLUMN, "task")
    return profiles.text_length_percentiles(corpus, RAW_FIELDS, by=["task"])
