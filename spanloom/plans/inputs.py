"""Input loaders shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanloom.formats import SPLITS
from spanloom.models.tokenizers import Tokenizer, VocabularyTokenizer
from spanloom.operators.merge import filter_task
from spanloom.operators.records import build_instruction_records
from spanloom.sources.corpus import load


def load_corpus(
    spark: SparkSession, data_dir: str, *splits: str, extra_columns: bool = False
) -> DataFrame:
    """Load the raw corpus rows for the given splits (default: all)."""
    df = load(spark, data_dir, "corpus_rows", extra_columns=extra_columns)
    return df.where(col("split").isin(*splits)) if splits else df


def task_rows(
    spark: SparkSession, data_dir: str, *splits: str, extra_columns: bool = False
) -> DataFrame:
    """Load the raw named entity recognition (NER) rows for the given splits (default: all)."""
    return filter_task(
        load_corpus(spark, data_dir, *splits, extra_columns=extra_columns)
    )


def load_full_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base table with all of its columns, or an empty DataFrame if the table doesn't exist."""
    return load(spark, data_dir, "base_rows", missing_ok=True, extra_columns=True)


def records(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Build the instruction records for the given splits (default: train and validation)."""
    return build_instruction_records(task_rows(spark, data_dir, *(splits or SPLITS)))


def resolve_tokenizer(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer | None
) -> Tokenizer:
    """Return ``tokenizer`` if provided, otherwise build one from the vocabulary in ``data_dir``."""
    if tokenizer is not None:
        return tokenizer
    return VocabularyTokenizer.from_table(load(spark, data_dir, "vocab_tokens"))
