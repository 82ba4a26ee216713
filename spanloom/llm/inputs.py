"""Shared inputs for the corpus jobs and the pipeline: source tables, the toxicity model and tokenizer settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spanloom.llm.toxicity import MAX_EXAMPLES, ToxicityModel, train_toxicity
from spanloom.sources.corpus import read_corpus, table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_ID = 2
NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, merging the schemas of all its files."""
    return read_corpus(spark, table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the held-out test split: the 20% of ids whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def build_toxicity_model(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity(
        read_table(spark, data_dir, "documents"), train_labels, max_examples
    )
