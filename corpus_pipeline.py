"""Pipeline from raw documents to packed training sequences: two filters, two deduplication stages, and packing.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last preserve
the input columns, regardless of their names. No stage truncates long texts, and every stage returns an empty DataFrame
for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from spanloom.llm import inputs, jaccard, packing, quality, substrings, toxicity
from spanloom.llm.tables import transform_with_passthrough, settle
from spanloom.llm.vocabulary import tokenizer_path
from spanloom.operators.distribution import spread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the data directory's labels.

    Documents with no text are kept, and duplicate rows are kept or dropped together. A very long text can be dropped
    for a single toxic sentence, but never for its length alone. Empty input returns an empty DataFrame.
    """
    model = inputs.build_toxicity_model(spark, sf_dir)
    is_clean = col("score") < toxicity.TOXICITY_THRESHOLD
    return transform_with_passthrough(
        docs, ["text"], lambda df: toxicity.score_toxicity(df, model).where(is_clean)
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null text), repetitive, or outliers within their group.

    Duplicate rows all count toward the statistics and are kept or dropped together. A null language or source forms
    its own group, and very long texts are evaluated in full. Empty input returns an empty DataFrame.
    """
    return quality.drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Documents with no ID or no words are always kept. Duplicate rows are reduced to one, and very long texts are
    compared in full. Empty input returns an empty DataFrame.
    """
    return jaccard.deduplicate_by_jaccard(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents that lose every word.

    Documents with no ID or no text are unchanged. Duplicate rows are not matched against each other, and very long
    texts are searched in full. Empty input returns an empty DataFrame.
    """
    updated_columns = {
        name: when(col("n_removed") > 0, new_value).otherwise(col(name))
        for name, new_value in (
            ("text", col("kept_text")),
            ("n_chars", length("kept_text")),
        )
        if name in docs.columns
    }

    def remove_passages(df: DataFrame) -> DataFrame:
        return (
            substrings.remove_duplicate_substrings(df)
            .where("n_removed = 0 or n_removed < n_words")
            .withColumns(updated_columns)
        )

    return transform_with_passthrough(
        docs, ["doc_id", *updated_columns], remove_passages
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens, one row per sequence with its token IDs and documents.

    Null or empty text yields only the EOS token. Rows with null or duplicate IDs are all packed, and very long texts
    are split across as many sequences as needed. Empty input yields no sequences. Other columns are ignored.
    """
    chunks = packing.chunk_documents(
        docs, tokenizer_path(inputs.BYTE_TOKENIZER), inputs.EOS_ID
    )
    return packing.build_sequences(chunks)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared directory."""
    docs = inputs.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, packing_stage) = STAGES
    for _, stage in filter_stages:
        docs = settle(stage(spark, spread(docs), sf_dir))
    return packing_stage(spark, docs, sf_dir)
