"""Jobs that extract and audit the entities in the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanloom.formats import TRAIN
from spanloom.operators import entities
from spanloom.operators.distribution import spread
from spanloom.plans import inputs


def _load_labelled_rows(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return spread(inputs.task_rows(spark, data_dir, *splits)).withColumnRenamed(
        "other", "source"
    )


def _load_mentions(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return entities.explode_mentions(_load_labelled_rows(spark, data_dir, *splits))


def parse_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inline markup of all labelled passages into a table of typed mentions.

    Returns one row per well-formed annotation: the passage's ``row_id``, the zero-based index ``pos``, and the trimmed
    ``type`` and ``entity``. Unsupported types and empty entities are kept so that audits can detect them.
    """
    return entities.explode_mentions(inputs.task_rows(spark, data_dir)).select(
        "row_id", "pos", "type", "entity"
    )


def markup_defect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed annotations, unknown types, and entities missing from their passage, per source.

    Returns one row per ``source``. ``n_broken`` counts the ``{{`` markers that don't open a well-formed annotation;
    ``n_unknown_type``, ``n_empty`` and ``n_absent`` count subsets of the ``n_mentions`` well-formed mentions.
    """
    return entities.count_markup_defects(
        _load_labelled_rows(spark, data_dir), ["source"]
    )


def entity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every training entity with its frequency and most common type, to detect inconsistent labelling.

    Returns one row per ``entity``: its mention count ``n``, distinct row count ``n_rows``, distinct type count
    ``n_types``, most common type ``top_type``, and that type's fraction of the mentions ``top_share``.
    """
    return entities.entity_catalog(_load_labelled_rows(spark, data_dir, TRAIN))


def top_entities_per_type(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent entities of each supported type in each split.

    The columns are ``split``, ``type``, the rank ``place``, ``entity`` and its mention count ``n``.
    """
    return entities.top_entities(
        entities.filter_supported_mentions(_load_mentions(spark, data_dir)),
        ["split", "type"],
        k,
    )


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct entities per source and type, without shuffling the entities.

    Returns one row per ``source`` and supported ``type``. ``n_mentions`` is exact, and ``n_distinct`` is typically
    within 1%.
    """
    return entities.approx_distinct_entities(
        entities.filter_supported_mentions(_load_mentions(spark, data_dir)),
        ["source", "type"],
    )


def approx_frequent_entities(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the entities that make up at least ``share`` of the training mentions, with approximate counts.

    A model may memorize these heavy hitters. Returns one row per ``type`` and ``entity`` with the estimated mention
    count ``n_estimate`` and the exact total ``n_total``. Entities slightly below the threshold may also be included.
    """
    return entities.approx_frequent_entities(
        _load_mentions(spark, data_dir, TRAIN).where(col("entity") != ""), share
    )
