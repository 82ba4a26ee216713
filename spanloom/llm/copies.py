"""Map connected components of distinct shingle sets back to document rows and deduplicate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from spanloom.llm.tables import (
    broadcast_join_if_small,
    row_key,
    settle,
    unique_column_name,
)
from spanloom.operators.distribution import salted_join


def join_component_roots(rows: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Join each ``row`` to its distinct shingle set on ``digest``, adding the set's columns, including ``root``.

    Unmatched rows are their own root. The join is salted to avoid skew from heavily duplicated texts.
    """
    joined = salted_join(
        rows.select("row", "size", "digest"),
        settle(shingle_sets),
        "digest",
        "row",
        "left",
    )
    return joined.withColumn("root", coalesce("root", "row"))


def deduplicate_by_component(docs: DataFrame, row_roots: DataFrame) -> DataFrame:
    """Keep one full row of ``docs`` per ``root`` from ``join_component_roots``. Rows with a null digest are all kept."""
    key_col = unique_column_name(docs, "row")
    row_counts = (
        row_roots.where(col("digest").isNotNull()).groupBy("row", "root").count()
    )
    duplicates = settle(
        row_counts.where("row <> root OR count > 1").select(
            col("row").alias(key_col), "root"
        )
    )
    keyed_docs = docs.withColumn(key_col, row_key())
    duplicated_roots = duplicates.where(col(key_col) == col("root")).select(key_col)
    deduplicated = broadcast_join_if_small(
        keyed_docs, duplicates.select(key_col), key_col, "anti"
    )
    if not duplicated_roots.isEmpty():
        deduplicated = deduplicated.union(
            broadcast_join_if_small(
                keyed_docs, duplicated_roots, key_col, "semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)
