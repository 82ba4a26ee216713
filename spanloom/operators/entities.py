"""Extract entity mentions and type labels into rows and compute statistics over them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    instr,
    length,
    lit,
    nullif,
    posexplode,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
)

from spanloom.formats import ENTITY_TYPES, SPLITS
from spanloom.functions.basics import ColumnOrName, bind_once, percent, fill_null_text
from spanloom.functions.markup import (
    annotation_entity,
    annotation_type,
    marks,
    mentions,
    count_annotation_starts,
    extract_type_labels,
)
from spanloom.operators.ordering import head_rows, top_k_per_group
from spanloom.sources.workspace import materialize

_SKETCH_BUCKETS = 256


def extract_entity_types(df: DataFrame, col: str = "output") -> DataFrame:
    """Return one row per type label in the text, with ``pos`` and ``entity_type``. Duplicates are kept."""
    return df.select(
        "*", posexplode(extract_type_labels(col)).alias("pos", "entity_type")
    )


def parse_entities(df: DataFrame, col: str = "output") -> DataFrame:
    """Add ``entities``, the text's annotations as an ordered ``array<struct<type, entity>>``."""
    return df.withColumn("entities", mentions(col))


def explode_mentions(df: DataFrame, col: str = "output") -> DataFrame:
    """Return one row per annotation, with ``pos``, ``type`` and ``entity``. Stays within whole-stage code generation."""
    exploded = df.select("*", posexplode(marks(col)).alias("pos", "_mark"))
    return exploded.withColumns(
        {"type": annotation_type("_mark"), "entity": annotation_entity("_mark")}
    ).drop("_mark")


def filter_supported_mentions(
    mentions_df: DataFrame, types: Sequence[str] = ENTITY_TYPES
) -> DataFrame:
    """Keep mentions with a non-empty entity and a supported type."""
    return mentions_df.where((F.col("entity") != "") & F.col("type").isin(*types))


def locate_entities(
    mentions_df: DataFrame, text_col: str = "text", keep_absent: bool = False
) -> DataFrame:
    """Add ``start``, the offset of the entity's first occurrence in the passage, and ``rel_start``, from 0 to 1.

    An answer may reword the passage, so the offset comes from a substring search rather than from the markup.
    Entities missing from the passage are dropped, or get null offsets if ``keep_absent`` is set.
    """
    located = mentions_df.withColumn(
        "start", nullif(instr(text_col, F.col("entity")), lit(0)) - 1
    )
    located = located.withColumn("rel_start", try_divide("start", length(text_col)))
    return located if keep_absent else located.where(F.col("start").isNotNull())


def top_entity_types(
    df: DataFrame,
    order_by: Sequence[str],
    sample: int | None = 1000,
    k: int = 20,
    col: str = "output",
) -> DataFrame:
    """Return the ``k`` most frequent type labels in the first ``sample`` rows, or in all rows if it is ``None``.

    Ties are broken by first occurrence.
    """
    projected = df.select(*order_by, col)
    labels = extract_entity_types(
        projected if sample is None else head_rows(projected, sample, order_by), col
    )
    first_seen = F.min(struct(*order_by, "pos"))
    counts = labels.groupBy("entity_type").agg(
        count("*").alias("n"), first_seen.alias("first")
    )
    return top_k_per_group(counts, k, [desc("n"), "first"]).select(
        "place", "entity_type", "n"
    )


def type_distribution(
    df: DataFrame, col: str = "output", splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Return each type label's occurrence count, row count and percentage of all labels, per split.

    Each row also emits its distinct labels, so rows can be counted without shuffling their ids.
    """
    label_arrays = bind_once(
        extract_type_labels(col), lambda labels: array(labels, array_distinct(labels))
    )
    counts = materialize(
        df.where(F.col("split").isin(*splits))
        .select("split", posexplode(label_arrays).alias("once_per_row", "labels"))
        .select("split", "once_per_row", explode("labels").alias("entity_type"))
        .groupBy("split", "entity_type")
        .agg(
            count_if(F.col("once_per_row") == 0).alias("n"),
            F.sum("once_per_row").alias("n_records"),
        )
    )
    split_totals = counts.groupBy("split").agg(F.sum("n").alias("total"))
    return (
        counts.join(broadcast(split_totals), "split")
        .withColumn("pct", percent("n", "total"))
        .drop("total")
    )


def entity_catalog(df: DataFrame, col: str = "output") -> DataFrame:
    """Return each non-empty entity's mention, row and type counts, its most frequent type and that type's share.

    Each row also emits its distinct entities with a null type, so rows can be counted without shuffling their ids.
    """

    def with_row_markers(row_mentions: Column) -> Column:
        null_type = lit(None).cast("string").alias("type")
        markers = transform(
            array_distinct(row_mentions["entity"]),
            lambda text: struct(null_type, text.alias("entity")),
        )
        return concat(row_mentions, markers)

    has_type = F.col("type").isNotNull()
    catalog = (
        df.select(inline(bind_once(mentions(col), with_row_markers)))
        .where(F.col("entity") != "")
        .groupBy("entity", "type")
        .count()
        .groupBy("entity")
        .agg(
            F.sum(when(has_type, F.col("count"))).alias("n"),
            F.sum(when(~has_type, F.col("count"))).alias("n_rows"),
            count("type").alias("n_types"),
            F.min(
                when(has_type, struct((-F.col("count")).alias("negated"), "type"))
            ).alias("top"),
        )
    )
    top_type_cols = {
        "top_type": F.col("top.type"),
        "top_share": -F.col("top.negated") / F.col("n"),
    }
    return catalog.withColumns(top_type_cols).drop("top")


def top_entities(mentions_df: DataFrame, by: Sequence[str], k: int = 20) -> DataFrame:
    """Return the ``k`` most mentioned entities per group, breaking ties by code point order."""
    counts = mentions_df.groupBy(*by, "entity").agg(count("*").alias("n"))
    return top_k_per_group(counts, k, [desc("n"), "entity"], by).select(
        *by, "place", "entity", "n"
    )


def _is_ungrounded(passage: ColumnOrName) -> Column:
    return ~fill_null_text(passage, "").contains(F.col("entity"))


def count_markup_defects(
    df: DataFrame, by: Sequence[str], types: Sequence[str] = ENTITY_TYPES
) -> DataFrame:
    """Count mentions, malformed annotations, unknown types, and empty or ungrounded entities per group of labelled rows."""
    # Append a null sentinel so rows without annotations stay in their group and annotation starts count once per row.
    exploded = df.select(
        *by,
        "input",
        "output",
        explode(array_append(marks("output"), lit(None))).alias("mark"),
    )
    num_starts = F.sum(when(F.col("mark").isNull(), count_annotation_starts("output")))
    return (
        exploded.withColumn("entity", annotation_entity("mark"))
        .groupBy(*by)
        .agg(
            count("mark").alias("n_mentions"),
            (num_starts - count("mark")).alias("n_broken"),
            count_if(~annotation_type("mark").isin(*types)).alias("n_unknown_type"),
            count_if(F.col("entity") == "").alias("n_empty"),
            count_if(_is_ungrounded("input")).alias("n_absent"),
        )
    )


def ungrounded_mention_share(
    mentions_df: DataFrame, by: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Return the count and percentage of mentions whose entity is missing from the passage, per group."""
    num_ungrounded = count_if(_is_ungrounded(text_col))
    counts = mentions_df.groupBy(*by).agg(
        count("*").alias("n_mentions"), num_ungrounded.alias("n_absent")
    )
    return counts.withColumn("pct_absent", percent("n_absent", "n_mentions"))


def approx_distinct_entities(
    mentions_df: DataFrame, by: Sequence[str], precision_bits: int = 14
) -> DataFrame:
    """Count mentions and estimate distinct entities per group with HyperLogLog (standard error 0.8% at 14 bits)."""
    distinct_estimate = hll_sketch_estimate(hll_sketch_agg("entity", precision_bits))
    return mentions_df.groupBy(*by).agg(
        count("*").alias("n_mentions"), distinct_estimate.alias("n_distinct")
    )


def approx_frequent_entities(mentions_df: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every (type, entity) pair with at least ``share`` of all mentions, and none with under half that share.

    Each task keeps one fixed-size Misra-Gries sketch, so the long tail of rare entities is never shuffled, and the
    sketches are merged in two levels. With 20 / share counters, the estimation error is under share / 4 of the total.
    """
    num_counters = math.ceil(20 / share)
    max_results = math.ceil(2 / share)
    # A parsed type never contains a colon, so the concatenated key can be split again unambiguously.
    sketches = (
        mentions_df.select(
            concat_ws(":", "type", "entity").alias("mark"),
            (spark_partition_id() % _SKETCH_BUCKETS).alias("lane"),
        )
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(mark, {num_counters})").alias("sketch"),
            count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_results})"
        ).alias("top"),
        F.sum("n").alias("n_total"),
    )
    return (
        merged.select(inline("top"), "n_total")
        .where(F.col("count") >= 0.75 * share * F.col("n_total"))
        .select(
            annotation_type("item").alias("type"),
            annotation_entity("item").alias("entity"),
            F.col("count").alias("n_estimate"),
            "n_total",
        )
    )
