"""A baseline dictionary tagger that matches entities seen in the training labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    collect_set,
    encode,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
)

from spanloom.models.text_arrays import (
    SPANS_SCHEMA,
    SortedMatcher,
    to_code_points,
    iter_chunk_slices,
    build_span_lists,
)
from spanloom.operators.distribution import can_broadcast, shuffle_join, join_lookup
from spanloom.operators.entities import entity_catalog
from spanloom.sources.workspace import materialize

# Single characters would match almost anywhere.
MIN_ENTITY_LENGTH = 2


def learn_lexicon(labelled_df: DataFrame) -> DataFrame:
    """Return every annotated ``entity`` of at least two characters with its most frequent ``type``."""
    catalog = entity_catalog(labelled_df).where(F.length("entity") >= MIN_ENTITY_LENGTH)
    return catalog.select("entity", F.col("top_type").alias("type"))


def tag_with_lexicon(
    passages: DataFrame,
    lexicon: DataFrame,
    key: str = "sample_id",
    text_col: str = "text",
) -> DataFrame:
    """Tag each passage with non-overlapping lexicon entities using greedy leftmost-longest matching.

    The lexicon grows with the corpus. It is broadcast when small enough, which avoids a shuffle; otherwise joins
    produce the same result.
    """
    passages = passages.select(key, F.col(text_col).alias("text")).where(
        F.length("text") >= MIN_ENTITY_LENGTH
    )
    match_fn = _match_with_broadcast if can_broadcast(lexicon) else _match_with_joins
    return match_fn(passages, lexicon, key)


def collect_entities(spans: DataFrame, key: str = "sample_id") -> DataFrame:
    """Aggregate ``start``, ``type`` and ``entity`` rows into one sorted ``entities`` array per passage."""
    return spans.groupBy(key).agg(
        sort_array(collect_list(struct("start", "type", "entity"))).alias("entities")
    )


def _match_with_broadcast(
    passages: DataFrame, lexicon: DataFrame, key: str
) -> DataFrame:
    """Broadcast the lexicon as flat arrays that are searched directly, since every Python worker holds a copy."""
    sorted_lexicon = lexicon.select("type", "entity").toArrow().sort_by("entity")
    types, entities = (column.combine_chunks() for column in sorted_lexicon.columns)
    lexicon_bc = passages.sparkSession.sparkContext.broadcast(
        (SortedMatcher(entities), types, entities)
    )

    def match_chunk(texts: list[str]) -> pa.ListArray:
        matcher, *fields = lexicon_bc.value
        code_points, offsets = to_code_points(texts)
        starts, entry_ids = matcher.segment(code_points)
        is_match = entry_ids >= 0
        return build_span_lists(
            starts[is_match],
            *(field.take(entry_ids[is_match]) for field in fields),
            offsets,
        )

    @arrow_udf(SPANS_SCHEMA)
    def find_entities(column: pa.Array) -> pa.Array:
        texts = column.fill_null("").to_pylist()
        return pa.concat_arrays(
            [match_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return passages.select(key, inline(find_entities("text")))


def _match_with_joins(passages: DataFrame, lexicon: DataFrame, key: str) -> DataFrame:
    """Probe the lexicon only at positions that match an entity prefix, and only with the lengths for that prefix."""

    def to_utf32(col: str) -> Column:
        # A fixed four bytes per character allows taking a substring without scanning from the start of the text.
        return encode(col, "UTF-32")

    def slice_text(length: Column) -> Column:
        return substr("wide", F.col("start") * 4 + 1, length * 4)

    prefix_lengths = lexicon.groupBy(
        substring(to_utf32("entity"), 1, MIN_ENTITY_LENGTH * 4).alias("opening")
    ).agg(collect_set(F.length("entity")).alias("lengths"))
    texts = passages.select(key, to_utf32("text").alias("wide"))
    last_start = (F.length("wide") / 4).cast("int") - MIN_ENTITY_LENGTH
    prefixes = texts.withColumn("start", explode(sequence(lit(0), last_start))).select(
        key, "start", slice_text(lit(MIN_ENTITY_LENGTH)).alias("opening")
    )
    # A passage's probes and matches are bounded by its length, and its text is shuffled once, not once per probe.
    probes = (
        join_lookup(prefixes, materialize(prefix_lengths), "opening", salt_by=key)
        .groupBy(key)
        .agg(collect_list(struct("start", "lengths")).alias("probes"))
    )
    candidates = (
        shuffle_join(probes, texts, key)
        .select(key, "wide", inline("probes"))
        .withColumn("length", explode("lengths"))
        .select(key, "start", "length", slice_text(F.col("length")).alias("candidate"))
    )
    entries = lexicon.select(to_utf32("entity").alias("candidate"), "type", "entity")
    longest = F.max(struct("length", "type", "entity"))
    matches = (
        join_lookup(materialize(candidates), entries, "candidate", salt_by=key)
        .groupBy(key, "start")
        .agg(longest["type"].alias("type"), longest["entity"].alias("entity"))
    )
    return collect_entities(matches, key).select(
        key, inline(arrow_udf(_drop_overlapping_spans, SPANS_SCHEMA)("entities"))
    )


def _drop_overlapping_spans(lists: pa.Array) -> pa.Array:
    """Filter each passage's sorted spans, dropping any that overlap the previously kept span."""
    spans = lists.flatten()
    passage_ids = lists.value_parent_indices().to_numpy()
    starts = spans.field("start").to_numpy()
    stops = starts + pc.utf8_length(spans.field("entity")).to_numpy()
    keep_mask = np.zeros(len(spans), bool)
    cursor = (0, 0)
    for index, (passage_id, start, stop) in enumerate(
        zip(passage_ids.tolist(), starts.tolist(), stops.tolist())
    ):
        if (passage_id, start) >= cursor:
            keep_mask[index], cursor = True, (passage_id, stop)
    offsets = np.searchsorted(passage_ids[keep_mask], np.arange(len(lists) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans.filter(keep_mask))
