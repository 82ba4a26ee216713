"""A character-level naive Bayes entity tagger.

Each character gets a BIOES tag: the beginning, inside or end of a typed entity, a single-character entity, or outside.
Features are the surrounding character unigrams and bigrams, hashed into a configurable number of slots. Training is a
single distributed count of (feature, tag) pairs, so the result is independent of partitioning and the model size is
bounded by the slot count regardless of corpus size. Inference scores tags with naive Bayes and picks the best valid
sequence with Viterbi decoding. Since most features describe the context, the tagger also finds unseen entities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrow_udf,
    flatten,
    lit,
    split,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from spanloom.formats import ENTITY_TYPES, ANNOTATION_PATTERN
from spanloom.functions.basics import ColumnOrName
from spanloom.functions.markup import mentions
from spanloom.models.text_arrays import (
    SEPARATOR,
    SPANS_SCHEMA,
    to_code_points,
    iter_chunk_slices,
    build_span_lists,
)
from spanloom.operators.workers import cache_per_worker

# Each slot takes 100 bytes in the broadcast model, or 53 MB for 2^19 slots.
SLOT_BITS = 19
# Each feature combines the characters at these offsets from the one being tagged.
FEATURE_WINDOWS = (
    (0,),
    (-1,),
    (1,),
    (-3, -2),
    (-2, -1),
    (-1, 0),
    (0, 1),
    (1, 2),
    (2, 3),
)

# Entity tags are encoded as 4 * (type index) + role.
_BEGIN, _INSIDE, _END, _SINGLE = range(4)
_OUTSIDE_TAG = 4 * len(ENTITY_TYPES)
_NUM_TAGS = _OUTSIDE_TAG + 1
_UNKNOWN_TAG = -1
# Each (slot, tag) pair is packed into one 32-bit integer for counting.
_MAX_SLOT_BITS = 26
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_features(codepoints: np.ndarray, slot_bits: int) -> np.ndarray:
    """Return one slot per window and character. ASCII digits are normalized to 0; windows stop at text boundaries."""
    shifted = {
        0: np.where(
            (codepoints >= ord("0")) & (codepoints <= ord("9")), ord("0"), codepoints
        ).astype(np.uint64)
    }
    for offset in (1, 2, 3, -1, -2, -3):
        previous = shifted[offset - np.sign(offset)]
        shifted[offset] = np.where(
            previous == SEPARATOR, previous, np.roll(shifted[0], -offset)
        )
    slots = np.empty((len(FEATURE_WINDOWS), codepoints.size), np.int32)
    for index, window in enumerate(FEATURE_WINDOWS):
        hashes = np.uint64(index << 32)
        for offset in window:
            hashes = (hashes + shifted[offset]) * _HASH_MULTIPLIER
        slots[index] = hashes >> np.uint64(64 - slot_bits)
    return slots


def _split_tagged_segments(col: str) -> Column:
    """Split labelled text into ``(text, tag)`` segments.

    Segments with an unsupported type or stray braces get ``_UNKNOWN_TAG`` and are not counted in training.
    """

    def to_segments(gap: Column, mention: Column) -> Column:
        type_position = array_position(lit(list(ENTITY_TYPES)), mention["type"]).cast(
            "int"
        )
        gap_tag = when(gap.rlike("[{}]"), _UNKNOWN_TAG).otherwise(_OUTSIDE_TAG)
        mention_tag = when(type_position > 0, 4 * (type_position - 1)).otherwise(
            _UNKNOWN_TAG
        )
        return array(
            struct(gap.alias("text"), gap_tag.alias("tag")),
            struct(mention["entity"].alias("text"), mention_tag.alias("tag")),
        )

    segments = flatten(
        zip_with(split(col, ANNOTATION_PATTERN), mentions(col), to_segments)
    )
    return F.filter(segments, lambda segment: segment["text"] != "")


def _count_features(
    slot_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for chunk in iter_chunk_slices(texts, 1 << 19):
            segments = batch.column("pieces")[chunk].flatten()
            lengths = pc.utf8_length(segments.field("text")).to_numpy()
            segment_tags = segments.field("tag").to_numpy()
            stops = np.cumsum(lengths)
            roles = np.full(lengths.sum(), _INSIDE, np.int32)
            roles[stops - lengths] = _BEGIN
            roles[stops - 1] = np.where(lengths == 1, _SINGLE, _END)
            tags = np.repeat(segment_tags, lengths)
            is_known = tags != _UNKNOWN_TAG
            tags = np.where(tags == _OUTSIDE_TAG, tags, tags + roles)
            codepoints, _ = to_code_points(texts[chunk])
            slots = _hash_features(codepoints, slot_bits)[
                :, np.flatnonzero(codepoints != SEPARATOR)[is_known]
            ]
            packed_keys, counts = np.unique(
                slots * _NUM_TAGS + tags[is_known], return_counts=True
            )
            yield pa.record_batch(
                [packed_keys // _NUM_TAGS, packed_keys % _NUM_TAGS, counts],
                ["slot", "tag", "n"],
            )


def train_tagger(
    labelled_df: DataFrame, col: str = "output", slot_bits: int = SLOT_BITS
) -> DataFrame:
    """Train the tagger and return one row per occupied slot (out of ``2 ** slot_bits``) with its ``counts`` per tag.

    Features that collide in a slot share counts, so increase ``slot_bits`` as ``slot_occupancy`` approaches 1. Rows
    without annotations are skipped, since their entities are unlabelled rather than absent.
    """
    if not 1 <= slot_bits <= _MAX_SLOT_BITS:
        raise ValueError(f"slot_bits must lie between 1 and {_MAX_SLOT_BITS}")
    tag_counts = [
        F.sum(when(F.col("tag") == tag, F.col("n")).otherwise(0))
        for tag in range(_NUM_TAGS)
    ]
    return (
        labelled_df.where(F.col(col).rlike(ANNOTATION_PATTERN))
        .select(_split_tagged_segments(col).alias("pieces"))
        .withColumn("text", array_join("pieces.text", ""))
        .mapInArrow(partial(_count_features, slot_bits), "slot int, tag int, n long")
        .groupBy("slot")
        .agg(array(*tag_counts).alias("counts"), lit(slot_bits).alias("slot_bits"))
    )


def slot_occupancy(model: DataFrame) -> float:
    """Return the fraction of the model's hash slots that are occupied."""
    return model.agg(zeroifnull(F.sum(F.pow(0.5, "slot_bits")))).first()[0]


def _compute_log_odds(model: pa.Table, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return log weights per slot and tag (smoothed by one pseudo-count, 0 for unseen slots) and the log priors."""
    counts = (
        model["counts"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TAGS)
    )
    totals = counts.sum(axis=0, dtype=np.float64) + 1
    totals[_OUTSIDE_TAG] += 1
    prior = totals / totals.sum()
    weights = np.zeros((1 << slot_bits, _NUM_TAGS), np.float32)
    weights[model["slot"].to_numpy()] = np.log(
        (counts / prior + 1) / (counts.sum(axis=1, keepdims=True) + 1)
    )
    return weights, np.log(prior)


def _viterbi_decode(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Run batched Viterbi decoding over all texts. The state between characters is an entity type or outside."""
    tags = np.arange(_NUM_TAGS)
    types = np.arange(len(ENTITY_TYPES))
    is_continuation = np.isin(tags % 4, (_INSIDE, _END))
    end_tags = tags[(tags % 4 >= _END) | (tags == _OUTSIDE_TAG)]
    prev_state = np.where(is_continuation, tags // 4, types.size)

    longest_first = np.argsort(-np.diff(offsets))
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first] - 1
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
    best_scores = np.tile(
        np.append(np.full(types.size, -np.inf), 0.0), (starts.size, 1)
    )
    backpointers = np.empty((len(scores), types.size + 1), np.int8)
    for step, n in enumerate(active_counts):
        positions = starts[:n] + step
        tag_scores = best_scores[:n, prev_state] + scores[positions]
        begin = tag_scores[:, _BEGIN:_OUTSIDE_TAG:4]
        inside = tag_scores[:, _INSIDE:_OUTSIDE_TAG:4]
        best_tags = np.column_stack(
            [
                4 * types + (inside > begin),
                end_tags[tag_scores[:, end_tags].argmax(axis=1)],
            ]
        )
        backpointers[positions], best_scores = best_tags, np.take_along_axis(
            tag_scores, best_tags, axis=1
        )

    best_path = np.full(len(scores), _OUTSIDE_TAG)
    state = np.full(starts.size, types.size)
    for step, n in reversed(list(enumerate(active_counts))):
        positions = starts[:n] + step
        best_path[positions] = backpointers[positions, state[:n]]
        state[:n] = prev_state[best_path[positions]]
    return best_path


def load_tagger(model: DataFrame) -> Callable[[ColumnOrName], Column]:
    """Return a UDF that maps a text column to its non-overlapping entities: ``array<struct<start, type, entity>>``."""
    table = model.select(
        "slot", F.col("counts").cast("array<float>"), "slot_bits"
    ).toArrow()
    slot_bits = pc.max(table["slot_bits"]).as_py() or 1
    counts = table.drop_columns("slot_bits")
    get_log_odds = cache_per_worker(
        model.sparkSession, lambda: _compute_log_odds(counts, slot_bits)
    )

    def tag_chunk(texts: list[str]) -> pa.ListArray:
        weights, log_prior = get_log_odds()
        codepoints, offsets = to_code_points(texts)
        feature_scores = sum(
            weights.take(slots, axis=0)
            for slots in _hash_features(codepoints, slot_bits)
        )
        tags = _viterbi_decode(feature_scores + log_prior, offsets)
        starts = np.flatnonzero(
            np.isin(tags % 4, (_BEGIN, _SINGLE)) & (tags != _OUTSIDE_TAG)
        )
        joined = "\0".join(texts)
        entities = [
            joined[start : last + 1]
            for start, last in zip(starts, np.flatnonzero(tags % 4 >= _END))
        ]
        types = pa.array(ENTITY_TYPES).take(tags[starts] // 4)
        return build_span_lists(starts, types, pa.array(entities, pa.string()), offsets)

    @arrow_udf(SPANS_SCHEMA)
    def tag_entities(column: pa.Array) -> pa.Array:
        # Decoding a chunk takes one step per character of its longest text, so batch texts of similar length together.
        length_order = pc.sort_indices(pc.binary_length(column))
        texts = column.take(length_order).fill_null("").to_pylist()
        tagged = pa.concat_arrays(
            [tag_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts, 1 << 18)]
        )
        return tagged.take(pc.sort_indices(length_order))

    # Stops Spark from evaluating the UDF twice on explode: it would push an empty-list filter ahead of any shuffle.
    return tag_entities.asNondeterministic()
